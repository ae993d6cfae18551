"""Align two tokenizations of the same documents and count linked token id pairs across the corpus.

Use this to transfer labels, masks or teacher predictions from one model's tokens to another's. Side A is a byte-level
BPE and side B a SentencePiece model. Alignment runs map-side; only the id pair counts are shuffled.
"""

import hashlib
from collections.abc import Iterator
from pathlib import Path
from typing import get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.llm.arrays import to_binary_array, lengths_to_offsets, unpack_binary
from cardloom.llm.byte_pairs import read_tokenizer_json
from cardloom.llm.documents import restore_doc_columns, sanitize_text
from cardloom.llm.token_links import (
    ALIGNMENT_SCHEMA,
    LinkKind,
    align_texts,
    group_speller,
    load_piece_encoder,
)
from cardloom.operators.joins import skew_safe_join
from cardloom.workspace import prepare_workers, staged

_PAIR_BYTES = 8


def align_tokens(
    docs: DataFrame,
    a_vocabulary_file: str | Path,
    b_model_file: str | Path,
    links: LinkKind = "overlap",
) -> DataFrame:
    """Add an ``alignment`` struct column computed from ``text``, replacing any existing column of that name.

    Both tokenizers encode the text with a leading space and treat special token strings as plain text. The fields are:

    - ``a_ids`` and ``b_ids``: the token ids of each side;
    - ``groups``: the zero-based positions ``a`` and ``b`` of the last tokens in each group. A group ends at every token
      boundary that both sides share;
    - ``links``: the positions of token pairs that share a byte ("overlap"), share a group ("group") or end at the same
      byte ("end"), in ascending order. A group of m and n tokens has m * n "group" links;
    - ``id_pairs``: the two ids of each link, packed as little-endian uint32 for compact storage.

    All fields are empty if the text is null or empty, or if either tokenization does not round-trip, as with a literal
    U+2581. Long texts are aligned without splitting, using memory proportional to their length. All rows, including
    duplicates, and all other columns are preserved. Empty input produces empty output.
    """
    if links not in get_args(LinkKind):
        raise ValueError(f"links must be one of {get_args(LinkKind)}")
    prepare_workers(docs.sparkSession)
    a_definition = read_tokenizer_json(a_vocabulary_file)
    b_definition = Path(b_model_file).read_bytes()
    load_piece_encoder(b_definition)

    @F.arrow_udf(ALIGNMENT_SCHEMA)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from align_texts(texts, a_definition, b_definition, links)

    return docs.withColumn("alignment", align(sanitize_text()))


def alignment_digest(alignment: Column) -> Column:
    """Summarize an alignment as ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` and ``id_pairs``.

    The hash covers the groups serialized as ``a1,a2|b1;a3|b2,b3``, and is empty when there are no tokens. If nothing
    else uses the alignment, it never leaves the Python worker that computed it.
    """

    @F.arrow_udf(
        "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, id_pairs binary"
    )
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_compute_digests, batches)

    return digest(alignment)


def count_links(links_df: DataFrame) -> DataFrame:
    """Aggregate ``id_pairs`` into one row per linked ``a_id`` and ``b_id``, with its ``count``.

    ``is_best`` flags the highest count for each ``b_id``, including ties, and ``pair`` holds the two ids in packed
    form. Each batch is pre-aggregated before the shuffle, and the rows per ``b_id`` are bounded by side A's vocabulary
    size.
    """
    prepare_workers(links_df.sparkSession)
    partial_counts = links_df.select("id_pairs").mapInArrow(
        _count_id_pairs, "pair binary, a_id int, b_id int, count long"
    )
    pair_counts = partial_counts.groupBy("pair", "a_id", "b_id").agg(
        F.sum("count").alias("count")
    )
    return pair_counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def add_link_support(
    links_df: DataFrame, broadcast_pairs: int = 2_000_000
) -> DataFrame:
    """Score each row's ``id_pairs`` by their corpus-wide frequency, as computed by ``count_links``.

    Adds ``n_best``, the number of links with the highest count for their ``b_id``, and ``count_sum``, the sum of the
    counts of all the row's links. Both are 0 for null or empty ``id_pairs`` and replace existing columns of the same
    name. All rows, including duplicates, are preserved and counted. Empty input produces empty output.

    The input is materialized once to avoid tokenizing it again. The count table is broadcast if it has at most
    ``broadcast_pairs`` rows, and joined otherwise. When two tokens end at the same byte, one is a suffix of the other,
    so the number of such pairs is bounded by the vocabularies' size in bytes, regardless of corpus size.
    """
    numbered_df = links_df.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no")
    )
    staged_df = staged(numbered_df).withColumn("id_pairs", F.col("row.id_pairs"))
    pair_counts = staged(count_links(staged_df)).select("pair", "count", "is_best")
    scored_df = (
        _support_via_broadcast(staged_df, pair_counts)
        if pair_counts.count() <= broadcast_pairs
        else _support_via_join(staged_df, pair_counts)
    )
    return restore_doc_columns(
        scored_df, n_best=F.zeroifnull("n_best"), count_sum=F.zeroifnull("count_sum")
    )


def _support_via_broadcast(df: DataFrame, pair_counts: DataFrame) -> DataFrame:
    broadcast_counts = df.sparkSession.sparkContext.broadcast(
        pair_counts.toArrow().combine_chunks()
    )

    @F.arrow_udf("n_best long, count_sum long")
    def support(id_pairs: pa.Array) -> pa.Array:
        pairs, offsets = unpack_binary(id_pairs, "<u8")
        indices = pc.index_in(
            pairs, pa.array(unpack_binary(broadcast_counts.value["pair"], "<u8")[0])
        ).to_numpy()
        sums = [
            np.diff(
                lengths_to_offsets(broadcast_counts.value[name].to_numpy()[indices])[
                    offsets
                ]
            )
            for name in ("is_best", "count")
        ]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return df.select("row", support("id_pairs").alias("support")).select(
        "row", "support.*"
    )


def _support_via_join(df: DataFrame, pair_counts: DataFrame) -> DataFrame:
    starts = F.sequence(F.lit(1), F.length("id_pairs"), F.lit(_PAIR_BYTES))
    pairs = F.transform(
        starts, lambda start: F.substring("id_pairs", start, _PAIR_BYTES)
    )
    exploded_df = df.filter(F.length("id_pairs") > 0).select(
        "row_no", F.explode(pairs).alias("pair")
    )
    row_pair_counts = exploded_df.groupBy("row_no", "pair").agg(
        F.count("*").alias("uses")
    )
    support_df = (
        skew_safe_join(row_pair_counts, pair_counts, ["pair"], "inner")
        .groupBy("row_no")
        .agg(
            F.sum(F.when(F.col("is_best"), F.col("uses"))).alias("n_best"),
            F.sum(F.col("uses") * F.col("count")).alias("count_sum"),
        )
    )
    return df.join(support_df, "row_no", "left")


def _count_id_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, counts = pc.value_counts(
            unpack_binary(batch["id_pairs"], "<u8")[0]
        ).flatten()
        a_ids, b_ids = pairs.to_numpy().view("<i4").reshape(-1, 2).T
        packed_pairs = to_binary_array(pairs.to_numpy(), np.arange(len(pairs) + 1))
        yield pa.record_batch(
            {"pair": packed_pairs, "a_id": a_ids, "b_id": b_ids, "count": counts}
        )


def _compute_digests(alignments: pa.Array) -> pa.Array:
    list_fields = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "groups",
        "n_links": "links",
    }
    fields = {
        count_field: alignments.field(name).value_lengths().cast(pa.int64())
        for count_field, name in list_fields.items()
    }
    max_id = max(
        pc.max(alignments.field(name).flatten()).as_py() or 0
        for name in ("a_ids", "b_ids")
    )
    serialized_groups = group_speller(max_id.bit_length())(alignments)
    hashes = [
        hashlib.sha256(groups).hexdigest() if groups else ""
        for groups in serialized_groups.to_pylist()
    ]
    fields |= {
        "groups_sha256": pa.array(hashes, pa.string()),
        "id_pairs": alignments.field("id_pairs"),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
