"""Exact substring deduplication with suffix arrays (Lee et al., ACL 2022).

Equal substrings are adjacent in a suffix array. A corpus-wide array is unnecessary as long as equal windows are sorted
by the same task, so texts are split into pieces by ``minimizers`` and partitioned by anchor. Anchors selected only
once cannot contain a repeat and are dropped. Identical pieces are deduplicated and sorted once with their count. If
an anchor group is still too large for one task, its pieces are split recursively with longer seeds, until the seed
covers the whole window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import (
    iter_row_ranges,
    concat_ranges,
    run_offsets,
    unpack_binary,
    rebatch_by_group,
)
from cardloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    key_columns,
    restore_doc_columns,
    join_doc_results,
)
from cardloom.llm.minimizers import split_by_minimizers
from cardloom.llm.scratch import ScratchSpace
from cardloom.llm.suffix_array import common_prefix_lengths, sort_suffixes
from cardloom.operators.joins import skew_safe_join
from cardloom.workspace import prepare_workers, staged

# Long enough to avoid chance matches, but short enough for many windows to share one anchor.
_SEED_BYTES = 48
_SORT_BATCH_BYTES = 2**19
_PIECE_KEY = ["piece_high", "piece_low"]
_PIECE_SCHEMA = "piece_high long, piece_low long"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = False,
    anchor_bytes: int = 2**21,
) -> DataFrame:
    """Remove every UTF-8 byte of ``text`` covered by a ``min_bytes``-long substring that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Matches are computed on the original
    input and never cross document boundaries. Adds or overwrites two columns: ``spans``, the maximal removed ranges as
    ``start`` and ``stop`` byte offsets, and ``kept``, the remaining bytes. With ``whole_characters``, spans expand to
    character boundaries so that ``kept`` is valid UTF-8. ``anchor_bytes`` limits the bytes a task sorts per anchor.

    All rows are preserved, and null text is treated as empty. Ids may be null or duplicated; the text of a duplicate
    row counts as a repeat. Very long texts are split into pieces like any other. Empty input gives empty output.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        *key_columns(),
        F.col("text").cast("binary").alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        candidates = texts.filter(F.length("data") >= min_bytes)
        seed = min(_SEED_BYTES, (min_bytes + 1) // 2)
        spans = _find_repeated_spans(candidates, min_bytes, seed, anchor_bytes, scratch)
        spans_by_doc = staged(
            spans.groupBy(*DOC_KEY).agg(
                F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("found")
            )
        )

    data = F.ifnull("row.text", F.lit("")).cast("binary")
    remove_udf = F.arrow_udf(
        lambda texts, span_lists: _remove_spans(texts, span_lists, whole_characters),
        "spans array<struct<start: long, stop: long>>, kept binary",
    )
    joined = join_doc_results(docs, spans_by_doc).withColumn(
        "cut", remove_udf(F.when(F.isnotnull("found"), data), "found")
    )
    return restore_doc_columns(
        joined, spans=F.col("cut.spans"), kept=F.ifnull("cut.kept", data)
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, seed: int, anchor_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return spans covering all repeated windows. Each input row represents ``copies`` occurrences of its ``data``."""
    schema = f"{DOC_KEY_SCHEMA}, start long, size long, copies long, anchor long, seeds long, {_PIECE_SCHEMA}"
    pieces = scratch.table(
        texts.mapInArrow(partial(_split_into_pieces, window, seed), schema)
    )
    anchor_counts = pieces.groupBy("anchor").agg(
        F.sum(F.col("copies") * F.col("seeds")).alias("chosen")
    )
    pieces = scratch.table(
        skew_safe_join(
            pieces,
            anchor_counts.filter("chosen > 1").select("anchor"),
            ["anchor"],
            "inner",
        )
    )

    first_location = F.min(F.struct(*DOC_KEY, "start")).alias("place")
    distinct = pieces.groupBy("anchor", *_PIECE_KEY, "size").agg(
        F.sum("copies").alias("copies"), first_location
    )
    is_oversized = (
        (F.sum("size") > anchor_bytes) & (F.count("*") > 1) & F.lit(seed < window)
    )
    flagged = skew_safe_join(
        distinct,
        distinct.groupBy("anchor").agg(is_oversized.alias("is_crowded")),
        ["anchor"],
    )
    data = F.substring(
        "data", (F.col("start") + 1).cast("int"), F.col("size").cast("int")
    ).alias("data")
    piece_data = scratch.table(
        texts.drop("copies")
        .dropDuplicates(DOC_KEY)
        .join(flagged.select("*", "place.*"), DOC_KEY)
        .select("anchor", "is_crowded", *_PIECE_KEY, data, "copies")
    )

    by_anchor = (
        piece_data.filter("NOT is_crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    spans = by_anchor.mapInArrow(
        partial(_search_anchor_groups, window),
        f"{_PIECE_SCHEMA}, first long, last long",
    )
    oversized = (
        piece_data.filter("is_crowded")
        .select(*_PIECE_KEY, "data", "copies")
        .toDF(*texts.columns)
    )
    if not oversized.isEmpty():
        spans = spans.union(
            _find_repeated_spans(
                oversized, window, window - (window - seed) // 8, anchor_bytes, scratch
            )
        )
    start = F.col("start")
    return pieces.join(spans, _PIECE_KEY).select(
        *DOC_KEY,
        (start + F.col("first")).alias("start"),
        (start + F.col("last")).alias("stop"),
    )


def _split_into_pieces(
    window: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = unpack_binary(batch["data"])
        pieces, view = split_by_minimizers(data, offsets, window, seed), memoryview(
            data
        )
        bounds = zip(pieces.starts.tolist(), (pieces.starts + pieces.sizes).tolist())
        hashes = np.frombuffer(
            b"".join(
                [xxhash.xxh3_128_digest(view[start:stop]) for start, stop in bounds]
            ),
            np.int64,
        )
        yield pa.record_batch(
            {name: batch[name].take(pieces.texts) for name in DOC_KEY}
            | {
                "start": pieces.starts - offsets[pieces.texts],
                "size": pieces.sizes,
                "copies": batch["copies"].take(pieces.texts),
                "anchor": pieces.anchors,
                "seeds": pieces.seeds,
                "piece_high": hashes[0::2],
                "piece_low": hashes[1::2],
            }
        )


def _search_anchor_groups(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, groups in rebatch_by_group(batches, "anchor"):
        data, all_offsets = unpack_binary(batch["data"])
        for first, stop in iter_row_ranges(all_offsets[groups], _SORT_BATCH_BYTES):
            pieces, offsets = (
                batch[groups[first] : groups[stop]],
                all_offsets[groups[first] : groups[stop] + 1],
            )
            text = data[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            starts = _find_repeated_windows(
                text, offsets, pieces["copies"].to_numpy(), window
            )
            piece_indices = np.searchsorted(offsets, starts, side="right") - 1
            runs = run_offsets(piece_indices, starts - np.arange(len(starts)))
            piece_indices = piece_indices[runs[:-1]]
            yield pa.record_batch(
                {name: pieces[name].to_numpy()[piece_indices] for name in _PIECE_KEY}
                | {
                    "first": starts[runs[:-1]] - offsets[piece_indices],
                    "last": starts[runs[1:] - 1] + window - offsets[piece_indices],
                }
            )


def _find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, window: int
) -> np.ndarray:
    """Return the sorted start offsets of windows that occur at least twice, taking ``copies`` into account."""
    n_windows = np.diff(offsets) - window + 1
    occurrences = np.zeros(len(data), np.int8)
    occurrences[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        np.minimum(copies, 2), n_windows
    )
    order = sort_suffixes(data, occurrences > 0, window)
    run_starts = np.flatnonzero(
        np.append(True, common_prefix_lengths(data, order, window) < window)
    )
    is_repeated = np.add.reduceat(occurrences[order], run_starts, dtype=np.int64) > 1
    return np.sort(
        order[np.repeat(is_repeated, np.diff(run_starts, append=len(order)))]
    )


def _remove_spans(
    texts: pa.Array, span_lists: pa.Array, whole_characters: bool
) -> pa.Array:
    all_spans, cleaned = [], []
    bounds = zip(
        *(column.to_numpy().tolist() for column in span_lists.flatten().flatten())
    )
    for data, n_spans in zip(
        texts.to_pylist(), span_lists.value_lengths().fill_null(0).to_pylist()
    ):
        # Boundaries of alternating retained and removed byte ranges.
        edges = [0]
        for _, (start, stop) in zip(range(n_spans), bounds):
            while whole_characters and start > 0 and _is_continuation_byte(data[start]):
                start -= 1
            while (
                whole_characters
                and stop < len(data)
                and _is_continuation_byte(data[stop])
            ):
                stop += 1
            if len(edges) > 1 and start <= edges[-1]:
                edges[-1] = max(edges[-1], stop)
            else:
                edges += [start, stop]
        all_spans.append(list(zip(edges[1::2], edges[2::2])))
        cleaned.append(
            data
            and b"".join(
                data[start:stop]
                for start, stop in zip(edges[::2], [*edges[1::2], None])
            )
        )
    return pa.StructArray.from_arrays(
        [pa.array(all_spans, _SPANS_TYPE), pa.array(cleaned, pa.binary())],
        ["spans", "kept"],
    )


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80
