"""Exact Jaccard self-join of documents on word shingles, implemented as a blocked sparse matrix product.

With documents as rows and shingles as columns, multiplying the incidence matrix by its transpose gives all pairwise
intersection sizes. Identical rows are deduplicated and the rest are partitioned into blocks of bounded size, with
near-duplicates mostly in the same block. Two blocks are multiplied only if some of their rows pass the prefix and size
filters, and only those rows are included. Each task emits an edge count and one spanning edge per row, never the full
list of pairs. Close duplicates in a group that spans several blocks are not multiplied with each other at all, because
``cliques`` proves that they are similar.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import unpack_binary, rebatch_by_group
from cardloom.llm.cliques import find_clique_members
from cardloom.llm.documents import (
    DOC_KEY,
    doc_number,
    doc_number_to_id,
    restore_doc_columns,
    join_doc_results,
)
from cardloom.llm.incidence import build_incidence_rows
from cardloom.llm.scratch import ScratchSpace
from cardloom.llm.sparse_product import label_connected_components, overlap_counts
from cardloom.llm.union_find import union_find, with_roots
from cardloom.operators.joins import skew_safe_join
from cardloom.workspace import prepare_workers, staged

_TILE = ["low_block", "high_block"]
# A row with more shingles than this counts as multiple rows toward its block's capacity.
_ROW_SHINGLES = 512


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 1024,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. Reads ``doc_id``
    and ``text``, and returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component),
    ``n_links`` (the number of similar documents), ``is_first`` (true once per component) and ``text_hash``.

    A text shorter than a shingle counts as one shingle. Null texts and texts without words match nothing. Rows with the
    same id and text are treated as one document and produce one row. Null ids sort last, and texts with the same id are
    ordered by hash. Other columns are ignored. Very long texts are shingled in full and use more of their block's
    capacity. Empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    ratio = Fraction(str(threshold))
    with ScratchSpace(docs.sparkSession) as scratch:
        rows = build_incidence_rows(docs, shingle_words, ratio, shard_bytes)
        rows = scratch.table(rows.withColumn("node", F.monotonically_increasing_id()))
        sets = _deduplicate_sets(rows, ratio, block_rows, scratch)
        tile_rows = _tile_members(sets, rows, ratio, scratch).join(
            rows.select("node", "size", "shared"), "node"
        )
        edges = scratch.table(
            tile_rows.repartition(*_TILE)
            .sortWithinPartitions(*_TILE, "block")
            .mapInArrow(
                partial(_multiply_tiles, ratio), "node long, linked long, links long"
            )
            .union(_build_clique_edges(sets))
        )
        roots = union_find(edges.select("node", "linked"), scratch)

        sets_with_roots = with_roots(
            sets.select("fingerprint", "node", "first", "copies"), roots, "node"
        )
        leaders = sets_with_roots.groupBy("root").agg(F.min("first").alias("leader"))
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = (
            skew_safe_join(sets_with_roots, leaders, ["root"])
            .join(link_counts, "node", "left")
            .drop("node")
        )
        singletons = rows.filter(F.isnull("fingerprint"))
        all_docs = rows.join(components, "fingerprint").unionByName(
            singletons, allowMissingColumns=True
        )
        return staged(
            all_docs.withColumn(
                "leader", F.ifnull("leader", F.struct(*DOC_KEY))
            ).select(
                doc_number_to_id("doc_no").alias("doc_id"),
                F.col("size").alias("n_shingles"),
                doc_number_to_id("leader.doc_no").alias("component_id"),
                (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                (F.col("leader") == F.struct(*DOC_KEY)).alias("is_first"),
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each component found by ``jaccard_components``, with all its columns.

    Null texts and texts without words are kept, except that rows with the same id and text are deduplicated. Very long
    texts are compared in full, and empty input returns no rows.
    """
    components = jaccard_components(docs, shingle_words, threshold)
    duplicates = components.filter("NOT is_first").select(
        doc_number(), "text_hash", "is_first"
    )
    return restore_doc_columns(
        join_doc_results(docs, duplicates)
        .filter(F.isnull("is_first"))
        .dropDuplicates(DOC_KEY)
    )


def _deduplicate_sets(
    rows: DataFrame, threshold: Fraction, block_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per distinct set, with its ``block`` and nullable ``clique``. Cliques get dedicated blocks."""
    distinct_sets = (
        rows.filter(F.isnotnull("fingerprint"))
        .groupBy("anchor", "fingerprint", "size")
        .agg(
            F.min("node").alias("node"),
            F.min(F.struct(*DOC_KEY)).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    sets = scratch.table(
        _assign_blocks(
            distinct_sets.withColumn("clique", F.lit(None).cast("long")), block_rows
        )
    )
    multi_block_sets = sets.filter("blocks > 1").select("anchor", "node", "size")
    if multi_block_sets.isEmpty():
        return sets
    members = find_clique_members(
        scratch.table(multi_block_sets.join(rows.select("node", "shared"), "node")),
        threshold,
    )
    clique_id = F.when(F.col("is_close"), F.xxhash64("anchor"))
    flagged = sets.join(
        scratch.table(members).withColumn("is_close", F.lit(True)), "node", "left"
    )
    flagged = flagged.select(
        *distinct_sets.columns, clique_id.alias("clique")
    ).withColumn("anchor", F.ifnull("clique", "anchor"))
    return scratch.table(_assign_blocks(flagged, block_rows))


def _assign_blocks(sets: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each anchor's sets into as many blocks as their total size requires."""
    weighted_rows = F.sum(F.greatest(F.col("size") / _ROW_SHINGLES, F.lit(1.0)))
    anchor_stats = sets.groupBy("anchor").agg(
        F.ceil(weighted_rows / block_rows).alias("blocks"),
        F.count("*").alias("anchored"),
    )
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    return skew_safe_join(sets, anchor_stats, ["anchor"]).withColumn("block", block_id)


def _build_clique_edges(sets: DataFrame) -> DataFrame:
    """Link each clique member to the clique's minimum node, and count its edges to the other members' documents."""
    members = sets.filter("clique IS NOT NULL")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("linked"), F.sum("copies").alias("documents")
    )
    return skew_safe_join(members, cliques, ["clique"], "inner").select(
        "node", "linked", F.col("documents") - F.col("copies")
    )


def _tile_members(
    sets: DataFrame, rows: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Assign sets to the tiles (block pairs) in which they must be multiplied."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = F.col("size")
    n_shared = (
        F.size("prefix")
        - 1
        + F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    )
    remaining = F.col("n_shared") - F.col("place")
    postings = scratch.table(
        sets.join(rows.select("node", "prefix"), "node")
        .withColumn("n_shared", n_shared)
        .select(
            "node",
            "block",
            "clique",
            "size",
            "n_shared",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        .groupBy("shingle", "block", "clique")
        .agg(
            F.collect_list("node").alias("nodes"),
            F.min(size).alias("least"),
            F.max(size).alias("most"),
            # Positional filter: the smaller set of a pair needs enough remaining shingles to match an equal-sized set.
            F.max(remaining * (numerator + denominator) >= 2 * numerator * size).alias(
                "is_early"
            ),
        )
    )
    other_postings = postings.drop("nodes").toDF(
        "shingle", "partner", "its_clique", "its_least", "its_most", "its_early"
    )
    size_filter = f"least * {numerator} <= its_most * {denominator} AND its_least * {numerator} <= most * {denominator}"
    cross_block = (
        postings.join(other_postings, "shingle")
        .filter(f"block != partner AND (is_early OR its_early) AND {size_filter}")
        .filter("clique IS NULL OR NOT clique <=> its_clique")
        .groupBy("block", "partner")
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
        .select(F.explode("nodes").alias("node"), "partner")
    )
    members = cross_block.union(
        sets.filter("anchored > 1 AND clique IS NULL").select("node", "block")
    ).join(sets, "node")
    tile_key = (
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
    )
    return members.select(*tile_key, "block", "node", "copies")


def _multiply_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    numerator = threshold.numerator
    denominator = threshold.denominator
    for rows, tile_offsets in rebatch_by_group(batches, *_TILE):
        shingles, all_offsets = unpack_binary(rows["shared"], np.int64)
        nodes, blocks, all_sizes, all_copies = (
            rows[name].to_numpy() for name in ("node", "block", "size", "copies")
        )
        linked = nodes.copy()
        all_links = np.zeros(len(nodes), np.int64)
        for start, stop in pairwise(tile_offsets.tolist()):
            tile = slice(start, stop)
            offsets = all_offsets[start : stop + 1]
            sizes = all_sizes[tile]
            copies = all_copies[tile]
            links = all_links[tile]
            left = slice(0, np.count_nonzero(blocks[tile] == blocks[start]))
            right = slice(left.stop, len(sizes)) if left.stop < len(sizes) else left

            overlaps = overlap_counts(
                shingles[offsets[0] : offsets[-1]], offsets - offsets[0], left, right
            )
            is_similar = overlaps * (numerator + denominator) >= numerator * (
                sizes[left, None] + sizes[right]
            )
            if right == left:
                np.fill_diagonal(is_similar, False)
            links[left], links[right] = (
                is_similar @ copies[right],
                copies[left] @ is_similar,
            )
            left_indices, right_indices = np.nonzero(is_similar)
            linked[tile] = nodes[tile][
                label_connected_components(
                    len(sizes), left_indices, right_indices + right.start
                )
            ]
        yield pa.record_batch(
            {"node": nodes, "linked": linked, "links": all_links}
        ).filter(all_links > 0)
