"""Exact top-k search by vector-approximation files (Weber, Schek and Blott, VLDB 1998).

The vectors are dealt into shards. A shard's approximation file has one byte per component: the cell, between two
quantiles of that dimension, in which the component lies. The distance is the negated inner product, so a vector's
lower distance bound is the highest score that any point of its cell could have.

First only the cells are scanned, by one block of queries after the other. Across all shards, that assures each query of
a kth score. Then a query visits just the shards with a cell that could reach this score, and there reads exact vectors,
best bound first, until no unread one can enter the top k. So exact vectors are never copied for a block of queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.scratch import Scratch
from cardloom.llm.vectors import (
    best_of,
    inner_products,
    matrix_of,
    query_blocks,
    ranked,
    usable_vectors,
    whole_products,
)
from cardloom.operators.joins import lookup
from cardloom.operators.scans import shuffle_tasks, top_rows
from cardloom.workspace import prepare_workers, staged

_CELLS = 64
_SHARD_COMPONENTS = 2**19
_QUERIES_PER_SCAN = 64
# A block of queries is this many times as large as a shard.
_SHARDS_PER_BLOCK = 8
# Widens every cell by more than the rounding error of a bound.
_ROUNDING = 1e-9
_SHARD = ["dimension", "shard"]


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    block_components: int = _SHARD_COMPONENTS,
    whole_numbers: bool = False,
) -> DataFrame:
    """For each query, the ``k`` vectors with another id that have the largest inner products with it.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``. A shard holds about ``block_components`` numbers, and a block of queries, which is
    broadcast, eight times as many. If the components are ``whole_numbers``, the scores are exact longs, and one that
    does not fit fails the search.

    Ties go to the smaller id, and a query with fewer candidates gets them all. Only rows that ``usable_vectors``
    keeps take part, a repeated one once. Vectors may have any lengths: each query is answered among those of its own.
    An empty table gives no rows.
    """
    prepare_workers(vectors.sparkSession)
    vectors, queries = (staged(usable_vectors(rows)) for rows in (vectors, queries))
    return search_in_blocks(vectors, queries, k, block_components, whole_numbers)


def search_in_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    components: int = _SHARD_COMPONENTS,
    whole_numbers: bool = False,
) -> DataFrame:
    """``exact_top_k`` for rows that have been cleaned."""
    with Scratch(vectors.sparkSession) as scratch:
        files = scratch.table(_approximation_files(vectors, components))
        blocks = query_blocks(queries, _SHARDS_PER_BLOCK * components)
        visits = reduce(
            DataFrame.union, [_visits(files, block, k, scratch) for block in blocks]
        )
        # The queries that a shard with long vectors or many copies attracts come to it in parties of bounded size.
        parties = visits.groupBy(*_SHARD).agg(
            F.ceil(F.sum("dimension") / components).alias("parties")
        )
        asked = (
            lookup(
                visits.join(queries.toDF("query_id", "embedding"), "query_id"),
                parties,
                _SHARD,
            )
            .groupBy(*_SHARD, F.pmod(F.xxhash64("query_id"), "parties").alias("party"))
            .agg(
                F.collect_list(F.struct("query_id", "embedding", "assured")).alias(
                    "queries"
                )
            )
        )
        schema = (
            f"query_id long, vec_id long, score {'long' if whole_numbers else 'double'}"
        )
        found = (
            files.hint("merge")
            .join(asked, _SHARD)
            .mapInArrow(partial(_search, k, whole_numbers), schema)
        )
        return staged(ranked(found, k))


@dataclass(frozen=True)
class ApproximationFile:
    """One shard: its ids, the edges of the cells in each dimension, each component's cell, and its exact vectors."""

    ids: np.ndarray
    edges: np.ndarray
    cells: np.ndarray
    exact: np.ndarray | None = None

    @classmethod
    def of(cls, ids: np.ndarray, exact: np.ndarray) -> "ApproximationFile":
        edges = np.sort(exact, axis=0)[
            np.linspace(0, len(ids) - 1, _CELLS + 1).round().astype(int)
        ]
        cells = [
            np.searchsorted(inner, values)
            for inner, values in zip(edges[1:-1].T, exact.T)
        ]
        return cls(ids, edges, np.array(cells, np.uint8).T, exact)

    @classmethod
    def stored_as(cls, row: pa.StructScalar) -> "ApproximationFile":
        parts = {"edges": float, "cells": np.uint8, "exact": float}
        matrices = (
            np.frombuffer(row[name].as_buffer(), dtype)
            for name, dtype in parts.items()
            if name in row
        )
        ids = np.frombuffer(row["ids"].as_buffer(), np.int64)
        return cls(
            ids, *(matrix.reshape(-1, row["dimension"].as_py()) for matrix in matrices)
        )

    def bounds(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For a few queries at a time, the least and the most that each vector may score; minus infinity for itself."""
        low, high = (
            np.take_along_axis(edges, self.cells, axis=0)
            for edges in (self.edges[:-1], self.edges[1:])
        )
        centers = (low + high) / 2
        radii = (high - low) / 2 + _ROUNDING * (np.abs(low) + np.abs(high))
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            some = slice(start, start + _QUERIES_PER_SCAN)
            middles = queries[some] @ centers.T
            margins = np.abs(queries[some]) @ radii.T
            middles[query_ids[some, None] == self.ids] = -np.inf
            yield some, middles - margins, middles + margins

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        assured: np.ndarray | float = -np.inf,
        whole_numbers: bool = False,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """For each query, the best ids, their scores and the number of exact vectors that had to be read.

        Vectors that cannot reach the score that a query is ``assured`` of elsewhere are left out.
        """
        products = whole_products if whole_numbers else inner_products
        for some, at_least, at_most in self.bounds(query_ids, queries):
            needed = np.maximum(
                np.broadcast_to(assured, len(queries))[some],
                _highest(at_least, k).min(axis=1),
            )
            for query, reach, need in zip(queries[some], at_most, needed):
                hopeful = np.flatnonzero((reach >= need) & (reach > -np.inf))
                hopeful = hopeful[np.argsort(-reach[hopeful])]
                ids = self.ids[:0]
                scores = products(self.exact[:0], query)
                read = 0
                while read < len(hopeful) and (
                    len(scores) < k or reach[hopeful[read]] >= scores[-1]
                ):
                    rows = hopeful[read : read + max(k, read // 2)]
                    more = products(self.exact[rows], query)
                    ids, scores = best_of(
                        np.concatenate([ids, self.ids[rows]]),
                        np.concatenate([scores, more]),
                        k,
                    )
                    read += len(rows)
                yield ids, scores, read


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest of each row, filled up with minus infinity."""
    return np.partition(
        np.pad(scores, [(0, 0), (k, 0)], constant_values=-np.inf), -k, axis=1
    )[:, -k:].copy()


def _approximation_files(vectors: DataFrame, components: int) -> DataFrame:
    def approximate(rows: pa.Table) -> pa.Table:
        exact = matrix_of(rows["embedding"], rows["dimension"][0].as_py())
        parts = vars(ApproximationFile.of(rows["vec_id"].to_numpy(), exact)).items()
        return pa.table(
            {name: rows[name][:1] for name in _SHARD}
            | {name: [part.tobytes()] for name, part in parts}
        )

    sized = vectors.withColumn("dimension", F.size("embedding"))
    shards = sized.groupBy("dimension").agg(
        F.ceil(F.sum("dimension") / components).alias("shards")
    )
    dealt = lookup(sized, shards, ["dimension"]).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), "shards")
    )
    # The scans cost far more than the files' size suggests, so their number is not left to adaptive execution.
    return (
        dealt.repartition(shuffle_tasks(vectors.sparkSession), *_SHARD)
        .groupBy(*_SHARD)
        .applyInArrow(
            approximate,
            "dimension int, shard long, ids binary, edges binary, cells binary, exact binary",
        )
    )


def _visits(files: DataFrame, block: Broadcast, k: int, scratch: Scratch) -> DataFrame:
    """The shards that each query of one block has to visit, and the kth score that it is ``assured`` of."""
    schema = "query_id long, dimension int, shard long, at_least array<double>, at_most double"
    bounds = scratch.table(
        files.drop("exact").mapInArrow(partial(_scan_cells, block, k), schema)
    )
    promises = top_rows(
        bounds.select("query_id", F.explode("at_least")),
        ["query_id"],
        [F.desc("col")],
        k,
        "rank",
    )
    assured = promises.filter(F.col("rank") == k).select(
        "query_id", F.col("col").alias("assured")
    )
    hopeful = bounds.join(assured, "query_id").filter("at_most >= assured")
    return scratch.table(hopeful.select("query_id", *_SHARD, "assured"))


def _scan_cells(
    block: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each shard's best bounds for each query, unless the shards before it in this task already assure it of more."""
    dimensions = pc.list_value_length(block.value["embedding"]).to_numpy()
    so_far = np.full((len(dimensions), k), -np.inf)
    for row in (row for batch in batches for row in batch.to_struct_array()):
        fitting = np.flatnonzero(dimensions == row["dimension"].as_py())
        if not len(fitting):
            continue
        ids, embeddings = block.value.take(fitting).columns
        scans = ApproximationFile.stored_as(row).bounds(
            ids.to_numpy(), matrix_of(embeddings, dimensions[fitting[0]])
        )
        at_least, at_most = map(
            np.concatenate,
            zip(*((_highest(low, k), high.max(axis=1)) for _, low, high in scans)),
        )
        so_far[fitting] = _highest(np.hstack([so_far[fitting], at_least]), k)
        visit = {"query_id": ids.to_numpy()} | {
            name: pa.repeat(row[name], len(ids)) for name in _SHARD
        }
        found = pa.record_batch(
            visit | {"at_least": at_least.tolist(), "at_most": at_most}
        )
        yield found.filter(at_most >= so_far[fitting].min(axis=1))


def _search(
    k: int, whole_numbers: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        query_ids, embeddings, assured = row["queries"].values.flatten()
        file = ApproximationFile.stored_as(row)
        queries = matrix_of(embeddings, row["dimension"].as_py())
        best, scores, _ = zip(
            *file.search(
                query_ids.to_numpy(), queries, k, assured.to_numpy(), whole_numbers
            )
        )
        yield pa.record_batch(
            {
                "query_id": np.repeat(query_ids, list(map(len, best))),
                "vec_id": np.concatenate(best),
                "score": np.concatenate(scores),
            }
        )
