"""Approximate nearest neighbors by multiprobe hashing, with exact scores for all candidates.

Each vector is stored once and stays where it is. A task takes its vectors in shards of bounded size, builds all hash
tables inside the shard, and lets a block of queries probe them. A query's candidates from all tables are merged before
they are scored, so each is scored once. No bucket is ever cut short, and a crowded one is spread over the shards.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import ranges, run_offsets
from cardloom.llm.exact_search import search_in_blocks
from cardloom.llm.scratch import Scratch
from cardloom.llm.stable_hashing import HashTables, lift_queries, lift_vectors
from cardloom.llm.vectors import (
    best_of,
    common_dimension,
    inner_products,
    matrix_of,
    query_blocks,
    ranked,
    usable_vectors,
)
from cardloom.workspace import prepare_workers, staged

_QUERIES_PER_STEP = 128
# Hashes are added until a bucket holds about this many vectors; each leaves about two thirds of a bucket together.
_BUCKET_VECTORS, _SPLIT_PER_HASH = 32, 1.5
# A slot is this many times as wide as the distance to a query's farther neighbors.
_SLOT_WIDTH = 2.5
# Before hashing is made coarser, the tables are multiplied by these.
_TABLE_GROWTH = (1, 2, 4)


def approximate_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    tables: int = 8,
    max_probes: int = 256,
    tuning_queries: int = 256,
    shard_components: int = 2**22,
) -> DataFrame:
    """For each query, the ``k`` vectors with another id that have the largest inner products among those found.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and the exact ``score``. The share of the vectors that a query had to score is logged.

    At most ``tuning_queries`` queries are first answered exactly over all vectors. Their neighbors set the width of
    the slots, and the most selective hashing that finds ``target_recall`` of them within ``max_probes`` buckets of each
    of ``tables`` or more tables. A shard and a block of queries, which is broadcast, hold about ``shard_components``
    numbers each.

    Ties go to the smaller id. Only non-zero rows that ``usable_vectors`` keeps take part, a repeated one once. Vectors
    may have any lengths: each query is answered among those of its own. The commonest length is hashed. Queries of
    other lengths, and those whose buckets hold fewer than ``k`` candidates, are answered exactly. An empty table gives
    no rows.
    """
    prepare_workers(vectors.sparkSession)
    with Scratch(vectors.sparkSession) as scratch:
        all_vectors, all_queries = (
            scratch.table(usable_vectors(rows, zeros=False))
            for rows in (vectors, queries)
        )
        dimension, n_vectors = common_dimension(all_vectors)
        vectors, queries = (
            rows.filter(F.size("embedding") == dimension)
            for rows in (all_vectors, all_queries)
        )
        squared = F.aggregate(
            "embedding",
            F.lit(0.0),
            lambda total, component: total + component * component,
        )
        radius = vectors.agg(F.sqrt(F.max(squared))).first()[0] or 1.0

        one_bucket = _Search(
            HashTables.draw(dimension + 1, 1, 0, 1),
            1,
            radius,
            dimension,
            k,
            shard_components,
        )
        sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(tuning_queries)
        pairs = _tuning_pairs(
            vectors, sample, ranked(one_bucket.candidates(vectors, sample, scratch), k)
        )
        asked, neighbors = (
            matrix_of(pairs[name], dimension) for name in ("query", "embedding")
        )
        hashes = int(
            np.log1p(min(n_vectors, shard_components / dimension) / _BUCKET_VECTORS)
            / np.log(_SPLIT_PER_HASH)
        )
        lifted = lift_queries(asked), lift_vectors(neighbors, radius)
        hashing, probes = tune(*lifted, tables, hashes, max_probes, target_recall)

        candidates = replace(one_bucket, hashing=hashing, probes=probes).candidates(
            vectors, queries, scratch
        )
        share = candidates.agg(
            F.try_divide(F.sum("scored"), F.count_distinct("query_id") * n_vectors)
        ).first()[0]
        logging.getLogger(__name__).info(
            "%d tables of %d hashes, %d probes: a query scores %.3f of the vectors",
            *hashing.shifts.shape,
            probes,
            share or 0,
        )
        found = scratch.table(ranked(candidates, k))
        complete = found.filter(F.col("rank") == k).select("query_id")
        found, rest = found.join(complete, "query_id"), all_queries.join(
            complete.toDF("vec_id"), "vec_id", "left_anti"
        )
        return staged(
            found
            if rest.isEmpty()
            else found.unionByName(search_in_blocks(all_vectors, rest, k))
        )


def tune(
    queries: np.ndarray,
    neighbors: np.ndarray,
    tables: int,
    max_hashes: int,
    max_probes: int,
    target_recall: float,
) -> tuple[HashTables, int]:
    """The most hashes per table, then the fewest tables and probes, with which enough queries reach their neighbors."""
    dimension = queries.shape[1]
    if len(queries):
        width = _SLOT_WIDTH * max(
            1e-6,
            np.quantile(np.linalg.norm(queries - neighbors, axis=1), target_recall),
        )
        distinct, which = np.unique(queries, axis=0, return_inverse=True)
        for hashes, growth in (
            (hashes, growth)
            for hashes in range(max_hashes, 0, -1)
            for growth in _TABLE_GROWTH
        ):
            hashing = HashTables.draw(dimension, tables * growth, hashes, width)
            probed, wanted = hashing.probed_buckets(
                distinct, max_probes
            ), hashing.buckets(neighbors)
            hits = [
                (probed[query] == buckets[:, None]).any(axis=0)
                for query, buckets in zip(which, wanted)
            ]
            enough = (
                np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= target_recall
            )
            if enough.any():
                return hashing, int(enough.argmax()) + 1
    return HashTables.draw(dimension, 1, 0, 1), 1


def _tuning_pairs(vectors: DataFrame, sample: DataFrame, exact: DataFrame) -> pa.Table:
    """Each sampled ``query`` beside the ``embedding`` of each of its neighbors."""
    answers = exact.join(F.broadcast(sample.toDF("query_id", "query")), "query_id")
    return vectors.join(F.broadcast(answers), "vec_id").toArrow()


@dataclass(frozen=True)
class _Search:
    hashing: HashTables
    probes: int
    radius: float
    dimension: int
    k: int
    components: int

    def candidates(
        self, vectors: DataFrame, queries: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """The best vectors of each shard for each query. Their ``scored`` add up to the number of its candidates."""
        schema = "query_id long, vec_id long, score double, scored double"
        blocks = query_blocks(queries, self.components)
        found = [
            scratch.table(vectors.mapInArrow(partial(self._by_shard, block), schema))
            for block in blocks
        ]
        return reduce(DataFrame.union, found)

    def _by_shard(
        self, block: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard, rows = [], 0
        for batch in batches:
            shard.append(batch)
            if (rows := rows + len(batch)) * self.dimension >= self.components:
                yield from self._probe(pa.Table.from_batches(shard), block.value)
                shard, rows = [], 0
        if rows:
            yield from self._probe(pa.Table.from_batches(shard), block.value)

    def _probe(self, shard: pa.Table, block: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = shard["vec_id"].to_numpy()
        vectors = matrix_of(shard["embedding"], self.dimension)
        buckets = self.hashing.buckets(lift_vectors(vectors, self.radius))
        order = np.argsort(buckets, axis=None)
        offsets = run_offsets(buckets.flat[order])
        names = buckets.flat[order[offsets[:-1]]]
        sizes = np.diff(offsets)
        members = order // buckets.shape[1]

        def rerank(
            query_id: int, query: np.ndarray, probed: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, int]:
            probed = np.sort(probed, axis=None)
            places = np.searchsorted(names[:-1], probed)
            filled = places[names[places] == probed]
            is_candidate = np.zeros(len(ids), bool)
            is_candidate[members[ranges(offsets[filled], sizes[filled])]] = True
            rows = np.flatnonzero(is_candidate)
            rows = rows[ids[rows] != query_id]
            return *best_of(
                ids[rows], inner_products(vectors.take(rows, axis=0), query), self.k
            ), len(rows)

        for some in filter(len, block.to_batches(_QUERIES_PER_STEP)):
            query_ids = some["vec_id"].to_numpy()
            queries = matrix_of(some["embedding"], self.dimension)
            probed = self.hashing.probed_buckets(lift_queries(queries), self.probes)
            best, scores, scored = zip(*map(rerank, query_ids, queries, probed))
            counts = np.array(list(map(len, best)))
            yield pa.record_batch(
                {
                    "query_id": np.repeat(query_ids, counts),
                    "vec_id": np.concatenate(best),
                    "score": np.concatenate(scores),
                    "scored": np.repeat(scored / np.maximum(counts, 1), counts),
                }
            )
