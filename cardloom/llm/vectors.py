"""Shared vector search utilities for input validation, scoring and ranking."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import unpack_list
from cardloom.operators.scans import top_n_per_group


def filter_valid_vectors(df: DataFrame, zeros: bool = True) -> DataFrame:
    """Return one valid ``embedding`` of doubles per ``vec_id``, keeping the minimum for duplicate ids.

    Drops null ids and vectors that are null, empty or contain a null, infinite or NaN component. All-zero vectors are
    also dropped if ``zeros`` is false.
    """
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.forall("embedding", lambda component: component.isNotNull())
    valid_df = df.filter(
        F.isnotnull("vec_id")
        & has_no_nulls
        & (max_abs < float("inf"))
        & (F.lit(zeros) | (max_abs > 0))
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def get_most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common embedding dimension and the number of vectors that have it."""
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimension")).count()
    return tuple(
        dimension_counts.orderBy(F.desc("count"), "dimension").first() or (1, 0)
    )


def broadcast_query_blocks(
    queries: DataFrame, components_per_block: int
) -> Iterator[Broadcast]:
    """Broadcast the queries as Arrow tables of about ``components_per_block`` values each.

    Each block is unpersisted when the next one is requested.
    """
    num_blocks = (
        queries.agg(F.sum(F.size("embedding"))).first()[0] or 0
    ) // components_per_block + 1
    for block_index in range(num_blocks):
        block_df = queries.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)) == block_index
        )
        block = queries.sparkSession.sparkContext.broadcast(
            block_df.toArrow().combine_chunks()
        )
        yield block
        block.unpersist()


def embeddings_to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    return unpack_list(embeddings)[0].reshape(-1, dimension)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products. Unlike BLAS, this sums every row in the same order, so equal vectors tie exactly."""
    return np.einsum("ij,j->i", vectors, query)


def whole_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact int64 inner products of integer-valued vectors. Doubles would lose precision above 2**53."""
    if (np.abs(vectors) @ np.abs(query) >= 2.0**63 * (1 - 1e-9)).any():
        exact_products = [
            sum(int(x) * int(y) for x, y in zip(vector, query)) for vector in vectors
        ]
        if not all(-(2**63) <= product < 2**63 for product in exact_products):
            raise OverflowError("an inner product does not fit into 64 bits")
        return np.array(exact_products, np.int64)
    return inner_products(
        *(np.fmod(values, 2.0**63).astype(np.int64) for values in (vectors, query))
    )


def select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores in descending score order, breaking ties by smaller id."""
    if len(scores) > k:
        candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        ids, scores = ids[candidates], scores[candidates]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def rank_neighbors(candidates_df: DataFrame, k: int) -> DataFrame:
    """Rank the top ``k`` ``vec_id`` values per ``query_id`` by ``score``. Each task prunes before the shuffle."""
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def compute_recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbors that were retrieved, or 1 if there are no exact neighbors."""
    join_keys = ["query_id", "vec_id"]
    hits_df = exact_df.select(*join_keys).join(
        retrieved_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    recall = hits_df.agg(F.avg(F.zeroifnull("hit"))).first()[0]
    return 1.0 if recall is None else recall
