"""Find the shingle sets in a large group that are close enough to its center to guarantee pairwise similarity.

Two sets that are missing ``m`` and ``n`` of the center's shingles share at least all of its remaining shingles. Each
set can therefore be tested independently, and the edges between those that pass need no pairwise comparison.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import unpack_binary
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import top_n_per_group

# Any center yields a valid clique. A majority vote over a small sample is enough to yield a large one.
_MAJORITY_SAMPLE_SIZE = 15


def find_clique_members(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the nodes in their anchor's clique. Expects ``anchor``, ``node``, ``size`` and ``shared`` (shingles)."""
    sample = top_n_per_group(
        shingle_sets, ["anchor"], [F.xxhash64("node")], _MAJORITY_SAMPLE_SIZE, "rank"
    )
    samples_by_anchor = sample.groupBy("anchor").agg(
        F.collect_list("shared").alias("ballots")
    )
    centers = samples_by_anchor.select(
        "anchor",
        F.arrow_udf(_majority_shingle_sets, "binary")("ballots").alias("center"),
    )
    center_overlap = F.arrow_udf(_intersection_sizes, "long")("shared", "center")
    # Worst-case overlap with a set of the same size that is missing equally many, but different, center shingles.
    min_overlap = 2 * center_overlap - F.expr("length(center) div 8")
    is_close = min_overlap * (
        threshold.numerator + threshold.denominator
    ) >= 2 * threshold.numerator * F.col("size")
    return (
        skew_safe_join(shingle_sets, centers, ["anchor"], "inner")
        .filter(is_close)
        .select("node")
    )


def _majority_shingle_sets(ballots: pa.Array) -> pa.Array:
    def get_majority_shingles(shingle_sets: list[bytes]) -> bytes:
        shingles, counts = np.unique(
            np.frombuffer(b"".join(shingle_sets), np.int64), return_counts=True
        )
        return shingles[2 * counts > len(shingle_sets)].tobytes()

    return pa.array(map(get_majority_shingles, ballots.to_pylist()), pa.binary())


def _intersection_sizes(ones: pa.Array, others: pa.Array) -> pa.Array:
    def unpack_rows(column: pa.Array) -> list[np.ndarray]:
        shingles, offsets = unpack_binary(column, np.int64)
        return [shingles[start:stop] for start, stop in pairwise(offsets)]

    sizes = [
        len(np.intersect1d(*pair, assume_unique=True))
        for pair in zip(unpack_rows(ones), unpack_rows(others))
    ]
    return pa.array(sizes, pa.int64())
