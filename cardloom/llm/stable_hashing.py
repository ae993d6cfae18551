"""Multi-probe locality-sensitive hashing (LSH) with p-stable (Gaussian) projections.

A vector's bucket is the tuple of slots ``floor((dot(a, v) + b) / width)`` over several random projections (Datar et
al., SoCG 2004). A neighbor outside the query's bucket most likely lies just across the slot boundaries closest to the
query, so those perturbed buckets are probed first (Lv et al., "Multi-Probe LSH", VLDB 2007).

The hashes are sensitive to Euclidean distance. To search by inner product, indexed vectors are lifted onto a sphere
using one extra dimension and queries are normalized onto it. The nearest neighbor on the sphere is then the vector
with the largest inner product (Bachrach et al., RecSys 2014).
"""

import heapq
from dataclasses import dataclass
from functools import cache

import numpy as np


def lift_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors with norm at most ``radius`` onto the unit sphere by scaling them and adding one dimension."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def lift_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )


@cache
def perturbations(hashes: int, probes: int) -> np.ndarray:
    """Return the ``probes`` most likely perturbation vectors, one per row, starting with the zero vector.

    Column ``j`` is the projection with the ``j``-th nearest boundary: 1 crosses that boundary and -1 the opposite one.
    Rows are sorted in ascending order of the expected sum of squared distances to the boundaries crossed.
    """
    ranks = np.arange(1, hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = [*near_costs, *(1 - ranks / (hashes + 1) + near_costs)[::-1]]
    deltas = np.vstack(
        [np.eye(hashes, dtype=np.int64), -np.eye(hashes, dtype=np.int64)[::-1]]
    )

    rows = [np.zeros(hashes, np.int64)]
    heap = [(costs[0], (0,))] if hashes else []
    while heap and len(rows) < probes:
        cost, boundaries = heapq.heappop(heap)
        row = deltas[list(boundaries)].sum(axis=0)
        if np.count_nonzero(row) == len(boundaries):
            rows.append(row)
        if (next_index := boundaries[-1] + 1) < len(costs):
            heapq.heappush(
                heap,
                (
                    cost + costs[next_index] - costs[boundaries[-1]],
                    (*boundaries[:-1], next_index),
                ),
            )
            heapq.heappush(heap, (cost + costs[next_index], (*boundaries, next_index)))
    return np.array(rows)


@dataclass(frozen=True)
class HashTables:
    """Random parameters for all LSH tables. A bucket id is a random linear hash of the table and its slots."""

    directions: np.ndarray
    shifts: np.ndarray
    slot_factors: np.ndarray
    table_terms: np.ndarray

    @classmethod
    def draw(
        cls, dimension: int, tables: int, hashes: int, width: float
    ) -> "HashTables":
        rng = np.random.default_rng(0)
        return cls(
            rng.standard_normal((dimension, tables, hashes)) / width,
            rng.random((tables, hashes)),
            rng.integers(-(2**63), 2**63, (tables, hashes)),
            rng.integers(-(2**63), 2**63, tables),
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket id in each table."""
        return self._names(np.floor(self._projected(points)))

    def probed_buckets(self, points: np.ndarray, probes: int) -> np.ndarray:
        """Return the bucket ids to probe for each point and table, in probe order."""
        slots, fractions = np.divmod(self._projected(points), 1)
        boundary_order = np.argsort(np.minimum(fractions, 1 - fractions), axis=2)
        id_deltas = np.take_along_axis(
            np.where(fractions < 0.5, -1, 1) * self.slot_factors, boundary_order, axis=2
        )
        return (
            self._names(slots)[:, :, None]
            + id_deltas @ perturbations(slots.shape[2], probes).T
        )

    def _projected(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, 1) + self.shifts

    def _names(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.slot_factors).sum(
            axis=2
        ) + self.table_terms
