"""Tiled set-overlap join for inputs with too many candidate pairs to materialize as rows.

When many sets are drawn from the same few items, a join on shared signatures approaches a cross join, and counting
explodes each pair by its items. Instead, the sets are partitioned into blocks of bounded size. Two blocks form a tile if
they share a signature with enough items remaining to reach the required overlap, and only sets with such a signature are
included. Each task converts a tile into two bitmap matrices, multiplies them and emits only the selected pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import count_shared_items, skew_safe_join
from cardloom.operators.scans import first_row_per_group, get_shuffle_partitions
from cardloom.workspace import prepare_workers, run_concurrently, staged

BLOCK_SETTING = "spark.cardloom.setsPerBlock"
DEFAULT_BLOCK_SETS = 256

# Larger sets are never collected into an array. They are rare, and their overlaps are counted with an item-level join.
LISTED_ITEMS = 50_000
# A set with more items than this takes up multiple slots in its block.
_ITEMS_PER_PLACE = 1_000
_BITMAP_COLUMNS = 4_096
_ROUNDING = 1e-6

# Selects row and column indices from a tile's overlap matrix. Pairs below their threshold are 0; sets are sorted by id.
PairSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Sets:
    """One side of a set-overlap join.

    ``items`` has distinct rows of ``set`` and ``item``, both strings. ``probes`` has ``set``, ``signature``, ``need`` and
    ``family``. A pair qualifies if it shares a signature and its overlap is at least the sum of the two ``need`` values,
    unless both sets have the same non-null family.

    Two nullable columns prune candidates further: a probe does not match pairs whose required overlap exceeds its
    ``reach``, or partners whose id is greater than ``last_partner``.
    """

    items: DataFrame
    probes: DataFrame

    @classmethod
    def of(cls, items: DataFrame, probes: DataFrame) -> "Sets":
        """Build an instance, mapping columns by position. Probe columns after ``need`` are optional."""
        column_types = {
            "need": "double",
            "family": "string",
            "reach": "double",
            "last_partner": "string",
        }
        null_padding = [F.lit(None)] * (2 + len(column_types) - len(probes.columns))
        renamed_probes = probes.select("*", *null_padding).toDF(
            "set", "signature", *column_types
        )
        typed_probes = renamed_probes.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
        )
        return cls(items.toDF("set", "item"), typed_probes)


def every_pair(overlaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(overlaps)


def make_top_k_selector(count: int) -> PairSelector:
    """Return a selector that keeps the top ``count`` right sets by overlap for each left set. Ties go to the lower id."""

    def select_top_k(overlaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top_columns = np.argsort(-overlaps, axis=1, kind="stable")[:, :count]
        rows, ranks = np.nonzero(np.take_along_axis(overlaps, top_columns, axis=1))
        return rows, top_columns[rows, ranks]

    return select_top_k


def spanning_pairs(overlaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select a spanning forest of the overlap graph: each row links once to every column component it overlaps."""
    components = np.arange(overlaps.shape[1])
    selected = np.zeros(overlaps.shape, bool)
    for row in np.flatnonzero(overlaps.any(axis=1)):
        columns = np.flatnonzero(overlaps[row])
        adjacent_components, first_indices = np.unique(
            components[columns], return_index=True
        )
        selected[row, columns[first_indices]] = True
        components[np.isin(components, adjacent_components)] = adjacent_components[0]
    return np.nonzero(selected)


def get_sets_per_block(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_SETS)))


def compute_tiled_overlaps(
    left: Sets, right: Sets, choose: PairSelector = every_pair
) -> DataFrame:
    """Return pairs of ``left`` and ``right`` sets with their exact overlap in ``shared``.

    The result includes every qualifying pair that ``choose`` would select, and may include others that meet their threshold.
    """
    spark = left.items.sparkSession
    prepare_workers(spark)
    sides = run_concurrently(
        spark,
        *(
            partial(_assign_blocks, side)
            for side in ([left] if right is left else [left, right])
        ),
    )
    (left_probes, left_sets), (right_probes, right_sets) = sides[0], sides[-1]
    tile_members = _replicate_sets_to_tiles(
        left_probes, left_sets, right_probes, True
    ).union(_replicate_sets_to_tiles(right_probes, right_sets, left_probes, False))
    # A tile's size in bytes does not reflect its compute cost, so use a fixed partition count.
    tiles = tile_members.repartition(
        get_shuffle_partitions(spark), "left_block", "right_block"
    ).groupBy("left_block", "right_block")
    tile_overlaps = tiles.applyInArrow(
        lambda tile: _compare(tile, choose), "left string, right string, shared long"
    )
    if left_probes.union(right_probes).filter(F.isnull("block")).isEmpty():
        return tile_overlaps

    def count_oversized_overlaps(
        probes: DataFrame,
        items: DataFrame,
        other_probes: DataFrame,
        other_items: DataFrame,
    ) -> DataFrame:
        other_probes = (
            other_probes.filter(F.isnull("block"))
            .select("signature", "set", "need")
            .toDF("signature", "other", "its_need")
        )
        pairs = (
            probes.join(other_probes, "signature")
            .select("set", "other", F.expr("need + its_need AS need"))
            .distinct()
        )
        overlaps = count_shared_items(
            pairs, items, other_items.withColumnRenamed("set", "other"), ["item"]
        )
        return overlaps.filter(F.col("shared") >= F.col("need") - _ROUNDING).drop(
            "need"
        )

    reverse_overlaps = count_oversized_overlaps(
        right_probes.filter(F.isnotnull("block")), right.items, left_probes, left.items
    )
    return tile_overlaps.union(
        count_oversized_overlaps(left_probes, left.items, right_probes, right.items)
    ).union(reverse_overlaps.select("other", "set", "shared"))


def _assign_blocks(side: Sets) -> tuple[DataFrame, DataFrame]:
    """Return the probes and the sets with their item arrays, both with a ``block`` that is null for oversized sets.

    Sets in the same family are hashed into as many blocks as they require. Other sets are grouped the same way by their
    most frequent signature and log2 bucket of ``need``, so that a low-threshold set does not pull non-qualifying partners
    into the tiles of high-threshold sets.
    """
    probes = staged(side.probes)
    probes_with_counts = skew_safe_join(
        probes, probes.groupBy("signature").count(), ["signature"]
    )
    threshold_bucket = F.floor(F.log2(F.greatest("need", F.lit(1.0))))
    sets = first_row_per_group(
        probes_with_counts, ["set"], [-F.col("count"), "signature"]
    ).select(
        "set",
        "need",
        F.nvl2(
            "family", F.xxhash64("family"), F.xxhash64("signature", threshold_bucket)
        ).alias("anchor"),
    )
    sets = sets.join(side.items.groupBy("set").agg(F.count("*").alias("size")), "set")
    total_slots = F.sum(F.greatest(F.col("size") / _ITEMS_PER_PLACE, F.lit(1.0)))
    block_counts = sets.groupBy("anchor").agg(
        F.ceil(total_slots / get_sets_per_block(sets)).alias("blocks")
    )
    block_id = F.when(
        F.col("size") <= LISTED_ITEMS,
        F.xxhash64("anchor", F.pmod(F.xxhash64("set"), "blocks")),
    )
    sets = staged(
        skew_safe_join(sets, block_counts, ["anchor"]).select(
            "set", "need", block_id.alias("block")
        )
    )
    items_to_collect = skew_safe_join(
        side.items, sets.filter(F.isnotnull("block")), ["set"], "left_semi"
    )
    item_arrays = items_to_collect.groupBy("set").agg(
        F.collect_list("item").alias("items")
    )
    return probes.join(sets.drop("need"), "set"), sets.join(item_arrays, "set", "left")


def _replicate_sets_to_tiles(
    probes: DataFrame, sets: DataFrame, partner_probes: DataFrame, is_left: bool
) -> DataFrame:
    """Replicate each set once for every block on the other side that contains a candidate match."""
    upper_bounds = [
        F.when(F.count(bound_col) == F.count("*"), F.max(bound_col))
        for bound_col in ("reach", "last_partner")
    ]
    block_stats = partner_probes.groupBy("signature", "block", "family").agg(
        F.min("set"), F.min("need"), *upper_bounds
    )
    partner_blocks = block_stats.toDF(
        "signature",
        "partner",
        "its_family",
        "its_set",
        "its_need",
        "its_reach",
        "its_last_partner",
    )
    is_different_family = F.isnull("family") | ~F.equal_null("family", "its_family")
    is_below_threshold = (
        F.least("reach", "its_reach") < F.col("need") + F.col("its_need") - _ROUNDING
    )
    is_pruned = (
        is_below_threshold
        | (F.col("its_set") > F.col("last_partner"))
        | (F.col("set") > F.col("its_last_partner"))
    )
    signature_matches = skew_safe_join(probes, partner_blocks, ["signature"], "inner")
    candidates = (
        signature_matches.filter(is_different_family & ~is_pruned.eqNullSafe(True))
        .select("set", "partner")
        .distinct()
    )
    tile_key = ["block", "partner"] if is_left else ["partner", "block"]
    return (
        candidates.join(sets, "set")
        .dropna(subset=tile_key)
        .select(*tile_key, F.lit(is_left), "set", "need", "items")
        .toDF("left_block", "right_block", "is_left", "set", "need", "items")
    )


def _compare(tile: pa.Table, choose: PairSelector) -> pa.Table:
    tile = tile.sort_by([("is_left", "descending"), ("set", "ascending")])
    item_arrays = tile["items"].combine_chunks()
    n_left = pc.sum(tile["is_left"]).as_py()
    rows = item_arrays.value_parent_indices().to_numpy()
    columns = pc.dictionary_encode(item_arrays.flatten()).indices.to_numpy()

    # Items are dictionary-encoded in order of appearance, so those found only in right sets come last and are skipped.
    overlaps = np.zeros((n_left, len(tile) - n_left), np.int64)
    n_columns = columns[rows < n_left].max(initial=-1) + 1
    for start in range(0, n_columns, _BITMAP_COLUMNS):
        bitmap = np.zeros(
            (len(tile), min(_BITMAP_COLUMNS, n_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + bitmap.shape[1])
        bitmap[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (bitmap[:n_left] @ bitmap[n_left:].T).astype(np.int64)

    thresholds = tile["need"].to_numpy()
    overlaps[overlaps < thresholds[:n_left, None] + thresholds[n_left:] - _ROUNDING] = 0
    left_indices, right_indices = choose(overlaps)
    set_ids = tile["set"]
    return pa.table(
        {
            "left": set_ids.take(left_indices),
            "right": set_ids.take(n_left + right_indices),
            "shared": overlaps[left_indices, right_indices],
        }
    )
