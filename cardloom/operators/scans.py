"""Skew-safe window functions: row numbers, running sums and lag/lead over groups of any size.

A window sends a whole group to one task, and a single theme may account for a third of a table, so
group sizes are estimated first. Regular groups use a plain window. Hot groups are range-partitioned
into consecutive slices; each slice gets its own window, and a summary table with one row per slice
propagates sums and boundary values across slices. Both paths produce the same result.
"""

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cardloom.functions.text import ColumnOrName, zero_if_null
from cardloom.operators.joins import key_hash
from cardloom.workspace import checkpointed

HOT_GROUP_SETTING = "spark.cardloom.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Number of largest groups to track, which bounds the broadcast size. Defaults to ten per shuffle partition,
# so any untracked group holds less than a tenth of an average partition's rows.
TRACKED_GROUPS_SETTING = "spark.cardloom.trackedGroups"
_TRACKED_PER_TASK, _LEAST_TRACKED = 10, 10_000
_SMALL_GROUP_THRESHOLD = 1_000
# The sampling fraction is chosen to draw about this many rows from a group at the hot-group threshold.
_SAMPLE_ROWS_PER_HOT_GROUP = 1_000

_SLICE_COLUMN = "_slice"


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_max_tracked_groups(spark: SparkSession) -> int:
    default = max(_LEAST_TRACKED, _TRACKED_PER_TASK * get_shuffle_partitions(spark))
    return int(spark.conf.get(TRACKED_GROUPS_SETTING, str(default)))


@dataclass(frozen=True)
class ScanColumn:
    """A window expression, decomposed so that it can be computed per slice and combined across slices."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[str, str], Column] = F.ifnull


def running_sum(value: ColumnOrName) -> ScanColumn:
    """Return the cumulative sum of ``value`` up to and including the current row. ``value`` must not be null."""
    return ScanColumn(
        lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_window(window, -1)),
        lambda slice_sum, carry: F.col(slice_sum) + zero_if_null(carry),
    )


def row_number() -> ScanColumn:
    return replace(
        running_sum(F.lit(1)),
        within_slice=lambda window: F.row_number().over(window).cast("long"),
    )


def last_seen(value: ColumnOrName) -> ScanColumn:
    """Forward-fill ``value``: return the last non-null value up to and including the current row."""
    return ScanColumn(
        lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
    )


def lag_value(value: ColumnOrName) -> ScanColumn:
    """Return ``value`` from the previous row, or null for the group's first row. ``value`` must not be null."""
    return replace(
        last_seen(value), within_slice=lambda window: F.lag(value).over(window)
    )


def lead_value(value: ColumnOrName) -> ScanColumn:
    """Return ``value`` from the next row, or null for the group's last row. ``value`` must not be null."""
    return ScanColumn(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


@dataclass(frozen=True)
class Groups:
    """Non-null grouping columns, together with the estimated sizes of the largest groups.

    The sizes only affect the execution path, never the result. They can therefore be estimated on a
    cheap table, such as the raw input, and reused for any DataFrame derived from it.
    """

    by: list[str]
    limit: int
    sizes: Mapping[Hashable, float]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        *group_cols: str,
        weight: ColumnOrName | None = None,
        limit: int | None = None,
    ) -> "Groups":
        """Estimate group sizes in one small job. ``weight`` is the number of items each row represents."""
        limit = limit or hot_group_rows(df.sparkSession)
        if weight is None:
            fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_GROUP / limit)
            df = df.select(*group_cols).sample(fraction, seed=0)
            weight = F.lit(1 / fraction)
        sizes = df.groupBy(_group_id(group_cols)).agg(F.sum(weight).alias("size"))
        sizes = sizes.filter(F.col("size") > min(limit, _SMALL_GROUP_THRESHOLD))
        return cls(
            list(group_cols),
            limit,
            dict(
                sizes.orderBy(F.desc("size")).take(
                    _get_max_tracked_groups(df.sparkSession)
                )
            ),
        )

    def subgroups(
        self, df: DataFrame, *columns: str, weight: ColumnOrName | None = None
    ) -> "Groups":
        """Add ``columns`` to the grouping key. Only hot groups can contain hot subgroups, so only they are measured."""
        _, hot_df = self.split(df)
        group_cols = [*self.by, *columns]
        return (
            replace(self, by=group_cols, sizes={})
            if hot_df is None
            else Groups.of(hot_df, *group_cols, weight=weight)
        )

    @property
    def largest(self) -> float:
        """The estimated size of the largest group; 0 if all are small."""
        return max(self.sizes.values(), default=0)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into regular-group rows and hot-group rows. The latter is None if no group is hot."""
        hot_keys = [key for key, size in self.sizes.items() if size > self.limit]
        if not hot_keys:
            return df, None
        is_hot = _group_id(self.by).isin(hot_keys)
        return df.filter(~is_hot.eqNullSafe(True)), df.filter(is_hot)

    def scan(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], **columns: ScanColumn
    ) -> DataFrame:
        """Add the window ``columns`` to ``df``, with each group sorted ascending by ``order_by``."""
        regular_df, hot_df = self.split(df)
        if hot_df is None:
            return _apply_window_columns(regular_df, self.by, order_by, columns)
        # Downstream stages assign partitions to tasks by index. If the regular rows were coalesced into a few large
        # partitions alongside the many small slices, a single task would receive them all.
        regular_df = regular_df.repartition(
            get_shuffle_partitions(df.sparkSession), *self.by
        )
        return _apply_window_columns(
            regular_df, self.by, order_by, columns
        ).unionByName(_scan_by_slice(hot_df, self.by, order_by, columns))


def _group_id(group_cols: Sequence[str]) -> Column:
    """Return one id per group. A single column is left unhashed so that filters on it push down to the Parquet scan."""
    return F.col(group_cols[0]) if len(group_cols) == 1 else key_hash(group_cols)


def _scan_by_slice(
    df: DataFrame,
    group_cols: list[str],
    order_by: Sequence[ColumnOrName],
    columns: dict[str, ScanColumn],
) -> DataFrame:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Range boundaries can change between evaluations, so checkpoint to keep the slice assignment stable.
    sliced_df = checkpointed(
        df.repartitionByRange(num_partitions, *group_cols, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    slice_key = [*group_cols, _SLICE_COLUMN]

    sort_key = F.struct(*order_by)
    slice_window = Window.partitionBy(*group_cols).orderBy(_SLICE_COLUMN)
    carry_columns = {f"_carried_{name}": column for name, column in columns.items()}
    # Small enough to broadcast: at most one row per tracked group plus one per partition.
    carry_df = (
        sliced_df.groupBy(*slice_key)
        .agg(
            *(
                column.slice_summary(sort_key).alias(name)
                for name, column in carry_columns.items()
            )
        )
        .withColumns(
            {
                name: column.across_slices(name, slice_window)
                for name, column in carry_columns.items()
            }
        )
    )
    return (
        _apply_window_columns(
            sliced_df.repartitionById(num_partitions, _SLICE_COLUMN),
            slice_key,
            order_by,
            columns,
        )
        .join(F.broadcast(carry_df), slice_key, "left")
        .withColumns(
            {
                name: column.combine(name, f"_carried_{name}")
                for name, column in columns.items()
            }
        )
        .drop(_SLICE_COLUMN, *carry_columns)
    )


def _apply_window_columns(
    df: DataFrame,
    group_cols: list[str],
    order_by: Sequence[ColumnOrName],
    columns: dict[str, ScanColumn],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.select(
        "*",
        *(column.within_slice(window).alias(name) for name, column in columns.items()),
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``n`` rows of each group, with their row number in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every task before the shuffle, so a hot group shuffles only a few rows per task.
    """
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def last_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row of each group. Uses an aggregate, so rows are partially aggregated before the shuffle."""
    return _reduce_to_one_row(
        df, group_cols, lambda row: F.max_by(row, F.struct(*order_by))
    )


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return _reduce_to_one_row(
        df, group_cols, lambda row: F.min_by(row, F.struct(*order_by))
    )


def _reduce_to_one_row(
    df: DataFrame, group_cols: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    row = F.struct(*(name for name in df.columns if name not in group_cols))
    return (
        df.groupBy(*group_cols)
        .agg(agg_func(row).alias("_row"))
        .select(*group_cols, "_row.*")
    )
