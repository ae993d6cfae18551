"""Range partitioning for rows whose positions are known before the rows are computed.

Spark samples its input to find range bounds, which computes the input's last stage twice. When rows form
consecutively numbered runs, such as the cards of a set, the bounds can come from a much smaller table of run lengths.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cardloom.sources.sinks import range_partition_and_sort

_SAMPLES_PER_RANGE = 60
_MIN_ROWS_PER_RANGE = 250_000
_KEY, _RANGE = "_range_key", "_range"


def range_partition_runs(
    df: DataFrame,
    order: Sequence[str],
    run_lengths_df: DataFrame,
    min_rows_per_range: int = _MIN_ROWS_PER_RANGE,
) -> DataFrame:
    """Partition and sort like ``sinks.range_partition_and_sort``, but compute ``df`` only once.

    ``order`` lists the run's key columns (non-null strings and integers), then the row's 1-based position in the run.
    ``run_lengths_df`` has the same key columns, then the run length. Lengths only affect partition balance: rows they
    do not cover are still sorted correctly. There is at most one range per shuffle partition, each with roughly
    ``min_rows_per_range`` rows or more, and a long run can span several ranges. Inputs too small for two ranges are
    cheap to sample and fall back to ``range_partition_and_sort``.
    """
    bounds = _sample_range_bounds(run_lengths_df.toDF(*order), min_rows_per_range)
    if not bounds:
        return range_partition_and_sort(df, order)
    keyed_df = df.withColumns({_KEY: F.struct(*order), _RANGE: F.lit(0)})
    bounds_type = ArrayType(keyed_df.schema[_KEY].dataType)
    # Binary search: each step embeds only the bounds at its level and determines one more bit of the partition ID.
    for level in reversed(range(len(bounds).bit_length())):
        pivots = [
            dict(zip(order, bound))
            for bound in bounds[2**level - 1 :: 2 ** (level + 1)]
        ]
        pivot = F.get(
            F.from_json(F.lit(json.dumps(pivots)), bounds_type), F.col(_RANGE)
        )
        keyed_df = keyed_df.withColumn(
            _RANGE, 2 * F.col(_RANGE) + F.when(F.col(_KEY) >= pivot, 1).otherwise(0)
        )
    return (
        keyed_df.drop(_KEY)
        .repartitionById(len(bounds) + 1, _RANGE)
        .drop(_RANGE)
        .sortWithinPartitions(*order)
    )


def _sample_range_bounds(
    run_lengths_df: DataFrame, min_rows_per_range: int
) -> list[tuple]:
    """Return the lower bound of each range but the first. The collected sample scales with partitions, not rows."""
    *key_cols, length_col = run_lengths_df.columns
    total_rows = run_lengths_df.agg(F.sum(length_col)).first()[0] or 0
    num_ranges = min(
        int(run_lengths_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        total_rows // min_rows_per_range,
    )
    if num_ranges < 2:
        return []
    stride = F.lit(max(1, total_rows // (num_ranges * _SAMPLES_PER_RANGE)))
    start_pos = F.pmod(F.xxhash64(*key_cols), stride) + 1
    positions_df = run_lengths_df.filter(start_pos <= F.col(length_col)).select(
        *key_cols, F.explode(F.sequence(start_pos, length_col, stride))
    )
    sample = sorted(map(tuple, positions_df.collect()))
    return [sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)]
