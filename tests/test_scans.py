import itertools
import random

import pyarrow as pa
from pyspark.sql import functions as F

from cardloom.operators import scans
from cardloom.operators.scans import Groups
from tests.support import to_sorted_tuples


def test_scan_matches_python_reference_implementation(either_spark):
    rng = random.Random(1)
    rows = [
        {
            "group": rng.choice("aaaabbc") if position > 2 else "tiny",
            "place": position**5,
            "weight": rng.randrange(5),
        }
        | {"mark": f"m{position}" if rng.random() < 0.03 else None}
        for position in rng.sample(range(400), 400)
    ]
    expected = []
    for _, group in itertools.groupby(
        sorted(rows, key=lambda row: (row["group"], row["place"])),
        lambda row: row["group"],
    ):
        group, running_total, last_mark = list(group), 0, None
        positions = [None, *(row["place"] for row in group), None]
        for row_number, row in enumerate(group, 1):
            running_total = running_total + row["weight"]
            last_mark = row["mark"] or last_mark
            expected.append(
                (
                    *row.values(),
                    row_number,
                    running_total,
                    last_mark,
                    positions[row_number - 1],
                    positions[row_number + 1],
                )
            )

    df = either_spark.createDataFrame(pa.Table.from_pylist(rows))
    scanned_df = Groups.of(df, "group").scan(
        df,
        ["place"],
        number=scans.row_number(),
        total=scans.running_sum("weight"),
        seen=scans.last_seen("mark"),
        before=scans.lag_value("place"),
        after=scans.lead_value("place"),
    )
    assert to_sorted_tuples(scanned_df) == expected


def test_skewed_group_is_split_across_partitions_at_default_limit(spark):
    group_key = F.when(F.col("id") < 300_000, -1).otherwise(F.floor(F.col("id") / 100))
    df = spark.range(900_000).withColumn("group", group_key)
    scanned_df = Groups.of(df, "group").scan(df, ["id"], number=scans.row_number())
    is_skewed = F.col("group") == -1
    partition_stats_df = scanned_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(is_skewed).alias("rows"),
        F.count_if(is_skewed & (F.col("number") != F.col("id") + 1)).alias("wrong"),
    )
    row_counts, mismatch_counts = zip(
        *to_sorted_tuples(partition_stats_df, "rows", "wrong")
    )
    assert sum(row_counts) == 300_000 and sum(mismatch_counts) == 0
    assert max(row_counts) < 75_000


def test_subgroup_sizes_are_only_computed_for_skewed_groups(skewed_spark):
    df = skewed_spark.createDataFrame(
        pa.table({"theme": ["big"] * 12 + ["small"], "part": ["x"] * 10 + ["y"] * 3})
    )
    non_skewed_df, skewed_df = Groups.of(df, "theme").subgroups(df, "part").split(df)
    assert set(to_sorted_tuples(skewed_df)) == {("big", "x")}
    assert non_skewed_df.count() == 3


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = scans.top_n_per_group(
        spark.range(100).withColumn("group", F.col("id") < 3),
        ["group"],
        [F.desc("id")],
        2,
        "rank",
    )
    assert to_sorted_tuples(top_df, "id", "rank") == [(1, 2), (2, 1), (98, 2), (99, 1)]
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out


def test_tracked_group_count_is_configurable(spark):
    session = spark.newSession()
    session.conf.set(scans.TRACKED_GROUPS_SETTING, "2")
    df = session.range(1, 5).withColumn("weight", F.col("id") * 10)
    assert Groups.of(df, "id", weight="weight", limit=5).sizes == {3: 30, 4: 40}


def test_non_skewed_rows_are_not_concentrated_in_large_partitions(spark):
    df = spark.range(20_000).selectExpr("if(id < 2000, -1, id % 500) group", "id")
    scanned_df = Groups(["group"], 1_000, {-1: 2_000}).scan(
        df, ["id"], number=scans.row_number()
    )
    partition_sizes = to_sorted_tuples(
        scanned_df.localCheckpoint().groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < (4_000,)
