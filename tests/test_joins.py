import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardloom.operators import joins
from cardloom.operators.joins import edit_distance_join, skew_safe_join, substring_join
from tests.support import to_sorted_tuples


def random_texts(seed: int, count: int, max_length: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return sorted(
        {
            (
                rng.randrange(2),
                "".join(rng.choices("ab.é🌙", k=rng.randint(0, max_length))),
            )
            for _ in range(count)
        }
    )


def keyed(spark, rows, value_column):
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=["key", value_column])
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right, 1):
            costs.append(
                min(
                    prev_costs[column] + 1,
                    costs[-1] + 1,
                    prev_costs[column - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def test_skew_safe_join_on_aggregated_table_lets_aqe_split_skewed_partition(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 90_000, 1, 12).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    )
    lookup_df = session.range(5_000).groupBy((F.col("id") % 500).alias("key")).count()
    joined_df = skew_safe_join(skewed_df, lookup_df, ["key"])
    assert len(joined_df.collect()) == 90_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_substring_join_matches_brute_force(spark):
    texts = random_texts(1, 150, 12)
    substrings = random_texts(2, 80, 5)
    joined_df = substring_join(
        keyed(spark, texts, "text"),
        "text",
        keyed(spark, substrings, "needle"),
        "needle",
        ["key"],
    )
    assert to_sorted_tuples(joined_df, "key", "text", "needle") == [
        (key, text, substring)
        for key, text in texts
        for substring_key, substring in substrings
        if key == substring_key and substring and substring in text
    ]


@pytest.mark.parametrize(
    ("session", "max_edits"),
    [*(("spark", edits) for edits in range(4)), ("skewed_spark", 2)],
)
def test_edit_distance_join_matches_brute_force(request, session, max_edits):
    spark = request.getfixturevalue(session)
    left = random_texts(3, 200, 8)
    right = random_texts(4, 300, 8)
    joined_df = edit_distance_join(
        keyed(spark, left, "one"),
        "one",
        keyed(spark, right, "other"),
        "other",
        ["key"],
        max_edits,
    )
    pairs = [
        (key, source, target, edit_distance(source, target))
        for key, source in left
        for right_key, target in right
        if key == right_key
    ]
    assert to_sorted_tuples(joined_df) == [
        pair for pair in pairs if pair[-1] <= max_edits
    ]


def test_edit_distance_join_prunes_candidates_with_common_prefix(spark, monkeypatch):
    rng = random.Random(5)
    left, right = (
        [
            (0, "zibbet " + "".join(rng.choices("abcdefghijklmnop", k=8)))
            for _ in range(400)
        ]
        for _ in range(2)
    )
    right.append((0, left[0][1][:-1] + "zz"))
    join_args = keyed(spark, left, "one"), "one", keyed(spark, right, "other"), "other"
    # Stub the distance to 0 so the join returns every candidate pair and they can be counted.
    monkeypatch.setattr(joins.F, "levenshtein", lambda *_: F.lit(0))
    candidates = to_sorted_tuples(
        edit_distance_join(*join_args, ["key"], 2), "one", "other"
    )
    assert (left[0][1], right[-1][1]) in candidates
    assert len(candidates) < len(left) * len(right) / 5
