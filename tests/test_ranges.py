import pytest
from pyspark.sql import functions as F

from cardloom.sources.ranges import range_partition_runs
from tests.support import clone_session

ORDER = ["theme_id", "set_rank", "card_rank"]
THEMES = ["", "Zed", 'a "b" \\', "a\nb", "é", "￮", "\U0001f600"]
RUNS = [(theme, rank, rank % 30) for theme in THEMES for rank in range(1, 60)] + [
    ("hot", 1, 3_000)
]
CARDS = sorted(
    (theme, rank, card + 1) for theme, rank, length in RUNS for card in range(length)
)


def make_runs_df(spark, runs):
    return spark.createDataFrame(
        runs, "theme_id string, set_rank long, card_count long"
    )


def collect_partitions(df) -> list[list[tuple]]:
    partitions = {}
    for *row, partition_id in df.withColumn("number", F.spark_partition_id()).collect():
        partitions.setdefault(partition_id, []).append(tuple(row))
    return [partitions[partition_id] for partition_id in sorted(partitions)]


@pytest.mark.parametrize("tasks", [2, 8, 11])
def test_partitions_are_ordered_and_balanced_despite_skew(spark, tasks):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": tasks})
    partitions = collect_partitions(
        range_partition_runs(
            session.createDataFrame(CARDS, ORDER),
            ORDER,
            make_runs_df(session, RUNS),
            100,
        )
    )
    assert [row for partition in partitions for row in partition] == CARDS
    assert len(partitions) == tasks
    assert max(map(len, partitions)) <= 1.4 * len(CARDS) / tasks


@pytest.mark.parametrize("runs", [[], RUNS[100:200], [("other", 1, 5_000)]])
def test_preserves_rows_and_order_with_incorrect_run_lengths(spark, runs):
    partitions = collect_partitions(
        range_partition_runs(
            spark.createDataFrame(CARDS, ORDER), ORDER, make_runs_df(spark, runs), 100
        )
    )
    assert [row for partition in partitions for row in partition] == CARDS


def test_each_row_is_computed_once(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    cards_df = spark.createDataFrame(CARDS, ORDER)
    partitioned_df = range_partition_runs(
        cards_df.mapInArrow(count_rows, cards_df.schema),
        ORDER,
        make_runs_df(spark, RUNS),
        100,
    )
    partitioned_df.write.parquet(str(tmp_path / "cards"))
    assert row_counter.value == len(CARDS)
