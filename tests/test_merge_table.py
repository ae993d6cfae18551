import pytest
from pyspark.sql import functions as F

from cardloom.sources.merge_table import MergeTable
from tests.support import to_sorted_tuples


def rows(spark, values: str):
    return spark.sql(f"VALUES {values} AS t(key, value)")


def test_merge_replaces_rows_by_key_and_is_idempotent(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["key"])
    assert table.merge("one", rows(spark, "('a', 1), ('a', 2), ('b', 3)"))
    assert table.merge("two", rows(spark, "('a', 4), ('c', 5)"))
    assert not table.merge("one", rows(spark, "('a', 1)"))
    assert to_sorted_tuples(table.read()) == [("a", 4), ("b", 3), ("c", 5)]


def test_failed_or_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["key"])
    table.merge(1, rows(spark, "('a', 1)"))
    with pytest.raises(Exception, match="lost"):
        table.merge(
            2,
            spark.range(1).select(
                F.lit("a").alias("key"),
                F.raise_error(F.lit("lost")).cast("int").alias("value"),
            ),
        )
    no_success_marker_options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
    }
    rows(spark, "('a', 99)").write.options(**no_success_marker_options).parquet(
        str(tmp_path / "000000007-batch-2")
    )

    assert to_sorted_tuples(table.read()) == [("a", 1)]
    assert table.merge(2, rows(spark, "('a', 2)"))
    assert to_sorted_tuples(table.read()) == [("a", 2)]


@pytest.mark.parametrize("reduced", [False, True])
def test_snapshots_preserve_table_contents_and_batch_history(spark, tmp_path, reduced):
    def get_max_per_key(batch_df):
        return batch_df.groupBy("key").agg(F.max("value").alias("value"))

    table = MergeTable(
        spark,
        str(tmp_path),
        ["key"],
        get_max_per_key if reduced else None,
        batches_per_snapshot=2,
    )
    for value in range(6):
        table.merge(value, rows(spark, f"('all', {value}), ('k{value}', {value})"))
    assert to_sorted_tuples(table.read()) == [
        ("all", 5),
        *((f"k{value}", value) for value in range(6)),
    ]
    assert len(table.expired_folders()) >= 4
    assert table.has(0)


def test_rejects_path_traversal_in_batch_id(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["key"])
    with pytest.raises(ValueError):
        table.merge("../x", rows(spark, "('a', 1)"))
    with pytest.raises(FileNotFoundError):
        table.read()
