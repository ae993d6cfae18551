"""Writers for sorted Parquet tables and text files."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from cardloom.workspace import run_concurrently

CRLF = "\r\n"

# Readers rely on the success marker, which may be disabled in the cluster configuration.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# For files that get custom names: no compression, file splitting or success marker, regardless of session defaults.
PLAIN_FILE_OPTIONS = {
    "compression": "none",
    "maxRecordsPerFile": "0",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def writing_order(part_file: str) -> tuple[int, int]:
    """Parse a part file name into the index of the task that wrote it and the file's index within that task."""
    task_index, file_index = re.search(
        r"-([0-9]+)-[-0-9a-f]{36}[-.]c([0-9]+)[^/]*\Z", part_file
    ).groups()
    return int(task_index), int(file_index)


def range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows by ``order``: a grouping key, such as the theme, followed by position columns.

    Output files hold consecutive ranges in file name order, so Parquet statistics let a single-theme read skip nearly
    all of them, and a very large theme spans several files. Unlike partitioning into a folder per theme, this avoids
    the small files problem.
    """
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def write_table(rows: DataFrame, path: str, order: Sequence[str] = ()) -> DataFrame:
    """Overwrite a Parquet table with ``rows``, range-partitioned and sorted by ``order`` if given, and read it back."""
    (range_partition_and_sort(rows, order) if order else rows).write.options(
        **SUCCESS_MARKER_OPTIONS
    ).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``<output>/<name>``, and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(write_table, df, f"{output}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))


def write_lines(
    rows: DataFrame,
    text_col: str,
    order: Sequence[str],
    path: str,
    line_sep: str = "\n",
) -> None:
    """Write a column as UTF-8 text without a byte order mark. Part files, read in name order, are sorted by ``order``."""
    rows.orderBy(*order).select(text_col).write.mode("overwrite").text(
        path, lineSep=line_sep
    )
