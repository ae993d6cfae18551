"""Reader for text documents stored in one directory per theme, named ``<theme>`` or ``theme_id=<theme>``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import percent_decode
from cardloom.operators.scans import Groups, row_number, get_shuffle_partitions
from cardloom.workspace import staged

# Estimated cost of opening a file. With Spark's 4 MB default, a task would read only a few dozen small documents.
_OPEN_COST_BYTES = 2**16


def parse_theme_partition(folder: Column) -> Column:
    """Return the unescaped theme ID from a ``theme_id=<theme>`` directory name, or null for any other name."""
    return F.when(
        folder.startswith("theme_id="),
        percent_decode(F.regexp_replace(folder, "^theme_id=", "")),
    )


def _input_file_theme_id() -> Column:
    """Extract the theme ID from a row's source file path, which is a percent-encoded URI."""
    folder = percent_decode(
        F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
    )
    return F.ifnull(parse_theme_partition(folder), folder)


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` and tune it to list and read many small files per task, without affecting other jobs."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_shuffle_partitions(spark),
    )
    return session


def read_theme_lines(
    spark: SparkSession, path: str, pattern: str = "*.{js,txt}"
) -> DataFrame:
    """Read the files matching ``pattern`` into the ``checklist_lines`` schema.

    Large files are split across tasks. Lines are numbered across a theme's files, ordered by name length, then name.
    """
    lines = (
        _create_small_files_session(spark)
        .read.text(path, pathGlobFilter=pattern, recursiveFileLookup=True)
        .select(
            _input_file_theme_id().alias("theme_id"),
            "_metadata.file_name",
            "_metadata.file_block_start",
            # Only used for ordering within a split, which is deterministic across reads.
            F.monotonically_increasing_id().alias("reading_order"),
            F.col("value").alias("line"),
        )
    )
    # Materialize first: line numbering takes several passes, and each would reopen every file.
    lines = staged(lines, spark)
    order_by = [F.length("file_name"), "file_name", "file_block_start", "reading_order"]
    numbered_lines = Groups.of(lines, "theme_id").scan(
        lines, order_by, line_no=row_number()
    )
    return staged(numbered_lines.select("theme_id", "line_no", "line"))
