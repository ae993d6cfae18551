"""File system helpers that work on any Hadoop-compatible path Spark can access."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import ColumnOrName, percent_decode

# Spark writes this file last, so its presence means the folder is complete.
SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the same configuration as the session's readers."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_local_path(path: str) -> str | None:
    """Convert a qualified path to a local OS path, or return ``None`` if only Hadoop can open it."""
    return path.removeprefix("file:") if re.match("file:/(?!/)", path) else None


def uri_to_path(uri: ColumnOrName) -> Column:
    """Convert a file URI to the format returned by ``qualify_path``."""
    return F.replace(percent_decode(uri), F.lit(":///"), F.lit(":/"))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, without transferring the listing from the JVM to Python."""
    spark = df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).select(
        uri_to_path("value").alias("path")
    )


def read_binary_files(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read files as ``path``, ``modificationTime``, ``length`` and ``content``. Content is only loaded if used.

    Failed downloads often leave zero-byte files, which Spark skips. These get a row with nulls in all but ``path``.
    """
    files_df = spark.read.format("binaryFile").options(**options).load(path)
    empty_files_df = get_input_files(files_df).join(
        files_df.select("path"), "path", "left_anti"
    )
    return files_df.unionByName(empty_files_df, allowMissingColumns=True)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, folder: str) -> bool:
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return file_system.exists(marker)


def mark_complete(spark: SparkSession, folder: str) -> None:
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    file_system.create(marker).close()
