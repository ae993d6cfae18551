"""Temporary storage for intermediate tables, scoped to a single operator run."""

import threading
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cardloom.sources.folders import resolve_hadoop_path, get_size_in_bytes
from cardloom.workspace import new_scratch_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Hashes are high-entropy, so compression and dictionary encoding only add overhead.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

# Maps each session with active scopes to its original shuffle cleanup setting, with one entry per scope.
_ACTIVE_SCOPES: dict[SparkSession, list[str]] = {}
_LOCK = threading.Lock()


class ScratchSpace:
    """Context manager that stores an operator's intermediate tables on shared storage, so they survive executor loss.

    Inside the ``with`` block, Spark deletes a query's shuffle files as soon as the query finishes. The scratch
    directory is deleted on exit, so results needed afterwards must be materialized with ``workspace.staged``.
    Scopes in the same session may overlap and exit in any order.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "steps")
        self._numbers = count()

    def __enter__(self) -> Self:
        with _LOCK:
            scopes = _ACTIVE_SCOPES.setdefault(self._spark, [])
            scopes.append(
                scopes[0] if scopes else self._spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
            )
            self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        return self

    def __exit__(self, *_) -> None:
        with _LOCK:
            original_setting = _ACTIVE_SCOPES[self._spark].pop()
            if not _ACTIVE_SCOPES[self._spark]:
                del _ACTIVE_SCOPES[self._spark]
                self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_setting)
        file_system, scratch_dir = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(scratch_dir, True)

    def table(
        self, df: DataFrame, mostly_hashes: bool = False, one_task_bytes: int = 0
    ) -> DataFrame:
        """Materialize ``df`` as Parquet, truncating its lineage and making any generated ids stable.

        Tables smaller than ``one_task_bytes`` are coalesced to one partition, so they can be joined without a shuffle.
        """
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.options(
            **_UNCOMPRESSED_WRITE_OPTIONS if mostly_hashes else {}
        ).parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        return (
            stored.coalesce(1)
            if one_task_bytes and get_size_in_bytes(self._spark, path) < one_task_bytes
            else stored
        )
