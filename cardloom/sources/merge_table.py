"""A merge-on-read Parquet table that supports batch upserts.

Rewriting a large table for every small batch would be too expensive. Instead, each batch is written
once to its own numbered folder and is committed when Spark writes the success marker; the current
rows are resolved at read time. Stored files are never modified or deleted. Writes are therefore
atomic and idempotent: a failed job leaves the table unchanged, and a replayed batch is skipped.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.joins import skew_safe_join
from cardloom.sources.folders import is_complete, list_folder, get_size_in_bytes
from cardloom.sources.sinks import SUCCESS_MARKER_OPTIONS, range_partition_and_sort
from cardloom.workspace import staged

_BATCH_NAME_PATTERN = r"[A-Za-z0-9_.-]+"
_SNAPSHOT = "snapshot"
_MAX_LIVE_FOLDERS = 512
_FOLDER_PATTERN = re.compile(rf"([0-9]{{9}})-({_SNAPSHOT}|batch-{_BATCH_NAME_PATTERN})")


@dataclass(frozen=True)
class MergeTable:
    """A single-writer table stored under ``path``.

    By default, a batch replaces all earlier rows for each ``key`` it contains; keys must be non-null.
    If ``reduce`` is set, it aggregates the rows of all batches instead. It must return one row per
    key and accept its own output as input, in which case batch order does not matter.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame] | None = None
    batches_per_snapshot: int = 16

    def exists(self) -> bool:
        return bool(self._live_folders())

    def has(self, batch_id: str | int) -> bool:
        batch_folders = (
            folder
            for folder in self._folders()
            if folder.partition("-")[2] == f"batch-{batch_id}"
        )
        return any(
            is_complete(self.spark, f"{self.path}/{folder}") for folder in batch_folders
        )

    def merge(self, batch_id: str | int, df: DataFrame) -> bool:
        """Merge a batch unless ``batch_id`` is already committed. Return whether the batch was written."""
        if not re.fullmatch(_BATCH_NAME_PATTERN, str(batch_id)):
            raise ValueError(
                f"a batch name may hold letters, digits, dots, dashes and underscores: {batch_id!r}"
            )
        if self.has(batch_id):
            return False
        if self._is_worth_compacting():
            self.compact()
        self._append(f"batch-{batch_id}", self.reduce(df) if self.reduce else df)
        return True

    def renew(self, keys_df: DataFrame, df: DataFrame, order: Sequence[str]) -> None:
        """Overwrite all rows for the keys in ``keys_df`` with ``df``, sorted by ``order``. Other keys are unchanged."""
        df = staged(df)
        deleted_keys_df = keys_df.join(
            df.select(*self.key).distinct(), list(self.key), "left_anti"
        )
        if (
            self.exists()
            and not skew_safe_join(
                self.read(), deleted_keys_df, self.key, "left_semi"
            ).isEmpty()
        ):
            # Batches have no tombstones, so deleting a key requires a new snapshot.
            self.replace(
                range_partition_and_sort(
                    df.unionByName(
                        skew_safe_join(self.read(), keys_df, self.key, "left_anti")
                    ),
                    order,
                )
            )
        else:
            self.merge(uuid.uuid4().hex, range_partition_and_sort(df, order))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``only`` is given, filter to rows matching it before merging the batches."""
        folders = self._live_folders()
        if not folders:
            raise FileNotFoundError(f"no batch has been merged into {self.path}")
        version = F.regexp_extract("_metadata.file_path", r"/([0-9]+)-[^/]+/[^/]+$", 1)
        stored_df = self._read(folders)
        versioned_df = stored_df.withColumn("_serial", version)
        if only is not None:
            versioned_df = skew_safe_join(versioned_df, only, only.columns, "left_semi")
        df = versioned_df.select(*stored_df.columns)
        if len(folders) == 1:
            return df
        if self.reduce:
            return self.reduce(df)
        latest_versions_df = (
            self._read(folders[1:])
            .groupBy(*self.key)
            .agg(F.max(version).alias("_latest"))
        )
        joined_df = skew_safe_join(versioned_df, latest_versions_df, self.key)
        return joined_df.filter("_latest IS NULL OR _latest = _serial").select(
            *df.columns
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a snapshot that supersedes all earlier folders."""
        self._append(_SNAPSHOT, df)

    def compact(self) -> None:
        self.replace(range_partition_and_sort(self.read(), self.key))

    def expired_folders(self) -> list[str]:
        """Return the folders superseded by a snapshot, for cleanup by the storage retention job."""
        live_folders = self._live_folders()
        return [
            f"{self.path}/{folder}"
            for folder in self._folders()
            if live_folders and folder < live_folders[0]
        ]

    def _is_worth_compacting(self) -> bool:
        """Compaction is due once the batches total half the last snapshot's size, so its cost scales with the input."""
        folders = self._live_folders()
        if len(folders) <= self.batches_per_snapshot:
            return False
        base_size, *batch_sizes = (
            get_size_in_bytes(self.spark, f"{self.path}/{folder}") for folder in folders
        )
        return 2 * sum(batch_sizes) >= base_size or len(folders) > _MAX_LIVE_FOLDERS

    def _folders(self) -> list[str]:
        return [
            name
            for name in list_folder(self.spark, self.path)
            if _FOLDER_PATTERN.fullmatch(name)
        ]

    def _live_folders(self) -> list[str]:
        """Return the committed folders from the latest snapshot onward."""
        live_folders = []
        for folder in reversed(self._folders()):
            if is_complete(self.spark, f"{self.path}/{folder}"):
                live_folders.append(folder)
                if folder.partition("-")[2] == _SNAPSHOT:
                    break
        return live_folders[::-1]

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _append(self, label: str, df: DataFrame) -> None:
        version = 1 + max(
            (int(folder.partition("-")[0]) for folder in self._folders()), default=0
        )
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/{version:09d}-{label}"
        )
