"""Cluster setup and materialization helpers. Intermediate results go to shared storage to survive executor loss."""

import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_LIBRARY_ARCHIVE = "cardloom-library.zip"
_UPLOAD_LOCK = threading.Lock()
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 8 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already configured.

    A task's NumPy arrays can use ten times the memory of the batch being processed.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _DEFAULT_BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _UPLOAD_LOCK:
        if package_dir.is_dir() and not any(
            name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles
        ):
            archive_path = Path(
                tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), _LIBRARY_ARCHIVE
            )
            with zipfile.ZipFile(archive_path, "w") as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            sc.addPyFile(str(archive_path))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the context's checkpoint directory. Only local mode may leave both unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cardloom-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the application ID. It may be cleaned up once the application ends."""
    return f"{get_checkpoint_dir(spark)}/cardloom/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, for plans that read them several times."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table and read it back, using the ``reader`` session if given.

    Unlike a checkpoint, a table supports column pruning and has accurate size statistics. Iterative jobs
    need the latter: a checkpoint inherits its plan's size estimate, which every join multiplies.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def is_materialized(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a plain table or checkpoint scan, so materializing it again would gain nothing."""
    return rows._jdf.queryExecution().analyzed().children().isEmpty()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Returns their results in input order. Any exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
