"""Write output to a hidden staging directory (a draft) and commit it by renaming once it is complete.

Tasks write all data through Spark's own writers. This module handles the renames, using the same Hadoop file system
with the session's configuration, credentials and mounts. A run only ever deletes its own staging directory.
"""

import datetime
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from itertools import batched, groupby

from py4j.java_collections import JavaArray
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from cardloom.sources.folders import list_folder, resolve_hadoop_path

# Spark's readers skip names that begin with a dot.
REPLACED_FOLDER = ".replaced"

_CALLS_AT_ONCE, _CALLS_WAITING = 8, 1024
_FOLDERS_PER_LISTING = 64
_FILE_SYSTEM_ERRORS = (Py4JJavaError, PySparkException)


class FileSystemClient:
    """Create, list, rename and concatenate files on the Hadoop file system that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._store, _ = resolve_hadoop_path(spark, path)
        self._gateway = spark.sparkContext._gateway
        hadoop = spark._jvm.org.apache.hadoop
        self._path = hadoop.fs.Path
        self._utilities = hadoop.fs.FileUtil
        self._scala = spark._jvm.scala.Predef
        self._overwrite = self._array(
            hadoop.fs.Options.Rename, [hadoop.fs.Options.Rename.OVERWRITE]
        )

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._store.mkdirs(self._path(path))

    def create(self, path: str, content: bytes = b"") -> None:
        stream = self._store.create(self._path(path), False)
        stream.write(content)
        stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"{source} could not be renamed to {target}")

    def replace(self, source: str, target: str) -> None:
        """Rename a file, overwriting ``target``. Try a plain rename first, as it is atomic where supported."""
        with suppress(OSError, *_FILE_SYSTEM_ERRORS):
            return self.move(source, target)
        self._utilities.rename(
            self._store, self._path(source), self._path(target), self._overwrite
        )

    def join(self, parts: Sequence[str], target: str) -> None:
        """Concatenate ``parts`` into a new file in the same directory, using the file system's native concat."""
        self.create(target)
        self._store.concat(
            self._path(target), self._array(self._path, list(map(self._path, parts)))
        )

    def listing(self, directory: str) -> list[str]:
        """Return the full paths of a directory's entries."""
        return self._paths(self._store.listStatus(self._path(directory)))

    def visit_subfolders(
        self, directory: str, callback: Callable[[list[str]], object]
    ) -> None:
        """Call ``callback`` concurrently for each non-empty subdirectory, passing the full paths of its entries."""

        def visit_batch(start: int) -> None:
            entries = self._paths(
                self._store.listStatus(subdirs[start : start + _FOLDERS_PER_LISTING])
            )
            for _, subdir_entries in groupby(entries, posixpath.dirname):
                callback(list(subdir_entries))

        subdirs = self._utilities.stat2Paths(
            self._store.listStatus(self._path(directory))
        )
        for_each_concurrently(range(0, len(subdirs), _FOLDERS_PER_LISTING), visit_batch)

    def _paths(self, statuses: JavaArray) -> list[str]:
        """Return the paths of ``statuses``, fetched as a single string to minimize Py4J round trips."""
        joined = self._scala.genericWrapArray(
            self._utilities.stat2Paths(statuses)
        ).mkString("\0")
        return joined.split("\0") if joined else []

    def _array(self, java_class: object, items: Sequence[object]) -> JavaArray:
        array = self._gateway.new_array(java_class, len(items))
        array[:] = items
        return array


class Draft(FileSystemClient):
    """Context manager for a hidden staging ``folder`` under ``parent``, which is deleted recursively on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.folder = f"{parent}/.draft-{uuid.uuid4().hex}"

    def __enter__(self) -> "Draft":
        self.create(f"{self.folder}/.trial", b".")
        self._has_checksum_files = self.exists(f"{self.folder}/..trial.crc")
        return self

    def __exit__(self, *_) -> None:
        self._store.delete(self._path(self.folder), True)

    def can_join(self) -> bool:
        """Check whether concat is supported, as on HDFS. This needs a probe, as support also varies by directory."""
        with suppress(*_FILE_SYSTEM_ERRORS):
            self.join([f"{self.folder}/.trial"], f"{self.folder}/.joined")
            return True
        return False

    def allow_edits(self, relative_path: str) -> None:
        """Delete a staged file's ``.crc`` file (written on local disks) so manual edits don't cause checksum errors."""
        if self._has_checksum_files:
            directory, filename = posixpath.split(f"{self.folder}/{relative_path}")
            self._store.delete(self._path(f"{directory}/.{filename}.crc"), False)


@contextmanager
def replacing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging directory whose entries fully replace the same-named entries in ``output`` on success.

    If the block or the commit fails, ``output`` keeps its previous contents. Replaced entries are not deleted but
    backed up to ``<output>/.replaced/<time>``, where the user can restore them or let them expire.
    """
    with Draft(spark, output) as draft:
        yield draft.folder
        names = [
            name
            for name in list_folder(spark, draft.folder)
            if not name.startswith(".")
        ]
        backup_dir = f"{output}/{REPLACED_FOLDER}/{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S.%fZ}"
        # Move all old entries out first so that readers never see a mix of two runs.
        backup_moves = [
            (f"{output}/{name}", f"{backup_dir}/{name}")
            for name in names
            if draft.exists(f"{output}/{name}")
        ]
        if backup_moves:
            draft.make_folder(backup_dir)
        with ExitStack() as rollback:
            for source, target in backup_moves + [
                (f"{draft.folder}/{name}", f"{output}/{name}") for name in names
            ]:
                draft.move(source, target)
                rollback.callback(draft.move, target, source)
            rollback.pop_all()


def for_each_concurrently[Item](
    items: Iterable[Item], func: Callable[[Item], object]
) -> None:
    """Apply an I/O-bound ``func`` to each item in a thread pool, batching the items to limit memory use."""
    with ThreadPoolExecutor(_CALLS_AT_ONCE) as pool:
        for batch in batched(items, _CALLS_WAITING):
            list(pool.map(func, batch))
