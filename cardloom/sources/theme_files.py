"""Write a single text file per theme with a deterministic file name.

Spark's text writer writes to a staging directory on any file system the session supports. It names files by task, so
they are renamed afterwards, which costs about as much as committing any partitioned table.

On a local disk or shared mount, tasks write and name the files directly. This avoids per-theme work on the driver, as
well as the subprocess Hadoop spawns for each new file and directory when its native library is unavailable.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.operators.scans import Groups, get_shuffle_partitions
from cardloom.sources.drafts import Draft, FileSystemClient, for_each_concurrently
from cardloom.sources.folders import qualify_path, to_local_path
from cardloom.sources.sinks import PLAIN_FILE_OPTIONS, writing_order
from cardloom.workspace import prepare_workers

# The characters Spark escapes in partition directory names, and its directory name for a null or empty value.
_UNSAFE_CHARS_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_DEFAULT_PARTITION_FOLDER = "theme_id=__HIVE_DEFAULT_PARTITION__"


def write_theme_files(
    df: DataFrame,
    text_col: str,
    order_by: Sequence[str],
    path: str,
    name: str,
    items: str | None = None,
    line_end: str = "\n",
    without_lines: DataFrame | None = None,
) -> None:
    """Write a column to ``<path>/theme_id=<id>/<name>`` as UTF-8 (no BOM), one line per row, sorted by ``order_by``.

    All files are staged before any is published. Each theme's existing file is then replaced by a rename, leaving other
    themes untouched. Themes in ``without_lines`` get an empty file. For skew detection, each row counts as one item
    unless ``items`` names a column with its item count.

    A skewed theme is range-partitioned so that many tasks sort and encode it. If the file system cannot concatenate
    files, a single task then writes the encoded bytes to the final file.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(df.sparkSession)
    path = qualify_path(spark, path)
    is_new = not FileSystemClient(spark, path).exists(path)
    lines = df.select("theme_id", *order_by, F.col(text_col).alias("_line"))
    regular_lines, skewed_lines = Groups.of(df, "theme_id", weight=items).split(lines)

    with Draft(spark, posixpath.dirname(path) if is_new else path) as draft:
        files = _StagedFiles(draft, name, line_end)
        # Use a fixed partition count: the cost depends on the number of files, which AQE does not account for.
        files.add_whole(
            _sort_theme_lines(
                regular_lines.repartition(num_partitions, "theme_id"), order_by
            )
        )
        if skewed_lines is not None:
            files.add_sliced(
                _sort_theme_lines(
                    skewed_lines.repartitionByRange(
                        num_partitions, "theme_id", *order_by
                    ),
                    order_by,
                )
            )
        if without_lines is not None:
            files.add_empty(without_lines)
        if draft.exists(
            default_partition := f"{files.folder}/{_DEFAULT_PARTITION_FOLDER}"
        ):
            draft.move(default_partition, f"{files.folder}/theme_id=")
        if is_new:
            draft.move(files.folder, path)
        else:
            files.merge_into(path)


def write_documents(
    covers: DataFrame,
    header: Column,
    footer: Column,
    sets: DataFrame,
    set_text: Column,
    path: str,
    name: str,
) -> None:
    """Write one text file per row of ``covers``: the header, its sets' text ordered by ``set_pos``, and the footer."""
    header_section, body_section, footer_section = (
        F.lit(section) for section in range(3)
    )
    header_and_footer = F.stack(
        F.lit(2), header_section, header, footer_section, footer
    ).alias("section", "text")
    blocks = covers.select("theme_id", header_and_footer).unionByName(
        sets.select(
            "theme_id",
            body_section.alias("section"),
            set_text.alias("text"),
            "set_pos",
            "card_count",
        ),
        allowMissingColumns=True,
    )
    write_theme_files(
        blocks, "text", ["section", "set_pos"], path, name, items="card_count"
    )


@dataclass(frozen=True)
class _StagedFiles:
    """The output files of one run, staged under their final names."""

    draft: Draft
    name: str
    line_end: str

    @property
    def folder(self) -> str:
        return f"{self.draft.folder}/files"

    def add_whole(self, lines: DataFrame) -> None:
        if to_local_path(self.folder):
            self._write_named(lines, self.line_end)
        else:
            self._write(lines, self.folder)
            self.draft.visit_subfolders(
                self.folder, lambda part_files: self._adopt(*part_files)
            )

    def add_sliced(self, slices: DataFrame) -> None:
        def concat_part_files(part_files: list[str]) -> None:
            merged_file = part_files[0]
            if len(part_files) > 1:
                merged_file = f"{posixpath.dirname(merged_file)}/whole"
                self.draft.join(sorted(part_files, key=writing_order), merged_file)
            self.draft.make_folder(f"{self.folder}/{_parent_folder_name(merged_file)}")
            self._adopt(merged_file)

        folder = f"{self.draft.folder}/slices"
        self._write(
            (
                slices
                if self.draft.can_join()
                else _shuffle_blocks_by_theme(slices, self.line_end)
            ),
            folder,
        )
        self.draft.visit_subfolders(folder, concat_part_files)

    def add_empty(self, themes: DataFrame) -> None:
        def create_empty_file(theme_id: str) -> None:
            relative_path = f"{_partition_folder_name(theme_id)}/{self.name}"
            self.draft.create(f"{self.folder}/{relative_path}")
            self.draft.allow_edits(f"files/{relative_path}")

        if to_local_path(self.folder):
            empty_lines = themes.select("theme_id", F.lit("").alias("_line"))
            self._write_named(
                empty_lines.repartition(
                    themes.sparkSession.sparkContext.defaultParallelism, "theme_id"
                ),
                "",
            )
        else:
            for_each_concurrently(
                (row.theme_id for row in themes.select("theme_id").toLocalIterator()),
                create_empty_file,
            )

    def merge_into(self, path: str) -> None:
        def publish(file: str) -> None:
            if self.draft.exists(target := f"{path}/{_parent_folder_name(file)}"):
                self.draft.replace(file, f"{target}/{self.name}")
            else:
                self.draft.move(posixpath.dirname(file), target)

        self.draft.visit_subfolders(self.folder, lambda files: publish(*files))

    def _write(self, lines: DataFrame, folder: str) -> None:
        lines.write.options(**PLAIN_FILE_OPTIONS).partitionBy("theme_id").text(
            folder, lineSep=self.line_end
        )
        # On an object store, writing an empty DataFrame may not create the directory.
        self.draft.make_folder(folder)

    def _write_named(self, lines: DataFrame, line_end: str) -> None:
        prepare_workers(lines.sparkSession)
        self.draft.make_folder(self.folder)
        write_partition = partial(
            _write_files, to_local_path(self.folder), self.name, line_end.encode()
        )
        write_df = lines.withColumn("_line", F.col("_line").cast("binary")).mapInArrow(
            write_partition, "theme_id string"
        )
        write_df.write.format("noop").mode("append").save()

    def _adopt(self, part_file: str) -> None:
        relative_path = f"{_parent_folder_name(part_file)}/{self.name}"
        self.draft.move(part_file, f"{self.folder}/{relative_path}")
        self.draft.allow_edits(f"files/{relative_path}")


def _partition_folder_name(theme_id: str | None) -> str:
    return "theme_id=" + _UNSAFE_CHARS_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", theme_id or ""
    )


def _parent_folder_name(file: str) -> str:
    return posixpath.basename(posixpath.dirname(file))


def _sort_theme_lines(partitioned_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return partitioned_df.sortWithinPartitions("theme_id", *order_by).select(
        "theme_id", "_line"
    )


def _shuffle_blocks_by_theme(slices: DataFrame, line_end: str) -> DataFrame:
    """Shuffle each theme's sorted slices to one task, packed into megabyte-scale blocks to keep its sort cheap."""
    prepare_workers(slices.sparkSession)
    blocks = (
        slices.withColumn("_line", F.col("_line").cast("binary"))
        .mapInArrow(
            partial(_pack_lines_into_blocks, line_end.encode()),
            "theme_id string, _line binary",
        )
        .withColumns(
            {
                "_line": F.col("_line").cast("string"),
                "place": F.monotonically_increasing_id(),
            }
        )
    )
    return _sort_theme_lines(
        blocks.repartition(get_shuffle_partitions(slices.sparkSession), "theme_id"),
        ["place"],
    )


def _pack_lines_into_blocks(
    line_end: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        theme_runs = pc.run_end_encode(batch["theme_id"])
        lines = batch["_line"].cast(pa.binary()).fill_null(b"")
        blocks = pc.binary_join(
            pa.ListArray.from_arrays([0, *theme_runs.run_ends.to_pylist()], lines),
            line_end,
        )
        yield pa.record_batch({"theme_id": theme_runs.values, "_line": blocks})


def _write_files(
    folder: str, name: str, line_end: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each theme to a temporary file and rename it when complete, so failed or duplicate attempts are safe."""
    temp_path = Path(folder).with_name(f"attempt-{uuid.uuid4().hex}")
    blocks = (
        block
        for batch in _pack_lines_into_blocks(line_end, batches)
        for block in batch.to_pylist()
    )
    for theme_id, theme_blocks in groupby(blocks, itemgetter("theme_id")):
        with temp_path.open("wb") as file:
            file.writelines(block["_line"] + line_end for block in theme_blocks)
        theme_folder = Path(folder, _partition_folder_name(theme_id))
        theme_folder.mkdir(exist_ok=True)
        temp_path.replace(theme_folder / name)
    return iter(())
