import datetime
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardloom.plans.checklists import build_sheets, export_scripts
from cardloom.plans.publishing import publish_collections
from cardloom.sources.drafts import FileSystemClient, replacing
from cardloom.sources.sinks import write_table
from cardloom.sources.tables import Tables
from cardloom.sources.text_files import read_theme_lines
from cardloom.sources.theme_files import write_theme_files
from tests.support import (
    make_df,
    mounted,
    clone_session,
    read_theme_file,
    to_sorted_tuples,
)


def read_part_files(folder, *columns) -> list[list[tuple]]:
    """Return each part file's rows in stored order, with the files sorted by name."""
    tables = (
        pq.read_table(part, columns=list(columns))
        for part in sorted(folder.glob("part-*"))
    )
    return [[tuple(row.values()) for row in table.to_pylist()] for table in tables]


def test_range_partitioning_keeps_small_themes_in_at_most_two_files(
    skewed_spark, tmp_path
):
    small_themes = [f"{letter}{number}" for letter in "az" for number in range(10)]
    sizes_df = skewed_spark.createDataFrame(
        [("huge", 20_000), *((name, 300) for name in small_themes)],
        "theme_id string, size long",
    )
    df = sizes_df.select(
        "theme_id", F.explode(F.sequence("size", F.lit(1))).alias("position")
    )
    write_table(df, str(tmp_path), ["theme_id", "position"])

    parts = read_part_files(tmp_path, "theme_id", "position")
    assert [row for part in parts for row in part] == to_sorted_tuples(df)
    assert all(len(part) < 10_000 for part in parts)
    assert all(
        sum(part[0][0] <= name <= part[-1][0] for part in parts) <= 2
        for name in small_themes
    )


@pytest.fixture(params=["local", "mounted", "joining"])
def store(request, skewed_spark, tmp_path):
    """Return a session and its path to the temporary directory for each file system type."""
    if request.param == "mounted":
        return mounted(
            clone_session(
                skewed_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}
            ),
            tmp_path,
        )
    # Like HDFS, Hadoop's RawLocalFileSystem supports file concatenation.
    raw_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    conf = (
        raw_fs_conf
        if request.param == "joining"
        else {"spark.sql.files.maxRecordsPerFile": 1}
    )
    return clone_session(skewed_spark, conf), str(tmp_path)


def contents(folder) -> dict[str, bytes]:
    """Read all files under a directory, including hidden ones, keyed by relative path."""
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("*")
        if file.is_file()
    }


def test_writes_one_file_per_theme_and_overwrites_only_input_themes(store, tmp_path):
    session, root = store

    def write(sizes: dict[str, int], empty_themes: list[str]) -> None:
        themes_df = session.createDataFrame(sizes.items(), "theme_id string, size long")
        df = themes_df.select(
            "theme_id", F.explode(F.sequence("size", F.lit(1))).alias("place")
        )
        empty_themes_df = session.createDataFrame(zip(empty_themes), "theme_id string")
        df = df.withColumn("text", F.hex("place"))
        write_theme_files(
            df,
            "text",
            ["place"],
            f"{root}/é + 100%",
            "a.txt",
            line_end="\r\n",
            without_lines=empty_themes_df,
        )

    def build_expected(sizes: dict[str, int]) -> dict[str, bytes]:
        return {
            f"theme_id={theme}/a.txt": b"".join(
                b"%X\r\n" % (index + 1) for index in range(size)
            )
            for theme, size in sizes.items()
        }

    write({"hot": 3_000, "hot/2": 700, "a/b:é": 2, "": 3, "kept": 1}, ["no*ne"])
    initial_files = build_expected(
        {"hot": 3_000, "hot%2F2": 700, "a%2Fb%3Aé": 2, "": 3, "kept": 1, "no%2Ane": 0}
    )
    assert contents(tmp_path / "é + 100%") == initial_files
    write({"hot": 2, "no*ne": 900, "new": 1}, [""])
    assert contents(tmp_path / "é + 100%") == initial_files | build_expected(
        {"hot": 2, "no%2Ane": 900, "new": 1, "": 0}
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["é + 100%"]


@pytest.mark.parametrize("store", ["joining"], indirect=True)
def test_skewed_theme_is_split_across_tasks_when_concat_is_supported(
    store, monkeypatch
):
    session, root = store
    joined_parts = []
    original_join = FileSystemClient.join
    monkeypatch.setattr(
        FileSystemClient,
        "join",
        lambda fs, parts, target: joined_parts.append(parts)
        or original_join(fs, parts, target),
    )
    df = session.range(999).selectExpr("'t' theme_id", "id", "hex(id) text")
    write_theme_files(df, "text", ["id"], root, "a.txt")
    assert len(joined_parts[-1]) == 4


def test_failed_write_preserves_existing_files_and_cleans_up_staging(spark, tmp_path):
    def write(text_expr: str) -> None:
        df = spark.range(70).selectExpr(
            "string(id) theme_id", "id", f"{text_expr} text"
        )
        write_theme_files(df, "text", ["id"], str(tmp_path), "data.js")

    write("'whole'")
    with pytest.raises(Exception, match="lost"):
        write("if(id < 69, 'half', raise_error('lost'))")
    assert contents(tmp_path) == {
        f"theme_id={number}/data.js": b"whole\n" for number in range(70)
    }


def test_scripts_on_a_mounted_path_can_be_edited_and_read_again(
    skewed_spark, awkward_dir, tmp_path
):
    session, root = mounted(skewed_spark, tmp_path)
    tables = Tables(session, awkward_dir)
    lines_df = export_scripts(
        tables["checklist_sets"], tables["themes"], root, datetime.date(2026, 5, 25)
    )
    script = read_theme_file(tmp_path / "scripts", "hot").decode()
    card_lines = [
        line.strip().removesuffix(",")
        for line in script.split("\n")
        if line.lstrip().startswith("{ num:")
    ]
    assert len(card_lines) > 20
    assert card_lines == [
        line
        for _, line in to_sorted_tuples(
            lines_df.filter("theme_id = 'hot'"), "item_no", "card_line"
        )
    ]

    (tmp_path / "scripts/theme_id=hot/data.js").write_bytes(
        f"// By hand\n{script}".encode()
    )
    assert (
        read_theme_lines(session, f"{root}/scripts")
        .filter("line = '// By hand'")
        .count()
        == 1
    )


def test_partially_failed_replacement_is_rolled_back(spark, tmp_path, monkeypatch):
    def replace_files(content: str) -> None:
        with replacing(spark, str(tmp_path)) as staging_dir:
            for name in "ab":
                Path(staging_dir, name).write_text(content)

    def fail_on_staged_b(fs, source, target):
        if re.search(r"\.draft-.*/b$", source):
            raise OSError("refused")
        original_move(fs, source, target)

    (tmp_path / "other").write_text("own")
    replace_files("first")
    original_move = FileSystemClient.move
    monkeypatch.setattr(FileSystemClient, "move", fail_on_staged_b)
    with pytest.raises(OSError, match="refused"):
        replace_files("second")
    assert contents(tmp_path) == {"a": b"first", "b": b"first", "other": b"own"}


def test_sheets_preserve_row_order_and_are_overwritten_on_rerun(
    skewed_spark, awkward_dir, tmp_path
):
    tables = Tables(skewed_spark, awkward_dir)
    build_sheets(tables["checklist_sets"], tables["themes"], str(tmp_path))
    parts = read_part_files(tmp_path / "sheets", "theme_id", "row_no")
    row_numbers = [
        row_no for part in parts for theme_id, row_no in part if theme_id == "hot"
    ]
    assert row_numbers and row_numbers == list(range(1, len(row_numbers) + 1))

    single_theme_df = make_df(
        skewed_spark, "checklist_sets", [{"theme_id": "only", "set_pos": 1}]
    )
    assert set(
        to_sorted_tuples(
            build_sheets(single_theme_df, tables["themes"], str(tmp_path)), "theme_id"
        )
    ) == {("only",)}


def test_local_write_needs_one_rename_regardless_of_theme_count(
    spark, tmp_path, monkeypatch
):
    move_calls = []
    original_move = FileSystemClient.move
    monkeypatch.setattr(
        FileSystemClient,
        "move",
        lambda fs, *paths: move_calls.append(paths) or original_move(fs, *paths),
    )
    session = clone_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    df = session.range(150).selectExpr(
        "string(id div 3) theme_id", "id", "nullif(hex(id % 3), '1') text"
    )
    write_theme_files(df, "text", ["id"], f"{tmp_path}/lists", "a.txt")
    assert contents(tmp_path) == {
        f"lists/theme_id={number}/a.txt": b"0\n\n2\n" for number in range(50)
    }
    assert len(move_calls) == 1


def test_local_write_creates_empty_files_on_executors(spark, tmp_path, monkeypatch):
    created_paths = []
    original_create = FileSystemClient.create
    monkeypatch.setattr(
        FileSystemClient,
        "create",
        lambda fs, path, *args: created_paths.append(path)
        or original_create(fs, path, *args),
    )
    themes_df = spark.range(50).selectExpr("string(id) theme_id", "id", "'' text")
    write_theme_files(
        themes_df.filter("id < 0"),
        "text",
        ["id"],
        f"{tmp_path}/lists",
        "a.txt",
        without_lines=themes_df,
    )
    assert contents(tmp_path) == {
        f"lists/theme_id={number}/a.txt": b"" for number in range(50)
    }
    assert not [path for path in created_paths if path.endswith("a.txt")]


def test_small_files_are_listed_and_read_in_few_tasks(spark, tmp_path):
    for number in range(300):
        (tmp_path / f"theme_id={number}").mkdir()
        (tmp_path / f"theme_id={number}/a.txt").write_text("a\nb\n")
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "8m"})
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        lines = to_sorted_tuples(read_theme_lines(session, str(tmp_path)))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert lines == sorted(
        (str(number), *line) for number in range(300) for line in enumerate("ab", 1)
    )
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("small files")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_count = sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )
    assert task_count < 50 + 10 * sc.defaultParallelism


def test_publishing_renames_directories_instead_of_individual_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    move_targets = []
    original_move = FileSystemClient.move
    monkeypatch.setattr(
        FileSystemClient,
        "move",
        lambda fs, *paths: move_targets.append(paths[1]) or original_move(fs, *paths),
    )
    tables = Tables(spark, awkward_dir)
    publish_collections(
        tables["dump_files"], tables, str(tmp_path), datetime.date(2026, 5, 25)
    )
    assert sorted(Path(target).name for target in move_targets) == [
        "documents",
        "lists",
        "scripts",
    ]
