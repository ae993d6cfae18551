"""Tests for dumps split across multiple tasks. All files are synthetic, and some are deliberately malformed."""

import datetime
import json
import random

from cardloom.plans.catalog import export_theme_dumps
from cardloom.plans.checklists import generate_checklists
from cardloom.plans.ingest import load_card_dumps
from cardloom.sources import dump_parts
from cardloom.sources.dump_profile import TOO_DEEP_MARKER, profile_dump_fields
from cardloom.sources.dumps import (
    WHOLE_DUMP_SETTING,
    flatten_parsed_files,
    parse_dump_files,
    read_dump_folder,
)
from cardloom.workspace import staged
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_tables,
    mounted,
    make_raw_card,
    clone_session,
    read_theme_file,
    to_sorted_tuples,
)
from tests.test_dumps import MALFORMED_DUMPS

NAMES = ["Owl", '"},{"', "]}", "back\\", '\\"{', "é 🌙", '{"data":[', ""]


def cards(count: int) -> list[dict]:
    return [
        {
            "number": str(number),
            "name": NAMES[number % len(NAMES)],
            "set": {"id": "a1"},
            "attacks": [{}, {"cost": []}],
        }
        for number in range(count)
    ]


def make_split_session(spark, split_bytes: int, whole_bytes: int = 0):
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 1,
    }
    settings |= {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        WHOLE_DUMP_SETTING: whole_bytes,
    }
    # Make whole-file reads fail for files larger than whole_bytes.
    settings["spark.sql.sources.binaryFile.maxLength"] = whole_bytes
    return clone_session(spark, settings | {"spark.sql.shuffle.partitions": 2})


def test_split_reads_match_whole_file_rows_and_profile_for_any_formatting(
    spark, tmp_path
):
    rng = random.Random(0)
    dump = {"log": [{"name": 1}, {"set": 2}], "data": [None, *cards(17), None]}
    dump |= {"page": {"a": {}, "b": [{}, {}]}, "": []}
    small_dump = json.dumps({"data": cards(3), "z": [{}, {}]}, separators=(",", ":"))
    bodies = [
        json.dumps(dump, ensure_ascii=False, separators=(",", ":")),
        "\ufeff" + json.dumps(dump, indent=1).replace("\n", "\r\n"),
        '{"data":[{"name":"old"},{}],"d\\u0061ta":[{"name":"new"},{}]}',
        '{"data": [ ]}',
        *MALFORMED_DUMPS,
        *(small_dump + suffix for suffix in ("{", "\n", small_dump)),
        *(small_dump[:size] for size in rng.sample(range(len(small_dump)), 10)),
        *(
            small_dump[:pos] + rng.choice(["", *'"{}[],\\']) + small_dump[pos + 1 :]
            for pos in rng.sample(range(len(small_dump)), 40)
        ),
    ]
    for index, body in enumerate(bodies):
        (tmp_path / f"{index}.json").write_bytes(body.encode())
    (tmp_path / "bytes.json").write_bytes(small_dump.encode().replace(b"Owl", b"\xff"))

    whole_df, split_df = (
        staged(read_dump_folder(session, str(tmp_path)))
        for session in (spark, make_split_session(spark, 601))
    )
    assert split_df.filter("theme_id = '0'").count() > 10
    expected = flatten_parsed_files(parse_dump_files(whole_df)).toArrow()
    assert {"ok", "empty", "bad"} == set(expected["status"].to_pylist())
    assert_same_rows(flatten_parsed_files(parse_dump_files(split_df)), expected)
    assert_same_rows(
        *(
            profile_dump_fields(files.filter("theme_id != '2'"))
            for files in (split_df, whole_df)
        )
    )


def test_large_exported_dump_builds_from_splits_and_truncated_dump_is_quarantined(
    spark, tmp_path
):
    session, root = mounted(spark, tmp_path)
    records = [
        {
            "record_id": number,
            "fetched_at": day(0),
            "card_id": f"{number:03d}",
            **make_raw_card(str(number), name),
        }
        for number, name in enumerate(NAMES * 10)
    ]
    records[0] |= {"market": None}
    rules = {
        "hot": {"kind": "set", "value": "a1"},
        "small": {"kind": "card", "value": "a1", "number": "7"},
    }
    themes = [
        {"theme_id": theme_id, "rules": [rule]} for theme_id, rule in rules.items()
    ]
    export_theme_dumps(
        make_df(session, "catalog_cards", records),
        make_df(session, "themes", themes),
        f"{root}/dumps",
    )
    (tmp_path / "dumps/cut.json").write_bytes(
        read_theme_file(tmp_path / "dumps", "hot")[:-2]
    )

    files = staged(
        read_dump_folder(
            make_split_session(session, 4_000, whole_bytes=1_000), f"{root}/dumps"
        )
    )
    assert files.filter("length(body) > 1000").isEmpty()
    files = session.read.parquet(*files.inputFiles())
    generate_checklists(
        files,
        make_tables(session, tmp_path / "rules"),
        f"{root}/out",
        datetime.date(2026, 5, 25),
    )

    (card_set,) = json.loads(read_theme_file(tmp_path / "out/documents", "hot"))["sets"]
    assert [card["name"] for card in card_set["cards"]] == NAMES * 10
    assert to_sorted_tuples(
        session.read.parquet(f"{root}/out/report"),
        "theme_id",
        "dump_cards",
        "fallback_share",
    ) == [("hot", 80, 1 / 80), ("small", 1, 0)]
    assert to_sorted_tuples(
        session.read.parquet(f"{root}/out/quarantine"), "theme_id"
    ) == [("cut",)]


def test_json_lines_are_read_in_order_and_unsplittable_file_is_quarantined(
    spark, tmp_path, monkeypatch
):
    lines = "\r\n\r\n".join(map(json.dumps, cards(30)))
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    for name, text in {
        "owls": lines,
        "cut": lines[:-1],
        "blank": "\n",
        "failed": "",
    }.items():
        (dump_dir / f"{name}.jsonl").write_text(text)
    (dump_dir / "zeros.json").write_bytes(bytes(2_000))
    monkeypatch.setattr(dump_parts, "LONGEST_PART_BYTES", 500)

    files = spark.read.parquet(
        *staged(
            read_dump_folder(make_split_session(spark, 1_500), str(dump_dir))
        ).inputFiles()
    )
    assert to_sorted_tuples(
        load_card_dumps(files, str(tmp_path)), "theme_id", "src_pos", "status", "name"
    ) == [
        ("blank", 0, "empty", None),
        ("cut", 0, "bad", None),
        ("failed", 0, "bad", None),
        *(
            ("owls", position, "ok", card["name"])
            for position, card in enumerate(cards(30), 1)
        ),
        ("zeros", 0, "bad", None),
    ]


def test_profile_reports_excessively_nested_file(spark):
    body = '{"a":' + "[" * 500_000 + "]" * 500_000 + "}"
    files = make_df(
        spark,
        "dump_files",
        [{"file_id": 1, "theme_id": "t", "fetched_at": day(0), "body": body}],
    )
    assert to_sorted_tuples(
        profile_dump_fields(files), "path", "json_type", "file_count"
    ) == [("$", TOO_DEEP_MARKER, 1)]
