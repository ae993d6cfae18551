import datetime
import json
import os

import pytest

from cardloom.plans.catalog import export_theme_dumps
from cardloom.plans.checklists import generate_checklists
from cardloom.plans.ingest import load_card_dumps, profile_dumps
from cardloom.sources.dumps import read_dump_folder
from cardloom.sources.json_documents import read_json_documents
from cardloom.sources.tables import InputError, Tables
from tests.support import (
    day,
    make_df,
    make_tables,
    make_raw_card,
    read_theme_file,
    to_sorted_tuples,
)

AS_OF = datetime.date(2026, 5, 25)
CARD = {
    "number": "007",
    "name": 'É "δ" \\',
    "set": {"id": "a1", "name": "Dunes"},
    "market": {"prices": {"normal": None}},
}
VALID_DUMP = json.dumps({"data": [CARD]})

# Synthetic, deliberately malformed dump files.
MALFORMED_DUMPS = [
    VALID_DUMP[:-1],
    VALID_DUMP + " x",
    VALID_DUMP + "]",
    f"[{VALID_DUMP}]",
    "",
    "<html>",
    '{"data": null}',
    '{"data": [7]}',
    '{"data": [{"set": 1}]}',
    '{"data":[{"number":"1"}]}],"x":[1',
    '{"data":[{"number":"1"}]}],"closed":true} junk',
    '{"data":[{"number":"1"}]},{"_seal":"0"}]} junk',
    '{"data":[{"number":7,"name":{"en":"Owl"},"rarity":["a"]}]}',
    '{"data":[{"number":"7","set":{"series":true}}]}',
]


def files(spark, bodies, theme_id="t"):
    rows = [
        {"file_id": index, "theme_id": theme_id, "fetched_at": day(0), "body": body}
        for index, body in enumerate(bodies)
    ]
    return make_df(spark, "dump_files", rows * 2)


def test_malformed_files_are_quarantined_in_full(spark, tmp_path):
    cards = load_card_dumps(
        files(
            spark,
            [
                "\ufeff" + VALID_DUMP,
                '{"data": []}',
                '{"data": [null]}',
                *MALFORMED_DUMPS,
            ],
        ),
        str(tmp_path),
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(
            cards, "file_id", "status", "src_pos", "number", "name", "price_keys"
        )
    ] == [
        ("ok", 1, "007", 'É "δ" \\', "normal"),
        ("empty", 0, None, None, None),
        ("ok", 1, None, None, ""),
        *[("bad", 0, None, None, None)] * len(MALFORMED_DUMPS),
    ]
    assert [
        body
        for _, body in to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "quarantine")), "file_id", "body"
        )
    ] == MALFORMED_DUMPS


def test_strict_mode_raises_on_malformed_file(spark, tmp_path):
    assert (
        load_card_dumps(
            files(spark, [VALID_DUMP]), str(tmp_path / "fine"), strict=True
        ).count()
        == 1
    )
    with pytest.raises(InputError, match="file 1 of theme t"):
        load_card_dumps(
            files(spark, [VALID_DUMP, MALFORMED_DUMPS[0]]), str(tmp_path), strict=True
        )
    assert not (tmp_path / "cards").exists()


def test_generates_dated_documents_from_dump_directory(spark, tmp_path):
    shop_card = {**CARD, "shop": {"prices": {"holofoil": {"low": 1}}}}
    downloads = [
        json.dumps({"data": [CARD, CARD]}).encode(),
        json.dumps({"data": [shop_card]}, indent=2).encode(),
        b'{"data": [], "x": "\xff"}',
        b"",
    ]
    for mtime, content in enumerate(downloads, 1):
        path = tmp_path / "dumps" / f"pull {mtime}" / "zibbet.json"
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
    rules = make_tables(
        spark,
        tmp_path / "rules",
        themes=[{"theme_id": "zibbet", "title": "Z}", "errata": [{"num": "3"}]}],
    )

    output_dir = tmp_path / "out"
    generate_checklists(
        read_dump_folder(spark, str(tmp_path / "dumps")),
        rules,
        str(output_dir),
        AS_OF,
        market_field="shop",
    )

    document_bytes = read_theme_file(output_dir / "documents", "zibbet")
    assert document_bytes.startswith(b"{")
    assert json.loads(document_bytes) == {
        "generated": "2026-05-25",
        "title": "Z}",
        "subtitle": "",
        "description": "",
        "totalCards": 1,
        "footnotes": [],
        "sets": [
            {
                "name": "Dunes",
                "series": "",
                "releaseDate": "",
                "symbol": "../symbols/a1.png",
                "variants": [{"key": "holofoil", "label": "Holo"}],
                "cards": [
                    {
                        "num": "007",
                        "name": 'É "δ" \\',
                        "rarity": "",
                        "variants": ["holofoil"],
                    }
                ],
            }
        ],
        "errata": [{"setName": "", "num": "3", "name": "", "note": ""}],
    }
    assert to_sorted_tuples(
        spark.read.parquet(str(output_dir / "report")),
        "theme_id",
        "dump_cards",
        "dump_sets",
    ) == [("zibbet", 1, 1)]
    assert spark.read.parquet(str(output_dir / "quarantine")).count() == 2

    generate_checklists(
        files(spark, ['{"data": []}'], "other"), rules, str(output_dir), AS_OF
    )
    assert read_theme_file(output_dir / "documents", "zibbet") == document_bytes
    empty_document = json.loads(read_theme_file(output_dir / "documents", "other"))
    assert (
        empty_document["sets"],
        empty_document["totalCards"],
        "errata" in empty_document,
    ) == ([], 0, False)


def test_skewed_documents_are_written_as_single_valid_files_and_round_trip(
    skewed_spark, awkward_dir, tmp_path
):
    tables = Tables(skewed_spark, awkward_dir)
    written_dfs = generate_checklists(
        tables["dump_files"], tables, str(tmp_path), AS_OF
    )

    assert written_dfs[1].filter("total_cards > 6").count() > 0
    for partition_dir in tmp_path.glob("documents/*"):
        assert [file.name for file in partition_dir.iterdir()] == ["checklist.json"]
        assert (
            json.loads((partition_dir / "checklist.json").read_bytes())["generated"]
            == "2026-05-25"
        )
    for expected, actual in zip(
        written_dfs, read_json_documents(skewed_spark, str(tmp_path / "documents"))
    ):
        columns = [name for name in actual.columns if name != "generated"]
        assert sorted(actual.select(columns).collect()) == sorted(
            expected.select(columns).collect()
        )


def test_exported_dumps_can_be_reingested(spark, tmp_path):
    def make_record(record_id, card_id, **fields):
        return {
            "record_id": record_id,
            "fetched_at": day(record_id),
            "card_id": card_id,
            **make_raw_card(**fields),
        }

    special_char_id = "_v1.2/é%"
    records = [
        make_record(1, "b", name="Owl"),
        make_record(2, "b", name='Owl "2"\n', rarity=""),
        make_record(3, "B", name="Owlet", prices=None),
    ]
    themes = [
        {
            "theme_id": special_char_id,
            "rules": [{"kind": "name", "value": "OWL"}, {"kind": "set", "value": "A1"}],
        },
        {"theme_id": "none", "rules": [None]},
        {"theme_id": "no rules", "rules": []},
    ]
    exported_df = export_theme_dumps(
        make_df(spark, "catalog_cards", records * 2),
        make_df(spark, "themes", themes),
        str(tmp_path / "dumps"),
    )

    columns = ["theme_id", "src_pos", "status", "name", "rarity", "price_keys"]
    expected = [
        (special_char_id, 1, "ok", "Owlet", None, ""),
        (special_char_id, 2, "ok", 'Owl "2"\n', "", "normal"),
        ("none", 0, "empty", None, None, None),
    ]
    assert to_sorted_tuples(exported_df, *columns) == expected
    assert (
        to_sorted_tuples(
            load_card_dumps(
                read_dump_folder(spark, str(tmp_path / "dumps")), str(tmp_path)
            ),
            *columns,
        )
        == expected
    )
    assert json.loads(read_theme_file(tmp_path / "dumps", "none")) == {"data": []}


def test_profile_lists_all_fields_and_warns_on_renamed_market_field(
    spark, tmp_path, caplog
):
    bodies = [
        '\ufeff{"data": [{"shop": {"prices": {}}}, null], "a": 1, "a": [true, false]}',
        '{"a": NaN}',
        "[1]",
        "{} x",
    ]
    profile = profile_dumps(files(spark, bodies), str(tmp_path))
    assert to_sorted_tuples(
        profile, "path", "json_type", "declared", "value_count", "file_count"
    ) == [
        ("$", "object", True, 1, 1),
        ("$.a", "array", False, 1, 1),
        ("$.a[]", "boolean", False, 2, 1),
        ("$.data", "array", True, 1, 1),
        ("$.data[]", "null", True, 1, 1),
        ("$.data[]", "object", True, 1, 1),
        ("$.data[].shop", "object", False, 1, 1),
        ("$.data[].shop.prices", "object", False, 1, 1),
    ]
    assert caplog.messages == [
        "1 cards have prices under $.data[].shop.prices, but only 'market' is read"
    ]
