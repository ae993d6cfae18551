import pytest

from cardloom.cli import parse_arguments, run_job
from cardloom.operators.selection import theme_rules
from cardloom.plans.upkeep import find_missing_theme_cards
from cardloom.sources.tables import InputError
from tests.support import day, dump, make_tables, make_raw_card, to_sorted_tuples


def catalog(*cards: dict) -> list[dict]:
    return [
        {
            "record_id": index,
            "fetched_at": day(index),
            "card_id": f"c{index:02d}",
            **card,
        }
        for index, card in enumerate(cards)
    ]


def test_repair_fixes_checklist_and_is_idempotent(spark, tmp_path):
    owls = [
        {
            "num": "2",
            "name": "Owl",
            "rarity": "Rare",
            "variants": ["HOLOFOIL", "Foil", None, ""],
        },
        {"num": "1", "name": "Ox"},
        {
            "num": "2",
            "name": "Owl",
            "rarity": "Common",
            "variants": ["FOIL", "normal", "holofoil"],
        },
        {"num": "2", "name": "owl", "variants": []},
    ]
    sets = [
        {
            "set_name": "Dunes",
            "release_date": "2003/01/01",
            "symbol": "dunes.gif",
            "cards": owls,
            "notes": ["Tin"],
        },
        {"set_name": "Bare", "symbol": "../symbols/e5.png", "cards": []},
        {
            "set_name": "Twins",
            "release_date": "2001/02/03",
            "series": "Lantern",
            "cards": [{"variants": ["Normal"]}],
        },
    ]
    tables = make_tables(
        spark,
        tmp_path / "in",
        checklist_sets=[
            {"theme_id": "t", "set_pos": set_pos, **fields}
            for set_pos, fields in enumerate(sets, 2)
        ],
        catalog_cards=catalog(
            *(
                make_raw_card(
                    set_id=set_id, set_name="Dunes", release_date="2003/01/01"
                )
                for set_id in ("D1", "d1", None)
            ),
            *(
                make_raw_card(set_id=set_id, set_name="Twins")
                for set_id in ("t1", "t2")
            ),
        ),
    )

    def run_repair(output: str, *options: str) -> tuple[list, list]:
        path_args = ["--data", tables.folder, "--output", str(tmp_path / output)]
        run_job(spark, parse_arguments(["repair", *path_args, *options]))
        repaired_df, report_df = (
            spark.read.parquet(str(tmp_path / output / "mended" / name))
            for name in ("sets", "repairs")
        )
        assert repaired_df.dtypes == tables["checklist_sets"].dtypes
        return [
            row.asDict(True) for row in repaired_df.orderBy("set_pos").collect()
        ], to_sorted_tuples(report_df, "set_name", "repair")

    (twins, dunes), report = run_repair("once")
    assert (twins["set_pos"], twins["symbol"], twins["series"]) == (1, "", "Lantern")
    assert (dunes["set_pos"], dunes["symbol"], dunes["notes"]) == (
        2,
        "../symbols/d1.png",
        ["Tin"],
    )
    assert dunes["variants"] == [
        {"key": "normal", "label": "Regular"},
        {"key": "holofoil", "label": "Holo"},
    ]
    assert [tuple(card.values()) for card in dunes["cards"]] == [
        ("2", "Owl", "Rare", ["holofoil", "Foil", "normal"]),
        ("1", "Ox", "", []),
        ("2", "owl", "", []),
    ]
    assert report == [
        ("Bare", "dropped"),
        *(
            ("Dunes", repair)
            for repair in ("cards_merged", "columns_rebuilt", "symbol_restored")
        ),
        *(
            ("Twins", repair)
            for repair in (
                "columns_rebuilt",
                "renumbered",
                "symbol_still_bad",
                "variants_tidied",
            )
        ),
    ]
    rerun_args = ["--stored", str(tmp_path / "once/mended")]
    assert run_repair("twice", *rerun_args) == (
        [twins, dunes],
        [("Twins", "symbol_still_bad")],
    )
    with pytest.raises(InputError, match="another output folder"):
        run_repair("once", *rerun_args)


def test_reports_missing_cards_when_theme_covers_at_least_80_percent_of_a_group(
    spark, tmp_path
):
    owls = [
        make_raw_card(str(number), "Owl" if number else "Dark OWL", f"s{number}")
        for number in range(10)
    ]
    dunes = [
        make_raw_card(
            str(number), f"Ox {number}", "D1", artist="Ana" if number else "Bo"
        )
        for number in range(7)
    ]
    dumps = {"owls": owls[1:8], "few": owls[1:8] * 2, "dunes": dunes[:6], "all": dunes}
    tables = make_tables(
        spark,
        tmp_path / "in",
        catalog_cards=catalog(*owls, *dunes),
        dump_cards=[
            row for theme_id, cards in dumps.items() for row in dump(theme_id, *cards)
        ],
        themes=[
            {"theme_id": "owls", "manual_sets": [{"id": "S8", "cards": [{"num": "8"}]}]}
        ],
    )
    missing_df = find_missing_theme_cards(
        tables["dump_cards"], tables["catalog_cards"], tables["themes"], str(tmp_path)
    )

    assert (
        to_sorted_tuples(missing_df)
        == to_sorted_tuples(spark.read.parquet(str(tmp_path / "gaps/cards")))
        == [
            ("dunes", "c16", "D1", "6", "Ox 6", "set", "d1", 6, 7),
            ("owls", "c00", "s0", "0", "Dark OWL", "name", "owl", 8, 10),
            ("owls", "c09", "s9", "9", "Owl", "name", "owl", 8, 10),
        ]
    )
    rules_df = spark.read.parquet(str(tmp_path / "gaps/rules"))
    assert rules_df.dtypes == tables["themes"].select("theme_id", "rules").dtypes
    assert to_sorted_tuples(theme_rules(rules_df), "theme_id", "kind", "value") == [
        *(
            (theme_id, *rule)
            for theme_id in ("all", "dunes")
            for rule in [("artist", "ana"), ("set", "d1")]
        ),
        ("owls", "name", "owl"),
    ]
