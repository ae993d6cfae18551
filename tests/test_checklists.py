import pyarrow.parquet as pq
import pytest

from cardloom.operators.cards import project_cards
from cardloom.operators.checklists import COLLATION_SETTING
from cardloom.operators.scans import HOT_GROUP_SETTING
from cardloom.operators.variants import apply_variant_patches, derive_corrected_variants
from cardloom.plans.checklists import build_checklists
from cardloom.queries import checklists, variants
from cardloom.sources.tables import InputError, Tables
from tests.support import (
    assert_same_rows,
    day,
    dump,
    make_tables,
    make_raw_card,
    to_sorted_tuples,
)


def make_patch(patch_id, number, add=None, remove=None, **sources):
    card = {"set_id": "A1", "number": number, "edited_at": day(0)}
    return {
        "patch_id": patch_id,
        **card,
        "add_keys": add,
        "remove_keys": remove,
        "sources": list(sources.items()),
    }


def test_prices_override_fallback_rules_even_for_unknown_keys(spark, tmp_path):
    cases = [
        (
            make_raw_card(prices=["normal", "HOLOFOIL", "holofoil"]),
            ("holofoil,normal", "prices", 0),
        ),
        (
            make_raw_card(prices=None, set_name="mcdonald mix"),
            ("holofoil", "meal_promo", 0),
        ),
        (
            make_raw_card(prices=["normal"], set_name="McDonald Mix"),
            ("normal", "prices", 0),
        ),
        (
            make_raw_card(prices=[], set_name="Trainer Kit A", rarity="Rare Holo"),
            ("holofoil", "holo_rarity", 0),
        ),
        (
            make_raw_card(prices=[], set_name="Trainer Kit A"),
            ("normal", "trainer_kit", 0),
        ),
        (make_raw_card(prices=None, set_name=None), ("normal", "default", 0)),
        (make_raw_card(prices=["mystery"], rarity="Rare Holo"), ("", "prices", 1)),
    ]
    tables = make_tables(
        spark, tmp_path, dump_cards=dump("t", *(card for card, _ in cases))
    )
    assert [
        row[2:]
        for row in to_sorted_tuples(variants.detect_variants(spark, tables.folder))
    ] == [expected for _, expected in cases]


def test_patches_apply_additions_before_removals_and_generate_notes(spark, tmp_path):
    tables = make_tables(
        spark,
        tmp_path,
        dump_cards=dump(
            "t",
            make_raw_card("2", prices=["holofoil"]),
            make_raw_card("1", prices=["normal", "holofoil"]),
            make_raw_card("075"),
        ),
        variant_patches=[
            make_patch(2, "2", add=["glass", "1stEdition"]),
            make_patch(
                1,
                "2",
                add=["COSMOSHOLOFOIL", "Glass"],
                glass="Tin",
                cosmosHolofoil="Box",
            ),
            make_patch(3, "1", add=["normal"], remove=["Normal"], normal="Misprint"),
            make_patch(4, "75", add=["stampedPromo"]),
        ],
    )
    assert to_sorted_tuples(
        variants.apply_variant_patches(spark, tables.folder),
        "src_pos",
        "variants",
        "patch_count",
    ) == [
        (1, "holofoil,cosmosHolofoil,Glass,1stEdition", 2),
        (2, "holofoil", 1),
        (3, "normal", 0),
    ]
    assert to_sorted_tuples(
        variants.patch_notes(spark, tables.folder), "note_no", "note"
    ) == [
        (1, "Cosmos (#2 Zibbet): Box"),
        (2, " (#2 Zibbet): Tin"),
        (3, "Regular (#1 Zibbet): Misprint"),
    ]


def test_patching_is_idempotent(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    patches = tables["variant_patches"]
    vocabulary = tables.vocabulary()
    patched_once = derive_corrected_variants(
        project_cards(tables["dump_cards"]), patches, vocabulary
    )
    patched_twice = apply_variant_patches(patched_once, patches, vocabulary)
    assert_same_rows(
        *(
            df.selectExpr("src_pos", "to_json(variants) AS variants")
            for df in (patched_twice, patched_once)
        )
    )


def test_sorts_sets_by_release_date_and_cards_by_number_with_manual_sets_last(
    either_spark, tmp_path
):
    old_set = [
        make_raw_card(number, set_id="old", release_date="1999/01/01")
        for number in ("X", "14", "RC12", "H1", "100", "1")
    ]
    manual_cards = [{"num": "9", "variants": ["odd"]}, {"num": "2", "variants": None}]
    tables = make_tables(
        either_spark,
        tmp_path,
        dump_cards=dump(
            "t",
            make_raw_card("5", set_id="b", set_name="beta"),
            make_raw_card("6", set_id="z", set_name="Alpha"),
            *old_set
        ),
        themes=[
            {
                "theme_id": "t",
                "manual_sets": [
                    {"id": "empty"},
                    {"id": "m", "release_date": "1990/01/01", "cards": manual_cards},
                ],
            }
        ],
    )
    actual = to_sorted_tuples(
        checklists.build_checklists(either_spark, tables.folder),
        "set_rank",
        "card_rank",
        "number",
    )
    assert [(set_rank, number) for set_rank, _, number in actual] == [
        *((1, number) for number in ("1", "H1", "RC12", "14", "100", "X")),
        (2, "6"),
        (3, "5"),
        (5, "9"),
        (5, "2"),
    ]
    assert to_sorted_tuples(checklists.theme_totals(either_spark, tables.folder)) == [
        ("t", 8, 3, 10, 5, "8 cards across 5 sets")
    ]


@pytest.mark.parametrize("hot_group_rows", ["1", "100"])
def test_set_names_sort_by_configured_collation(spark, tmp_path, hot_group_rows):
    session = spark.newSession()
    session.conf.set(COLLATION_SETTING, "UNICODE_CI")
    session.conf.set(HOT_GROUP_SETTING, hot_group_rows)
    cards = dump(
        "t",
        *(
            make_raw_card(set_id=name, set_name=name)
            for name in ("Zed", "Écho", "dunes")
        )
    )
    sets = checklists.rank_checklist_sets(
        session, make_tables(session, tmp_path, dump_cards=cards).folder
    )
    assert to_sorted_tuples(sets, "set_rank", "set_name") == [
        (1, "dunes"),
        (2, "Écho"),
        (3, "Zed"),
    ]


def test_set_variant_columns_are_computed_per_theme(spark, tmp_path):
    cards = dump("a", make_raw_card(prices=["holofoil", "normal"])) + dump(
        "b", make_raw_card("2", prices=["unlimited"])
    )
    columns = checklists.set_variant_columns(
        spark, make_tables(spark, tmp_path, dump_cards=cards).folder
    )
    assert to_sorted_tuples(columns, "theme_id", "column_no", "variant_label") == [
        ("a", 1, "Regular"),
        ("a", 2, "Holo"),
        ("b", 1, "Unlimited"),
    ]


def test_rerun_overwrites_only_rebuilt_themes(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    first_batch = dump("a", make_raw_card("1"), make_raw_card("2")) + dump(
        "b", make_raw_card("3")
    )
    build_checklists(
        make_tables(spark, tmp_path / "first", dump_cards=first_batch), output_dir
    )
    second_batch = dump("a", make_raw_card("7")) + dump("b", make_raw_card("8"))
    stored_df = build_checklists(
        make_tables(spark, tmp_path / "second", dump_cards=second_batch),
        output_dir,
        ["a"],
    )
    assert to_sorted_tuples(stored_df, "theme_id", "number") == [("a", "7"), ("b", "3")]
    stored_df = build_checklists(
        make_tables(
            spark, tmp_path / "third", dump_cards=dump("b", make_raw_card("9"))
        ),
        output_dir,
    )
    assert to_sorted_tuples(stored_df, "theme_id", "number") == [("a", "7"), ("b", "9")]


def test_validates_input_schemas_before_writing(spark, tmp_path):
    tables = make_tables(spark, tmp_path, dump_cards=dump("a", make_raw_card()))
    part_file = next((tmp_path / "dump_cards.parquet").iterdir())
    pq.write_table(
        pq.read_table(part_file)
        .drop_columns(["rarity", "number"])
        .append_column("number", [[1]]),
        part_file,
    )
    with pytest.raises(
        InputError,
        match="dump_cards.number is bigint, not string; dump_cards.rarity is missing",
    ):
        build_checklists(tables, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
