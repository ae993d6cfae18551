"""Check queries against hand-computed results on a small synthetic dataset with ties, nulls and duplicates."""

import json

import pytest

from cardloom.cli import get_named_queries
from cardloom.functions.vocabulary import MAX_VARIANTS_SETTING
from cardloom.plans.ingest import check_rule_tables
from cardloom.plans.predictions import predict_variants
from cardloom.sources.tables import InputError, Tables
from tests.support import (
    day,
    dump,
    make_tables,
    make_raw_card,
    run_ahead,
    to_sorted_tuples,
)

NORMAL = {"key": "normal", "label": "Regular"}
HOLO = {"key": "holofoil", "label": "Holo"}


def record(record_id, day_offset, card_id, number, name, **fields):
    return {
        "record_id": record_id,
        "fetched_at": day(day_offset),
        "card_id": card_id,
        **make_raw_card(number, name, **fields),
    }


def listed(number, name, *variants):
    return {"num": number, "name": name, "variants": list(variants)}


def make_stored_set(
    theme_id, set_pos, name, release_date, set_id, variants, cards, series="Lantern"
):
    fields = {
        "set_name": name,
        "series": series,
        "release_date": release_date,
        "symbol": set_id and f"../symbols/{set_id}.png",
    }
    return {
        "theme_id": theme_id,
        "set_pos": set_pos,
        "variants": variants,
        "cards": cards,
        **fields,
    }


def make_product(set_name, name, number):
    return {
        "set_name": set_name,
        "product_name": name,
        "number_raw": number,
        "pulled_at": day(0),
    }


def make_patch(patch_id, number, **fields):
    return {
        "patch_id": patch_id,
        "set_id": "A1",
        "number": number,
        "edited_at": day(0),
        **fields,
    }


def mark(mark_id, number, variant_key, ticked):
    box_key = {
        "theme_id": "t",
        "set_id": "A1",
        "number": number,
        "variant_key": variant_key,
    }
    return {
        "mark_id": mark_id,
        "marked_at": day(0),
        "collector_id": 7,
        "ticked": ticked,
        **box_key,
    }


def pull(file_id, *cards):
    body = json.dumps(
        {"data": [{"number": number, "name": name} for number, name in cards]}
    )
    return {"file_id": file_id, "theme_id": "t", "fetched_at": day(0), "body": body}


INPUT_TABLES = {
    "dump_cards": [
        *dump(
            "t",
            make_raw_card("1", "Owl", "A1", set_name="Dunes"),
            make_raw_card("1", "Owl", set_name="Dunes"),
            make_raw_card("2", "Oxe", prices=["Etched"], set_name=None),
            make_raw_card(
                "9",
                "Moth",
                None,
                prices=None,
                set_name=None,
                series=None,
                release_date=None,
            ),
        ),
        *dump("u", make_raw_card("1", "Owl", set_name=None)),
    ],
    "catalog_cards": [
        record(1, 0, "c1", "1", "Owlet", artist="Ann"),
        *[record(2, 0, "c1", "1", "Owl", artist="Ann / Bo/ann")] * 2,
        record(3, 5, "c1", "1", "Owl", artist="Ann / Bo/ann"),
        record(
            4, 1, "c2", "2", "Ox", artist="ANN", prices=["holofoil"], release_date="TBA"
        ),
        record(5, 1, "c3", "005", "ΚΟΣΜΟΣ", artist="Anne"),
        record(6, 1, "c4", "H2", "Moth", set_id=None, prices=None),
    ],
    "themes": [
        {
            "theme_id": "t",
            "rules": [
                {"kind": "name", "value": "o"},
                {"kind": "artist", "value": "ann"},
                {"kind": "name", "value": "O"},
            ],
            "manual_sets": [
                {
                    "id": "a1",
                    "release_date": "1999/01/01",
                    "cards": [listed("1", "OWL"), None],
                }
            ],
            "errata": [
                *[{"set_name": "Dunes", "num": "1", "name": "Owl", "note": "Miscut"}]
                * 2,
                None,
            ],
        },
        {
            "theme_id": "g",
            "rules": [
                {"kind": "name", "value": "ΚΟΣ"},
                {"kind": "card", "value": "a1", "number": "5"},
                None,
            ],
        },
    ],
    "variant_patches": [
        make_patch(
            1,
            "1",
            add_keys=["HOLOFOIL", "HOLOFOIL"],
            sources=[("zz", None), ("holofoil", "Tin")],
        ),
        make_patch(2, "02", remove_keys=[None]),
        make_patch(3, "1", add_keys=["normal"]),
        make_patch(4, "77"),
    ],
    "checklist_sets": [
        make_stored_set(
            "t",
            2,
            "dunes",
            "2001/02/03",
            "a1",
            [NORMAL, HOLO],
            [listed("1", "Owl", "normal")] * 2,
        ),
        make_stored_set(
            "t",
            5,
            "Dunes",
            "2001/02/03",
            "A1",
            [HOLO],
            [listed("2", "Ox", "holofoil", "Normal")],
        ),
        make_stored_set("t", 6, None, None, None, None, [None]),
        make_stored_set(
            "t",
            7,
            "Bare",
            "2002/01/01",
            "b2",
            [{"key": "normal", "label": "Plain"}],
            None,
        ),
    ],
    "vendor_products": [
        *[make_product("Dunes", "Owl", "001/20")] * 2,
        make_product("DUNES", "Owl (Reverse)", " 01 "),
        make_product("Dunes", "Ox", "7a"),
        make_product("Dunes", None, None),
        make_product("Bays", "OWL", "1"),
        make_product("Sands", "Owl - 1", "1"),
        make_product("Sands", "ox", "02"),
        make_product("Sealed", None, None),
    ],
    "set_aliases": [
        {"vendor_set_name": name, "set_id": set_id}
        for name, set_id in [
            ("Dunes", "A1"),
            ("dunes", "b2"),
            ("Bays", "b2"),
            ("Sealed", None),
        ]
    ],
    "set_codes": [
        {"set_id": "a1", "set_code": "PX"},
        {"set_id": "B2", "set_code": "PX"},
    ],
    "box_marks": [
        mark(2, "2", "holofoil", False),
        mark(1, "2", "holofoil", True),
        *[mark(3, "1", "normal", True)] * 2,
    ],
    "dump_files": [
        pull(1, ("1", "Owl"), ("2", "Ox")),
        *[pull(2, ("1", None), ("1", "Owl"), ("3", "Moth"))] * 2,
    ],
}

COVERAGE_COUNT_COLUMNS = (
    "card_rows distinct_cards fallback_rows patched_rows bare_rows printings"
)

# Maps each query name to the columns to compare and the expected rows.
EXPECTED = {
    "load_rule_tables": (
        "patch_id action pos number variant_key known source_text",
        [
            (1, "add", 1, "1", "holofoil", True, None),
            (1, "add", 2, "1", "holofoil", True, None),
            (1, "source", 1, "1", "holofoil", True, "Tin"),
            (1, "source", 2, "1", "zz", False, ""),
            (2, "remove", 1, "02", "", False, None),
            (3, "add", 1, "1", "normal", True, None),
        ],
    ),
    "select_theme_cards": (
        "theme_id card_id name kinds",
        [
            ("g", "c3", "ΚΟΣΜΟΣ", "name"),
            ("t", "c1", "Owl", "name"),
            ("t", "c2", "Ox", "artist,name"),
            ("t", "c4", "Moth", "name"),
        ],
    ),
    "flatten_checklists": (
        "item_no set_pos card_pos set_id number variants",
        [
            (1, 2, 1, "a1", "1", "normal"),
            (2, 2, 2, "a1", "1", "normal"),
            (3, 5, 1, "A1", "2", "holofoil,Normal"),
            (4, 6, 1, "", "", ""),
        ],
    ),
    "variant_matrix": (
        "set_pos card_pos column_no variant_label has_variant",
        [
            (2, 1, 1, "Regular", True),
            (2, 1, 2, "Holo", False),
            (2, 2, 1, "Regular", True),
            (2, 2, 2, "Holo", False),
            (5, 1, 1, "Holo", True),
        ],
    ),
    "pivot_variant_matrix": (
        "set_pos card_pos normal holofoil unlimited",
        [
            (2, 1, True, False, None),
            (2, 2, True, False, None),
            (5, 1, None, True, None),
            (6, 1, None, None, None),
        ],
    ),
    "theme_errata": (
        "erratum_no title heading note",
        [
            (1, "", "Dunes #1 — Owl", "Miscut"),
            (2, "", "Dunes #1 — Owl", "Miscut"),
            (3, "", " # — ", ""),
        ],
    ),
    "index_products": (
        "set_key number_key candidates product_names",
        [
            ("a1", "", 1, ""),
            ("a1", "1", 2, "Owl|Owl (Reverse)"),
            ("a1", "7a", 1, "Ox"),
            ("b2", "1", 1, "OWL"),
        ],
    ),
    "group_sets": (
        "theme_id set_key set_id set_name card_count",
        [
            ("t", "", "", "", 1),
            ("t", "a1", "A1", "Dunes", 3),
            ("u", "a1", "a1", "", 1),
        ],
    ),
    "rank_binder_sets": (
        "binder_set_rank set_pos first_seq",
        [(1, 6, 1), (2, 2, 2), (3, 5, 4)],
    ),
    "validate_rule_tables": (
        "rule_table rule_key problem row_count",
        [
            ("set_aliases", "bays", "unknown_set", 1),
            ("set_aliases", "dunes", "conflict", 2),
            ("set_aliases", "dunes", "duplicate", 2),
            ("set_aliases", "dunes", "unknown_set", 2),
            ("set_aliases", "sealed", "blank", 1),
            ("set_codes", "b2", "unknown_set", 1),
            ("themes", "g", "bad_rule", 1),
            ("variant_patches", "a1|02", "unknown_variant", 1),
            ("variant_patches", "a1|1", "duplicate", 2),
            ("variant_patches", "a1|1", "unknown_variant", 2),
        ],
    ),
    "patch_audit": (
        "patch_id cards_hit themes_hit cards_changed status",
        [
            (1, 3, 2, 3, "effective"),
            (2, 0, 0, 0, "padding_mismatch"),
            (3, 3, 2, 0, "no_effect"),
            (4, 0, 0, 0, "orphan"),
        ],
    ),
    "superseded_manual_cards": (
        "card_pos number card_id same_name in_dump",
        [
            (1, "1", "c1", True, True),
            (2, "", None, None, False),
        ],
    ),
    "audit_stored_checklists": (
        "set_pos problem",
        [
            (2, "repeated_number"),
            (2, "unused_column"),
            (5, "missing_column"),
            (6, "bad_symbol"),
            (6, "no_variants"),
            (6, "out_of_order"),
            (7, "bad_label"),
            (7, "no_cards"),
            (7, "unused_column"),
        ],
    ),
    "recover_hand_edits": (
        "number_text variant_key action themes_differing first_theme themes_listing",
        [
            ("1", "holofoil", "remove", 1, "t", 1),
            ("2", "normal", "add", 1, "t", 1),
        ],
    ),
    "set_field_conflicts": (
        "field_name field_value card_rows is_commonest themes_printing",
        [
            ("id", "A1", 1, False, 1),
            ("id", "a1", 3, True, 1),
            ("name", "", 2, True, 1),
            ("name", "Dunes", 2, False, 1),
        ],
    ),
    "duplicate_dump_cards": (
        "theme_id number_text copies first_pos last_pos copies_agree",
        [("t", "1", 2, 1, 2, True)],
    ),
    "unknown_variant_keys": (
        "price_key card_rows theme_count set_count stranded_rows",
        [("etched", 1, 1, 1, 1)],
    ),
    "variant_coverage_report": (
        f"level series {COVERAGE_COUNT_COLUMNS}",
        [
            ("all", "*", 5, 3, 1, 3, 1, 7),
            ("rarity", "*", 5, 3, 1, 3, 1, 7),
            ("series", "", 1, 1, 1, 0, 0, 1),
            ("series", "Lantern", 4, 2, 0, 3, 1, 6),
            ("series_rarity", "", 1, 1, 1, 0, 0, 1),
            ("series_rarity", "Lantern", 4, 2, 0, 3, 1, 6),
        ],
    ),
    "frequent_card_names": ("name approx_rows", [("moth", 1), ("owl", 3), ("oxe", 1)]),
    "suggest_patches": (
        "number_text variant_key evidence theme_count",
        [("1", "reverseHolofoil", "Owl (Reverse)", 2)],
    ),
    "suggest_products": (
        "name suggestion_no product_name number_raw distance",
        [
            ("Oxe", 1, "Ox", "7a", 1),
            ("Oxe", 2, "Owl", "001/20", 2),
            ("Oxe", 3, "Owl (Reverse)", " 01 ", 2),
        ],
    ),
    "suggest_set_aliases": (
        "vendor_set products set_key shared_clues",
        [("sands", 2, "a1", 2), ("sealed", 1, None, None)],
    ),
    "vendor_coverage": (
        "set_key in_both catalog_only vendor_only coverage",
        [
            ("", 0, 1, 0, 0.0),
            ("a1", 1, 2, 1, 1 / 3),
            ("b2", 0, 0, 1, None),
        ],
    ),
    "shared_code_clashes": (
        "set_code number_key set_count products clashing_names",
        [("PX", "1", 2, 3, 1)],
    ),
    "vendor_number_styles": (
        "set_key products pad_width suffix",
        [("a1", 2, 2, ""), ("b2", 1, 1, "")],
    ),
    "catalog_history": (
        "card_id version_no name valid_from valid_to records",
        [
            ("c1", 1, "Owlet", day(0), day(0), 1),
            ("c1", 2, "Owl", day(0), None, 2),
            ("c2", 1, "Ox", day(1), None, 1),
            ("c3", 1, "ΚΟΣΜΟΣ", day(1), None, 1),
            ("c4", 1, "Moth", day(1), None, 1),
        ],
    ),
    "dump_changes": (
        "old_file_id new_file_id number_text change changed_fields",
        [
            (1, 2, "1", "changed", "name"),
            (1, 2, "2", "removed", ""),
            (1, 2, "3", "added", ""),
        ],
    ),
    "stale_dump_cards": (
        "theme_id src_pos field_name dump_value catalog_value",
        [
            ("t", 3, "name", "Oxe", "Ox"),
            ("t", 3, "price_keys", "Etched", "holofoil"),
            ("t", 4, "card", None, None),
        ],
    ),
    "set_number_gaps": (
        "set_key prefix gap_start gap_end",
        [("", "h", 1, 1), ("a1", "", 3, 4)],
    ),
    "illustrator_credits": (
        "illustrator cards joint_cards set_count last_release",
        [
            ("ann", 2, 1, 1, "2001/02/03"),
            ("anne", 1, 0, 1, "2001/02/03"),
            ("bo", 1, 1, 1, "2001/02/03"),
        ],
    ),
    "illustrator_spellings": (
        "illustrator cards suggestion suggestion_cards",
        [("anne", 1, "ann", 2)],
    ),
    "checklist_progress": (
        "boxes filled stray completion complete_sets",
        [(3, 1, 0, 1 / 3, 0)],
    ),
    "missing_card_order_lists": (
        "order_no item_no matched order_line",
        [
            (1, 3, False, "1 Ox [PX] 2"),
            (2, 4, False, "1  [??] "),
        ],
    ),
    "binder_moves": (
        "theme_id set_rank card_rank old_pocket new_pocket",
        [
            ("t", 2, 1, 2, 4),
            ("t", 2, 2, 3, 5),
            ("t", 2, 3, 4, 6),
        ],
    ),
    "master_set_binders": (
        "seq set_pos card_pos variant_key page_no pocket_no",
        [
            (1, 2, 1, "normal", 1, 1),
            (2, 2, 2, "normal", 1, 2),
            (3, 5, 1, "holofoil", 1, 3),
        ],
    ),
    "binder_format_comparison": (
        "capacity pages short_pages empty_pockets merged",
        [
            (4, 1, 0, 0, False),
            (9, 1, 0, 5, False),
            (12, 1, 0, 8, False),
            (16, 1, 0, 12, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    return make_tables(spark, tmp_path_factory.mktemp("worked"), **INPUT_TABLES)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    queries = get_named_queries()
    with run_ahead(
        request, test_query, lambda name: queries[name](spark, tables.folder).toArrow()
    ) as wait_for:
        yield wait_for


@pytest.mark.parametrize("name", EXPECTED)
def test_query(results, name):
    columns, expected_rows = EXPECTED[name]
    assert to_sorted_tuples(results(name=name), *columns.split()) == expected_rows


def test_strict_mode_raises_on_duplicate_key_after_writing_findings(
    spark, tables, tmp_path
):
    with pytest.raises(InputError, match="set_aliases has the key 'dunes' 2 times"):
        check_rule_tables(tables, str(tmp_path), strict=True)
    assert spark.read.parquet(str(tmp_path / "findings")).count() == 10


def test_accuracy_report_evaluates_model_and_rules_on_priced_cards(
    spark, tables, tmp_path
):
    correct_count = (
        predict_variants(tables, str(tmp_path)).filter("predicted = listed").count()
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "accuracy"))) == [
        (3, correct_count / 3, 2 / 3)
    ]


def test_max_vocabulary_size_is_configurable(spark, tables):
    session = spark.newSession()
    session.conf.set(MAX_VARIANTS_SETTING, "9")
    with pytest.raises(ValueError, match="more than 9 rows"):
        Tables(session, tables.folder).vocabulary()
