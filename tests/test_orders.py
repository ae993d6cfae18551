import pytest

from cardloom.operators.cards import project_cards
from cardloom.operators.matching import deduplicate_products, match_products
from cardloom.plans import orders
from cardloom.plans.orders import (
    build_consolidated_order,
    build_order_lists,
    verify_order_lists,
)
from cardloom.queries.inputs import vendor_tables
from cardloom.sources.tables import Tables
from tests.support import (
    day,
    dump,
    make_tables,
    mounted,
    make_raw_card,
    make_script_lines,
    read_theme_file,
    to_sorted_tuples,
)

ALIASES = [{"vendor_set_name": "Dunes", "set_id": "A1"}]

SCRIPT = r"""{ num: "5", name: "Stray", rarity: "", variants: [] },
symbol: "../symbols/a1.png",
{ num: "7", name: "Zérneval", rarity: "", variants: [] },
// { num: "8", name: "Commented", rarity: "", variants: [] },
{ num: "9", name: "Owl \"the Bold\"", rarity: "", variants: [] },
symbol: "../symbols/B2.png",
{ num: "1", name: "Ox", rarity: "", variants: [] },
{ num: "1", name: "Ox", rarity: "", varia"""


def make_product(name, number):
    return {
        "set_name": "DUNES",
        "product_name": name,
        "number_raw": number,
        "pulled_at": day(0),
    }


def make_order_tables(spark, data_dir, **scripts):
    return make_tables(
        spark,
        data_dir,
        checklist_lines=[
            line
            for theme_id, text in scripts.items()
            for line in make_script_lines(theme_id, text)
        ],
        vendor_products=[make_product("Zérneval - 007/020", "007/020")] * 2,
        set_aliases=ALIASES,
        set_codes=[{"set_id": "A1", "set_code": "DUN"}],
    )


def test_ranks_products_by_name_match_then_standard_edition_then_length(
    either_spark, tmp_path
):
    cases = [
        (["Amber Fox (Staff)", "Owl"], "Amber Fox (Staff)"),
        (["Amber Promo", "Amber Fox - 007/020"], "Amber Fox - 007/020"),
        (["Amber Fox (7)", "Amber Fox"], "Amber Fox"),
        (["Owl Promo"], "Owl Promo"),
        (["Amber B", "Amber A"], "Amber A"),
        ([], "Amber Fox"),
        (
            ["Ox", "Owl", "Moth", "Ámber", "CHAMBER Error", "Amber Fox (Jumbo)"],
            "CHAMBER Error",
        ),
        (["Stamp", "Spindle", "Lantern", "Vellum"], "Vellum"),
    ]
    tables = make_tables(
        either_spark,
        tmp_path,
        dump_cards=dump(
            "t",
            *(make_raw_card(str(number), "Amber Fox") for number in range(len(cases))),
        ),
        vendor_products=[
            make_product(name, f"00{number}/020")
            for number, (names, _) in enumerate(cases)
            for name in names
        ],
        set_aliases=ALIASES,
    )
    products_df = deduplicate_products(tables["vendor_products"], tables["set_aliases"])
    matches_df = match_products(project_cards(tables["dump_cards"]), products_df)
    assert [
        row[1:]
        for row in to_sorted_tuples(matches_df, "src_pos", "candidates", "product_name")
    ] == [(len(names), expected_name) for names, expected_name in cases]


def test_matches_greek_name_as_substring(either_spark, tmp_path):
    products = [make_product(name, "1") for name in ("Ox", "Owl", "Moth", "ΚΟΣΜΟΣ")]
    tables = make_tables(
        either_spark,
        tmp_path,
        dump_cards=dump("t", make_raw_card("1", "ΚΟΣ")),
        vendor_products=products,
        set_aliases=ALIASES,
    )
    products_df = deduplicate_products(tables["vendor_products"], tables["set_aliases"])
    assert to_sorted_tuples(
        match_products(project_cards(tables["dump_cards"]), products_df), "product_name"
    ) == [("ΚΟΣΜΟΣ",)]


def test_order_files_and_reports(spark, tmp_path):
    output_dir = tmp_path / "out"
    previous_tables = make_order_tables(
        spark, tmp_path / "earlier", gone=SCRIPT, bare=SCRIPT, t=f"{SCRIPT}\n{SCRIPT}"
    )
    build_order_lists(
        previous_tables["checklist_lines"],
        *vendor_tables(previous_tables),
        str(output_dir),
    )
    tables = make_order_tables(spark, tmp_path / "in", t=SCRIPT, bare="// no cards")
    build_order_lists(
        tables["checklist_lines"], *vendor_tables(tables), str(output_dir)
    )

    expected_lines = [
        "1 Stray [??] 5",
        "1 Zérneval - 007/020 [DUN] 007/020",
        "1 Owl \\ [DUN] 9",
        "1 Ox [??B2] 1",
        "1 Ox [??B2] 1",
    ]
    assert (
        read_theme_file(output_dir / "lists", "t")
        == "".join(f"{line}\r\n" for line in expected_lines).encode()
    )
    assert read_theme_file(output_dir / "lists", "bare") == b""
    assert {file.name for file in output_dir.glob("lists/*/*")} == {"order.txt"}
    assert {folder.name for folder in (output_dir / "lists").iterdir()} == {
        "theme_id=t",
        "theme_id=bare",
    }

    def read_report(name, *columns):
        return to_sorted_tuples(spark.read.parquet(str(output_dir / name)), *columns)

    assert read_report("summary") == [("bare", 0, 0, 0, None), ("t", 5, 1, 4, 0.2)]
    assert read_report("unmapped_sets") == [("t", "b2", 2)]
    assert read_report("unmatched_cards", "order_no", "reason", "report_line")[:3] == [
        (1, "no_set", "1 Stray [??] 5   (set , no CSV match)"),
        (3, "number_not_listed", "1 Owl \\ [DUN] 9   (set a1, no CSV match)"),
        (4, "set_not_listed", "1 Ox [??B2] 1   (set B2, no CSV match)"),
    ]


def test_failed_run_preserves_previous_lists_and_reports(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    def run(name: str, **scripts: str) -> None:
        tables = make_order_tables(session, tmp_path / name, **scripts)
        build_order_lists(
            tables["checklist_lines"], *vendor_tables(tables), f"{root}/out"
        )

    def snapshot_output() -> dict:
        return {
            path: path.is_file() and path.read_bytes()
            for path in (tmp_path / "out").rglob("*")
        }

    session, root = mounted(spark, tmp_path)
    run("first", a=SCRIPT, b=SCRIPT)
    before = snapshot_output()
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(orders, "write_order_reports", fail)
        run("second", c=SCRIPT)
    assert snapshot_output() == before

    run("third", c=SCRIPT)
    assert [folder.name for folder in (tmp_path / "out/lists").iterdir()] == [
        "theme_id=c"
    ]
    assert to_sorted_tuples(
        session.read.parquet(f"{root}/out/summary"), "theme_id"
    ) == [("c",)]


def test_verified_lists_only_include_lines_resolving_to_correct_card(spark, tmp_path):
    def make_set_script(set_id: str, *card_names: str) -> str:
        lines = (
            f'{{ num: "{number}", name: "{name}" }},'
            for number, name in enumerate(card_names, 1)
        )
        return "\n".join([f'symbol: "../symbols/{set_id}.png",', *lines])

    products_by_set = {
        "a": ["Owl [Tin] Gold", "Ox", "Moth"],
        "b": ["Yak", "Ox", "Eel", "Fox"],
        "c": ["Owl"],
    }
    scripts = {
        "t": make_set_script("A", "OWL Baron", "Ox", "Elk", "Fox", "Bee"),
        "u": f"{make_set_script('c', 'Owl')}\n{make_set_script('d', 'Ox')}",
    }
    tables = make_tables(
        spark,
        tmp_path / "in",
        checklist_lines=[
            line
            for theme_id, text in (scripts | {"v": "//"}).items()
            for line in make_script_lines(theme_id, text)
        ],
        vendor_products=[
            make_product(name, str(number)) | {"set_name": set_name}
            for set_id, names in products_by_set.items()
            for number, name in enumerate(names, 1)
            for set_name in (set_id, set_id.upper())
        ],
        set_aliases=[
            {"vendor_set_name": set_id, "set_id": set_id} for set_id in products_by_set
        ],
        set_codes=[
            {"set_id": set_id, "set_code": code}
            for set_id, code in zip("aABc", ["PX", "PX", "PX", "C]"])
        ],
    )
    verification_df = verify_order_lists(
        tables["checklist_lines"], *vendor_tables(tables), str(tmp_path)
    )

    assert to_sorted_tuples(
        verification_df,
        "theme_id",
        "order_no",
        "product_name",
        "set_code",
        "offering_sets",
        "status",
    ) == [
        ("t", 1, "Owl [Tin] Gold", "PX", 1, "ok"),
        ("t", 2, "Ox", "PX", 2, "ambiguous"),
        ("t", 3, "Moth", "PX", 1, "other_card"),
        ("t", 4, "Fox", "PX", 1, "other_set"),
        ("t", 5, "Bee", "PX", 0, "not_sold"),
        ("u", 1, None, None, 0, "malformed"),
        ("u", 2, "Ox", "??d", 0, "unknown_code"),
    ]
    assert {
        file.parent.name: file.read_bytes()
        for file in tmp_path.glob("verified/*/order.txt")
    } == {"theme_id=t": b"1 Owl [Tin] Gold [PX] 1\r\n", "theme_id=u": b""}
    assert spark.read.parquet(str(tmp_path / "held_back")).count() == 6
    statuses = to_sorted_tuples(spark.read.parquet(str(tmp_path / "statuses")))
    assert statuses[-2:] == [("u", "malformed", 1), ("u", "unknown_code", 1)]

    verify_order_lists(
        tables["checklist_lines"].filter("theme_id = 'v'"),
        *vendor_tables(tables),
        str(tmp_path),
    )
    assert list((tmp_path / "verified").iterdir()) == []


def test_skewed_theme_is_written_to_single_sorted_file(
    skewed_spark, awkward_dir, tmp_path
):
    session, root = mounted(skewed_spark, tmp_path)
    tables = Tables(session, awkward_dir)
    lines_df = build_order_lists(
        tables["checklist_lines"], *vendor_tables(tables), root
    )
    expected = to_sorted_tuples(
        lines_df.filter("theme_id = 'hot'"), "order_no", "order_line"
    )
    assert len(expected) > 20
    assert (
        read_theme_file(tmp_path / "lists", "hot")
        == "".join(f"{line}\r\n" for _, line in expected).encode()
    )


def test_consolidated_order_sums_quantities(spark, tmp_path):
    tables = make_order_tables(spark, tmp_path / "in", a=SCRIPT, b=SCRIPT)
    build_consolidated_order(
        tables["checklist_lines"], *vendor_tables(tables), str(tmp_path)
    )
    actual = b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("order/part-*"))
    )
    expected_lines = [
        "2 Stray [??] 5",
        "2 Zérneval - 007/020 [DUN] 007/020",
        "2 Owl \\ [DUN] 9",
        "4 Ox [??B2] 1",
    ]
    assert actual == "".join(f"{line}\r\n" for line in expected_lines).encode()
