import json

from cardloom.cli import parse_arguments, run_job
from cardloom.plans.publishing import published_table
from tests.support import (
    day,
    dump,
    make_tables,
    make_raw_card,
    read_theme_file,
    to_sorted_tuples,
)


def test_pipeline_builds_sheets_binders_and_orders_from_dump_cards(spark, tmp_path):
    tables = make_tables(
        spark,
        tmp_path / "in",
        dump_cards=dump(
            "owls",
            make_raw_card("12", "Owl"),
            make_raw_card("7", "Owlet", prices=["holofoil"]),
        ),
        themes=[{"theme_id": "owls", "title": "Owls"}],
        variant_patches=[
            {
                "patch_id": 1,
                "set_id": "a1",
                "number": "7",
                "sources": [("holofoil", "Tin")],
                "edited_at": day(0),
            }
        ],
        set_aliases=[{"vendor_set_name": "Dunes", "set_id": "a1"}],
        set_codes=[{"set_id": "a1", "set_code": "DUN"}],
    )
    (tmp_path / "export.csv").write_text(
        "set_name,product_name,number_raw\nDunes,Owlet (7),007/020\n"
    )
    output_dir = str(tmp_path / "out")

    def run_cli(*args):
        run_job(
            spark,
            parse_arguments([*args, "--data", tables.folder, "--output", output_dir]),
        )

    run_cli("nest")
    run_cli("sheets", "--stored", output_dir)
    run_cli("binders", "--stored", output_dir, "--pockets", "4")
    run_cli("export-scripts", "--stored", output_dir, "--as-of", "2026-05-25")
    run_cli(
        "orders",
        "--scripts",
        f"{output_dir}/scripts",
        "--vendor-csv",
        str(tmp_path / "export.csv"),
    )
    run_cli("query", "theme_totals")

    assert [
        row[2:] for row in to_sorted_tuples(spark.read.parquet(f"{output_dir}/sheets"))
    ] == [
        ("title", "Owls"),
        ("subtitle", ""),
        ("description", ""),
        ("stat", "2 cards across 1 sets"),
        ("toc", "Set a1 (2001, 2)"),
        ("set", "Set a1"),
        ("caption", "2 cards   |   Released 2001-02-03   |   Series: Lantern"),
        ("columns", "#|Card|Rarity|Regular|Holo"),
        ("card", "7|Owlet||—|□"),
        ("card", "12|Owl||□|—"),
        ("note", "Holo (#7 Owlet): Tin"),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/pockets"), "pocket_no", "name"
    ) == [(1, "Owlet"), (2, "Owl"), (3, None), (4, None)]
    assert (
        read_theme_file(tmp_path / "out" / "lists", "owls")
        == b"1 Owlet (7) [DUN] 007/020\r\n1 Owl [DUN] 12\r\n"
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/theme_totals"), "theme_id", "total_cards"
    ) == [("owls", 2)]


def test_publishes_dump_directory_and_rerun_overwrites_only_input_themes(
    spark, tmp_path
):
    manual_set = {
        "id": "m1",
        "name": "Tin",
        "release_date": "2020/01/01",
        "cards": [{"num": "1", "name": "Tin Owl"}],
    }
    tables = make_tables(
        spark,
        tmp_path / "in",
        themes=[{"theme_id": "owls", "manual_sets": [manual_set]}],
    )
    output_dir = tmp_path / "out"

    def run_cli(*args):
        run_job(
            spark,
            parse_arguments(
                [*args, "--data", tables.folder, "--output", str(output_dir)]
            ),
        )

    def publish(dir_name, **dumps):
        (tmp_path / dir_name).mkdir()
        for theme_id, cards in dumps.items():
            (tmp_path / dir_name / f"{theme_id}.json").write_text(
                json.dumps({"data": cards})
            )
        run_cli(
            "publish", "--dumps", str(tmp_path / dir_name), "--market-field", "shop"
        )

    def read_published(name, condition, *columns):
        return to_sorted_tuples(
            published_table(spark, str(output_dir), name).read().filter(condition),
            "theme_id",
            *columns,
        )

    owl_card = {
        "number": "7",
        "name": 'Owl "A"',
        "set": {"id": "a1"},
        "shop": {"prices": {"holofoil": 1}},
    }
    publish(
        "first",
        owls=[owl_card, {"number": "8", "name": "Owlet", "set": {"id": "a1"}}],
        oxen=[{"name": "Ox"}],
    )
    assert to_sorted_tuples(
        spark.read.parquet(str(output_dir / "report")), "theme_id", "fallback_share"
    ) == [("owls", 0.5), ("oxen", 1.0)]
    publish("second", oxen=[], broken=None)

    assert read_published("sheets", "kind = 'stat'", "content") == [
        ("owls", "2 cards across 2 sets"),
        ("oxen", "0 cards across 0 sets"),
    ]
    assert read_published("pockets", "seq > 0", "seq", "name") == [
        ("owls", 1, 'Owl "A"'),
        ("owls", 2, "Owlet"),
        ("owls", 3, "Tin Owl"),
    ]
    assert read_published("pages", "true", "page_no") == [("owls", 1)]
    assert (
        read_theme_file(output_dir / "lists", "owls")
        == b'1 Owl "A" [??a1] 7\r\n1 Owlet [??a1] 8\r\n1 Tin Owl [??m1] 1\r\n'
    )
    assert read_theme_file(output_dir / "lists", "oxen") == b""
    assert (
        b"totalCards: 2," in (output_dir / "scripts/theme_id=owls/data.js").read_bytes()
    )
    run_cli("binders", "--stored", str(output_dir))
    assert spark.read.parquet(str(output_dir / "pockets")).count() == 9
