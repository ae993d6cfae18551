import datetime
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardloom.operators.documents import (
    explode_stored_cards,
    build_theme_covers,
    normalize_stored_sets,
)
from cardloom.plans.checklists import export_scripts
from cardloom.plans.ingest import load_script_cards
from cardloom.sources.script_reader import ParsedScripts, parse_card_lines
from cardloom.sources.tables import Tables
from cardloom.sources.text_files import read_theme_lines
from tests.support import make_df, make_script_lines, read_theme_file, to_sorted_tuples

AS_OF = datetime.date(2026, 5, 25)

SCRIPT = r"""// Generated checklist. Hand edits are lost when it is generated again.
// Generated: 2026-05-25
window.CHECKLIST = {
  title: "Owls",
  subtitle: "",
  description: "Two\nlines",
  totalCards: 2,
  footnotes: [
    "One",
    ""
  ],
  sets: [
  {
    name: "Dunes",
    series: "Lantern",
    releaseDate: "2001/02/03",
    symbol: "../symbols/a1.png",
    variants: [
      { key: "normal", label: "Regular" },
      { key: "holofoil", label: "Holo" }
    ],
    cards: [
      { num: "7", name: "Owl \"δ\" \\", rarity: "", variants: ["normal","holofoil"] },
      { num: "8", name: "Owl, }", rarity: "Rare", variants: [] }
    ],
    notes: [
      "Holo (#7): Box"
    ]
  },
  {
    name: "Empty",
    series: "",
    releaseDate: "",
    symbol: "",
    variants: [
    ],
    cards: [
    ]
  }
  ],
  errata: [
    { setName: "Dunes", num: "9", name: "Owl", note: "Jumbo" }
  ]
};
"""


def test_script_import_export_round_trip_is_lossless(spark, tmp_path):
    (tmp_path / "in" / "owls + é%").mkdir(parents=True)
    (tmp_path / "in" / "owls + é%" / "data.js").write_text(
        SCRIPT, encoding="utf-8", newline="\r\n"
    )
    (tmp_path / "in" / "owls + é%" / "page.html").write_text("<html>")
    scripts = ParsedScripts(read_theme_lines(spark, str(tmp_path / "in")))
    export_scripts(scripts.sets(), scripts.covers(), str(tmp_path), AS_OF)
    assert read_theme_file(tmp_path / "scripts", "owls + é%25") == SCRIPT.encode()

    other_sets_df = make_df(
        spark, "checklist_sets", [{"theme_id": "other", "set_pos": 1}]
    )
    export_scripts(other_sets_df, make_df(spark, "themes", []), str(tmp_path), AS_OF)
    assert read_theme_file(tmp_path / "scripts", "owls + é%25") == SCRIPT.encode()
    assert read_theme_file(tmp_path / "scripts", "other").endswith(b"  }\n  ]\n};\n")


def test_exported_script_is_readable_after_manual_edit(spark, tmp_path):
    sets_df = make_df(
        spark,
        "checklist_sets",
        [{"theme_id": "t", "set_pos": 1, "cards": [{"name": "Owl"}]}],
    )
    export_scripts(sets_df, make_df(spark, "themes", []), str(tmp_path), AS_OF)
    (script_path,) = tmp_path.glob("scripts/theme_id=t/*")
    script_path.write_text(script_path.read_text().replace("Owl", "Owlet"))
    assert to_sorted_tuples(
        parse_card_lines(read_theme_lines(spark, str(tmp_path / "scripts"))), "name"
    ) == [("Owlet",)]


def test_edge_case_checklists_round_trip_across_input_splits(
    skewed_spark, awkward_dir, tmp_path
):
    tables = Tables(skewed_spark, awkward_dir)
    export_scripts(tables["checklist_sets"], tables["themes"], str(tmp_path), AS_OF)
    assert [file.name for file in tmp_path.glob("scripts/theme_id=hot/*")] == [
        "data.js"
    ]
    read_session = skewed_spark.newSession()
    read_session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    scripts = ParsedScripts(read_theme_lines(read_session, str(tmp_path / "scripts")))

    def collect_normalized_rows(checklist_sets_df, themes_df):
        set_no = F.row_number().over(Window.partitionBy("theme_id").orderBy("set_pos"))
        sets_df = normalize_stored_sets(checklist_sets_df.withColumn("set_pos", set_no))
        dfs = (
            sets_df.drop("cards"),
            explode_stored_cards(sets_df),
            build_theme_covers(sets_df, themes_df),
        )
        return [
            sorted(row.replace("\\r", "") for row in df.toJSON().collect())
            for df in dfs
        ]

    assert collect_normalized_rows(
        scripts.sets(), scripts.covers()
    ) == collect_normalized_rows(tables["checklist_sets"], tables["themes"])


def test_truncated_scripts_are_quarantined_and_missing_fields_are_not_inherited(
    spark, tmp_path
):
    long_title = 'a "quoted" \\ word ' * 50_000
    missing_series_script = SCRIPT.replace('    series: "",\n', "").replace(
        '"Owls"', json.dumps(long_title)
    )
    missing_series_script = missing_series_script.replace(
        "cards: [\n    ]", 'cards: [\n\t{num:"1",name:"Ox",rarity:"",variants:[]}\n]'
    )
    truncated_script = SCRIPT[: SCRIPT.index("Rare")]
    lines_df = make_df(
        spark,
        "checklist_lines",
        make_script_lines("whole", missing_series_script)
        + make_script_lines("cut", truncated_script),
    )

    cards_df = load_script_cards(lines_df, str(tmp_path))

    assert to_sorted_tuples(
        cards_df, "theme_id", "set_no", "card_pos", "series", "name"
    ) == [
        ("whole", 1, 1, "Lantern", 'Owl "δ" \\'),
        ("whole", 1, 2, "Lantern", "Owl, }"),
        ("whole", 2, 1, None, "Ox"),
    ]
    assert cards_df.first().title == long_title
    quarantined = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "quarantine")), "line_no", "line"
    )
    assert "\n".join(line for _, line in quarantined) == truncated_script


def test_set_parsing_partitions_scale_with_line_count(spark, monkeypatch):
    monkeypatch.setattr("cardloom.sources.script_reader._LINES_PER_TASK", 50)
    lines_df = make_df(
        spark,
        "checklist_lines",
        make_script_lines("long", '{\nname: "Dunes",\n},\n' * 500 + "};"),
    )
    partition_sizes = to_sorted_tuples(
        ParsedScripts(lines_df)
        .sets()
        .localCheckpoint()
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert (
        len(partition_sizes) == 20 and sum(size for (size,) in partition_sizes) == 500
    )


def test_set_field_lookup_does_not_sort_card_lines(spark, monkeypatch):
    shuffled_row_counts = []
    monkeypatch.setattr(
        "cardloom.sources.script_reader._spread",
        lambda df: shuffled_row_counts.append(df.count()) or df,
    )
    card_line = '{ num: "1", name: "Owlet", rarity: "", variants: [] },\n'
    lines_df = make_df(
        spark,
        "checklist_lines",
        make_script_lines("long", "{\n" + card_line * 200 + 'name: "Dunes"\n}\n};'),
    )
    cards = to_sorted_tuples(
        ParsedScripts(lines_df).cards(), "card_pos", "set_name", "title"
    )
    assert cards == [(position, "Dunes", None) for position in range(1, 201)]
    assert shuffled_row_counts == [2]
