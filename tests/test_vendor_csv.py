import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from cardloom.plans.ingest import load_vendor_export
from cardloom.sources.csv_records import CsvFiles, split_raw_fields, unquoted
from cardloom.sources.tables import InputError
from cardloom.sources.vendor_csv import PRODUCT_COLUMNS, read_vendor_csv
from tests.support import day, mounted, clone_session, to_sorted_tuples

NAMES = [
    " Zibbet ",
    'Owl "the Bold"',
    '"',
    '""',
    "a,b",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    'a\n\n"b"\rc\r',
    "é δ 🌙",
    "#1",
    "",
]


def write_csv(path, rows, line_end="\n", encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_characters_across_splits_and_resolves_columns_by_name(
    spark, tmp_path, line_end
):
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": 50})
    rows = [
        ("number_raw", "extra", "set_name", "product_name"),
        *(("007", "x", "", name) for name in NAMES * 2),
    ]
    products_df = load_vendor_export(
        session, write_csv(tmp_path / "export.csv", rows, line_end), str(tmp_path)
    )
    assert to_sorted_tuples(
        products_df, "product_name", "set_name", "number_raw", "row_count"
    ) == [(name, "", "007", 2) for name in sorted(NAMES)]


def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path):
    rows = [("set_name", "product_name", "number_raw"), ("Dunes", "Ox", "01")]
    products_df = load_vendor_export(
        spark,
        write_csv(tmp_path / "export.csv", rows, "\r\n", "utf-8-sig"),
        str(tmp_path),
    )
    assert to_sorted_tuples(products_df, *rows[0]) == rows[1:]


def test_missing_required_column_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="lacks number_raw"):
        load_vendor_export(
            spark,
            write_csv(
                tmp_path / "export.csv", [("set_name", "product_name"), ("a", "b")]
            ),
            str(tmp_path),
        )


def test_uses_per_file_headers_and_treats_mid_field_quotes_as_literals(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'set_name,product_name,number_raw\nS,Zibbet 6" Jumbo,1\n\nS,"Owl" 7"",2'
    )
    (tmp_path / "b é.csv").write_text(
        'Number_Raw,"a\nnote",pulled_at,"product_name",SET_NAME\n03,,2025-01-01,Ox,T\n'
    )
    (tmp_path / "c.csv").write_text("product_name,set_name,number_raw\n")
    products_df = read_vendor_csv(*mounted(spark, tmp_path))
    assert to_sorted_tuples(products_df, *PRODUCT_COLUMNS) == [
        ("S", 'Owl 7""', "2"),
        ("S", 'Zibbet 6" Jumbo', "1"),
        ("T", "Ox", "03"),
    ]
    assert [pulled_at == day(0) for *_, pulled_at in to_sorted_tuples(products_df)] == [
        False,
        False,
        True,
    ]


def test_only_records_that_cross_a_split_are_shuffled(spark, tmp_path, capsys):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    read_vendor_csv(
        session, write_csv(tmp_path / "export.csv", [PRODUCT_COLUMNS])
    ).explain()
    (shuffle_subplan,) = capsys.readouterr().out.split("Exchange hashpartitioning")[1:]
    assert "NOT is_whole" in shuffle_subplan


def test_directory_without_exports_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="no export"):
        read_vendor_csv(spark, str(tmp_path))


def test_split_parsing_matches_sequential_csv_reader_on_random_input(spark, tmp_path):
    rng = random.Random(0)
    # The suffix closes any unterminated quoted field.
    texts = [
        "".join(rng.choices('"\n,aé', [quote_weight, 6, 6, 8, 1], k=700)) + 'a"\n'
        for quote_weight in (0.3, 2, 9)
    ]
    for file_index, text in enumerate(texts):
        (tmp_path / f"{file_index}.csv").write_text(f"{file_index}\n{text}")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 61,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    session = clone_session(spark, small_split_conf)
    files = CsvFiles.at(session, str(tmp_path))
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")

    records_df = files.records().withColumn(
        "row", F.transform(split_raw_fields("text"), unquoted)
    )
    assert to_sorted_tuples(
        records_df.join(files.outlines(), "file"), "header", "record_no", "row"
    ) == [
        (str(file_index), record_no, row or [""])
        for file_index, text in enumerate(texts)
        for record_no, row in enumerate(csv.reader(io.StringIO(text)), 1)
    ]
    assert files.states.filter("begins_open = 1").count() > 5


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            'set_name,product_name,number_raw\nS,Ox,1\nS,"5 Ox,1\nS,Owl,2\n',
            "record 2 of .* is never closed",
        ),
        (
            "set_name,product_name,number_raw\nS,Ox,1\nS,Ow",
            "record 2 of .* has 2 fields, not 3",
        ),
        ("", "lacks set_name, product_name, number_raw"),
    ],
)
def test_malformed_export_raises_instead_of_dropping_products(
    spark, tmp_path, text, complaint
):
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        load_vendor_export(spark, str(tmp_path / "export.csv"), str(tmp_path))
