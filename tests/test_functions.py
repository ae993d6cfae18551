import datetime

import pytest
from pyspark.sql import functions as F

from cardloom.functions import cards, products
from cardloom.functions.text import first_word
from cardloom.functions.vocabulary import DEFAULT_MAX_VARIANTS, Vocabulary


def evaluate(spark, column_fn, inputs) -> dict:
    df = spark.range(1).select(F.explode(F.lit(list(inputs))).alias("text"))
    return dict(df.select("text", column_fn("text")).collect())


def test_sort_number_ignores_prefix_and_sorts_unparseable_values_last(spark):
    expected = {
        "075": 75,
        "067/147": 67,
        "050a": 50,
        "GG04": 4,
        "000": 0,
        "2147483647": 2147483647,
    }
    expected |= dict.fromkeys(["A-1", "/12", "X", "", " 7", "2147483648", "٣"], 999_999)
    assert evaluate(spark, cards.sort_number, expected) == expected


def test_number_key_drops_total_and_padding(spark):
    expected = {
        "067/147": "67",
        "050A/147": "50a",
        "007ab": "007ab",
        "GG04/GG70": "gg04",
        "000": "0",
        "/12": "/12",
        "/12/80": "/12",
        "\u00a0012/042\t": "12",
        "07 / 20": "07 ",
        None: "",
    }
    assert evaluate(spark, cards.number_key, expected) == expected


def test_release_day_accepts_only_valid_dates_in_exact_format(spark):
    expected = {"2024/02/29": datetime.date(2024, 2, 29)}
    expected |= dict.fromkeys(
        [
            "2023/02/29",
            "2024/2/9",
            "2024-02-29",
            "2024/02/29\n",
            "0000/01/01",
            "TBA",
            "",
            None,
        ]
    )
    assert evaluate(spark, cards.release_day, expected) == expected


def test_symbol_set_id_requires_full_path_match(spark):
    expected = {
        "../symbols/Ab1.png": "Ab1",
        "../symbols/a.png.png": "a.png",
        "icons/a1.png": "",
        "../symbols/a1.PNG": "",
    }
    assert evaluate(spark, cards.symbol_set_id, expected) == expected


def test_first_word_splits_on_any_whitespace(spark):
    expected = {
        "Amber Fox": "amber",
        "Élan\u00a0Vital": "élan",
        " Fox": "",
        "Fox-ZX": "fox-zx",
    }
    assert evaluate(spark, first_word, expected) == expected


def test_illustrators_are_split_normalized_and_deduplicated(spark):
    expected = {"Mo Tarn / Ida Vô": ["mo tarn", "ida vô"], "Mo/MO /": ["mo"], None: []}
    assert evaluate(spark, cards.illustrators, expected) == expected


def test_product_names_split_into_name_number_and_tags(spark):
    expected = {
        "Zibbet - 012/080 (Wide Art)": ("Zibbet", "012/080", ["Wide Art"]),
        "Zibbet (12) [Staff]": ("Zibbet", "", ["12", "Staff"]),
        "Zibbet - Lagoon": ("Zibbet - Lagoon", "", []),
        "Zibbet ((a) b)": ("Zibbet ( b)", "", ["a"]),
        "Zibbet (a]": ("Zibbet (a]", "", []),
    }

    def parse_product_name(name):
        return F.struct(
            products.base_name(name),
            products.extract_card_number(name),
            products.extract_name_tags(name),
        )

    assert evaluate(spark, parse_product_name, expected) == expected


def test_contains_any_matches_markers_literally(spark):
    expected = {"A.B": True, "axb": False}
    assert (
        evaluate(spark, lambda name: products.contains_any(name, ["a.b"]), expected)
        == expected
    )
    assert evaluate(spark, lambda name: products.contains_any(name, []), ["x"]) == {
        "x": False
    }


def test_rejects_oversized_vocabulary(spark):
    key = F.col("id").cast("string")
    variant_dim = (
        spark.range(DEFAULT_MAX_VARIANTS + 1)
        .select(key, key, "id")
        .toDF("variant_key", "variant_label", "variant_rank")
    )
    with pytest.raises(ValueError, match="more than"):
        Vocabulary.load(variant_dim)
