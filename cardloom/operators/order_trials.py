"""Validate order lines before submission by simulating how the vendor's form parses them.

The form only receives a line's text. Sets share codes, and a single candidate matches regardless of its name, so a line
that looks valid may be rejected or resolve to a different card.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import first_word, fold_case
from cardloom.operators.joins import skew_safe_join
from cardloom.workspace import run_concurrently, staged

STATUS_OK = "ok"

# Quantity, product, code and number. The code is in the last non-nested brackets that have a space on each side.
_ORDER_LINE_PATTERN = r"(?s)^1 (.*) \[([^\[\]]*)\] (.*)\z"
_ORDER_LINE_FIELDS = ["product_name", "set_code", "number_text"]


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``order_line`` into ``product_name``, ``set_code`` and ``number_text``; all null if it is malformed."""
    is_well_formed = F.col("order_line").rlike(_ORDER_LINE_PATTERN)
    field_exprs = (
        F.when(
            is_well_formed, F.regexp_extract("order_line", _ORDER_LINE_PATTERN, group)
        )
        for group in (1, 2, 3)
    )
    return lines.withColumns(dict(zip(_ORDER_LINE_FIELDS, field_exprs)))


def validate_order_lines(
    lines: DataFrame, products: DataFrame, set_codes: DataFrame
) -> DataFrame:
    """Validate each ``order_line`` against its intended card, identified by ``name`` and ``set_key``.

    Adds the parsed fields, the number of ``offering_sets`` that sell exactly this product and number under this code,
    and the first ``status`` that applies:

    - "malformed": the line does not match the expected format;
    - "unknown_code": no set has the code;
    - "not_sold" or "ambiguous": no set offers the product, or several do;
    - "other_set": the only set that offers it is not the card's set;
    - "other_card": the product name does not contain the first word of the card name;
    - "ok".
    """
    non_null_codes = set_codes.dropna(subset="set_code").select(
        F.lower("set_id").alias("set_key"), "set_code"
    )
    lines, codes = run_concurrently(
        lines.sparkSession,
        lambda: staged(parse_order_lines(lines)),
        lambda: staged(non_null_codes.distinct()),
    )
    known_codes = (
        codes.select("set_code").distinct().withColumn("is_known", F.lit(True))
    )
    offering_set_count = F.zeroifnull("offering_sets")
    status = (
        F.when(F.isnull("set_code"), "malformed")
        .when(F.isnull("is_known"), "unknown_code")
        .when(offering_set_count == 0, "not_sold")
        .when(offering_set_count > 1, "ambiguous")
        .when(~F.equal_null("offering_set", "set_key"), "other_set")
        .when(
            ~F.contains(fold_case("product_name"), fold_case(first_word("name"))),
            "other_card",
        )
        .otherwise(STATUS_OK)
    )
    enriched_lines = skew_safe_join(
        skew_safe_join(lines, known_codes, ["set_code"]),
        _count_offering_sets(lines, products, codes),
        _ORDER_LINE_FIELDS,
    )
    return enriched_lines.withColumns(
        {"offering_sets": offering_set_count, "status": status}
    ).drop("is_known", "offering_set")


def _count_offering_sets(
    lines: DataFrame, products: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the number of offering sets, and the smallest of their keys, for each line the vendor accepts.

    The join fans out a set's products by its codes, so codes are first filtered to those used in ``lines``.
    """
    used_codes = skew_safe_join(
        codes, lines.select("set_code").distinct(), ["set_code"], "left_semi"
    )
    distinct_products = products.select(
        "set_key", "product_name", F.col("number_raw").alias("number_text")
    ).distinct()
    return (
        skew_safe_join(distinct_products, used_codes, ["set_key"], "inner")
        .groupBy(*_ORDER_LINE_FIELDS)
        .agg(
            F.count("*").alias("offering_sets"), F.min("set_key").alias("offering_set")
        )
    )
