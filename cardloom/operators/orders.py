"""Bulk-order lines for the vendor, and reports on issues that need manual correction.

The operators take cards with ``theme_id``, ``set_id``, ``number`` and ``name``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.products import order_line
from cardloom.functions.text import format_template, or_empty, zero_if_null
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.matching import (
    match_products,
    with_set_key,
    find_unmatched_cards,
)
from cardloom.operators.scans import top_n_per_group
from cardloom.workspace import checkpointed

# Templates for the missing set code placeholder and for an unmatched card's report line.
UNKNOWN_CODE_FORMAT = "??%s"
UNMATCHED_FORMAT = "%s   (set %s, no CSV match)"


def deduplicate_set_codes(set_codes: DataFrame) -> DataFrame:
    """Return one ``set_code`` per ``set_key``. If manually maintained codes conflict, keep the smallest."""
    valid_codes = set_codes.filter(F.length("set_code") > 0)
    return valid_codes.groupBy(F.lower("set_id").alias("set_key")).agg(
        F.min("set_code").alias("set_code")
    )


def attach_set_codes(cards: DataFrame, set_codes: DataFrame) -> DataFrame:
    """Add ``set_code`` and ``has_code``. Sets may share a code, so it is not a unique key for a set."""
    cards_with_codes = skew_safe_join(
        with_set_key(cards), deduplicate_set_codes(set_codes), ["set_key"]
    )
    return cards_with_codes.withColumn("has_code", F.isnotnull("set_code")).withColumn(
        "set_code",
        F.ifnull("set_code", format_template(UNKNOWN_CODE_FORMAT, or_empty("set_id"))),
    )


def format_order_lines(matches: DataFrame) -> DataFrame:
    """Add an ``order_line`` with a quantity of one."""
    return matches.withColumn(
        "order_line", order_line(F.lit(1), "product_name", "set_code", "number_raw")
    )


def order_lines(
    cards: DataFrame, products: DataFrame, set_codes: DataFrame
) -> DataFrame:
    """Build exactly one order line per card, using the vendor's product name and number for matched cards."""
    return format_order_lines(
        match_products(attach_set_codes(cards, set_codes), products)
    )


def unmatched_cards(
    cards: DataFrame, products: DataFrame, set_codes: DataFrame
) -> DataFrame:
    """Return the cards with no matching product, each with a ``reason`` and a ``report_line``."""
    unmatched = attach_set_codes(
        find_unmatched_cards(with_set_key(cards), products), set_codes
    )
    fallbacks = unmatched.withColumns(
        {"product_name": F.col("name"), "number_raw": F.col("number")}
    )
    return explain_fallbacks(format_order_lines(fallbacks), products)


def explain_fallbacks(fallbacks: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``reason`` and ``report_line`` to order lines that have no matching product."""
    listed_sets = (
        products.select("set_key").distinct().withColumn("set_listed", F.lit(True))
    )
    reason = (
        F.when(F.isnull("set_key"), "no_set")
        .when(F.isnull("set_listed"), "set_not_listed")
        .otherwise("number_not_listed")
    )
    report_line = format_template(UNMATCHED_FORMAT, "order_line", or_empty("set_id"))
    with_reasons = skew_safe_join(fallbacks, listed_sets, ["set_key"]).withColumns(
        {"reason": reason, "report_line": report_line}
    )
    return with_reasons.drop("set_listed")


def unmapped_sets(cards_with_codes: DataFrame) -> DataFrame:
    """Count cards per theme and set for sets with no order code. Expects the output of ``attach_set_codes``."""
    unmapped_cards = with_set_key(cards_with_codes.filter("NOT has_code")).dropna(
        subset="set_key"
    )
    return unmapped_cards.groupBy("theme_id", "set_key").agg(
        F.count("*").alias("card_count")
    )


def summarize_matches(matches: DataFrame, themes: DataFrame) -> DataFrame:
    """Count lines, matches and fallbacks for each theme in ``themes``, including themes with no cards."""
    counts = matches.groupBy("theme_id").agg(
        F.count("*").alias("line_count"), F.count_if("matched").alias("matched")
    )
    line_count = zero_if_null("line_count")
    matched_count = zero_if_null("matched")
    return (
        themes.select("theme_id")
        .distinct()
        .join(counts, "theme_id", "left")
        .select(
            "theme_id",
            line_count.alias("line_count"),
            matched_count.alias("matched"),
            (line_count - matched_count).alias("fallbacks"),
            F.try_divide(matched_count, line_count).alias("match_rate"),
        )
    )


def consolidate_order_lines(lines: DataFrame) -> DataFrame:
    """Aggregate order lines across all themes into one line per product, with its total quantity."""
    product_key = [
        or_empty("set_key").alias("set_key"),
        "product_name",
        F.col("number_raw").alias("number_text"),
    ]
    totals = lines.groupBy(*product_key).agg(
        F.count("*").alias("quantity"),
        F.count_distinct("theme_id").alias("theme_count"),
        F.min("set_code").alias("set_code"),
    )
    line = order_line("quantity", "product_name", "set_code", "number_text")
    return totals.withColumn("order_line", line).drop("set_code")


def sample_matches_for_review(
    matches: DataFrame, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of dump card matches for manual review: ``per_stratum`` rows per series and outcome.

    Rows are selected by a hash of their key, so the sample does not depend on row order or partitioning.
    """
    outcome = (
        F.when(~F.col("matched"), "unmatched")
        .when(~F.col("name_agrees"), "name_differs")
        .when(F.col("candidates") > 1, "contested")
        .otherwise("clear")
    )
    match_outcomes = checkpointed(
        matches.select(
            "theme_id",
            "src_pos",
            "series",
            outcome.alias("outcome"),
            "name",
            "product_name",
        )
    )
    stratum_cols = ["series", "outcome"]
    sample_order = [
        F.xxhash64(F.lit(seed), "theme_id", "src_pos"),
        "theme_id",
        "src_pos",
    ]
    stratum_sizes = match_outcomes.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    sample = top_n_per_group(
        match_outcomes, stratum_cols, sample_order, per_stratum, "draw"
    ).join(stratum_sizes, stratum_cols)
    return sample.select(
        "theme_id", "src_pos", *stratum_cols, "stratum_size", "name", "product_name"
    )
