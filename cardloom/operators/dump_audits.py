"""Profiling and data quality checks for downloaded cards. All operators take projected dump cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import folded
from cardloom.functions.vocabulary import Vocabulary
from cardloom.operators.cards import CARD_KEY, SET_FIELDS
from cardloom.operators.checklists import group_sets
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.variants import PRICES_RULE
from cardloom.workspace import checkpointed

# Placeholder for a dimension that is rolled up at a report's aggregation level.
ALL_VALUES = "*"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def duplicate_dump_cards(cards: DataFrame) -> DataFrame:
    """Find cards that are duplicated within a dump and flag whether the duplicates have the same content."""
    content_hash = F.xxhash64("name", "rarity", "price_keys")
    return (
        cards.groupBy("theme_id", *CARD_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min("src_pos").alias("first_pos"),
            F.max("src_pos").alias("last_pos"),
            (F.min(content_hash) == F.max(content_hash)).alias("copies_agree"),
        )
        .filter("copies > 1")
    )


def set_field_conflicts(cards: DataFrame) -> DataFrame:
    """Return one row per value of each set field that is inconsistent across the set's cards.

    A checklist prints the values from its first card in the set, so themes can differ (``themes_printing``).
    """
    version_cols = ["set_key", *SET_FIELDS]
    card_versions = cards.select(
        *version_cols, F.lit(1).alias("card_rows"), F.lit(0).alias("themes_printing")
    )
    printed_versions = group_sets(cards).select(*version_cols, F.lit(0), F.lit(1))
    sum_exprs = [F.sum(name).alias(name) for name in ("card_rows", "themes_printing")]
    version_counts = (
        card_versions.union(printed_versions).groupBy(*version_cols).agg(*sum_exprs)
    )

    field_key = ["set_key", "field_name"]
    value_counts = checkpointed(
        version_counts.withColumnsRenamed({"set_id": "id", "set_name": "name"})
        .unpivot(
            ["set_key", "card_rows", "themes_printing"],
            None,
            "field_name",
            "field_value",
        )
        .groupBy(*field_key, "field_value")
        .agg(*sum_exprs)
    )
    most_common_value = F.min_by(
        "field_value", F.struct(-F.col("card_rows"), "field_value")
    )
    conflicting_fields = (
        value_counts.groupBy(*field_key)
        .agg(most_common_value.alias("commonest"), F.count("*").alias("values"))
        .filter("values > 1")
    )
    return skew_safe_join(value_counts, conflicting_fields, field_key, "inner").select(
        *field_key,
        "field_value",
        "card_rows",
        (F.col("field_value") == F.col("commonest")).alias("is_commonest"),
        "themes_printing",
    )


def unknown_variant_keys(cards: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Find price keys missing from the vocabulary. ``stranded_rows`` counts rows with no known key, hence no variant."""
    known_keys = F.transform(vocabulary.key_list, folded)
    return (
        cards.withColumn("keys", F.transform("price_keys", folded))
        .withColumn("price_key", F.explode(F.array_except("keys", known_keys)))
        .groupBy("price_key")
        .agg(
            F.count("*").alias("card_rows"),
            F.count_distinct("theme_id").alias("theme_count"),
            F.count_distinct("set_key").alias("set_count"),
            F.count_if(~F.arrays_overlap("keys", known_keys)).alias("stranded_rows"),
        )
    )


def variant_coverage_report(corrected_cards: DataFrame) -> DataFrame:
    """Report how often variants come from prices, fallback rules and corrections, by series, rarity, both and overall."""
    measures = {
        "card_rows": F.count("*"),
        "fallback_rows": F.count_if(F.col("variant_rule") != PRICES_RULE),
        "patched_rows": F.count_if(F.col("patch_count") > 0),
        "bare_rows": F.count_if(F.size("variants") == 0),
        "printings": F.sum(F.size("variants")),
    }
    # A card appears in many themes. Pre-aggregate per card because the cube expands each input row into four.
    per_card = corrected_cards.groupBy("series", "rarity", *CARD_KEY).agg(
        *(agg_expr.alias(name) for name, agg_expr in measures.items())
    )
    card_rows, *other_measures = (F.sum(name).alias(name) for name in measures)
    level = F.get(
        F.lit(["series_rarity", "series", "rarity", "all"]), F.grouping_id().cast("int")
    )
    cube = per_card.cube("series", "rarity").agg(
        level.alias("level"),
        card_rows,
        F.count_distinct(*CARD_KEY).alias("distinct_cards"),
        *other_measures,
    )
    return cube.select(
        "level",
        _coalesce_rollup_label("series"),
        _coalesce_rollup_label("rarity"),
        *cube.columns[3:],
    )


def approx_distinct_cards(cards: DataFrame) -> DataFrame:
    """Estimate distinct cards, names and themes per series. The overall row merges the per-series HLL sketches."""
    sketch_inputs = {
        "approx_cards": CARD_KEY,
        "approx_names": [F.lower("name")],
        "approx_themes": ["theme_id"],
    }
    sketches = cards.groupBy("series").agg(
        F.count("*").alias("card_rows"),
        *(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS).alias(name)
            for name, columns in sketch_inputs.items()
        ),
    )
    estimates = sketches.rollup("series").agg(
        F.sum("card_rows").alias("card_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )
    level = F.nvl2("series", F.lit("series"), F.lit("all"))
    return estimates.select(
        level.alias("level"),
        _coalesce_rollup_label("series"),
        "card_rows",
        *sketch_inputs,
    )


def frequent_card_names(cards: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find names in at least ``1 / one_in`` of checklist rows. Partial aggregation makes exact counts cheap."""
    counts = cards.groupBy(F.trim(F.lower("name")).alias("name")).agg(
        F.count("*").alias("approx_rows")
    )
    return counts.filter(
        F.col("approx_rows") * one_in >= cards.agg(F.count("*")).scalar()
    )


def _coalesce_rollup_label(col_name: str) -> Column:
    return F.ifnull(col_name, F.lit(ALL_VALUES)).alias(col_name)
