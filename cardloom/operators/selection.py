"""Select each theme's cards from the catalog using the theme's rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import matching_condition_names, fold_case
from cardloom.operators.joins import skew_safe_join, substring_join
from cardloom.workspace import staged

# A rule matches on a substring of the name, the full artist credit, the set id, or the set id and card number.
RULE_KINDS = ("artist", "card", "name", "set")

_RULE_MATCH_KEY = ["kind", "value", "card_number"]


def theme_rules(themes: DataFrame) -> DataFrame:
    """Return the distinct valid rules, lowercased. ``card_number`` is empty except in single-card rules."""
    rules = themes.select("theme_id", F.inline("rules"))
    return (
        rules.filter(F.col("kind").isin(*RULE_KINDS) & (F.length("value") > 0))
        .select(
            "theme_id",
            "kind",
            F.when(F.col("kind") == "name", fold_case("value"))
            .otherwise(F.lower("value"))
            .alias("value"),
            F.when(F.col("kind") == "card", F.lower("number"))
            .otherwise("")
            .alias("card_number"),
        )
        .distinct()
    )


def match_theme_rules(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per record, ``theme_id`` and ``kind`` of matching rule.

    ``records`` must have ``name``, ``artist``, ``set_id`` and ``number``. The number of rules grows with the
    number of themes, so they are not evaluated one by one. Name rules are first resolved to the full names
    that contain them, after which all four kinds are matched in a single equi-join.
    """
    is_name_rule = F.col("kind") == "name"
    names = records.select(fold_case("name").alias("whole_name")).distinct()
    resolved_name_rules = (
        substring_join(names, "whole_name", rules.filter(is_name_rule), "value")
        .select("theme_id", "kind", F.col("whole_name").alias("value"), "card_number")
        .distinct()
    )
    empty_number = F.lit("")
    match_keys = F.array(
        *(
            F.struct(
                F.lit(kind).alias("kind"),
                value.alias("value"),
                number.alias("card_number"),
            )
            for kind, value, number in (
                ("artist", F.lower("artist"), empty_number),
                ("card", F.lower("set_id"), F.lower("number")),
                ("name", fold_case("name"), empty_number),
                ("set", F.lower("set_id"), empty_number),
            )
        )
    )
    exact_rules = staged(rules.filter(~is_name_rule).unionByName(resolved_name_rules))
    return skew_safe_join(
        records.select("*", F.inline(match_keys)), exact_rules, _RULE_MATCH_KEY, "inner"
    ).drop("value", "card_number")


def select_theme_cards(catalog: DataFrame, themes: DataFrame) -> DataFrame:
    """Return each theme's cards and the ``kinds`` of rule they matched. ``catalog`` must have one row per ``card_id``."""
    matched_kinds = matching_condition_names(
        **{kind: F.bool_or(F.col("kind") == kind) for kind in RULE_KINDS}
    )
    return (
        match_theme_rules(catalog, theme_rules(themes))
        .groupBy("theme_id", "card_id", "set_id", "number", "name")
        .agg(F.array_join(matched_kinds, ",").alias("kinds"))
    )
