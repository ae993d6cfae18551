"""Infer the selection rules of a downloaded theme and find the cards it is missing.

Dumps arrive filtered with no record of the filter, so every name, illustrator and set in the catalog is a candidate
rule. Themes are joined to rules only through the cards they hold, and a rule is expanded to its cards only for themes
that hold most of them. The cost therefore scales with the holdings rather than the cross product of themes and rules.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import folded, integer_divide, fold_case
from cardloom.operators.cards import CARD_KEY
from cardloom.operators.catalog import get_latest_records
from cardloom.operators.joins import skew_safe_join, substring_join
from cardloom.operators.scans import Groups, first_row_per_group, row_number
from cardloom.workspace import run_concurrently, staged

RULE_KEY = ["rule_kind", "rule_value"]
_CARD_COLUMNS = ["card_id", "set_id", "number", "name"]


@dataclass(frozen=True)
class ThemeGaps:
    """Each theme's cards (``holdings``), each rule's matching cards (``selected``) and inferred rules (``followed``).

    ``followed`` has one row per theme and rule, with the rule's total (``rule_cards``) and ``held_cards`` counts.
    """

    holdings: DataFrame
    selected: DataFrame
    followed: DataFrame

    @classmethod
    def of(
        cls,
        dumps: DataFrame,
        records: DataFrame,
        themes: DataFrame,
        min_cards: int = 5,
        min_share: float = 0.8,
    ) -> "ThemeGaps":
        """Infer the rules for which a theme holds at least ``min_cards`` and ``min_share`` of the matching cards.

        A theme holds a current catalog card if its dump or its manual sets contain that set id and number.
        """
        holdings, rule_matches = run_concurrently(
            dumps.sparkSession,
            lambda: staged(_get_theme_card_keys(dumps, themes)),
            lambda: staged(_match_candidate_rules(records, min_cards)),
        )
        # Pre-aggregate cards with the same set and number to avoid fan-out in the join with the holdings.
        card_counts = rule_matches.groupBy(*CARD_KEY, *RULE_KEY, "rule_cards").count()
        grouped_holdings = skew_safe_join(
            holdings, card_counts, CARD_KEY, "inner"
        ).groupBy("theme_id", *RULE_KEY, "rule_cards")
        min_ratio = Fraction(str(min_share))
        held_count = F.col("held_cards")
        meets_thresholds = (held_count >= min_cards) & (
            held_count * min_ratio.denominator
            >= F.col("rule_cards") * min_ratio.numerator
        )
        return cls(
            holdings,
            rule_matches,
            staged(
                grouped_holdings.agg(F.sum("count").alias("held_cards")).filter(
                    meets_thresholds
                )
            ),
        )

    def missing_cards(self) -> DataFrame:
        """Return the cards a theme lacks under its inferred rules, each with the rule that has the most held cards."""
        expected_cards = skew_safe_join(
            self.followed.filter("held_cards < rule_cards"),
            self.selected.drop("rule_cards"),
            RULE_KEY,
            "inner",
        )
        missing = skew_safe_join(
            expected_cards, self.holdings, ["theme_id", *CARD_KEY], "left_anti"
        )
        best_matches = first_row_per_group(
            missing.drop(*CARD_KEY),
            ["theme_id", "card_id"],
            [-F.col("held_cards"), *RULE_KEY],
        )
        return best_matches.select(
            "theme_id", *_CARD_COLUMNS, *RULE_KEY, "held_cards", "rule_cards"
        )

    def rule_lists(self) -> DataFrame:
        """Return the inferred ``rules`` in the ``themes`` table's schema. A skewed theme's rules span multiple rows."""
        theme_groups = Groups.of(self.followed, "theme_id")
        rule = F.struct(*RULE_KEY, F.lit(None)).cast(
            "STRUCT<kind: STRING, value: STRING, number: STRING>"
        )
        return (
            theme_groups.scan(self.followed, RULE_KEY, rule_no=row_number())
            .groupBy(
                "theme_id", integer_divide(F.col("rule_no") - 1, theme_groups.limit)
            )
            .agg(F.sort_array(F.collect_list(rule)).alias("rules"))
            .select("theme_id", "rules")
        )


def _get_theme_card_keys(dumps: DataFrame, themes: DataFrame) -> DataFrame:
    downloaded_themes = themes.join(
        dumps.select("theme_id").distinct(), "theme_id", "left_semi"
    )
    manual_cards = downloaded_themes.select("theme_id", F.inline("manual_sets")).select(
        "theme_id", "id", F.explode("cards.num")
    )
    cards = dumps.select("theme_id", "card_set.id", "number").union(manual_cards)
    return (
        cards.select("theme_id", folded("id"), folded("number"))
        .toDF("theme_id", *CARD_KEY)
        .distinct()
    )


def _match_candidate_rules(records: DataFrame, min_cards: int) -> DataFrame:
    """Return one row per candidate rule and matching card, for rules that match at least ``min_cards`` cards.

    Cards are counted per attribute value (full name, artist or set). An artist or set rule matches one value, while a
    name rule matches every name that contains it.
    """
    catalog = get_latest_records(
        records.withColumn("set_id", F.col("card_set.id")),
        "set_id",
        "number",
        "name",
        "artist",
    )
    attributes_by_kind = {
        "artist": F.lower("artist"),
        "name": F.lower("name"),
        "set": F.lower("set_id"),
    }
    exploded_attributes = F.explode(
        F.map_from_arrays(
            F.lit(list(attributes_by_kind)), F.array(*attributes_by_kind.values())
        )
    )
    cards = (
        staged(catalog)
        .select(*_CARD_COLUMNS, exploded_attributes.alias("rule_kind", "trait"))
        .filter("trait != ''")
    )
    attribute_counts = staged(cards.groupBy("rule_kind", "trait").count())

    name_counts = attribute_counts.filter("rule_kind = 'name'")
    other_counts = attribute_counts.filter("rule_kind != 'name'")
    name_rules = name_counts.select(
        F.col("trait").alias("rule_value"), fold_case("trait").alias("needle")
    )
    name_matches = substring_join(
        name_counts.withColumn("text", fold_case("trait")), "text", name_rules, "needle"
    )
    rule_attributes = staged(
        other_counts.withColumn("rule_value", F.col("trait")).unionByName(
            name_matches.drop("text", "needle")
        )
    )
    rule_sizes = (
        rule_attributes.groupBy(*RULE_KEY)
        .agg(F.sum("count").alias("rule_cards"))
        .filter(F.col("rule_cards") >= min_cards)
    )
    rule_matches = skew_safe_join(
        cards,
        skew_safe_join(rule_attributes.drop("count"), rule_sizes, RULE_KEY, "inner"),
        ["rule_kind", "trait"],
        "inner",
    )
    return rule_matches.drop("trait").withColumns(
        dict(zip(CARD_KEY, (folded("set_id"), folded("number"))))
    )
