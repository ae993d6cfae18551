"""Impute missing catalog fields: variants, rarity and illustrator.

Each model uses the latest record for every card, and no voting context includes the target field.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.cards import UNNUMBERED_SORT_VALUE, number_prefix, sort_number
from cardloom.functions.text import (
    join_with_commas,
    first_word,
    folded,
    null_if_empty,
    integer_divide,
)
from cardloom.functions.vocabulary import Vocabulary
from cardloom.learning.votes import VotingContext, predict_by_vote
from cardloom.operators.cards import project_cards
from cardloom.operators.catalog import get_latest_records
from cardloom.operators.variants import fallback


def build_card_features(records: DataFrame) -> DataFrame:
    """Return one projected row per card, with the feature columns used by the voting contexts."""
    latest_records = get_latest_records(
        records,
        "number",
        "name",
        "rarity",
        "artist",
        "evolves_from",
        "card_set",
        "market",
    )
    name = F.trim(F.lower("name"))
    return project_cards(latest_records).withColumns(
        {
            "whole_name": name,
            "leading_word": first_word(name),
            "name_ending": F.regexp_extract(name, r"[ -]([^ -]+)$", 1),
            "parent": null_if_empty(F.trim(folded("evolves_from"))),
            "evolved": F.length(F.trim(folded("evolves_from"))) > 0,
            "era": F.lower("series"),
            "set_kind": F.substring_index(F.lower("set_name"), " ", -1),
            "prefix": number_prefix("number"),
            "position": F.nullif(sort_number("number"), F.lit(UNNUMBERED_SORT_VALUE)),
        }
    )


def learn_variants(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Predict each card's variants, training on cards with prices. ``by_rule`` holds the rule-based fallback."""
    cards = build_card_features(records).withColumns(
        {
            "listed": null_if_empty(
                join_with_commas(
                    F.sort_array(
                        F.array_distinct(vocabulary.known_spellings("price_keys"))
                    )
                )
            ),
            "by_rule": fallback()["variant"],
        }
    )
    contexts = [
        VotingContext(1.0, ["set_key", "rarity"]),
        VotingContext(1.0, ["era", "rarity"]),
        VotingContext(0.2, ["set_key", "prefix", "name_ending", "evolved"]),
        VotingContext(0.2, ["era", "whole_name"]),
        VotingContext(0.1, ["rarity"]),
    ]
    predictions = predict_by_vote(cards, ["card_id", "by_rule"], "listed", contexts)
    return predictions.withColumn("predicted", F.ifnull("predicted", "by_rule"))


def evaluate_variant_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row comparing model accuracy with the rule-based baseline on labeled cards."""
    return predictions.dropna(subset="listed").agg(
        F.count("*").alias("labeled_cards"),
        F.avg((F.col("predicted") == F.col("listed")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("by_rule") == F.col("listed")).cast("int")).alias("rule_accuracy"),
    )


def predict_rarity(records: DataFrame) -> DataFrame:
    """Predict each card's rarity, mainly from its printings, name and evolution stage."""
    cards = build_card_features(records).withColumns(
        {
            "rarity": null_if_empty("rarity"),
            "prints": F.lower(join_with_commas("price_keys")),
        }
    )
    contexts = [
        VotingContext(1.5, ["whole_name", "prints"]),
        VotingContext(0.5, ["whole_name"]),
        VotingContext(0.5, ["parent", "prints"]),
        VotingContext(1.0, ["prints", F.col("prefix") != "", "name_ending", "evolved"]),
        VotingContext(1.0, ["set_key", "prefix", "prints"]),
        VotingContext(0.5, ["prints", "set_kind", "evolved"]),
        VotingContext(0.5, ["set_key"]),
    ]
    return predict_by_vote(cards, ["card_id"], "rarity", contexts)


def attribute_illustrators(records: DataFrame) -> DataFrame:
    """Predict each card's illustrator. Consecutive cards and cards of the same creature tend to share one."""
    artist = null_if_empty(F.trim(folded("artist")))
    cards = build_card_features(records).withColumn(
        "credited", F.when(~artist.contains("/"), artist)
    )

    def build_window_contexts(weight: float, width: int) -> list[VotingContext]:
        """Build voting contexts covering every sliding window of ``width`` consecutive card numbers."""
        buckets = (
            integer_divide(F.col("position") + offset, width) for offset in range(width)
        )
        return [
            VotingContext(weight, ["set_key", "prefix", bucket]) for bucket in buckets
        ]

    contexts = [
        *build_window_contexts(1.0, 2),
        *build_window_contexts(0.5, 3),
        VotingContext(1.5, ["whole_name"]),
        VotingContext(1.0, ["leading_word"]),
        VotingContext(1.0, ["parent"]),
    ]
    return predict_by_vote(cards, ["card_id"], "credited", contexts)
