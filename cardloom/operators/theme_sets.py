"""Helpers that treat themes as sets of cards, shared by the overlap, similarity and cover operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import Groups, row_number
from cardloom.workspace import checkpointed, staged


def build_memberships(cards: DataFrame) -> DataFrame:
    """Return the distinct ``theme_id`` and ``card`` pairs in projected dump cards, checkpointed for reuse."""
    # The length prefix prevents key collisions, such as set "a1", card "2" with set "a", card "12".
    card_key = F.concat(F.length("set_key"), F.lit(":"), "set_key", "number_text")
    return checkpointed(cards.select("theme_id", card_key.alias("card")).distinct())


def twins(memberships: DataFrame) -> DataFrame:
    """Return each theme's ``size`` and canonical id (``twin``): the smallest id with identical cards, possibly its own.

    Results for the canonical theme apply to all its duplicates, so a large group costs no more than one theme.
    Card sets are compared by an order-independent 128-bit fingerprint, which avoids sorting.
    """
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(seed), "card")).alias(f"half_{seed}")
        for seed in (1, 2)
    ]
    fingerprint_cols = ["size", "half_1", "half_2"]
    fingerprints = memberships.groupBy("theme_id").agg(
        F.count("*").alias("size"), *hash_halves
    )
    canonical_ids = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("theme_id").alias("twin")
    )
    return staged(
        skew_safe_join(fingerprints, canonical_ids, fingerprint_cols).select(
            "theme_id", "twin", "size"
        )
    )


def deduplicate_identical_themes(
    memberships: DataFrame, canonical_mapping: DataFrame
) -> DataFrame:
    """Keep only the memberships of canonical themes and add each theme's ``size``."""
    return skew_safe_join(
        memberships,
        canonical_mapping.filter("theme_id = twin").drop("twin"),
        ["theme_id"],
        "inner",
    )


def rank_cards_by_frequency(memberships: DataFrame, theme_groups: Groups) -> DataFrame:
    """Rank each theme's cards (``place``) in a global order, ascending by the number of themes that contain them."""
    card_frequencies = memberships.groupBy("card").agg(F.count("*").alias("holders"))
    return theme_groups.scan(
        skew_safe_join(memberships, card_frequencies, ["card"]),
        ["holders", "card"],
        place=row_number(),
    )
