"""Match vendor products to cards in the same set using only the product name.

Products that match a card by number form the training data. Candidate pairs come from fuzzy matching
on normalized names. Each pair gets a comparison pattern, and the model is the observed match rate
per pattern. To avoid label leakage, the counts used to score a product exclude its own pairs and
those of any product with the same name in the set.
"""

import unicodedata
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.products import base_name
from cardloom.functions.text import folded
from cardloom.operators.catalog import get_latest_records
from cardloom.operators.joins import edit_distance_join, skew_safe_join
from cardloom.operators.matching import MATCH_KEY, key_by_number
from cardloom.operators.scans import first_row_per_group
from cardloom.workspace import checkpointed, run_concurrently, staged

_MAX_EDIT_DISTANCE = 2
_PRODUCT_NAME_KEY = ["set_key", "product_name"]

# Translation table from accented Latin letters to their unaccented equivalents.
_ACCENTED = "".join(
    c for c in map(chr, range(0xE0, 0x180)) if len(unicodedata.normalize("NFD", c)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def normalize_name(name_col: str) -> Column:
    """Lowercase a base name and strip accents, spaces and punctuation, which vendors often change or drop."""
    lowercased = F.lower(name_col)
    is_ascii = F.length(name_col) == F.octet_length(name_col)
    unaccented = F.when(is_ascii, lowercased).otherwise(
        F.translate(lowercased, _ACCENTED, _UNACCENTED)
    )
    return F.regexp_replace(unaccented, r"[\p{M}\p{P}\p{Z}]+", "")


def learn_product_matcher(records: DataFrame, products: DataFrame) -> DataFrame:
    """Predict the card name for each product in a catalog set. ``known_name`` holds the name matched by number."""
    cards = get_latest_records(
        records.withColumn("set_key", folded("card_set.id")),
        "set_key",
        "number",
        "name",
    )
    cards = checkpointed(key_by_number(cards, "number"))
    card_names = (
        cards.groupBy("set_key", "name")
        .agg(F.count("*").alias("cards"))
        .withColumn("card_base", base_name("name"))
    )
    labels = cards.groupBy(*MATCH_KEY).agg(
        F.min_by("name", "card_id").alias("known_name")
    )
    product_rows = skew_safe_join(
        products.select(*MATCH_KEY, "product_name", "number_raw").distinct(),
        labels,
        MATCH_KEY,
    )
    card_names, product_rows = run_concurrently(
        records.sparkSession,
        partial(
            staged, card_names.withColumn("card_text", normalize_name("card_base"))
        ),
        partial(
            staged,
            product_rows.withColumn("base", base_name("product_name")).withColumn(
                "text", normalize_name("base")
            ),
        ),
    )
    # Fall back to the set's most frequent card name when there is no close match.
    fallback_names = card_names.groupBy("set_key").agg(
        F.min_by("name", F.struct(-F.col("cards"), "name")).alias("commonest")
    )
    predictions = skew_safe_join(
        skew_safe_join(product_rows, fallback_names, ["set_key"], "inner"),
        _select_best_matches(_build_candidate_pairs(product_rows, card_names)),
        _PRODUCT_NAME_KEY,
    )
    return predictions.select(
        *_PRODUCT_NAME_KEY,
        "number_raw",
        "known_name",
        F.ifnull("name", "commonest").alias("predicted_name"),
        F.ifnull("confidence", F.lit(0.0)).alias("confidence"),
    )


def _build_candidate_pairs(product_rows: DataFrame, card_names: DataFrame) -> DataFrame:
    """Join products to card names in the same set on normalized name, falling back to edit distance.

    Return one row per product name and comparison pattern, with the minimum card ``name`` for that pattern.
    ``tries`` counts the pairs from labeled products, and ``hits`` counts the correct ones.
    """
    exact_matches = card_names.select(
        "set_key",
        F.col("card_text").alias("text"),
        "card_text",
        F.lit(0).alias("distance"),
    ).distinct()
    unmatched_products = skew_safe_join(
        product_rows, exact_matches, ["set_key", "text"], "left_anti"
    )
    candidates = exact_matches.unionByName(
        edit_distance_join(
            unmatched_products,
            "text",
            card_names,
            "card_text",
            ["set_key"],
            _MAX_EDIT_DISTANCE,
        )
    )
    product_name = F.col("product_name")
    card_name = F.col("name")
    pattern = F.struct(
        "distance",
        (product_name == card_name).alias("same"),
        product_name.startswith(card_name).alias("starts_alike"),
        F.lower(product_name).contains(F.lower(card_name)).alias("contained"),
        (F.col("card_base") == card_name).alias("plain_card_name"),
        F.least("cards", F.lit(3)).alias("cards"),
    )
    return (
        skew_safe_join(
            product_rows,
            skew_safe_join(candidates, card_names, ["set_key", "card_text"], "inner"),
            ["set_key", "text"],
            "inner",
        )
        .groupBy(*_PRODUCT_NAME_KEY, pattern.alias("pattern"))
        .agg(
            F.min(card_name).alias("name"),
            F.count("known_name").alias("tries"),
            F.count_if(F.col("known_name") == card_name).alias("hits"),
        )
    )


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    """For each product name, select the card ``name`` whose pattern has the highest leave-one-out match rate."""
    pairs = checkpointed(pairs)
    # Safe to broadcast: a pattern is a few flags and small integers, so the model has fewer than 200 rows.
    model = pairs.groupBy("pattern").agg(
        F.sum("tries").alias("all_tries"), F.sum("hits").alias("all_hits")
    )
    # Smooth rare patterns with a prior based on name similarity.
    prior = F.when(F.col("pattern.contained"), 0.9).otherwise(0.3) / (
        1 + F.col("pattern.distance")
    )
    confidence = (F.col("all_hits") - F.col("hits") + prior) / (
        F.col("all_tries") - F.col("tries") + 1
    )
    scored_pairs = pairs.join(F.broadcast(model), "pattern").select(
        *_PRODUCT_NAME_KEY, "name", confidence.alias("confidence")
    )
    return first_row_per_group(
        scored_pairs, _PRODUCT_NAME_KEY, [-F.col("confidence"), "name"]
    )
