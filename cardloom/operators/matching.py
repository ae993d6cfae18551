"""Match cards to vendor products.

A card's candidates are the products with the same set and number. Ranking prefers a product whose
name contains the first word of the card's name, then one that is not a special print, then the one
with the shortest name. There is no similarity threshold: a single candidate matches regardless of its name.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.cards import number_key
from cardloom.functions.products import SPECIAL_MARKERS, contains_any
from cardloom.functions.text import (
    first_word,
    or_empty,
    null_if_empty,
    zero_if_null,
    fold_case,
)
from cardloom.operators.joins import find_skewed_keys, skew_safe_join, substring_join
from cardloom.workspace import checkpointed, is_materialized, staged

MATCH_KEY = ["set_key", "number_key"]
PRODUCT_COLUMNS = ["set_name", "product_name", "number_raw"]


def key_by_number(df: DataFrame, number_col: str) -> DataFrame:
    """Add ``number_key``, the padding-insensitive join key between cards and products."""
    return df.withColumn("number_key", number_key(number_col))


def normalize_vendor_products(vendor_products: DataFrame) -> DataFrame:
    """Replace null text fields with empty strings and add the lowercase set name (``vendor_set``)."""
    normalized = vendor_products.withColumns(
        {name: or_empty(name) for name in PRODUCT_COLUMNS}
    )
    return normalized.withColumn("vendor_set", F.lower("set_name"))


def deduplicate_set_aliases(set_aliases: DataFrame) -> DataFrame:
    """Return one ``set_key`` per ``vendor_set``. If manually maintained aliases conflict, keep the smallest id."""
    valid_aliases = set_aliases.filter(F.length("set_id") > 0)
    return valid_aliases.groupBy(F.lower("vendor_set_name").alias("vendor_set")).agg(
        F.min(F.lower("set_id")).alias("set_key")
    )


def resolve_vendor_sets(
    vendor_products: DataFrame, set_aliases: DataFrame
) -> DataFrame:
    """Add the match key to vendor rows, dropping rows whose set has no alias."""
    resolved = skew_safe_join(
        normalize_vendor_products(vendor_products),
        deduplicate_set_aliases(set_aliases),
        ["vendor_set"],
        "inner",
    )
    return key_by_number(resolved.drop("vendor_set"), "number_raw")


def deduplicate_products(
    vendor_products: DataFrame, set_aliases: DataFrame
) -> DataFrame:
    """Return the distinct products of known sets, with their match keys."""
    resolved = resolve_vendor_sets(vendor_products, set_aliases)
    return key_by_number(
        resolved.select("set_key", *PRODUCT_COLUMNS).distinct(), "number_raw"
    )


def index_products(products: DataFrame) -> DataFrame:
    """Build a human-readable list of candidate product names for each match key."""
    return products.groupBy(*MATCH_KEY).agg(
        F.count("*").alias("candidates"),
        F.array_join(F.sort_array(F.collect_list("product_name")), "|").alias(
            "product_names"
        ),
    )


def product_sort_key(markers: Sequence[str] = SPECIAL_MARKERS) -> Column:
    """Build a struct that sorts regular prints before special prints, then shorter names first."""
    return F.struct(
        contains_any("product_name", markers).alias("special"),
        F.length("product_name").alias("length"),
        "product_name",
        "number_raw",
    )


@dataclass(frozen=True)
class ProductSearch:
    """Finds the top-ranked product for each card's keys, both overall and among those matching the card's name.

    Most keys have only a few products. These are collected into one row per key, so the join neither
    fans out cards nor requires regrouping them. Products with a skewed key are never collected: they are
    matched against the distinct first words of that key's cards with a substring join.
    """

    products: DataFrame
    keys: list[str]
    crowded: DataFrame | None

    @classmethod
    def over(
        cls,
        products: DataFrame,
        sort_key: Column,
        keys: Sequence[str] = tuple(MATCH_KEY),
    ) -> "ProductSearch":
        """Build a search over ``products``, ranked by ascending ``sort_key``, a struct with a ``product_name`` field."""
        candidates = products.select(*keys, sort_key.alias("choice"))
        candidates = (
            candidates if is_materialized(products) else checkpointed(candidates)
        )
        return cls(candidates, list(keys), find_skewed_keys(candidates, keys))

    def search(self, cards: DataFrame) -> DataFrame:
        """Add ``candidates``, ``best`` and ``best_named`` to cards, which must have the key columns and ``name``."""
        cards = cards.withColumn("word", fold_case(first_word("name")))

        def matches_name(candidate: Column) -> Column:
            return F.contains(fold_case(candidate["product_name"]), "word")

        # The first candidate nearly always matches, so check it first to avoid scanning the array.
        best = F.get("choices", 0)
        best_named = F.when(matches_name(best), best).otherwise(
            F.get(F.filter("choices", matches_name), 0)
        )
        matches = skew_safe_join(cards, self._choices(), self.keys).withColumns(
            {
                "candidates": zero_if_null("candidates"),
                "best": best,
                "best_named": best_named,
            }
        )
        if self.crowded is not None:
            matches = skew_safe_join(
                matches, self._named_in_crowds(cards), [*self.keys, "word"]
            )
            matches = matches.withColumn(
                "best_named", F.ifnull("best_named", "from_crowd")
            )
        return matches.drop("word", "choices", "from_crowd")

    def _choices(self) -> DataFrame:
        def aggregate_by_key(products: DataFrame, candidates_agg: Column) -> DataFrame:
            return products.groupBy(*self.keys).agg(
                F.count("*").alias("candidates"), candidates_agg.alias("choices")
            )

        sorted_candidates = F.sort_array(F.collect_list("choice"))
        if self.crowded is None:
            return aggregate_by_key(self.products, sorted_candidates)
        non_skewed_df = aggregate_by_key(
            skew_safe_join(self.products, self.crowded, self.keys, "left_anti"),
            sorted_candidates,
        )
        return non_skewed_df.unionByName(
            aggregate_by_key(self._in_crowds(self.products), F.array(F.min("choice")))
        )

    def _named_in_crowds(self, cards: DataFrame) -> DataFrame:
        first_words = self._in_crowds(cards).select(*self.keys, "word").distinct()
        product_names = self._in_crowds(self.products).withColumn(
            "text", fold_case("choice.product_name")
        )
        matches = substring_join(
            product_names, "text", staged(first_words), "word", self.keys
        )
        return staged(
            matches.groupBy(*self.keys, "word").agg(F.min("choice").alias("from_crowd"))
        )

    def _in_crowds(self, df: DataFrame) -> DataFrame:
        return skew_safe_join(df, self.crowded, self.keys, "left_semi")


def match_products(
    cards: DataFrame, products: DataFrame, markers: Sequence[str] = SPECIAL_MARKERS
) -> DataFrame:
    """Match each card (``set_key``, ``number``, ``name``) to its best product, falling back to its own name and number.

    Adds ``matched``, ``candidates``, ``product_name``, ``number_raw`` and, for matched cards, ``name_agrees``.
    """
    search_results = ProductSearch.over(products, product_sort_key(markers)).search(
        key_by_number(cards, "number")
    )
    best_match = F.ifnull("best_named", "best")
    is_matched = F.isnotnull("best")
    return search_results.withColumns(
        {
            "matched": is_matched,
            "product_name": F.ifnull(best_match["product_name"], "name"),
            "number_raw": F.ifnull(best_match["number_raw"], "number"),
            "name_agrees": F.when(is_matched, F.isnotnull("best_named")),
        }
    ).drop("best", "best_named")


def flag_matched_cards(cards: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``matched`` flag only, which is cheaper than selecting the best product."""
    product_keys = (
        products.select(*MATCH_KEY).distinct().withColumn("matched", F.lit(True))
    )
    return skew_safe_join(
        key_by_number(cards, "number"), product_keys, MATCH_KEY
    ).withColumn("matched", F.isnotnull("matched"))


def find_unmatched_cards(cards: DataFrame, products: DataFrame) -> DataFrame:
    """Return the cards that have no candidate product."""
    return skew_safe_join(
        key_by_number(cards, "number"),
        products.select(*MATCH_KEY).distinct(),
        MATCH_KEY,
        "left_anti",
    )


def with_set_key(cards: DataFrame) -> DataFrame:
    """Add the lowercase ``set_id`` as ``set_key``. Cards without a set get a null key, which never matches."""
    return cards.withColumn("set_key", F.lower(null_if_empty("set_id")))
