"""Flatten raw cards into the rows that all other operators take as input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.cards import price_keys, release_day, symbol_path
from cardloom.functions.text import folded, or_empty

# Key columns that identify a card, and a set within a theme.
CARD_KEY = ["set_key", "number_text"]
THEME_SET_KEY = ["theme_id", "set_key"]

SET_FIELDS = ["set_id", "set_name", "series", "release_date"]


def project_cards(raw_cards: DataFrame) -> DataFrame:
    """Flatten cards from a dump or the catalog feed, replacing null text fields with empty strings.

    ``card_set`` becomes ``SET_FIELDS`` and ``market`` becomes the sorted array ``price_keys``. ``set_key``
    and ``number_text`` are the lowercased set id and number. Other columns pass through.
    """
    return (
        raw_cards.withColumns(
            {
                "number": or_empty("number"),
                "name": or_empty("name"),
                "rarity": or_empty("rarity"),
                "set_id": or_empty("card_set.id"),
                "set_name": or_empty("card_set.name"),
                "series": or_empty("card_set.series"),
                "release_date": or_empty("card_set.release_date"),
                "set_key": folded("card_set.id"),
                "price_keys": price_keys("market.prices"),
            }
        )
        .withColumn("number_text", F.lower("number"))
        .drop("card_set", "market")
    )


def with_release_and_symbol(cards: DataFrame) -> DataFrame:
    """Add the set's parsed release date (``released``) and icon path (``symbol``)."""
    return cards.withColumns(
        {"released": release_day("release_date"), "symbol": symbol_path("set_id")}
    )
