"""Stored checklist format: one row per set, with nested columns, cards and notes.

No row holds more than one set. Theme-level text is stored in a separate row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.cards import symbol_set_id
from cardloom.functions.text import (
    entries,
    array_size_or_zero,
    to_one_based,
    or_empty,
    zero_if_null,
    texts,
)
from cardloom.functions.wording import format_erratum_heading
from cardloom.operators.cards import THEME_SET_KEY
from cardloom.operators.checklists import (
    CARD_ORDER,
    Checklists,
    explode_cards,
    with_sort_number,
)
from cardloom.operators.scans import Groups, running_sum
from cardloom.operators.variants import NOTE_ORDER

# Maps each variant key to its column name in the wide checklist.
FLAG_COLUMNS = {
    "1stEdition": "first_edition",
    "1stEditionHolofoil": "first_edition_holofoil",
    "unlimited": "unlimited",
    "unlimitedHolofoil": "unlimited_holofoil",
    "normal": "normal",
    "holofoil": "holofoil",
    "reverseHolofoil": "reverse_holofoil",
    "cosmosHolofoil": "cosmos_holofoil",
    "nonHoloDeck": "non_holo_deck",
    "stampedPromo": "stamped_promo",
}


def nest_sets(checklists: Checklists) -> DataFrame:
    """Nest built checklists into rows matching the ``checklist_sets`` table schema."""
    card_struct = F.struct(F.col("number").alias("num"), "name", "rarity", "variants")
    cards = (
        with_sort_number(checklists.corrected_cards)
        .groupBy(*THEME_SET_KEY)
        .agg(_collect_ordered_list(card_struct, CARD_ORDER).alias("dump_cards"))
    )
    notes = checklists.notes.groupBy(*THEME_SET_KEY).agg(
        _collect_ordered_list(F.col("note"), NOTE_ORDER).alias("notes")
    )
    return (
        checklists.sets.join(cards, THEME_SET_KEY, "left")
        .join(notes, THEME_SET_KEY, "left")
        .withColumn("cards", F.ifnull("dump_cards", "cards"))
        .select(
            "theme_id",
            F.col("set_rank").alias("set_pos"),
            "set_name",
            "series",
            "release_date",
            "symbol",
            checklists.vocabulary.columns_for(F.flatten("cards.variants")).alias(
                "variants"
            ),
            "cards",
            entries("notes").alias("notes"),
        )
    )


def _collect_ordered_list(item: Column, order_by: list[str]) -> Column:
    return F.sort_array(F.collect_list(F.struct(*order_by, item.alias("item"))))["item"]


def normalize_theme_texts(themes: DataFrame) -> DataFrame:
    """Replace nulls with empty values in a theme's printed fields and drop its build settings."""

    def normalize_erratum(entry: Column) -> Column:
        return F.struct(
            *(
                or_empty(entry[field]).alias(field)
                for field in ("set_name", "num", "name", "note")
            )
        )

    return themes.drop("rules", "manual_sets").withColumns(
        {
            "title": or_empty("title"),
            "subtitle": or_empty("subtitle"),
            "description": or_empty("description"),
            "footnotes": texts("footnotes"),
            "errata": F.transform(entries("errata"), normalize_erratum),
        }
    )


def covers(checklists: Checklists) -> DataFrame:
    """Return each built theme's text fields and counts. ``total_cards`` excludes manually entered cards."""
    is_from_dump = ~F.col("is_manual")
    counts = checklists.sets.groupBy("theme_id").agg(
        F.sum(F.when(is_from_dump, F.col("card_count"))).alias("total_cards"),
        F.count_if(is_from_dump).alias("dump_sets"),
        F.count("*").alias("set_count"),
    )
    themes_with_counts = normalize_theme_texts(checklists.themes).join(
        counts, "theme_id", "left"
    )
    return themes_with_counts.withColumns(
        {name: zero_if_null(name) for name in ("total_cards", "dump_sets", "set_count")}
    )


def normalize_stored_sets(checklist_sets: DataFrame) -> DataFrame:
    """Normalize stored sets, which may have been edited manually, for downstream operators.

    Replaces nulls outside ``cards`` with empty values, renames the set's ``variants`` to ``columns``, and
    adds ``card_count`` and ``set_id``. The set id is not stored, so it is parsed from the icon path.
    """

    def normalize_variant_column(entry: Column) -> Column:
        return F.struct(
            or_empty(entry["key"]).alias("key"), or_empty(entry["label"]).alias("label")
        )

    return checklist_sets.select(
        "theme_id",
        "set_pos",
        symbol_set_id("symbol").alias("set_id"),
        *(
            or_empty(name).alias(name)
            for name in ("set_name", "series", "release_date", "symbol")
        ),
        F.transform(entries("variants"), normalize_variant_column).alias("columns"),
        "cards",
        # Count a single nested field so the others can be pruned from the Parquet scan.
        array_size_or_zero("cards.num").alias("card_count"),
        texts("notes").alias("notes"),
    )


def get_theme_groups(sets: DataFrame) -> Groups:
    """Group stored sets by theme, weighting each theme by its number of sets and cards."""
    return Groups.of(sets, "theme_id", weight=F.col("card_count") + 1)


def build_theme_covers(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Return the text fields of each theme that has stored sets, with counts of all its cards and sets."""
    counts = sets.groupBy("theme_id").agg(
        F.sum("card_count").alias("total_cards"), F.count("*").alias("set_count")
    )
    return normalize_theme_texts(
        counts.join(themes.drop("total_cards", "set_count"), "theme_id", "left")
    )


def explode_stored_cards(sets: DataFrame) -> DataFrame:
    """Explode stored sets into one row per card, with its position in the set (``card_pos``)."""
    return explode_cards(sets, "card_pos")


def flatten_checklists(sets: DataFrame) -> DataFrame:
    """Flatten stored sets into one row per card, numbered sequentially within each theme (``item_no``)."""
    with_running_total = get_theme_groups(sets).scan(
        sets.drop("columns", "notes"), ["set_pos"], through=running_sum("card_count")
    )
    item_no = F.col("through") - F.col("card_count") + F.col("card_pos")
    return (
        explode_stored_cards(with_running_total)
        .withColumn("item_no", item_no)
        .drop("through")
    )


def variant_matrix(sets: DataFrame) -> DataFrame:
    """Return one row per printed table cell. ``has_variant`` means a printing exists, not that it is owned."""
    cells = explode_stored_cards(sets).select(
        "*", F.posexplode("columns").alias("index", "column")
    )
    return cells.select(
        "theme_id",
        "set_pos",
        "card_pos",
        to_one_based("index").alias("column_no"),
        "number",
        F.col("column.key").alias("variant_key"),
        F.col("column.label").alias("variant_label"),
        F.array_contains("variants", F.col("column.key")).alias("has_variant"),
    )


def pivot_variant_matrix(
    sets: DataFrame, flag_columns: Mapping[str, str] = FLAG_COLUMNS
) -> DataFrame:
    """Return one row per card with a boolean column per variant.

    True is printed as a checkbox and false as a dash; null means the set has no column for the variant.
    A card's cells all come from one stored row, so this pivot needs no shuffle.
    """
    flags = [
        F.when(
            F.array_contains("column_keys", key), F.array_contains("variants", key)
        ).alias(name)
        for key, name in flag_columns.items()
    ]
    cards = explode_stored_cards(sets.withColumn("column_keys", F.col("columns.key")))
    return cards.select(
        "theme_id", "set_pos", "card_pos", "number", "name", "rarity", *flags
    )


def theme_errata(themes: DataFrame) -> DataFrame:
    """Return one row per erratum, with its position in the theme's list and its printed heading."""
    return themes.select(
        "theme_id", "title", F.posexplode("errata").alias("index", "erratum")
    ).select(
        "theme_id",
        to_one_based("index").alias("erratum_no"),
        or_empty("title").alias("title"),
        format_erratum_heading(F.col("erratum")).alias("heading"),
        or_empty("erratum.note").alias("note"),
    )
