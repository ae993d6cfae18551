"""Rank each theme's cards in checklist order.

Sets are ranked on one row per set, cards are ranked within their set, and the two ranks are joined.
This avoids sorting all the cards of a theme.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.cards import sort_number, symbol_path
from cardloom.functions.text import (
    entries,
    array_size_or_zero,
    to_one_based,
    or_empty,
    zero_if_null,
    texts,
)
from cardloom.functions.vocabulary import Vocabulary
from cardloom.functions.wording import format_cover_line
from cardloom.operators.cards import SET_FIELDS, THEME_SET_KEY
from cardloom.operators.scans import Groups, row_number
from cardloom.operators.variants import derive_corrected_variants, build_patch_notes
from cardloom.workspace import checkpointed, staged

COLLATION_SETTING = "spark.cardloom.nameCollation"

CARD_ORDER = ["sort_number", "number_text", "src_pos"]
CHECKLIST_ORDER = ["theme_id", "set_rank", "card_rank"]
CHECKLIST_COLUMNS = [
    *CHECKLIST_ORDER,
    "is_manual",
    *SET_FIELDS,
    "number",
    "name",
    "rarity",
    "variants",
]


def listed_card(card: Column) -> Column:
    """Normalize a card struct from a manual or stored set, replacing nulls with empty values."""
    fields = [or_empty(card[field]).alias(field) for field in ("num", "name", "rarity")]
    return F.struct(*fields, texts(card["variants"]).alias("variants"))


def group_sets(cards: DataFrame) -> DataFrame:
    """Aggregate to one row per theme and set, with its ``card_count`` and the set fields of its first card."""
    return (
        cards.groupBy(*THEME_SET_KEY)
        .agg(
            F.min_by(F.struct(*SET_FIELDS), "src_pos").alias("first"),
            F.count("*").alias("card_count"),
        )
        .select(*THEME_SET_KEY, "first.*", "card_count")
    )


def manual_sets(themes: DataFrame) -> DataFrame:
    """Return one row per manual set, with its position in the theme's list (``manual_pos``) and its ``cards``."""
    return themes.select(
        "theme_id", F.posexplode("manual_sets").alias("index", "entry")
    ).select(
        "theme_id",
        to_one_based("index").alias("manual_pos"),
        or_empty("entry.id").alias("set_id"),
        or_empty("entry.name").alias("set_name"),
        or_empty("entry.series").alias("series"),
        or_empty("entry.release_date").alias("release_date"),
        array_size_or_zero("entry.cards").alias("card_count"),
        F.transform(entries("entry.cards"), listed_card).alias("cards"),
    )


def set_sort_keys(sets: DataFrame) -> list[Column]:
    """Return the sort keys for sets: release date, then lowercased name.

    Names compare by code point, which puts É after Z. Set ``spark.cardloom.nameCollation`` to a
    Spark collation such as ``UNICODE_CI`` to sort them in dictionary order.
    """
    collation = sets.sparkSession.conf.get(COLLATION_SETTING, None)
    name = F.lower("set_name")
    return [F.col("release_date"), F.collate(name, collation) if collation else name]


def rank_sets(
    dump_sets: DataFrame, manual_sets_df: DataFrame, theme_groups: Groups
) -> DataFrame:
    """Rank each theme's dump sets by release date and name, followed by its manual sets in listed order.

    A manual set is never merged with another set, so its ``set_key`` is null.
    """
    sets = dump_sets.withColumn("manual_pos", F.lit(0)).unionByName(
        manual_sets_df, allowMissingColumns=True
    )
    ranked_sets = theme_groups.scan(
        sets, ["manual_pos", *set_sort_keys(sets), "set_key"], set_rank=row_number()
    )
    return ranked_sets.withColumns(
        {"is_manual": F.col("manual_pos") > 0, "symbol": symbol_path("set_id")}
    )


def with_sort_number(cards: DataFrame) -> DataFrame:
    return cards.withColumn("sort_number", sort_number("number"))


def rank_cards(cards: DataFrame, set_groups: Groups | None = None) -> DataFrame:
    """Add ``card_rank``, each card's position within its theme and set in natural sort order."""
    set_groups = set_groups or Groups.of(cards, *THEME_SET_KEY)
    return set_groups.scan(with_sort_number(cards), CARD_ORDER, card_rank=row_number())


def explode_cards(sets: DataFrame, position_column: str) -> DataFrame:
    """Explode ``cards``, keeping the set's other columns and storing the one-based index in ``position_column``."""
    set_columns = [name for name in sets.columns if name != "cards"]
    return sets.select(
        *set_columns, F.posexplode("cards").alias("index", "card")
    ).select(
        *set_columns,
        to_one_based("index").alias(position_column),
        or_empty("card.num").alias("number"),
        or_empty("card.name").alias("name"),
        or_empty("card.rarity").alias("rarity"),
        texts("card.variants").alias("variants"),
    )


def append_manual_cards(cards: DataFrame, ranked_sets: DataFrame) -> DataFrame:
    """Join dump cards to their set's rank and fields, then union them with the manual cards as entered."""
    sets = ranked_sets.select(
        *THEME_SET_KEY, "set_rank", "is_manual", *SET_FIELDS, "cards"
    )
    dump_cards = cards.drop(*SET_FIELDS).join(sets.drop("cards"), THEME_SET_KEY, "left")
    return dump_cards.unionByName(
        explode_cards(sets.filter("is_manual"), "card_rank"), allowMissingColumns=True
    )


def compute_set_variant_columns(
    cards: DataFrame, ranked_sets: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the known variants that occur in each set, in column order, with their card counts.

    ``cards`` holds corrected dump cards. They are aggregated to one row per set before the join to the set ranks.
    """
    variant_counts = F.array(
        *(F.count_if(F.array_contains("variants", key)) for key in vocabulary.keys)
    ).alias("card_count")
    rank_keys = ["theme_id", "set_rank"]
    dump_counts = (
        cards.groupBy(*THEME_SET_KEY)
        .agg(variant_counts)
        .join(ranked_sets.select(*rank_keys, "set_key"), THEME_SET_KEY)
    )
    manual_counts = (
        explode_cards(
            ranked_sets.filter("is_manual").select(*rank_keys, "cards"), "card_rank"
        )
        .withColumn("variants", vocabulary.known_spellings("variants"))
        .groupBy(*rank_keys)
        .agg(variant_counts)
    )
    all_columns = F.arrays_zip(vocabulary.columns.alias("variant"), "card_count")
    used_columns = F.filter(all_columns, lambda column: column["card_count"] > 0)
    return (
        dump_counts.drop("set_key")
        .unionByName(manual_counts)
        .select(*rank_keys, F.posexplode(used_columns).alias("index", "column"))
        .select(
            *rank_keys,
            to_one_based("index").alias("column_no"),
            F.col("column.variant.key").alias("variant_key"),
            F.col("column.variant.label").alias("variant_label"),
            "column.card_count",
        )
    )


def theme_totals(cards: DataFrame, themes: DataFrame) -> DataFrame:
    """Count each theme's cards and sets with and without manual entries, and format its cover line.

    The cover line counts manual sets but not their cards.
    """
    dump_counts = cards.groupBy("theme_id").agg(
        F.count("*").alias("dump_cards"), F.count_distinct("set_key").alias("dump_sets")
    )
    manual_counts = (
        manual_sets(themes)
        .groupBy("theme_id")
        .agg(F.sum("card_count").alias("cards"), F.count("*").alias("sets"))
    )
    totals = dump_counts.join(manual_counts, "theme_id", "left").select(
        "theme_id",
        "dump_cards",
        "dump_sets",
        (F.col("dump_cards") + zero_if_null("cards")).alias("total_cards"),
        (F.col("dump_sets") + zero_if_null("sets")).alias("total_sets"),
    )
    return totals.withColumn(
        "cover_text", format_cover_line("dump_cards", "total_sets")
    )


@dataclass(frozen=True)
class Checklists:
    """Checklist DataFrames for a group of themes, each derived lazily on first access.

    ``dump_cards`` holds projected cards with ``theme_id`` and ``src_pos``; building ``cards`` scans it twice.
    ``settings`` has the schema of the ``themes`` table. The themes to build default to those in ``dump_cards``.
    If given, ``chosen`` lists them instead and must include every theme in ``dump_cards``.
    """

    dump_cards: DataFrame
    settings: DataFrame
    patches: DataFrame
    vocabulary: Vocabulary
    chosen: DataFrame | None = None

    @cached_property
    def dump_sets(self) -> DataFrame:
        return staged(group_sets(self.dump_cards))

    @cached_property
    def themes(self) -> DataFrame:
        """The settings of each theme to build. All settings are null for a theme with no settings row."""
        selected_themes = (
            self.dump_sets.select("theme_id").distinct()
            if self.chosen is None
            else self.chosen
        )
        return selected_themes.join(self.settings, "theme_id", "left")

    @cached_property
    def theme_sizes(self) -> Groups:
        return Groups.of(self.dump_sets, "theme_id", weight="card_count")

    @cached_property
    def sets(self) -> DataFrame:
        """All sets, ranked. Checkpointed because most other properties read them."""
        return checkpointed(
            rank_sets(self.dump_sets, manual_sets(self.themes), self.theme_sizes)
        )

    @cached_property
    def corrected_cards(self) -> DataFrame:
        """The dump cards with their final variants, not yet ranked."""
        corrected = derive_corrected_variants(
            self.dump_cards, self.patches, self.vocabulary
        )
        return corrected.select(
            *THEME_SET_KEY,
            "src_pos",
            "number_text",
            "number",
            "name",
            "rarity",
            "variants",
        )

    @cached_property
    def set_sizes(self) -> Groups:
        return self.theme_sizes.subgroups(
            self.dump_sets, "set_key", weight="card_count"
        )

    @cached_property
    def cards(self) -> DataFrame:
        """Dump and manual cards, unique on ``CHECKLIST_ORDER``."""
        ranked_cards = rank_cards(self.corrected_cards, self.set_sizes)
        return append_manual_cards(ranked_cards, self.sets).select(*CHECKLIST_COLUMNS)

    @cached_property
    def variant_columns(self) -> DataFrame:
        return compute_set_variant_columns(
            self.corrected_cards, self.sets, self.vocabulary
        )

    @cached_property
    def notes(self) -> DataFrame:
        return build_patch_notes(self.dump_cards, self.patches, self.vocabulary)
