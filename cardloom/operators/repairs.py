"""Repair manually edited checklists: missing set symbols, incorrect columns, out-of-order sets and duplicate cards.

All repairs are idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.cards import symbol_path
from cardloom.functions.text import (
    evaluate_once,
    entries,
    folded,
    matching_condition_names,
    or_empty,
    texts,
)
from cardloom.functions.vocabulary import Vocabulary
from cardloom.operators.documents import get_theme_groups
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import row_number
from cardloom.workspace import staged

_SET_LOOKUP_KEY = ["set_name", "release_date"]


def repair_sets(
    sets: DataFrame, records: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Repair the non-empty stored ``sets`` and list the ``repairs`` applied to each.

    ``set_no`` is the set's new position, ordered by release date and name. An invalid ``symbol`` is restored if the
    catalog ``records`` contain exactly one set with that name and date. Duplicate cards are merged, and ``columns`` is
    rebuilt from the variants of the resulting ``cards``. A set's cards are stored in one row, so they are repaired in place.
    """
    non_empty_sets = sets.filter("card_count > 0")
    sets_missing_id = (
        non_empty_sets.filter("set_id = ''")
        .select("set_id", *_SET_LOOKUP_KEY)
        .distinct()
    )
    resolved_ids = staged(
        skew_safe_join(
            sets_missing_id, _get_unambiguous_set_ids(records), _SET_LOOKUP_KEY, "inner"
        )
    )
    order_by = ["release_date", F.lower("set_name"), "set_pos"]
    repaired_sets = (
        get_theme_groups(sets)
        .scan(
            skew_safe_join(non_empty_sets, resolved_ids, sets_missing_id.columns),
            order_by,
            set_no=row_number(),
        )
        .withColumn("cards", F.transform("cards", _fill_card_nulls))
        .withColumn("new_cards", _deduplicate_cards(F.col("cards"), vocabulary))
        .withColumn(
            "new_columns", vocabulary.columns_for(F.flatten("new_cards.variants"))
        )
    )
    had_duplicates = F.size("new_cards") < F.col("card_count")
    repairs = matching_condition_names(
        renumbered=F.col("set_no") != F.col("set_pos"),
        symbol_restored=F.isnotnull("found_id"),
        symbol_still_bad=(F.col("set_id") == "") & F.isnull("found_id"),
        cards_merged=had_duplicates,
        variants_tidied=~had_duplicates & (F.col("new_cards") != F.col("cards")),
        columns_rebuilt=F.col("new_columns") != F.col("columns"),
    )
    return repaired_sets.select(
        "theme_id",
        "set_no",
        "set_pos",
        "set_name",
        "series",
        "release_date",
        F.nvl2("found_id", symbol_path("found_id"), "symbol").alias("symbol"),
        F.col("new_columns").alias("columns"),
        F.col("new_cards").alias("cards"),
        "notes",
        repairs.alias("repairs"),
    )


def to_stored_sets(repaired_sets: DataFrame) -> DataFrame:
    """Convert repaired sets to the schema of the ``checklist_sets`` table."""
    return repaired_sets.drop("set_pos", "repairs").withColumnsRenamed(
        {"set_no": "set_pos", "columns": "variants"}
    )


def build_repair_report(sets: DataFrame, repaired_sets: DataFrame) -> DataFrame:
    """Return one row per stored set and ``repair``. Empty sets are reported as "dropped" with a null ``set_no``."""
    set_cols = ["theme_id", "set_pos", "set_name", "symbol"]
    dropped = sets.filter("card_count = 0").select(
        *set_cols, F.lit("dropped").alias("repair")
    )
    repaired = repaired_sets.select(
        *set_cols, "set_no", F.explode("repairs").alias("repair")
    )
    return repaired.unionByName(dropped, allowMissingColumns=True)


def _get_unambiguous_set_ids(records: DataFrame) -> DataFrame:
    """Return the id for each set name and release date that maps to exactly one id across all records, old ones included."""
    catalog_sets = records.select(
        or_empty("card_set.name"),
        or_empty("card_set.release_date"),
        folded("card_set.id"),
    )
    grouped_ids = (
        catalog_sets.toDF(*_SET_LOOKUP_KEY, "id")
        .filter("id != ''")
        .distinct()
        .groupBy(*_SET_LOOKUP_KEY)
    )
    return (
        grouped_ids.agg(F.min("id").alias("found_id"), F.count("*").alias("ids"))
        .filter("ids = 1")
        .drop("ids")
    )


def _fill_card_nulls(card: Column) -> Column:
    fields = (or_empty(card[name]).alias(name) for name in ("num", "name", "rarity"))
    return F.struct(*fields, texts(card["variants"]).alias("variants"))


def _deduplicate_cards(cards: Column, vocabulary: Vocabulary) -> Column:
    """Merge cards with the same number and name into the first occurrence, and normalize every card's variants."""
    has_duplicates = F.size(
        F.array_distinct(F.transform(cards, _card_dedup_key))
    ) < F.size(cards)
    merged = F.when(has_duplicates, _merge_duplicate_cards(cards)).otherwise(cards)
    return F.transform(
        merged,
        lambda card: card.withField(
            "variants", _normalize_variants(card["variants"], vocabulary)
        ),
    )


def _card_dedup_key(card: Column) -> Column:
    """Build the deduplication key. The length prefix distinguishes number "1", name "2a" from number "12", name "a"."""
    return F.concat_ws(":", F.length(card["num"]), card["num"], card["name"])


def _merge_duplicate_cards(cards: Column) -> Column:
    """Merge duplicates by sorting them into adjacent runs, which avoids comparing every pair of cards."""

    def to_sort_entry(card: Column, position: Column) -> Column:
        return F.struct(
            _card_dedup_key(card).alias("identity"),
            position.alias("place"),
            card.alias("card"),
        )

    def merge_runs(sorted_entries: Column) -> Column:
        def is_run_boundary(index: Column) -> Column:
            return ~F.equal_null(
                F.get(sorted_entries, index - 1)["identity"],
                F.get(sorted_entries, index)["identity"],
            )

        def merge_run(start: Column, stop: Column) -> Column:
            variants = F.flatten(
                F.slice(sorted_entries, start + 1, stop - start)["card"]["variants"]
            )
            first = sorted_entries[start]
            return F.struct(
                first["place"].alias("place"),
                first["card"].withField("variants", variants).alias("card"),
            )

        def merge_between_boundaries(boundaries: Column) -> Column:
            return F.zip_with(
                *(
                    F.slice(boundaries, start, F.size(boundaries) - 1)
                    for start in (1, 2)
                ),
                merge_run
            )

        return evaluate_once(
            F.filter(F.sequence(F.lit(0), F.size(sorted_entries)), is_run_boundary),
            merge_between_boundaries,
        )

    return F.sort_array(
        evaluate_once(F.sort_array(F.transform(cards, to_sort_entry)), merge_runs)
    )["card"]


def _normalize_variants(variants: Column, vocabulary: Vocabulary) -> Column:
    """Deduplicate variants case-insensitively, using the vocabulary's spelling if known and the first spelling otherwise."""
    distinct_variants = F.array_remove(F.array_distinct(entries(variants)), "")

    def first_spelling(key: Column) -> Column:
        return F.filter(
            distinct_variants, lambda variant: F.lower(variant) == F.lower(key)
        )[0]

    return F.array_distinct(
        F.transform(
            distinct_variants,
            lambda key: F.coalesce(vocabulary.spelling(key), first_spelling(key)),
        )
    )
