"""Derive each card's print variants from its price keys, fallback rules and manual patches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import (
    entries,
    folded,
    to_one_based,
    or_empty,
    zero_if_null,
)
from cardloom.functions.vocabulary import Vocabulary
from cardloom.functions.wording import format_source_note
from cardloom.operators.cards import CARD_KEY, THEME_SET_KEY
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import Groups, row_number

PRICES_RULE = "prices"

# Fallback rules for cards without prices; the first match wins. Each tuple is
# (rule name, column to check, substring to find, resulting variant).
FALLBACK_RULES = (
    ("meal_promo", "set_name", "McDonald", "holofoil"),
    ("holo_rarity", "rarity", "Holo", "holofoil"),
    ("trainer_kit", "set_name", "Trainer Kit", "normal"),
)
DEFAULT_RULE = "default"
DEFAULT_VARIANT = "normal"

# Notes are sorted in dump order, not checklist order.
NOTE_ORDER = ["src_pos", "patch_id", "variant_rank", "source_key"]


def variants_from_prices(cards: DataFrame) -> DataFrame:
    """Use each card's price keys as its ``variants``."""
    return cards.withColumns(
        {"variants": F.col("price_keys"), "variant_rule": F.lit(PRICES_RULE)}
    )


def fallback() -> Column:
    """Return a struct of the fallback ``rule`` and ``variant``, based only on a card's set name and rarity."""

    def make_result(rule: str, variant: str) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(variant).alias("variant"))

    rule_results = [
        F.when(F.lower(column).contains(substring.lower()), make_result(rule, variant))
        for rule, column, substring, variant in FALLBACK_RULES
    ]
    return F.coalesce(*rule_results, make_result(DEFAULT_RULE, DEFAULT_VARIANT))


def infer_missing_variants(cards: DataFrame) -> DataFrame:
    """Assign a fallback variant to cards that have no variants."""
    is_missing = F.size("variants") == 0
    inferred = fallback()
    return cards.withColumns(
        {
            "variants": F.when(is_missing, F.array(inferred["variant"])).otherwise(
                F.col("variants")
            ),
            "variant_rule": F.when(is_missing, inferred["rule"]).otherwise(
                F.col("variant_rule")
            ),
        }
    )


def keep_known_variants(cards: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Normalize, deduplicate and sort the known variants. Drop unknown ones and count them in ``dropped_keys``."""
    return (
        cards.withColumn("known", vocabulary.known_spellings("variants"))
        .withColumns(
            {
                "variants": F.sort_array(F.array_distinct("known")),
                "dropped_keys": (F.size("variants") - F.size("known")).cast("long"),
            }
        )
        .drop("known")
    )


def detect_variants(cards: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Derive variants before patches are applied. A card with only unknown price keys gets no variants."""
    return keep_known_variants(
        infer_missing_variants(variants_from_prices(cards)), vocabulary
    )


def with_patch_card_key(patches: DataFrame) -> DataFrame:
    """Add the join key of each patch's target card. Zero padding is significant: ``075`` does not match ``75``."""
    return patches.withColumns(
        {"set_key": folded("set_id"), "number_text": folded("number")}
    )


def patch_rules(patches: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode patches into one row per added, removed or sourced variant."""

    def make_action(name: str, keys: Column, source_texts: Column) -> Column:
        return F.struct(
            F.lit(name).alias("action"),
            keys.alias("keys"),
            source_texts.alias("source_texts"),
        )

    null_sources = F.lit(None).cast("array<string>")
    sources = F.sort_array(F.map_entries("sources"))
    actions = F.array(
        make_action("add", F.col("add_keys"), null_sources),
        make_action("remove", F.col("remove_keys"), null_sources),
        make_action("source", sources["key"], sources["value"]),
    )
    id_cols = ["patch_id", "set_key", "number"]
    return (
        with_patch_card_key(patches)
        .select(*id_cols, F.inline(actions))
        .select("*", F.posexplode("keys").alias("index", "key"))
        .select(
            "patch_id",
            "action",
            to_one_based("index").alias("pos"),
            "set_key",
            "number",
            F.ifnull(vocabulary.spelling("key"), or_empty("key")).alias("variant_key"),
            vocabulary.knows("key").alias("known"),
            F.when(
                F.isnotnull("source_texts"), or_empty(F.get("source_texts", "index"))
            ).alias("source_text"),
        )
    )


def aggregate_card_patches(patches: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate each card's patches into ``added`` (in order of first occurrence), ``removed`` and ``patch_count``.

    Entries are pre-aggregated per variant, so the arrays stay small no matter how many patches a card has.
    """
    # Prepend a sentinel entry to each patch so that patches without keys are still counted.
    patch_entries = with_patch_card_key(patches).select(
        *CARD_KEY,
        "patch_id",
        F.size(entries("add_keys")).alias("additions"),
        F.posexplode(
            F.concat(F.array(F.lit("")), entries("add_keys"), entries("remove_keys"))
        ).alias("index", "key"),
    )
    index = F.col("index")
    addition_count = F.col("additions")
    variant = F.ifnull(vocabulary.spelling("key"), or_empty("key"))
    occurrence = F.struct("patch_id", "index", variant.alias("variant"))
    per_variant = patch_entries.groupBy(*CARD_KEY, folded("key")).agg(
        F.count_if(index == 0).alias("patches"),
        F.min(F.when(index.between(1, addition_count), occurrence)).alias("add"),
        F.min(F.when(index > addition_count, variant)).alias("remove"),
    )
    return per_variant.groupBy(*CARD_KEY).agg(
        F.sort_array(F.collect_list(F.when(F.isnull("remove"), F.col("add"))))[
            "variant"
        ].alias("added"),
        F.collect_list("remove").alias("removed"),
        F.sum("patches").alias("patch_count"),
    )


def apply_variant_patches(
    cards: DataFrame, patches: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Apply patches to ``variants``. Additions are appended even if unknown, and removals take precedence."""
    patched_variants = F.array_union(F.array_except("variants", "removed"), "added")
    return (
        skew_safe_join(
            cards.drop("patch_count"),
            aggregate_card_patches(patches, vocabulary),
            CARD_KEY,
        )
        .withColumns(
            {
                "variants": F.nvl2("added", patched_variants, "variants"),
                "patch_count": zero_if_null("patch_count"),
            }
        )
        .drop("added", "removed")
    )


def derive_corrected_variants(
    cards: DataFrame, patches: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Detect and patch the variants of projected cards, producing the variants shown on a checklist."""
    return apply_variant_patches(
        detect_variants(cards, vocabulary), patches, vocabulary
    )


def build_patch_notes(
    cards: DataFrame, patches: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return one formatted ``note`` per card row and patch source, along with the ``NOTE_ORDER`` columns."""
    sources = with_patch_card_key(patches).select(
        *CARD_KEY, "patch_id", F.explode("sources").alias("source_key", "source")
    )
    rank_unknown_last = F.ifnull(
        vocabulary.rank("source_key"), F.lit(len(vocabulary.keys) + 1)
    )
    return skew_safe_join(cards, sources, CARD_KEY, "inner").select(
        *THEME_SET_KEY,
        "src_pos",
        "patch_id",
        rank_unknown_last.alias("variant_rank"),
        "source_key",
        format_source_note(
            or_empty(vocabulary.label("source_key")),
            "number",
            "name",
            or_empty("source"),
        ).alias("note"),
    )


def number_notes(notes: DataFrame) -> DataFrame:
    """Add a row number (``note_no``) to the notes within each theme and set."""
    return Groups.of(notes, *THEME_SET_KEY).scan(
        notes, NOTE_ORDER, note_no=row_number()
    )
