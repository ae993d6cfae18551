"""Queries on dump cards and their print variants."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import variants
from cardloom.operators.cards import with_release_and_symbol
from cardloom.queries import inputs
from cardloom.sources.tables import Tables

_ROW_KEY = ["theme_id", "src_pos"]


def project_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dump cards as flat rows with their set fields, release date and icon path."""
    cards = with_release_and_symbol(inputs.dump_cards(Tables(spark, data_dir)))
    return cards.select(
        *_ROW_KEY,
        "set_id",
        "set_name",
        "series",
        "released",
        "symbol",
        "number",
        "name",
        "rarity"
    )


def infer_missing_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump card's raw price keys, or a single variant inferred by a fallback rule."""
    cards = variants.variants_from_prices(inputs.dump_cards(Tables(spark, data_dir)))
    return inputs.format_variants_as_text(
        variants.infer_missing_variants(cards).select(
            *_ROW_KEY, "variants", "variant_rule"
        )
    )


def keep_known_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known variants among each dump card's price keys, without applying fallback rules."""
    tables = Tables(spark, data_dir)
    cards = variants.keep_known_variants(
        variants.variants_from_prices(inputs.dump_cards(tables)), tables.vocabulary()
    )
    return inputs.format_variants_as_text(
        cards.select(*_ROW_KEY, "variants", "dropped_keys")
    )


def detect_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump card's variants before patching, and the rule that produced them."""
    tables = Tables(spark, data_dir)
    cards = variants.detect_variants(inputs.dump_cards(tables), tables.vocabulary())
    return inputs.format_variants_as_text(
        cards.select(*_ROW_KEY, "variants", "variant_rule", "dropped_keys")
    )


def apply_variant_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump card's variants after patching, and the number of patches applied."""
    cards = inputs.corrected_cards(Tables(spark, data_dir))
    return inputs.format_variants_as_text(
        cards.select(*_ROW_KEY, "variants", "patch_count")
    )


def patch_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set's numbered notes, which give the source of each patched variant."""
    tables = Tables(spark, data_dir)
    notes = variants.build_patch_notes(
        inputs.dump_cards(tables), tables["variant_patches"], tables.vocabulary()
    )
    return variants.number_notes(notes).select(
        "theme_id", "set_key", "note_no", "src_pos", "patch_id", "note"
    )
