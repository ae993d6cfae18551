"""Preprocessed inputs shared by multiple queries."""

import datetime

from pyspark.sql import DataFrame

from cardloom.functions.text import join_with_commas
from cardloom.operators import documents, matching, variants
from cardloom.operators.cards import project_cards
from cardloom.sources.script_reader import parse_card_lines
from cardloom.sources.tables import Tables


def dump_cards(tables: Tables) -> DataFrame:
    return project_cards(tables["dump_cards"])


def corrected_cards(tables: Tables) -> DataFrame:
    return variants.derive_corrected_variants(
        dump_cards(tables), tables["variant_patches"], tables.vocabulary()
    )


def load_stored_sets(tables: Tables) -> DataFrame:
    return documents.normalize_stored_sets(tables["checklist_sets"])


def script_cards(tables: Tables) -> DataFrame:
    return parse_card_lines(tables["checklist_lines"])


def offers(tables: Tables) -> DataFrame:
    return matching.resolve_vendor_sets(
        tables["vendor_products"], tables["set_aliases"]
    )


def products(tables: Tables) -> DataFrame:
    return matching.deduplicate_products(
        tables["vendor_products"], tables["set_aliases"]
    )


def vendor_tables(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables["vendor_products"], tables["set_aliases"], tables["set_codes"]


def format_variants_as_text(df: DataFrame) -> DataFrame:
    """Convert the ``variants`` array column to a comma-separated string."""
    return df.withColumn("variants", join_with_commas("variants"))


def today() -> datetime.date:
    return datetime.datetime.now(datetime.UTC).date()
