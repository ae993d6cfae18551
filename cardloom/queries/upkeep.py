"""Maintenance queries that repair checklists and find missing cards."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.functions.text import join_with_commas
from cardloom.operators import documents
from cardloom.plans import upkeep as jobs
from cardloom.queries import inputs
from cardloom.sources.tables import Tables
from cardloom.workspace import new_scratch_path


def repair_stored_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored checklists' cards after fixing set symbols, variant columns, sort order and duplicates."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "repairs")
    sets = jobs.repair_stored_checklists(
        tables["checklist_sets"],
        tables["catalog_cards"],
        tables.vocabulary(),
        output_path,
    )
    cards = inputs.format_variants_as_text(
        documents.explode_stored_cards(
            sets.withColumn("column_keys", join_with_commas("columns.key"))
        )
    )
    set_columns = ["set_pos", "set_name", "symbol", "column_keys"]
    return cards.select(
        "theme_id",
        "set_no",
        "card_pos",
        *set_columns,
        "number",
        "name",
        "rarity",
        "variants"
    )


def find_missing_theme_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog cards missing from a theme that contains most cards with the same name, illustrator or set."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "gaps")
    return jobs.find_missing_theme_cards(
        tables["dump_cards"], tables["catalog_cards"], tables["themes"], output_path
    )
