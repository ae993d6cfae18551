"""Queries on stored checklists."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import collectors, documents, sheets
from cardloom.plans import checklists as jobs
from cardloom.queries import inputs
from cardloom.sources.tables import Tables
from cardloom.workspace import new_scratch_path


def flatten_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per checklist card, with its set's fields and its sequence number within the theme."""
    cards = inputs.format_variants_as_text(
        documents.flatten_checklists(inputs.load_stored_sets(Tables(spark, data_dir)))
    )
    position_cols = ["theme_id", "set_pos", "card_pos", "item_no"]
    return cards.select(
        *position_cols,
        "set_id",
        "set_name",
        "series",
        "release_date",
        "number",
        "name",
        "rarity",
        "variants"
    )


def set_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the caption printed under each stored set's name."""
    return sheets.add_set_captions(
        inputs.load_stored_sets(Tables(spark, data_dir))
    ).select("theme_id", "set_pos", "caption")


def table_of_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored set's number, table of contents entry and caption."""
    return sheets.build_table_of_contents(
        inputs.load_stored_sets(Tables(spark, data_dir))
    )


def variant_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per card and variant column of its set, flagging whether the card has that variant."""
    return documents.variant_matrix(inputs.load_stored_sets(Tables(spark, data_dir)))


def pivot_variant_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the variant matrix to wide format, with one row per card and one column per variant."""
    return documents.pivot_variant_matrix(
        inputs.load_stored_sets(Tables(spark, data_dir))
    )


def theme_errata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each theme's errata with their sequence numbers and headings."""
    return documents.theme_errata(Tables(spark, data_dir)["themes"])


def build_checklist_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the printable checklist sheets, returning their full content row by row."""
    tables = Tables(spark, data_dir)
    return jobs.build_sheets(
        tables["checklist_sets"], tables["themes"], new_scratch_path(spark, "sheets")
    )


def write_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored checklists as scripts and return their card lines."""
    tables = Tables(spark, data_dir)
    return jobs.export_scripts(
        tables["checklist_sets"],
        tables["themes"],
        new_scratch_path(spark, "scripts"),
        inputs.today(),
    )


def checklist_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completion metrics for each collector and checklist."""
    tables = Tables(spark, data_dir)
    return collectors.checklist_progress(
        tables["box_marks"],
        documents.explode_stored_cards(inputs.load_stored_sets(tables)),
    )
