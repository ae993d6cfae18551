"""Queries that ingest raw files and rule tables."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.plans import ingest
from cardloom.queries import inputs
from cardloom.sources.json_documents import set_json
from cardloom.sources.tables import Tables
from cardloom.workspace import new_scratch_path


def read_card_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards from all dump files, plus one row for each empty or malformed file."""
    return ingest.load_card_dumps(
        Tables(spark, data_dir)["dump_files"], new_scratch_path(spark, "dumps")
    )


def profile_dump_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field path and JSON type in the raw dumps, including those not declared in the schema."""
    return ingest.profile_dumps(
        Tables(spark, data_dir)["dump_files"], new_scratch_path(spark, "profile")
    )


def read_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards from all complete checklist scripts, with their set and document fields."""
    lines = Tables(spark, data_dir)["checklist_lines"]
    return inputs.format_variants_as_text(
        ingest.load_script_cards(lines, new_scratch_path(spark, "script-cards"))
    )


def import_checklist_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all complete checklist scripts and return each set as JSON, including variant columns and notes."""
    sets = ingest.import_scripts(
        Tables(spark, data_dir)["checklist_lines"], new_scratch_path(spark, "imported")
    )
    return sets.select("theme_id", "set_pos", set_json().alias("set_json"))


def load_rule_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patch rules, with one row per card, action and variant."""
    return ingest.load_patch_rules(
        Tables(spark, data_dir), new_scratch_path(spark, "rules")
    )


def validate_rule_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, conflicts, blank values and unknown IDs in the manually maintained rule tables."""
    return ingest.check_rule_tables(
        Tables(spark, data_dir), new_scratch_path(spark, "rule-check")
    )
