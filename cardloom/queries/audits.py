"""Queries that audit and profile dumps, variant patches and stored checklists."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import dump_audits, rule_audits
from cardloom.operators.documents import explode_stored_cards, normalize_stored_sets
from cardloom.queries import inputs
from cardloom.sources.tables import Tables


def patch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each patch changes cards, has no effect or matches no card."""
    tables = Tables(spark, data_dir)
    return rule_audits.patch_audit(
        tables["variant_patches"], inputs.dump_cards(tables), tables.vocabulary()
    )


def superseded_manual_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each manually entered card now exists in the catalog or in its theme's dump."""
    tables = Tables(spark, data_dir)
    return rule_audits.superseded_manual_cards(
        tables["themes"], tables["catalog_cards"], inputs.dump_cards(tables)
    )


def audit_stored_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality issues introduced by manual edits to stored checklists."""
    tables = Tables(spark, data_dir)
    return rule_audits.audit_stored_checklists(
        normalize_stored_sets(tables["checklist_sets"]), tables.vocabulary()
    )


def recover_hand_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manual additions and removals of printings in stored checklists that a rebuild would revert."""
    tables = Tables(spark, data_dir)
    stored_cards = explode_stored_cards(inputs.load_stored_sets(tables))
    patches = tables["variant_patches"]
    return rule_audits.recover_hand_edits(
        stored_cards, tables["catalog_cards"], patches, tables.vocabulary()
    )


def set_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets whose field values are inconsistent across their cards."""
    return dump_audits.set_field_conflicts(inputs.dump_cards(Tables(spark, data_dir)))


def duplicate_dump_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards that are duplicated within a dump."""
    return dump_audits.duplicate_dump_cards(inputs.dump_cards(Tables(spark, data_dir)))


def unknown_variant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price keys that are missing from the variant vocabulary."""
    tables = Tables(spark, data_dir)
    return dump_audits.unknown_variant_keys(
        inputs.dump_cards(tables), tables.vocabulary()
    )


def variant_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often variants come from prices, fallback rules and patches, by series and rarity."""
    return dump_audits.variant_coverage_report(
        inputs.corrected_cards(Tables(spark, data_dir))
    )


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of cards, names and themes in the dumps, per series and overall."""
    return dump_audits.approx_distinct_cards(inputs.dump_cards(Tables(spark, data_dir)))


def frequent_card_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card names that account for at least 0.1% of all checklist rows."""
    return dump_audits.frequent_card_names(inputs.dump_cards(Tables(spark, data_dir)))
