"""Card catalog queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators import catalog, illustrators, selection
from cardloom.plans import catalog as jobs
from cardloom.queries import inputs
from cardloom.sources.dumps import file_cards, parse_dump_files
from cardloom.sources.tables import Tables
from cardloom.workspace import checkpointed, new_scratch_path


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed in four batches, one per calendar quarter, and return the current catalog."""
    records = Tables(spark, data_dir)["catalog_cards"]
    batches = {
        f"quarter-{quarter}": records.filter(F.quarter("fetched_at") == quarter)
        for quarter in (1, 2, 3, 4)
    }
    return jobs.upsert_catalog(spark, batches, new_scratch_path(spark, "catalog"))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's version history with validity intervals (SCD Type 2)."""
    return jobs.build_catalog_history(
        Tables(spark, data_dir)["catalog_cards"], new_scratch_path(spark, "history")
    )


def select_theme_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalog cards that match each theme's rules."""
    tables = Tables(spark, data_dir)
    entries = catalog.to_catalog_entries(tables["catalog_cards"])
    return selection.select_theme_cards(
        catalog.get_latest_records(entries, "set_id", "number", "name", "artist"),
        tables["themes"],
    )


def export_theme_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a dump from the catalog for each theme that has rules, and return the exported cards."""
    tables = Tables(spark, data_dir)
    return jobs.export_theme_dumps(
        tables["catalog_cards"], tables["themes"], new_scratch_path(spark, "exported")
    )


def dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards added, removed or changed between consecutive valid dumps of each theme."""
    valid_files = checkpointed(
        parse_dump_files(Tables(spark, data_dir)["dump_files"]).filter("good")
    )
    return catalog.dump_changes(valid_files, file_cards(valid_files))


def stale_dump_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between cached dumps and the latest catalog records."""
    tables = Tables(spark, data_dir)
    return catalog.stale_dump_cards(inputs.dump_cards(tables), tables["catalog_cards"])


def set_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of card numbers missing from each catalog set."""
    return catalog.set_number_gaps(Tables(spark, data_dir)["catalog_cards"])


def evolution_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evolution family and stage of each card name."""
    return catalog.build_evolution_families(Tables(spark, data_dir)["catalog_cards"])


def illustrator_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each illustrator's solo and joint credits."""
    return illustrators.illustrator_credits(Tables(spark, data_dir)["catalog_cards"])


def illustrator_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return illustrator names that are likely misspellings of a more frequently credited name."""
    return illustrators.illustrator_spellings(Tables(spark, data_dir)["catalog_cards"])
