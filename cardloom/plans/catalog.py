"""Catalog jobs. Stored tables are updated with incremental merges instead of full rebuilds."""

import datetime
import hashlib
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.cards import CARD_KEY, project_cards
from cardloom.operators.catalog import (
    RECORD_ORDER,
    to_catalog_entries,
    catalog_history,
    get_latest_records,
)
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import last_row_per_group
from cardloom.operators.selection import match_theme_rules, theme_rules
from cardloom.operators.variants import apply_variant_patches, detect_variants
from cardloom.sources.dump_writer import read_written_dumps, write_dumps
from cardloom.sources.merge_table import MergeTable
from cardloom.sources.schemas import TABLE_SCHEMAS
from cardloom.sources.sinks import write_table
from cardloom.sources.tables import Tables
from cardloom.workspace import checkpointed, staged


def catalog_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the catalog table, which keeps each card's latest record in full, regardless of arrival order."""
    return MergeTable(
        spark,
        f"{output}/catalog",
        ["card_id"],
        lambda df: last_row_per_group(df, ["card_id"], RECORD_ORDER),
    )


def upsert_catalog(
    spark: SparkSession, batches: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Upsert named batches of fetched records into ``<output>/catalog`` and return the table.

    Batches that were already merged are skipped, so an interrupted run can be resumed by repeating the call.
    """
    table = catalog_table(spark, output)
    for batch_id, records in batches.items():
        table.merge(batch_id, to_catalog_entries(records))
    return table.read()


def upsert_catalog_files(
    spark: SparkSession, paths: Sequence[str], output: str
) -> DataFrame:
    """Upsert Parquet files or directories with ``upsert_catalog``, using a hash of each path as its batch ID."""
    reader = spark.read.schema(TABLE_SCHEMAS["catalog_cards"])
    batches = {
        hashlib.sha256(path.encode()).hexdigest()[:32]: reader.parquet(path)
        for path in paths
    }
    return upsert_catalog(spark, batches, output)


def build_catalog_history(records: DataFrame, output: str) -> DataFrame:
    """Write each card's versions and their validity periods to ``<output>/history`` and return them."""
    return write_table(
        catalog_history(records).sortWithinPartitions("card_id", "version_no"),
        f"{output}/history",
    )


def export_theme_dumps(records: DataFrame, themes: DataFrame, output: str) -> DataFrame:
    """Write a dump of the matching current catalog cards to ``output`` for every theme that has selection rules.

    The directory is valid input for the jobs that read downloaded dumps, so a new theme needs no separate download.
    Dumps of other themes are preserved. Returns the written dumps, read back from storage.
    """
    catalog = staged(
        get_latest_records(
            records, "number", "name", "rarity", "artist", "card_set", "market"
        )
    )
    matches = match_theme_rules(
        catalog.withColumn("set_id", F.col("card_set.id")), theme_rules(themes)
    )
    selected_cards = staged(
        skew_safe_join(
            matches.select("theme_id", "card_id").distinct(),
            catalog,
            ["card_id"],
            "inner",
        )
    )
    themes_with_rules = (
        themes.filter(F.array_size("rules") > 0).select("theme_id").distinct()
    )
    write_dumps(themes_with_rules, selected_cards, output)
    return skew_safe_join(
        read_written_dumps(records.sparkSession, output),
        themes_with_rules,
        ["theme_id"],
        "left_semi",
    )


def card_variants_table(spark: SparkSession, output: str) -> MergeTable:
    return MergeTable(spark, f"{output}/card_variants", ["theme_id", "src_pos"])


def store_card_variants(
    tables: Tables, output: str, edited_before: datetime.datetime | None = None
) -> DataFrame:
    """Write the patched variants of every dump card to ``<output>/card_variants`` and return them.

    If ``edited_before`` is set, only patches edited before that time are applied. The unpatched variants are kept in
    the ``detected`` column so that a refresh does not have to reread the dumps.
    """
    patches = tables["variant_patches"]
    vocabulary = tables.vocabulary()
    if edited_before is not None:
        patches = patches.filter(F.col("edited_at") < edited_before)
    cards = detect_variants(project_cards(tables["dump_cards"]), vocabulary).select(
        "theme_id",
        "src_pos",
        *CARD_KEY,
        "number",
        F.col("variants").alias("detected"),
        "variants",
    )
    table = card_variants_table(tables.spark, output)
    table.replace(apply_variant_patches(cards, patches, vocabulary))
    return table.read()


def refresh_card_variants(tables: Tables, output: str) -> DataFrame:
    """Update ``<output>/card_variants`` to reflect added, edited and deleted patches.

    Only changed rows are written. Returns the rows whose variants changed, with ``old_variants`` and
    ``new_variants`` columns. The merge is atomic and the refresh is idempotent.
    """
    table = card_variants_table(tables.spark, output)
    stored = table.read()
    unpatched = stored.withColumns(
        {
            "old_variants": F.col("variants"),
            "old_count": F.col("patch_count"),
            "variants": F.col("detected"),
        }
    )
    patched = apply_variant_patches(
        unpatched, tables["variant_patches"], tables.vocabulary()
    )
    changed = checkpointed(
        patched.filter("variants != old_variants OR patch_count != old_count")
    )
    if not changed.isEmpty():
        table.merge(uuid.uuid4().hex, changed.select(*stored.columns))
    return changed.filter("variants != old_variants").select(
        "theme_id",
        "src_pos",
        "set_key",
        "number",
        "old_variants",
        F.col("variants").alias("new_variants"),
    )
