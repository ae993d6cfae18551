"""Queries that run a streaming job over an entire feed and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.queries import inputs
from cardloom.sources.tables import Tables
from cardloom.streaming import box_marks, catalog_feed, dump_files, vendor_feed
from cardloom.workspace import new_scratch_path


def stream_checklist_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each theme's valid and invalid file counts and the statistics for its current checklist."""
    tables = Tables(spark, data_dir)
    return dump_files.refresh_checklists(
        tables.stream("dump_files"),
        tables,
        new_scratch_path(spark, "refresh"),
        inputs.today(),
    )


def stream_theme_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each card first qualified for each theme."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "additions")
    return catalog_feed.track_theme_additions(
        tables.stream("catalog_cards"), tables["themes"], output_path
    )


def stream_new_printings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each printing of each card was first and last seen."""
    tables = Tables(spark, data_dir)
    return catalog_feed.track_printings(
        tables.stream("catalog_cards"),
        tables.vocabulary(),
        new_scratch_path(spark, "printings"),
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched cards with missing prices, rarity or illustrator, per series and 7-day sliding window."""
    return catalog_feed.track_feed_quality(
        Tables(spark, data_dir).stream("catalog_cards"),
        new_scratch_path(spark, "quality"),
    )


def stream_product_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the best product and the earliest offer time for each card in the checklist scripts."""
    tables = Tables(spark, data_dir)
    cards = inputs.script_cards(tables)
    output_path = new_scratch_path(spark, "matches")
    return vendor_feed.track_product_matches(
        tables.stream("vendor_products"), cards, tables["set_aliases"], output_path
    )


def stream_card_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalog record to the vendor offers for its card within a week of the fetch time."""
    tables = Tables(spark, data_dir)
    streams = tables.stream("catalog_cards"), tables.stream("vendor_products")
    return vendor_feed.confirm_listings(
        *streams, tables["set_aliases"], new_scratch_path(spark, "listings")
    )


def stream_box_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's currently checked boxes."""
    return box_marks.track_box_state(
        Tables(spark, data_dir).stream("box_marks"), new_scratch_path(spark, "boxes")
    )
