"""Streaming jobs for fetched catalog records. Results are unaffected by duplicates, arrival order and batch size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.cards import price_keys
from cardloom.functions.text import or_empty
from cardloom.functions.vocabulary import Vocabulary
from cardloom.operators.scans import first_row_per_group
from cardloom.operators.selection import match_theme_rules, theme_rules
from cardloom.sources.merge_table import MergeTable
from cardloom.streaming.runs import merge_stream
from cardloom.workspace import checkpointed


def track_theme_additions(
    records: DataFrame, themes: DataFrame, output: str
) -> DataFrame:
    """Upsert the earliest matching record for each theme and card into ``<output>/additions``."""
    key_cols = ["theme_id", "card_id"]
    table = MergeTable(
        themes.sparkSession,
        f"{output}/additions",
        key_cols,
        lambda df: first_row_per_group(df, key_cols, ["first_seen", "record_id"]),
    )
    rules = checkpointed(theme_rules(themes))

    def match_themes(batch: DataFrame) -> DataFrame:
        matches = match_theme_rules(
            batch.withColumn("set_id", F.col("card_set.id")), rules
        )
        return matches.select(
            *key_cols, F.col("fetched_at").alias("first_seen"), "record_id", "name"
        )

    return merge_stream(records, table, output, match_themes)


def track_printings(
    records: DataFrame, vocabulary: Vocabulary, output: str
) -> DataFrame:
    """Upsert the first and last time each known card variant was priced into ``<output>/printings``.

    ``added_later`` flags printings that were absent from the card's earliest record.
    """
    # Append an empty variant key to every record as a sentinel that tracks the card itself.
    variant_keys = F.array_append(
        vocabulary.known_spellings(price_keys("market.prices")), F.lit("")
    )
    key_cols = ["card_id", "variant_key"]
    seen_ranges = (
        records.select(
            "card_id", "fetched_at", F.explode(variant_keys).alias("variant_key")
        )
        .groupBy(*key_cols)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    merged_df = merge_stream(
        seen_ranges,
        MergeTable(records.sparkSession, f"{output}/printings", key_cols),
        output,
    )
    cards = merged_df.filter("variant_key = ''").select(
        "card_id", F.col("first_seen").alias("card_first_seen")
    )
    printings = merged_df.filter("variant_key != ''").join(cards, "card_id")
    return printings.select(
        *merged_df.columns,
        (F.col("card_first_seen") < F.col("first_seen")).alias("added_later"),
    )


def track_feed_quality(
    records: DataFrame, output: str, window: str = "7 days", slide: str = "1 day"
) -> DataFrame:
    """Count records missing prices, rarity or artist per sliding window and series, in ``<output>/quality``."""
    missing_checks = {
        "no_prices": F.size(price_keys("market.prices")) == 0,
        "no_rarity": or_empty("rarity") == "",
        "no_artist": or_empty("artist") == "",
    }
    flagged_records = records.select(
        "record_id",
        "fetched_at",
        or_empty("card_set.series").alias("series"),
        *(is_missing.alias(name) for name, is_missing in missing_checks.items()),
    )
    counts = (
        flagged_records.dropDuplicates(["record_id"])
        .groupBy(F.window("fetched_at", window, slide), "series")
        .agg(
            F.count("*").alias("records"),
            *(F.count_if(name).alias(name) for name in missing_checks),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "series",
            "records",
            *missing_checks,
        )
    )
    return merge_stream(
        counts,
        MergeTable(
            records.sparkSession, f"{output}/quality", ["window_start", "series"]
        ),
        output,
    )
