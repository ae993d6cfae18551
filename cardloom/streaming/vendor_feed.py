"""Streaming jobs for vendor product rows. Results are unaffected by duplicates, arrival order and batch size."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import folded, integer_divide
from cardloom.operators.joins import find_skewed_keys, skew_safe_join
from cardloom.operators.matching import (
    MATCH_KEY,
    key_by_number,
    match_products,
    product_sort_key,
    resolve_vendor_sets,
    with_set_key,
)
from cardloom.operators.scans import get_shuffle_partitions
from cardloom.sources.merge_table import MergeTable
from cardloom.streaming.runs import run_available_now, merge_stream
from cardloom.workspace import checkpointed, staged

_MICROS_PER_SECOND = 1_000_000
_WANTED_CARD_KEY = ["set_key", "number", "name"]
_OFFER_COLUMNS = ["product_name", "number_raw", "pulled_at"]


def track_product_matches(
    vendor_products: DataFrame, cards: DataFrame, set_aliases: DataFrame, output: str
) -> DataFrame:
    """Upsert each distinct wanted card's best product match and first offer time into ``<output>/matches``.

    The overall best match is the best of the per-batch results, so earlier products are never reread.
    """
    wanted_cards = checkpointed(
        with_set_key(cards).select(*_WANTED_CARD_KEY).dropna().distinct()
    )

    def match_batch(batch: DataFrame) -> DataFrame:
        offers = resolve_vendor_sets(batch, set_aliases)
        first_offers = offers.groupBy(*MATCH_KEY).agg(
            F.min("pulled_at").alias("first_offered")
        )
        offered_cards = skew_safe_join(
            key_by_number(wanted_cards, "number"), first_offers, MATCH_KEY, "inner"
        )
        matches = match_products(
            offered_cards,
            offers.select(*MATCH_KEY, "product_name", "number_raw").distinct(),
        )
        return matches.select(
            *_WANTED_CARD_KEY,
            "product_name",
            "number_raw",
            "name_agrees",
            "first_offered",
        )

    table = MergeTable(
        cards.sparkSession, f"{output}/matches", _WANTED_CARD_KEY, _select_best_matches
    )
    return merge_stream(vendor_products, table, output, match_batch).drop("name_agrees")


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best_match = F.min_by(
        F.struct("product_name", "number_raw", "name_agrees"),
        F.struct(~F.col("name_agrees"), product_sort_key()),
    )
    aggregated_df = matches.groupBy(*_WANTED_CARD_KEY).agg(
        best_match.alias("best"), F.min("first_offered").alias("first_offered")
    )
    return aggregated_df.select(*_WANTED_CARD_KEY, "best.*", "first_offered")


def confirm_listings(
    records: DataFrame,
    vendor_products: DataFrame,
    set_aliases: DataFrame,
    output: str,
    tolerance: datetime.timedelta = datetime.timedelta(hours=168),
    num_salts: int = 8,
) -> DataFrame:
    """Join catalog records to offers of the same card within ``tolerance``, storing pairs in ``<output>/listings``.

    Both inputs are streams. A match can arrive arbitrarily late, so all rows are retained in ``<output>/records`` and
    ``<output>/offers`` rather than in the state store, which would have to fit on the executors. Each batch adds the
    pairs in which at least one side is new. ``tolerance`` must not change between runs with the same ``output``.
    """
    spark = set_aliases.sparkSession
    tolerance_micros = tolerance // datetime.timedelta(microseconds=1)
    table_keys = {
        "records": ["record_id"],
        "offers": [*MATCH_KEY, *_OFFER_COLUMNS],
        "listings": ["record_id", *_OFFER_COLUMNS],
    }
    # Batches only insert new keys, so these tables need no conflict resolution.
    cards_table, offers_table, listings_table = (
        MergeTable(spark, f"{output}/{name}", key_cols, lambda df: df)
        for name, key_cols in table_keys.items()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if offers_table.has(batch_id):
            return
        cards, offers = _split_cards_and_offers(batch, set_aliases)
        cards = _select_new_records(cards, cards_table)
        offers = _select_new_records(offers, offers_table)
        all_offers = (
            offers.union(offers_table.read()) if offers_table.exists() else offers
        )
        pairs = _join_within_tolerance(cards, all_offers, tolerance_micros, num_salts)
        if cards_table.exists():
            pairs = pairs.union(
                _join_within_tolerance(
                    cards_table.read(), offers, tolerance_micros, num_salts
                )
            )
        # Store the pairs before marking their rows as seen, so a failure between these merges loses no pairs.
        listings_table.merge(batch_id, pairs)
        cards_table.merge(batch_id, cards)
        offers_table.merge(batch_id, offers)

    record = F.struct(
        "record_id",
        "card_id",
        "fetched_at",
        folded("card_set.id").alias("set_key"),
        "number",
    )
    feeds = records.select(record.alias("record")).unionByName(
        vendor_products.select(F.struct("set_name", *_OFFER_COLUMNS).alias("offer")),
        allowMissingColumns=True,
    )
    run_available_now(feeds.writeStream.foreachBatch(process_batch), output)
    if listings_table.exists():
        return listings_table.read()
    return _join_within_tolerance(
        *_split_cards_and_offers(spark.createDataFrame([], feeds.schema), set_aliases),
        tolerance_micros,
        num_salts,
    )


def _split_cards_and_offers(
    batch: DataFrame, set_aliases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    records, products = (
        batch.filter(F.isnotnull(feed)).select(f"{feed}.*")
        for feed in ("record", "offer")
    )
    offers = resolve_vendor_sets(products, set_aliases).select(
        *MATCH_KEY, *_OFFER_COLUMNS
    )
    return key_by_number(records, "number").drop("number"), offers


def _select_new_records(df: DataFrame, table: MergeTable) -> DataFrame:
    """Deduplicate ``df`` by key and return the rows whose key is not yet in ``table``."""
    df = df.dropDuplicates(table.key)
    return staged(
        (
            skew_safe_join(df, table.read(), table.key, "left_anti")
            if table.exists()
            else df
        ),
        table.spark,
    )


def _join_within_tolerance(
    cards: DataFrame, offers: DataFrame, tolerance_micros: int, num_salts: int
) -> DataFrame:
    """Join records to offers of the same card whose timestamps differ by at most ``tolerance_micros``.

    The join key includes a time bucket twice as wide as the tolerance, so each record probes two buckets and a frequent
    card is distributed across buckets. Within a bucket, records with a skewed key are salted ``num_salts`` ways, and
    the matching offers are replicated for each salt.
    """

    def to_time_bucket(micros: Column) -> Column:
        return integer_divide(micros, max(2 * tolerance_micros, 1))

    fetched = F.unix_micros("fetched_at")
    pulled = F.unix_micros("pulled_at")
    join_key = [*MATCH_KEY, "period"]
    skewed_keys = find_skewed_keys(cards, MATCH_KEY)
    if skewed_keys is not None:
        skewed_keys = skewed_keys.withColumn("salts", F.lit(num_salts))
        salts_per_key = F.ifnull("salts", F.lit(1))
        cards = skew_safe_join(cards, skewed_keys, MATCH_KEY).withColumn(
            "salt", F.pmod(F.hash("record_id"), salts_per_key)
        )
        offers = skew_safe_join(offers, skewed_keys, MATCH_KEY).withColumn(
            "salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
        )
        join_key.append("salt")
    cards = cards.withColumn(
        "period",
        F.explode(
            F.sequence(
                to_time_bucket(fetched - tolerance_micros),
                to_time_bucket(fetched + tolerance_micros),
            )
        ),
    )
    offers = offers.withColumn("period", to_time_bucket(pulled))
    # Use a fixed partition count: the cost depends on the number of pairs, which AQE does not account for.
    cards, offers = (
        side.repartition(get_shuffle_partitions(side.sparkSession), *join_key)
        for side in (cards, offers)
    )
    return (
        cards.join(offers.hint("merge"), join_key)
        .filter(F.abs(pulled - fetched) <= tolerance_micros)
        .select(
            "record_id",
            *_OFFER_COLUMNS,
            "card_id",
            integer_divide(pulled - fetched, _MICROS_PER_SECOND).alias("lag_seconds"),
        )
    )
