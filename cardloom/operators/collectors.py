"""Compute collectors' checklist progress and missing cards from their checkbox marks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import entries, zero_if_null, integer_divide
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import (
    Groups,
    hot_group_rows,
    last_row_per_group,
    running_sum,
)
from cardloom.workspace import checkpointed

COLLECTION_KEY = ["collector_id", "theme_id"]
BOX_KEY = ["theme_id", "set_key", "number", "variant_key"]
COLLECTOR_BOX_KEY = ["collector_id", *BOX_KEY]
MARK_ORDER = ["marked_at", "mark_id"]

_ITEMS_PER_BLOCK = 1_024


def normalize_box_marks(box_marks: DataFrame) -> DataFrame:
    return box_marks.withColumn("set_key", F.lower("set_id")).select(
        *COLLECTOR_BOX_KEY, "mark_id", "marked_at", "ticked"
    )


def last_marks(box_marks: DataFrame) -> DataFrame:
    """Return the latest mark per collector and checkbox, which determines whether the box is ticked."""
    return last_row_per_group(
        normalize_box_marks(box_marks), COLLECTOR_BOX_KEY, MARK_ORDER
    )


def checklist_progress(box_marks: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute each collector's progress on every checklist they have marked. ``cards`` holds the checklist cards.

    A ticked box with no match in the checklist, for example after an edit, is counted as ``stray``.
    """
    boxes = checkpointed(
        cards.select("theme_id", F.lower("set_id"), "number", F.explode("variants"))
        .toDF(*BOX_KEY)
        .distinct()
    )
    set_sizes = boxes.groupBy("theme_id", "set_key").agg(
        F.count("*").alias("set_boxes")
    )
    theme_sizes = boxes.groupBy("theme_id").agg(F.count("*").alias("boxes"))

    is_ticked = F.col("ticked")
    is_listed = F.isnotnull("listed")
    set_progress = (
        skew_safe_join(
            last_marks(box_marks), boxes.withColumn("listed", F.lit(True)), BOX_KEY
        )
        .groupBy(*COLLECTION_KEY, "set_key")
        .agg(
            F.count_if(is_ticked & is_listed).alias("filled"),
            F.count_if(is_ticked & ~is_listed).alias("stray"),
        )
    )
    theme_progress = (
        skew_safe_join(set_progress, set_sizes, ["theme_id", "set_key"])
        .groupBy(*COLLECTION_KEY)
        .agg(
            F.sum("filled").alias("filled"),
            F.sum("stray").alias("stray"),
            F.count_if(F.col("filled") == F.col("set_boxes")).alias("complete_sets"),
        )
    )
    return skew_safe_join(theme_progress, theme_sizes, ["theme_id"]).select(
        *COLLECTION_KEY,
        zero_if_null("boxes").alias("boxes"),
        "filled",
        "stray",
        F.try_divide("filled", "boxes").alias("completion"),
        "complete_sets",
    )


def find_missing_items(box_marks: DataFrame, items: DataFrame) -> DataFrame:
    """Return the cards for which each collector owns no variant.

    ``item_no`` is the card's position in the theme and ``order_no`` its position in the collector's missing list.

    ``items`` holds flattened checklists. Joining collectors to cards on the theme would be skewed by both
    very large and very popular checklists. Instead, each collection is split into blocks of consecutive
    item numbers, the owned numbers are removed from each block, and only the blocks are sorted.
    """
    block_size = min(_ITEMS_PER_BLOCK, hot_group_rows(items.sparkSession))
    card_keys = ["theme_id", "set_key", "number"]
    owned_cards = (
        last_marks(box_marks)
        .filter("ticked")
        .select("collector_id", *card_keys)
        .distinct()
    )
    owned_by_block = (
        skew_safe_join(
            owned_cards,
            items.withColumn("set_key", F.lower("set_id")).select(
                *card_keys, "item_no"
            ),
            card_keys,
            "inner",
        )
        .groupBy(
            *COLLECTION_KEY,
            integer_divide(F.col("item_no") - 1, block_size).alias("block"),
        )
        .agg(F.collect_list("item_no").alias("owned"))
    )

    theme_sizes = items.groupBy("theme_id").agg(F.count("*").alias("items"))
    collections = checkpointed(
        skew_safe_join(
            box_marks.select(*COLLECTION_KEY).distinct(),
            theme_sizes,
            ["theme_id"],
            "inner",
        )
    )
    block_offset = F.col("block") * block_size
    block_items = F.sequence(
        block_offset + 1, F.least(block_offset + block_size, F.col("items"))
    )
    blocks = (
        collections.withColumn(
            "block",
            F.explode(
                F.sequence(F.lit(0), integer_divide(F.col("items") - 1, block_size))
            ),
        )
        .join(owned_by_block, [*COLLECTION_KEY, "block"], "left")
        .select(
            *COLLECTION_KEY,
            "block",
            F.array_except(block_items, entries("owned")).alias("missing"),
        )
    )

    missing_count = F.size("missing")
    with_running_total = Groups.of(collections, *COLLECTION_KEY, weight="items").scan(
        blocks, ["block"], through=running_sum(missing_count)
    )
    return with_running_total.select(
        *COLLECTION_KEY,
        (F.col("through") - missing_count).alias("before"),
        F.posexplode("missing").alias("index", "item_no"),
    ).select(
        *COLLECTION_KEY,
        (F.col("before") + F.col("index") + 1).alias("order_no"),
        "item_no",
    )
