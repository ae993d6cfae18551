"""Derive the card catalog's current state and change history from a feed of fetched records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.cards import number_prefix, price_keys
from cardloom.functions.text import (
    join_with_commas,
    folded,
    matching_condition_names,
    or_empty,
    zero_if_null,
)
from cardloom.operators.cards import CARD_KEY, project_cards
from cardloom.operators.graphs import connected_components, compute_root_distances
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import (
    Groups,
    lead_value,
    last_row_per_group,
    lag_value,
    running_sum,
)
from cardloom.workspace import run_concurrently, staged

# Sort keys that order records and files from oldest to newest.
RECORD_ORDER = ["fetched_at", "record_id"]
FILE_ORDER = ["fetched_at", "file_id"]

_COMPARED_FIELDS = ["name", "rarity", "price_keys"]


def get_latest_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``card_id`` and the given columns from each card's latest record."""
    return last_row_per_group(
        records.select("card_id", *RECORD_ORDER, *columns), ["card_id"], RECORD_ORDER
    ).drop(*RECORD_ORDER)


def to_catalog_entries(records: DataFrame) -> DataFrame:
    """Project fetched records to the catalog table schema, preserving nulls."""
    return records.select(
        "card_id",
        "record_id",
        "fetched_at",
        F.col("card_set.id").alias("set_id"),
        F.col("card_set.name").alias("set_name"),
        "number",
        "name",
        "rarity",
        "artist",
        join_with_commas(price_keys("market.prices")).alias("price_keys"),
    )


def catalog_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a card's name, rarity, artist and price keys."""
    card_groups = Groups.of(records, "card_id")
    tracked_fields = ["name", "rarity", "artist", "price_keys"]
    state = F.struct(*(or_empty(name).alias(name) for name in tracked_fields))
    states = to_catalog_entries(records).select(
        "card_id", *RECORD_ORDER, state.alias("state")
    )

    # Duplicate records are adjacent once sorted, so a single pass detects both duplicates and changes.
    with_previous = card_groups.scan(
        states,
        RECORD_ORDER,
        record_before=lag_value("record_id"),
        state_before=lag_value("state"),
    )
    change_flags = with_previous.filter(
        ~F.equal_null("record_id", "record_before")
    ).select(
        *states.columns,
        (~F.equal_null("state", "state_before")).cast("int").alias("changed"),
    )
    versions = card_groups.scan(
        change_flags,
        RECORD_ORDER,
        version_no=running_sum("changed"),
        next_fetch=lead_value("fetched_at"),
    )
    is_current = F.bool_or(F.isnull("next_fetch"))
    return (
        versions.select("*", "state.*")
        .groupBy("card_id", "version_no", *tracked_fields)
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.when(~is_current, F.max("next_fetch")).alias("valid_to"),
            F.count("*").alias("records"),
        )
    )


def dump_changes(files: DataFrame, raw_cards: DataFrame) -> DataFrame:
    """Return the cards added, removed or changed between consecutive dumps of each theme.

    ``files`` holds the deduplicated valid files and ``raw_cards`` their cards. Each card takes part in two
    comparisons, once as the new side and once as the old, so a single aggregation replaces a full outer join.
    """
    files = files.select("theme_id", *FILE_ORDER)
    with_previous = Groups.of(files, "theme_id").scan(
        files, FILE_ORDER, old_file_id=lag_value("file_id")
    )
    comparisons = with_previous.dropna(subset="old_file_id").select(
        F.col("file_id").alias("new_file_id"),
        "old_file_id",
        F.explode(F.array("old_file_id", "file_id")).alias("file_id"),
    )

    def get_first_occurrence(file_id_column: str) -> Column:
        return F.min_by(
            F.struct(*_COMPARED_FIELDS),
            F.when(F.col("file_id") == F.col(file_id_column), F.col("src_pos")),
        )

    cards = project_cards(raw_cards).withColumn(
        "price_keys", F.array_distinct("price_keys")
    )
    comparison_keys = ["new_file_id", *CARD_KEY, "theme_id", "old_file_id"]
    card_pairs = (
        skew_safe_join(cards, comparisons, ["file_id"], "inner")
        .groupBy(*comparison_keys)
        .agg(
            get_first_occurrence("old_file_id").alias("old"),
            get_first_occurrence("new_file_id").alias("new"),
        )
    )
    changed_fields = matching_condition_names(
        **{
            name: F.col(f"old.{name}") != F.col(f"new.{name}")
            for name in _COMPARED_FIELDS
        }
    )
    return card_pairs.filter(~F.equal_null("old", "new")).select(
        *comparison_keys,
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
        .alias("change"),
        join_with_commas(changed_fields).alias("changed_fields"),
    )


def stale_dump_cards(cards: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per field where a projected dump card differs from its latest catalog record.

    A card missing from the catalog produces a single row with ``field_name`` set to "card".
    """

    def select_compared_fields(
        df: DataFrame, struct_name: str, *extra_columns: str
    ) -> DataFrame:
        values = F.struct(
            "name", "rarity", join_with_commas("price_keys").alias("price_keys")
        )
        return df.select(*CARD_KEY, *extra_columns, values.alias(struct_name))

    latest_records = last_row_per_group(
        select_compared_fields(project_cards(records), "catalog", *RECORD_ORDER),
        CARD_KEY,
        RECORD_ORDER,
    )
    card_pairs = skew_safe_join(
        select_compared_fields(cards, "dump", "theme_id", "src_pos"),
        latest_records.drop(*RECORD_ORDER),
        CARD_KEY,
    )
    comparisons = [
        (F.lit(name), F.col(f"dump.{name}"), F.col(f"catalog.{name}"))
        for name in _COMPARED_FIELDS
    ]
    comparisons.append((F.when(F.isnull("catalog"), "card"), F.lit(None), F.lit(None)))
    unpivoted = F.stack(
        F.lit(len(comparisons)),
        *(column for comparison in comparisons for column in comparison),
    )
    return (
        card_pairs.filter(~F.equal_null("dump", "catalog"))
        .select(
            "theme_id",
            "src_pos",
            unpivoted.alias("field_name", "dump_value", "catalog_value"),
        )
        .filter("field_name = 'card' OR dump_value != catalog_value")
    )


def set_number_gaps(records: DataFrame) -> DataFrame:
    """Return the ranges of missing card numbers between 1 and the maximum, per set and number prefix."""
    position = F.regexp_extract(
        "number", r"^[A-Za-z]*([0-9]{1,6})(?![0-9])", 1
    ).try_cast("long")
    positions = (
        records.select(folded("card_set.id"), number_prefix("number"), position)
        .toDF("set_key", "prefix", "position")
        .filter("position > 0")
        .distinct()
    )
    # Positions are distinct and have at most six digits, which bounds the window partition size.
    previous_position = F.lag("position", 1, 0).over(
        Window.partitionBy("set_key", "prefix").orderBy("position")
    )
    gaps = positions.select(
        "set_key",
        "prefix",
        (previous_position + 1).alias("gap_start"),
        (F.col("position") - 1).alias("gap_end"),
    )
    return gaps.filter("gap_start <= gap_end")


def build_evolution_families(records: DataFrame) -> DataFrame:
    """Group card names into evolution families (connected components) and compute each name's ``stage``."""
    cards = get_latest_records(records, "name", "evolves_from")
    node_parent_counts = staged(
        cards.groupBy(
            F.trim(folded("name")).alias("node"),
            F.trim(folded("evolves_from")).alias("parent"),
        ).count()
    )
    edges = node_parent_counts.filter(
        "node != '' AND parent != '' AND node != parent"
    ).select("node", "parent")
    nodes = (
        node_parent_counts.select("node", "count")
        .union(node_parent_counts.select("parent", F.lit(0)))
        .filter("node != ''")
        .groupBy("node")
        .agg(F.sum("count").alias("cards"))
    )
    components, stages = run_concurrently(
        records.sparkSession,
        lambda: connected_components(edges),
        lambda: compute_root_distances(edges),
    )
    # A component's smallest node has no row of its own, so these counts exclude it.
    family_sizes = components.groupBy(F.col("component").alias("family")).agg(
        F.count("*").alias("others")
    )
    members = (
        nodes.join(components, "node", "left")
        .join(stages.withColumn("evolved", F.lit(True)), "node", "left")
        .withColumn("family", F.ifnull("component", "node"))
    )
    return skew_safe_join(members, family_sizes, ["family"]).select(
        F.col("node").alias("name"),
        "family",
        (zero_if_null("others") + 1).alias("family_size"),
        F.nvl2("evolved", "steps", F.lit(0)).alias("stage"),
        "cards",
    )
