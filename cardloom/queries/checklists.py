"""Queries that build checklists from dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators import checklists, documents
from cardloom.operators.cards import SET_FIELDS
from cardloom.operators.joins import skew_safe_join
from cardloom.plans import checklists as jobs
from cardloom.queries import inputs
from cardloom.sources.json_documents import set_json
from cardloom.sources.tables import Tables
from cardloom.workspace import new_scratch_path


def group_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dump cards by theme and set, returning the card count and the set fields of the first card."""
    return checklists.group_sets(inputs.dump_cards(Tables(spark, data_dir)))


def rank_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cards within each theme and set in natural sort order."""
    ranked_cards = checklists.rank_cards(inputs.dump_cards(Tables(spark, data_dir)))
    return ranked_cards.select(
        "theme_id", "src_pos", "set_key", "number", "sort_number", "card_rank"
    )


def rank_checklist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each theme's sets in checklist order: dump sets by release date, then manual sets."""
    sets = jobs.create_checklists(Tables(spark, data_dir)).sets
    return sets.select(
        "theme_id", "set_rank", "is_manual", *SET_FIELDS, "symbol", "card_count"
    )


def append_manual_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each theme's cards ranked in checklist order, with manual cards last and no variant processing."""
    checklist_data = jobs.create_checklists(Tables(spark, data_dir))
    cards = checklists.append_manual_cards(
        checklists.rank_cards(checklist_data.dump_cards, checklist_data.set_sizes),
        checklist_data.sets,
    )
    return cards.select(
        *checklists.CHECKLIST_ORDER, "is_manual", "set_id", "number", "name"
    )


def set_variant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variant columns required by each checklist set."""
    return jobs.create_checklists(Tables(spark, data_dir)).variant_columns


def theme_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each theme's card count, set count and cover text."""
    tables = Tables(spark, data_dir)
    return checklists.theme_totals(inputs.dump_cards(tables), tables["themes"])


def build_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each theme's checklist, returning its ranked cards with corrected variants."""
    return inputs.format_variants_as_text(
        jobs.build_checklists(
            Tables(spark, data_dir), new_scratch_path(spark, "checklists")
        )
    )


def nest_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checklist set serialized as the JSON object used in checklist documents."""
    sets = jobs.store_nested_checklists(
        Tables(spark, data_dir), new_scratch_path(spark, "nested")
    )
    return sets.select(
        "theme_id", F.col("set_pos").alias("set_rank"), set_json().alias("set_json")
    )


def generate_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a JSON document from each theme's latest valid dump file and return its cards."""
    tables = Tables(spark, data_dir)
    sets, covers = jobs.generate_checklists(
        tables["dump_files"],
        tables,
        new_scratch_path(spark, "documents"),
        inputs.today(),
    )
    cards = documents.explode_stored_cards(
        skew_safe_join(
            sets.drop("variants"),
            covers.select("theme_id", "file_id", "total_cards"),
            ["theme_id"],
        )
    )
    ranked_cards = cards.withColumnsRenamed(
        {"set_pos": "set_rank", "card_pos": "card_rank"}
    )
    return inputs.format_variants_as_text(ranked_cards).select(
        *checklists.CHECKLIST_ORDER,
        "file_id",
        "total_cards",
        "set_name",
        "symbol",
        "number",
        "name",
        "rarity",
        "variants",
    )
