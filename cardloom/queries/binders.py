"""Binder layout queries."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import binders, documents
from cardloom.operators.scans import Groups
from cardloom.plans import binders as jobs
from cardloom.plans.checklists import create_checklists
from cardloom.queries import inputs
from cardloom.sources.tables import Tables
from cardloom.workspace import checkpointed, new_scratch_path

_CARD_COLUMNS = ["theme_id", "seq", "set_pos", "card_pos"]


def rank_binder_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty stored set's rank in its binder and the sequence number of its first card."""
    sets = inputs.load_stored_sets(Tables(spark, data_dir))
    ranked_sets = binders.rank_binder_sets(sets, Groups.of(sets, "theme_id"))
    return ranked_sets.select(
        "theme_id",
        "set_pos",
        "binder_set_rank",
        "set_name",
        "release_date",
        "first_seq",
    )


def sequence_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checklist card's sequence number within its binder."""
    sets = inputs.load_stored_sets(Tables(spark, data_dir))
    ranked_sets = binders.rank_binder_sets(sets, Groups.of(sets, "theme_id"))
    return binders.sequence_slots(
        documents.explode_stored_cards(sets), ranked_sets
    ).select(*_CARD_COLUMNS, "number", "name")


def paginate_binder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's page and pocket before a single trailing card is merged into the previous page."""
    sets = inputs.load_stored_sets(Tables(spark, data_dir))
    placed_cards = binders.place_cards(
        documents.explode_stored_cards(sets), binders.paginate(sets)
    )
    return placed_cards.select(*_CARD_COLUMNS, "page_no", "pocket_no")


def merge_trailing_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's final page and pocket, after the trailing-card merge."""
    sets = inputs.load_stored_sets(Tables(spark, data_dir))
    placed_cards = binders.place_cards(
        documents.explode_stored_cards(sets), binders.lay_out(sets)
    )
    return placed_cards.select(*_CARD_COLUMNS, "page_no", "pocket_no")


def pad_pockets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nine pockets of every page, with the card's checklist position for occupied pockets."""
    sets = inputs.load_stored_sets(Tables(spark, data_dir))
    placed_cards = binders.place_cards(
        documents.explode_stored_cards(sets), binders.lay_out(sets)
    )
    return binders.pad_pockets(placed_cards, ["set_pos", "card_pos"])


def build_binders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a nine-pocket binder for each checklist and return the stored pocket table."""
    pockets, _ = jobs.build_binders(
        Tables(spark, data_dir)["checklist_sets"], new_scratch_path(spark, "binders")
    )
    return pockets


def write_binders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a nine-pocket binder for each checklist and return the stored page table."""
    _, pages = jobs.build_binders(
        Tables(spark, data_dir)["checklist_sets"], new_scratch_path(spark, "binders")
    )
    return pages


def page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each binder page's title, series and page number."""
    tables = Tables(spark, data_dir)
    pages = binders.binder_pages(
        checkpointed(binders.lay_out(inputs.load_stored_sets(tables)))
    )
    return binders.add_page_headers(pages, tables["themes"]).select(
        "theme_id", "page_no", "title", *pages.columns[2:]
    )


def master_set_binders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve-pocket binder layouts that hold every variant of every card."""
    tables = Tables(spark, data_dir)
    return binders.master_set_binders(
        documents.normalize_stored_sets(tables["checklist_sets"]), tables.vocabulary()
    )


def binder_format_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page and empty-pocket counts for each theme in each common page format."""
    layout = binders.lay_out(
        inputs.load_stored_sets(Tables(spark, data_dir)), binders.COMMON_FORMATS
    )
    return binders.summarize_binder_sizes(layout).drop("min_fill")


def binder_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards whose page or pocket changes when manual sets are added to a binder."""
    return binders.binder_moves(create_checklists(Tables(spark, data_dir)))
