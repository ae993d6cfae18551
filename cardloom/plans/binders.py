"""Job that builds and writes binder layouts."""

from pyspark.sql import DataFrame

from cardloom.operators import binders, documents
from cardloom.operators.binders import NINE_POCKETS, PageFormat
from cardloom.sources.sinks import range_partition_and_sort, write_tables
from cardloom.workspace import checkpointed

POCKET_CARD_COLUMNS = ["set_name", "symbol", "series", "number", "name", "rarity"]


def build_binders(
    checklist_sets: DataFrame, output_dir: str, page_format: PageFormat = NINE_POCKETS
) -> tuple[DataFrame, DataFrame]:
    """Write binder layouts for stored checklists using ``write_binders``, and return the pockets and pages."""
    sets = documents.normalize_stored_sets(checklist_sets)
    return write_binders(
        sets, documents.explode_stored_cards(sets), output_dir, page_format
    )


def build_pockets_and_pages(
    sets: DataFrame, cards: DataFrame, page_format: PageFormat = NINE_POCKETS
) -> tuple[DataFrame, DataFrame]:
    layout = checkpointed(binders.lay_out(sets, [page_format]))
    return binders.pad_pockets(
        binders.place_cards(cards, layout), POCKET_CARD_COLUMNS, page_format
    ), binders.binder_pages(layout)


def write_binders(
    sets: DataFrame,
    cards: DataFrame,
    output_dir: str,
    page_format: PageFormat = NINE_POCKETS,
) -> tuple[DataFrame, DataFrame]:
    """Write ``<output_dir>/pockets`` and ``<output_dir>/pages``, overwriting existing layouts, and return both."""
    pockets, pages = build_pockets_and_pages(sets, cards, page_format)
    written_tables = write_tables(
        output_dir,
        pockets=range_partition_and_sort(pockets, ["theme_id", "page_no", "pocket_no"]),
        pages=range_partition_and_sort(pages, ["theme_id", "page_no"]),
    )
    require_layouts(sets, written_tables["pockets"])
    return written_tables["pockets"], written_tables["pages"]


def require_layouts(sets: DataFrame, pockets: DataFrame) -> None:
    """Raise ``RuntimeError`` if a theme that has cards is missing from the written pockets table."""
    expected_themes = sets.filter("card_count > 0").select("theme_id").distinct()
    missing_sample = expected_themes.join(
        pockets.filter("seq = 1"), "theme_id", "left_anti"
    ).take(5)
    if missing_sample:
        raise RuntimeError(
            f"themes without a written layout include {', '.join(row.theme_id for row in missing_sample)}"
        )
