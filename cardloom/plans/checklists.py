"""Jobs that build checklists from dumps and publish stored checklists."""

import datetime
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.cards import price_keys
from cardloom.operators import documents
from cardloom.operators.cards import project_cards
from cardloom.operators.catalog import FILE_ORDER
from cardloom.operators.checklists import CHECKLIST_ORDER, Checklists
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import last_row_per_group
from cardloom.operators.sheets import build_sheet_rows
from cardloom.sources.dumps import bad_files, file_cards, parse_dump_files
from cardloom.sources.json_documents import write_json_documents
from cardloom.sources.merge_table import MergeTable
from cardloom.sources.ranges import range_partition_runs
from cardloom.sources.script_writer import write_scripts
from cardloom.sources.sinks import range_partition_and_sort, write_table, write_tables
from cardloom.sources.tables import Tables
from cardloom.workspace import checkpointed, run_concurrently, staged


def create_checklists(
    tables: Tables, theme_ids: Sequence[str] | None = None
) -> Checklists:
    """Create checklists for the themes in ``dump_cards``, optionally filtered to ``theme_ids``."""
    dump_cards = tables["dump_cards"]
    if theme_ids is not None:
        dump_cards = dump_cards.filter(F.col("theme_id").isin(*theme_ids))
    return Checklists(
        project_cards(dump_cards),
        tables["themes"],
        tables["variant_patches"],
        tables.vocabulary(),
    )


def ordered_cards_table(tables: Tables, output: str) -> MergeTable:
    return MergeTable(tables.spark, f"{output}/cards", ["theme_id"])


def build_checklists(
    tables: Tables, output: str, theme_ids: Sequence[str] | None = None
) -> DataFrame:
    """Write each theme's ordered cards to ``<output>/cards`` and return the table.

    Existing rows of the rebuilt themes are replaced. All other themes are unchanged.
    """
    tables.check("dump_cards", "themes", "variant_dim", "variant_patches")
    table = ordered_cards_table(tables, output)
    checklists = create_checklists(tables, theme_ids)
    set_sizes = checklists.sets.select("theme_id", "set_rank", "card_count")
    if theme_ids is None and table.exists():
        # A full build replaces nearly every row, so overwrite the table to keep readers from scanning stale data.
        retained_cards = skew_safe_join(
            table.read(),
            checklists.themes.select("theme_id"),
            ["theme_id"],
            "left_anti",
        )
        set_sizes = set_sizes.union(
            staged(retained_cards.groupBy("theme_id", "set_rank").count())
        )
        table.replace(
            range_partition_runs(
                checklists.cards.unionByName(retained_cards), CHECKLIST_ORDER, set_sizes
            )
        )
    else:
        table.merge(
            uuid.uuid4().hex,
            range_partition_runs(checklists.cards, CHECKLIST_ORDER, set_sizes),
        )
    return table.read()


def store_nested_checklists(tables: Tables, output: str) -> DataFrame:
    """Write all checklists in the nested format that the publishing jobs read, and return the sets.

    ``<output>/sets`` uses the ``checklist_sets`` schema; ``<output>/covers`` holds each theme's cover text and counts.
    """
    checklists = create_checklists(tables)
    sets = range_partition_and_sort(
        documents.nest_sets(checklists), ["theme_id", "set_pos"]
    )
    return write_tables(output, sets=sets, covers=documents.covers(checklists))["sets"]


def generate_checklists(
    files: DataFrame,
    rule_tables: Tables,
    output: str,
    as_of: datetime.date,
    market_field: str = "market",
) -> tuple[DataFrame, DataFrame]:
    """Convert each theme's latest valid dump file to a JSON document, and return the written sets and covers.

    Under ``output``, ``documents`` holds one file per theme; documents of other themes are unchanged. ``quarantine``
    holds this run's invalid files, and ``report`` each theme's source file and counts. The report's ``fallback_share``
    is the fraction of cards without prices; a value near 1 suggests that ``market_field`` is not the price block's name.
    """
    parsed = checkpointed(parse_dump_files(files, market_field))
    write_table(bad_files(parsed), f"{output}/quarantine")
    sets, covers = publish_documents(
        parsed, get_latest_valid_files(parsed), rule_tables, output, as_of
    )
    unpriced_count = F.size(
        F.filter(
            "cards", lambda card: F.size(price_keys(card["market"]["prices"])) == 0
        )
    )
    fallback_share = F.try_divide(F.sum(unpriced_count), F.sum(F.size("cards")))
    file_stats = parsed.groupBy("file_id").agg(fallback_share.alias("fallback_share"))
    report = covers.select(
        "theme_id", "file_id", F.col("total_cards").alias("dump_cards"), "dump_sets"
    )
    write_table(
        report.join(file_stats, "file_id").select(*report.columns, "fallback_share"),
        f"{output}/report",
    )
    return sets, covers


def get_latest_valid_files(files: DataFrame) -> DataFrame:
    return last_row_per_group(
        files.filter("good").select("theme_id", *FILE_ORDER), ["theme_id"], FILE_ORDER
    )


def publish_documents(
    parsed: DataFrame,
    selected_files: DataFrame,
    rule_tables: Tables,
    output: str,
    as_of: datetime.date,
) -> tuple[DataFrame, DataFrame]:
    """Write one JSON document per theme from ``selected_files``, and return their sets and covers."""
    selected_files = checkpointed(selected_files.select("theme_id", "file_id"))
    cards = project_cards(
        file_cards(parsed.join(selected_files, "file_id", "left_semi"))
    )
    checklists = Checklists(
        cards,
        rule_tables["themes"],
        rule_tables["variant_patches"],
        rule_tables.vocabulary(),
        selected_files,
    )
    document_dfs = documents.nest_sets(checklists), documents.covers(checklists)
    sets, covers = run_concurrently(
        rule_tables.spark, *(partial(checkpointed, df) for df in document_dfs)
    )
    write_json_documents(sets, covers, f"{output}/documents", as_of)
    return sets, covers


def export_scripts(
    checklist_sets: DataFrame, themes: DataFrame, output: str, as_of: datetime.date
) -> DataFrame:
    """Write stored checklists to ``<output>/scripts``, one file per theme, and return the card lines."""
    sets = documents.normalize_stored_sets(checklist_sets)
    return write_scripts(
        sets, documents.build_theme_covers(sets, themes), f"{output}/scripts", as_of
    )


def build_sheets(
    checklist_sets: DataFrame, themes: DataFrame, output: str
) -> DataFrame:
    """Write the printable rows of stored checklists to ``<output>/sheets`` and return them."""
    sets = documents.normalize_stored_sets(checklist_sets)
    return write_table(
        build_sheet_rows(sets, documents.build_theme_covers(sets, themes)),
        f"{output}/sheets",
    )
