"""Resumable pipeline that builds the checklist, binder and order list for every theme."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.cards import symbol_path
from cardloom.functions.text import zero_if_null
from cardloom.operators.binders import NINE_POCKETS
from cardloom.operators.scans import Groups, row_number
from cardloom.plans.binders import write_binders
from cardloom.plans.checklists import build_checklists, ordered_cards_table
from cardloom.plans.orders import (
    materialize_order_lines,
    materialize_products,
    write_order_files,
    write_order_reports,
)
from cardloom.sources.folders import is_complete, mark_complete
from cardloom.sources.ranges import range_partition_runs
from cardloom.sources.sinks import write_table
from cardloom.sources.tables import Tables
from cardloom.workspace import run_concurrently, staged


def build_collector_kits(tables: Tables, output: str) -> DataFrame:
    """Write ``checklists``, ``binders``, ``orders`` and finally ``manifest`` under ``output``. Returns the manifest.

    Order lists are written as one text file per theme in ``orders/lists``, and as the ``orders/lines`` table with an
    ``order_no`` column.

    A step is marked complete once all its outputs are written, and the first failure aborts the run.
    Rerun with the same ``output`` to resume from the first incomplete step; new input requires a new directory.
    """
    steps = {
        "checklists": _run_checklists_step,
        "binders": _run_binders_step,
        "orders": _run_orders_step,
        "manifest": _run_manifest_step,
    }
    should_run = False
    for name, run_step in steps.items():
        step_dir = f"{output}/{name}"
        should_run = should_run or not is_complete(tables.spark, step_dir)
        if should_run:
            run_step(tables, output)
            mark_complete(tables.spark, step_dir)
    return tables.spark.read.parquet(f"{output}/manifest")


def _read_stored_cards(tables: Tables, output: str) -> DataFrame:
    return ordered_cards_table(tables, f"{output}/checklists").read()


def _run_checklists_step(tables: Tables, output: str) -> None:
    build_checklists(tables, f"{output}/checklists")


def _run_binders_step(tables: Tables, output: str) -> None:
    cards = _read_stored_cards(tables, output).withColumnsRenamed(
        {"set_rank": "set_pos", "card_rank": "card_pos"}
    )
    sets = cards.groupBy(
        "theme_id", "set_pos", "set_name", "series", "release_date"
    ).agg(F.count("*").alias("card_count"))
    write_binders(
        staged(sets),
        cards.withColumn("symbol", symbol_path("set_id")),
        f"{output}/binders",
    )


def _run_orders_step(tables: Tables, output: str) -> None:
    cards = _read_stored_cards(tables, output)
    sort_cols = ["set_rank", "card_rank"]
    theme_counts = staged(cards.groupBy("theme_id").count())
    numbered_cards = Groups.of(theme_counts, "theme_id", weight="count").scan(
        cards, sort_cols, order_no=row_number()
    )
    products = materialize_products(tables["vendor_products"], tables["set_aliases"])
    lines = materialize_order_lines(
        numbered_cards, ["order_no", *sort_cols], products, tables["set_codes"]
    )
    lines = write_table(
        range_partition_runs(lines, ["theme_id", "order_no"], theme_counts),
        f"{output}/orders/lines",
    )
    run_concurrently(
        tables.spark,
        lambda: write_order_reports(lines, theme_counts, products, f"{output}/orders"),
        lambda: write_order_files(
            lines, ["order_no"], theme_counts, f"{output}/orders"
        ),
    )


def _run_manifest_step(tables: Tables, output: str) -> None:
    def count_rows_per_theme(table_path: str, count_col: str) -> DataFrame:
        return (
            tables.spark.read.parquet(f"{output}/{table_path}")
            .groupBy("theme_id")
            .agg(F.count("*").alias(count_col))
        )

    checklist_stats = (
        _read_stored_cards(tables, output)
        .groupBy("theme_id")
        .agg(
            F.count("*").alias("cards"),
            F.count_if(F.col("card_rank") == 1).alias("set_count"),
            F.sum(F.size("variants")).alias("printings"),
        )
    )
    manifest = (
        checklist_stats.join(count_rows_per_theme("binders/pages", "pages"), "theme_id")
        .join(tables.spark.read.parquet(f"{output}/orders/summary"), "theme_id")
        .join(
            count_rows_per_theme("orders/unmapped_sets", "unmapped_sets"),
            "theme_id",
            "left",
        )
        .select(
            *checklist_stats.columns,
            "pages",
            (F.col("pages") * NINE_POCKETS.capacity - F.col("cards")).alias(
                "empty_pockets"
            ),
            "matched",
            "fallbacks",
            zero_if_null("unmapped_sets").alias("unmapped_sets"),
        )
    )
    write_table(manifest, f"{output}/manifest")
