"""End-to-end job that turns downloaded dumps into printable checklists, binder layouts and order lists."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators import documents
from cardloom.operators.binders import NINE_POCKETS
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.sheets import CELL_SEPARATOR, build_sheet_rows
from cardloom.plans import orders
from cardloom.plans.binders import build_pockets_and_pages, require_layouts
from cardloom.plans.checklists import generate_checklists
from cardloom.sources.json_documents import read_json_documents
from cardloom.sources.merge_table import MergeTable
from cardloom.sources.script_writer import write_scripts
from cardloom.sources.tables import Tables
from cardloom.workspace import run_concurrently, staged


def published_table(spark: SparkSession, output: str, name: str) -> MergeTable:
    """Return a table maintained by ``publish_collections``: ``sheets``, ``pockets``, ``pages`` or ``order_lines``."""
    return MergeTable(spark, f"{output}/published/{name}", ["theme_id"])


def publish_collections(
    files: DataFrame,
    tables: Tables,
    output: str,
    as_of: datetime.date,
    market_field: str = "market",
) -> DataFrame:
    """Publish each theme's latest valid dump file, and return all of its sheet, binder and order list entries.

    ``generate_checklists`` first writes the JSON documents, quarantine table and report. The documents are then read
    back to produce the remaining outputs: one file per theme in ``scripts`` and ``lists``, and the tables listed in
    ``published_table``. Only the outputs of themes built in this run are replaced.
    """
    spark = tables.spark
    _, built_themes = generate_checklists(files, tables, output, as_of, market_field)
    built_themes = built_themes.select("theme_id", "file_id")
    sets, covers = (
        staged(skew_safe_join(df, built_themes, ["theme_id"], "left_semi"))
        for df in read_json_documents(spark, f"{output}/documents")
    )
    sets = documents.normalize_stored_sets(sets)

    def replace_theme_rows(
        table_name: str, df: DataFrame, *sort_cols: str
    ) -> DataFrame:
        table = published_table(spark, output, table_name)
        table.renew(built_themes, df, ["theme_id", *sort_cols])
        return table.read()

    def publish_sheets() -> DataFrame:
        sheet_rows = replace_theme_rows(
            "sheets", build_sheet_rows(sets, covers), "row_no"
        )
        return _entries(
            sheet_rows, "sheet", F.col("row_no"), F.col("kind"), F.col("content")
        )

    def publish_binders() -> DataFrame:
        pockets, pages = build_pockets_and_pages(
            sets, documents.explode_stored_cards(sets)
        )
        replace_theme_rows("pages", pages, "page_no")
        pockets = replace_theme_rows("pockets", pockets, "page_no", "pocket_no")
        require_layouts(sets, pockets)
        entry_no = (F.col("page_no") - 1) * NINE_POCKETS.capacity + F.col("pocket_no")
        content = F.concat_ws(
            CELL_SEPARATOR,
            "page_no",
            "pocket_no",
            "seq",
            "set_name",
            "number",
            "name",
            "rarity",
        )
        return _entries(
            pockets,
            "binder",
            entry_no,
            F.nvl2("seq", F.lit("card"), F.lit("empty")),
            content,
        )

    def publish_orders() -> DataFrame:
        cards = documents.flatten_checklists(sets).withColumnRenamed(
            "item_no", "order_no"
        )
        products = orders.materialize_products(
            tables["vendor_products"], tables["set_aliases"]
        )
        lines = staged(
            orders.materialize_order_lines(
                cards, ["order_no"], products, tables["set_codes"]
            )
        )
        orders.write_order_files(lines, ["order_no"], built_themes, output)
        kind = F.when(F.col("matched"), "matched").otherwise("fallback")
        return _entries(
            replace_theme_rows("order_lines", lines, "order_no"),
            "order",
            F.col("order_no"),
            kind,
            F.col("order_line"),
        )

    *entries, _ = run_concurrently(
        spark,
        publish_sheets,
        publish_binders,
        publish_orders,
        lambda: write_scripts(sets, covers, f"{output}/scripts", as_of),
    )
    return skew_safe_join(
        entries[0].union(entries[1]).union(entries[2]),
        built_themes,
        ["theme_id"],
        "inner",
    ).select("theme_id", "output", "entry_no", "file_id", "kind", "content")


def _entries(
    df: DataFrame, output_name: str, entry_no: Column, kind: Column, content: Column
) -> DataFrame:
    return df.select("theme_id", F.lit(output_name), entry_no, kind, content).toDF(
        "theme_id", "output", "entry_no", "kind", "content"
    )
