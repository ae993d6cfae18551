"""Jobs that write bulk orders for the vendor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators import documents, orders
from cardloom.operators.collectors import COLLECTION_KEY, find_missing_items
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.matching import deduplicate_products, with_set_key
from cardloom.operators.order_trials import STATUS_OK, validate_order_lines
from cardloom.sources.drafts import replacing
from cardloom.sources.script_reader import parse_card_lines
from cardloom.sources.sinks import CRLF, write_lines, write_table, write_tables
from cardloom.sources.theme_files import write_theme_files
from cardloom.workspace import checkpointed, run_concurrently, staged

ORDER_FILE = "order.txt"


def build_order_lists(
    script_lines: DataFrame,
    vendor_products: DataFrame,
    set_aliases: DataFrame,
    set_codes: DataFrame,
    output: str,
) -> DataFrame:
    """Build order lists from checklist scripts with ``write_order_lists``, and return the order lines."""
    products = materialize_products(vendor_products, set_aliases)
    lines = write_order_lists(
        parse_card_lines(script_lines),
        ["order_no"],
        script_lines,
        products,
        set_codes,
        output,
    )
    return lines.select(
        "theme_id", "order_no", "set_id", "set_code", "matched", "order_line"
    )


def materialize_products(
    vendor_products: DataFrame, set_aliases: DataFrame
) -> DataFrame:
    """Deduplicate and materialize the vendor products so that matching and reporting can reuse them."""
    return staged(deduplicate_products(vendor_products, set_aliases))


def write_order_lists(
    cards: DataFrame,
    sort_cols: Sequence[str],
    themes: DataFrame,
    products: DataFrame,
    set_codes: DataFrame,
    output: str,
) -> DataFrame:
    """Write the order files and reports for ``themes``, and return the order lines.

    The outputs replace those of the previous run as a unit, so ``lists`` keeps no stale files for themes removed from
    the input, and a failed run leaves the existing output unchanged.
    """
    spark = cards.sparkSession
    lines, themes = run_concurrently(
        spark,
        lambda: checkpointed(
            materialize_order_lines(cards, sort_cols, products, set_codes)
        ),
        lambda: staged(themes.select("theme_id").distinct()),
    )
    with replacing(spark, output) as staging_dir:
        run_concurrently(
            spark,
            lambda: write_order_files(lines, sort_cols, themes, staging_dir),
            lambda: write_order_reports(lines, themes, products, staging_dir),
        )
    return lines


def verify_order_lists(
    script_lines: DataFrame,
    vendor_products: DataFrame,
    set_aliases: DataFrame,
    set_codes: DataFrame,
    output: str,
) -> DataFrame:
    """Write order lists with only the lines that resolve to the intended card. Returns all lines with their ``status``.

    Under ``output``, ``verified`` holds one file, possibly empty, for each theme with cards. ``held_back`` holds the
    rejected lines, and ``statuses`` the line counts per theme and status. All three replace the previous run's outputs
    as a unit.
    """
    spark = script_lines.sparkSession
    products = materialize_products(vendor_products, set_aliases)
    lines = orders.order_lines(parse_card_lines(script_lines), products, set_codes)
    lines = lines.select("theme_id", "order_no", "set_key", "name", "order_line")
    validated = staged(validate_order_lines(lines, products, set_codes))
    status_counts = staged(
        validated.groupBy("theme_id", "status").agg(F.count("*").alias("line_count"))
    )
    is_ok = F.col("status") == STATUS_OK
    themes = status_counts.select("theme_id").distinct()
    with replacing(spark, output) as staging_dir:
        run_concurrently(
            spark,
            lambda: write_order_files(
                validated.filter(is_ok), ["order_no"], themes, staging_dir, "verified"
            ),
            lambda: write_table(
                validated.filter(~is_ok),
                f"{staging_dir}/held_back",
                ["theme_id", "order_no"],
            ),
            lambda: write_table(status_counts, f"{staging_dir}/statuses"),
        )
    return validated


def materialize_order_lines(
    cards: DataFrame,
    sort_cols: Sequence[str],
    products: DataFrame,
    set_codes: DataFrame,
) -> DataFrame:
    """Return each card's order line with its sort columns and the columns that the reports need."""
    lines = orders.order_lines(cards, products, set_codes)
    return lines.select(
        "theme_id",
        *sort_cols,
        "set_id",
        "set_code",
        "has_code",
        "matched",
        "order_line",
    )


def write_order_files(
    lines: DataFrame,
    sort_cols: Sequence[str],
    themes: DataFrame,
    output: str,
    subdir: str = "lists",
) -> None:
    """Write one file per theme to ``<output>/<subdir>``, ready to paste into the vendor's form.

    Themes without order lines get an empty file.
    """
    empty_themes = themes.join(
        lines.select("theme_id").distinct(), "theme_id", "left_anti"
    )
    write_theme_files(
        lines,
        "order_line",
        sort_cols,
        f"{output}/{subdir}",
        ORDER_FILE,
        line_end=CRLF,
        without_lines=empty_themes,
    )


def write_order_reports(
    lines: DataFrame, themes: DataFrame, products: DataFrame, output: str
) -> None:
    """Write a per-theme ``summary``, plus ``unmapped_sets`` and ``unmatched_cards`` for manual correction."""
    unmatched = orders.explain_fallbacks(
        with_set_key(lines.filter("NOT matched")), products
    )
    write_tables(
        output,
        summary=orders.summarize_matches(lines, themes),
        unmapped_sets=orders.unmapped_sets(lines),
        unmatched_cards=unmatched.drop(
            "set_key", "set_code", "has_code", "matched", "order_line"
        ),
    )


def build_consolidated_order(
    script_lines: DataFrame,
    vendor_products: DataFrame,
    set_aliases: DataFrame,
    set_codes: DataFrame,
    output: str,
) -> DataFrame:
    """Write a single order covering all themes to ``<output>/order`` and return its rows."""
    lines = orders.order_lines(
        parse_card_lines(script_lines),
        deduplicate_products(vendor_products, set_aliases),
        set_codes,
    )
    order = checkpointed(orders.consolidate_order_lines(lines))
    write_lines(
        order,
        "order_line",
        ["set_key", "number_text", "product_name"],
        f"{output}/order",
        CRLF,
    )
    return order


def build_missing_card_lists(
    box_marks: DataFrame,
    checklist_sets: DataFrame,
    vendor_products: DataFrame,
    set_aliases: DataFrame,
    set_codes: DataFrame,
    output: str,
) -> DataFrame:
    """Write the order lines for each collector's missing cards to ``<output>/missing_cards`` and return them.

    Each card is matched to its product once per theme, regardless of how many collectors need it.
    """
    items = documents.flatten_checklists(
        documents.normalize_stored_sets(checklist_sets)
    )
    items = checkpointed(
        items.select("theme_id", "item_no", "set_id", "number", "name")
    )
    lines = orders.order_lines(
        items, deduplicate_products(vendor_products, set_aliases), set_codes
    )
    missing_card_lines = skew_safe_join(
        find_missing_items(box_marks, items), lines, ["theme_id", "item_no"], "inner"
    )
    sort_cols = [*COLLECTION_KEY, "order_no"]
    return write_table(
        missing_card_lines.select(*sort_cols, "item_no", "matched", "order_line"),
        f"{output}/missing_cards",
        sort_cols,
    )
