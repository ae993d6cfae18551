"""Queries for product matching and order lists."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import documents, matching, orders
from cardloom.plans import kits
from cardloom.plans import orders as jobs
from cardloom.queries import inputs
from cardloom.sources.tables import Tables
from cardloom.workspace import new_scratch_path


def cards_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse cards from checklist scripts line by line, forward-filling the set ID."""
    return inputs.script_cards(Tables(spark, data_dir)).drop("order_no")


def key_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join key used to match each dump card to vendor products."""
    cards = matching.key_by_number(inputs.dump_cards(Tables(spark, data_dir)), "number")
    return cards.select("theme_id", "src_pos", "number", *matching.MATCH_KEY)


def resolve_vendor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vendor products whose set has an alias, with their join key."""
    return inputs.products(Tables(spark, data_dir)).select(
        *matching.PRODUCT_COLUMNS, *matching.MATCH_KEY
    )


def index_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group candidate products by set and card number."""
    return matching.index_products(inputs.products(Tables(spark, data_dir)))


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each dump card to its best product, falling back to the card's own name and number."""
    tables = Tables(spark, data_dir)
    matches = matching.match_products(
        inputs.dump_cards(tables), inputs.products(tables)
    )
    return matches.select(
        "theme_id",
        "src_pos",
        "matched",
        "candidates",
        "product_name",
        "number_raw",
        "name_agrees",
    )


def pick_best_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked product for each matched dump card, deduplicated across themes."""
    tables = Tables(spark, data_dir)
    card_columns = ["set_key", "number", "name"]
    matches = matching.match_products(
        inputs.dump_cards(tables).select(*card_columns).distinct(),
        inputs.products(tables),
    )
    return matches.filter("matched").select(
        *card_columns, "candidates", "product_name", "number_raw"
    )


def attach_set_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the set code for each card in the checklist scripts, using a placeholder if it is missing."""
    tables = Tables(spark, data_dir)
    cards_with_codes = orders.attach_set_codes(
        inputs.script_cards(tables), tables["set_codes"]
    )
    return cards_with_codes.select(
        "theme_id", "order_no", "set_id", "set_code", "has_code"
    )


def format_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format an order line for each card in the stored checklists."""
    tables = Tables(spark, data_dir)
    items = documents.flatten_checklists(inputs.load_stored_sets(tables))
    lines = orders.order_lines(items, inputs.products(tables), tables["set_codes"])
    return lines.select("theme_id", "item_no", "matched", "order_line")


def write_order_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order files directly from stored checklists, which avoids truncating card names, and return their lines."""
    tables = Tables(spark, data_dir)
    sets = inputs.load_stored_sets(tables)
    sort_columns = ["set_pos", "card_pos"]
    output_path = new_scratch_path(spark, "orders")
    products = jobs.materialize_products(
        tables["vendor_products"], tables["set_aliases"]
    )
    lines = jobs.write_order_lists(
        documents.explode_stored_cards(sets),
        sort_columns,
        sets,
        products,
        tables["set_codes"],
        output_path,
    )
    return lines.select("theme_id", *sort_columns, "order_line")


def build_order_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order files from checklist scripts and return their lines."""
    tables = Tables(spark, data_dir)
    return jobs.build_order_lists(
        tables["checklist_lines"],
        *inputs.vendor_tables(tables),
        new_scratch_path(spark, "orders")
    )


def verify_order_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order line as the vendor's form would and check that it resolves to the intended card."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "orders")
    results = jobs.verify_order_lists(
        tables["checklist_lines"], *inputs.vendor_tables(tables), output_path
    )
    return results.select(
        "theme_id",
        "order_no",
        "product_name",
        "set_code",
        "number_text",
        "offering_sets",
        "status",
    )


def unmatched_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with no matching vendor product, along with the reason."""
    tables = Tables(spark, data_dir)
    unmatched = orders.unmatched_cards(
        inputs.script_cards(tables), inputs.offers(tables), tables["set_codes"]
    )
    return unmatched.select("theme_id", "order_no", "set_id", "reason", "report_line")


def unmapped_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets that have cards on an order list but no set code."""
    tables = Tables(spark, data_dir)
    return orders.unmapped_sets(
        orders.attach_set_codes(inputs.script_cards(tables), tables["set_codes"])
    )


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, matches and fallbacks in each order list."""
    tables = Tables(spark, data_dir)
    flagged_cards = matching.flag_matched_cards(
        matching.with_set_key(inputs.script_cards(tables)), inputs.offers(tables)
    )
    return orders.summarize_matches(flagged_cards, tables["checklist_lines"])


def consolidated_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single bulk order across all themes, with quantities."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "consolidated")
    return jobs.build_consolidated_order(
        tables["checklist_lines"], *inputs.vendor_tables(tables), output_path
    )


def missing_card_order_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an order list of missing cards for each collector and checklist."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "missing")
    return jobs.build_missing_card_lists(
        tables["box_marks"],
        tables["checklist_sets"],
        *inputs.vendor_tables(tables),
        output_path
    )


def match_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of matches, stratified by series and outcome, for manual review."""
    tables = Tables(spark, data_dir)
    return orders.sample_matches_for_review(
        matching.match_products(inputs.dump_cards(tables), inputs.products(tables))
    )


def build_collector_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every theme's checklist, binder and order list in one run and return the manifest."""
    return kits.build_collector_kits(
        Tables(spark, data_dir), new_scratch_path(spark, "kits")
    )
