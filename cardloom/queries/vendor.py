"""Queries that reconcile the vendor's product list with the catalog and the rule tables."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import vendor
from cardloom.queries import inputs
from cardloom.sources.tables import Tables


def parse_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product name into card name, embedded number and print tags."""
    return vendor.parse_product_names(Tables(spark, data_dir)["vendor_products"])


def vendor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each set that is available from the vendor."""
    tables = Tables(spark, data_dir)
    return vendor.vendor_coverage(tables["catalog_cards"], inputs.offers(tables))


def approx_listing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per series, the delay between a card's first catalog record and its first vendor listing."""
    tables = Tables(spark, data_dir)
    return vendor.compute_listing_delays(tables["catalog_cards"], inputs.offers(tables))


def shared_code_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order code and card number pairs that match cards in more than one set."""
    tables = Tables(spark, data_dir)
    return vendor.shared_code_clashes(inputs.products(tables), tables["set_codes"])


def vendor_number_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the zero padding and suffix of the vendor's card numbers in each set."""
    return vendor.vendor_number_styles(inputs.products(Tables(spark, data_dir)))


def suggest_set_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching catalog set for each vendor set without an alias."""
    tables = Tables(spark, data_dir)
    return vendor.suggest_set_aliases(
        tables["catalog_cards"], tables["vendor_products"], tables["set_aliases"]
    )


def suggest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest products by fuzzy name match for dump cards that have no match by number."""
    tables = Tables(spark, data_dir)
    return vendor.suggest_products(inputs.dump_cards(tables), inputs.products(tables))


def suggest_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find special prints that the vendor sells but that are missing from the checklists."""
    tables = Tables(spark, data_dir)
    cards = inputs.dump_cards(tables)
    products = inputs.products(tables)
    return vendor.suggest_patches(
        cards, products, tables["variant_patches"], tables.vocabulary()
    )
