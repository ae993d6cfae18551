"""Jobs that ingest raw files and manually maintained rules into tables, quarantining malformed input."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardloom.operators.rule_audits import validate_rule_tables
from cardloom.operators.variants import patch_rules
from cardloom.operators.vendor import build_product_lookup
from cardloom.sources.dump_profile import (
    profile_dump_fields,
    find_misplaced_price_blocks,
)
from cardloom.sources.dumps import bad_files, flatten_parsed_files, parse_dump_files
from cardloom.sources.schemas import SCRIPT_CARDS_SCHEMA
from cardloom.sources.script_reader import ParsedScripts
from cardloom.sources.sinks import range_partition_and_sort, write_table, write_tables
from cardloom.sources.tables import InputError, Tables
from cardloom.sources.vendor_csv import read_vendor_csv
from cardloom.workspace import checkpointed


def load_card_dumps(
    files: DataFrame, output: str, strict: bool = False, market_field: str = "market"
) -> DataFrame:
    """Load the cards from dump files into ``<output>/cards`` and return them.

    Invalid files go to ``<output>/quarantine``. In ``strict`` mode, they fail the job before any cards are written.
    """
    parsed = checkpointed(parse_dump_files(files, market_field))
    quarantined = write_table(bad_files(parsed), f"{output}/quarantine")
    if strict and (
        bad_file := quarantined.select("file_id", "theme_id").orderBy("file_id").first()
    ):
        raise InputError(
            f"file {bad_file.file_id} of theme {bad_file.theme_id} is not a card dump; see {output}/quarantine"
        )
    return write_table(flatten_parsed_files(parsed), f"{output}/cards")


def profile_dumps(
    files: DataFrame, output: str, market_field: str = "market"
) -> DataFrame:
    """Write a profile of the fields and types in the dump files to ``<output>/fields`` and return it.

    Logs a warning for each price block found under a name other than ``market_field``.
    """
    profile = write_table(profile_dump_fields(files, market_field), f"{output}/fields")
    for block in find_misplaced_price_blocks(profile).toLocalIterator():
        logging.getLogger(__name__).warning(
            "%d cards have prices under %s, but only %r is read",
            block.value_count,
            block.path,
            market_field,
        )
    return profile


def load_vendor_export(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Load the deduplicated products from the vendor's CSV export into ``<output>/products`` and return them."""
    return write_table(
        build_product_lookup(read_vendor_csv(spark, csv_path)), f"{output}/products"
    )


def load_script_cards(lines: DataFrame, output: str) -> DataFrame:
    """Load the cards from checklist scripts into ``<output>/cards`` and return them.

    Lines of truncated documents go to ``<output>/quarantine``.
    """
    scripts = ParsedScripts(lines)
    cards = scripts.cards().to(StructType.fromDDL(SCRIPT_CARDS_SCHEMA))
    return write_tables(output, cards=cards, quarantine=scripts.cut_off_lines())[
        "cards"
    ]


def import_scripts(lines: DataFrame, output: str) -> DataFrame:
    """Import complete checklist scripts into ``<output>/sets`` and ``<output>/covers``, and return the sets.

    This is the input format of the sheet, binder and export jobs. Truncated documents go to ``<output>/quarantine``.
    """
    scripts = ParsedScripts(lines)
    sets = range_partition_and_sort(scripts.sets(), ["theme_id", "set_pos"])
    return write_tables(
        output, sets=sets, covers=scripts.covers(), quarantine=scripts.cut_off_lines()
    )["sets"]


def load_patch_rules(tables: Tables, output: str) -> DataFrame:
    """Write the patches to ``<output>/patch_rules``, one row per card, action and variant, and return them."""
    return write_table(
        patch_rules(tables["variant_patches"], tables.vocabulary()),
        f"{output}/patch_rules",
    )


def check_rule_tables(tables: Tables, output: str, strict: bool = False) -> DataFrame:
    """Validate the rule tables, write the findings to ``<output>/findings`` and return them.

    In ``strict`` mode, a duplicate key fails the job after the findings are written.
    """
    inputs = (
        tables[name]
        for name in (
            "set_aliases",
            "set_codes",
            "variant_patches",
            "themes",
            "catalog_cards",
        )
    )
    findings = write_table(
        validate_rule_tables(*inputs, tables.vocabulary()), f"{output}/findings"
    )
    if strict and (
        duplicate := findings.filter("problem = 'duplicate'")
        .orderBy("rule_table", "rule_key")
        .first()
    ):
        raise InputError(
            f"{duplicate.rule_table} has the key {duplicate.rule_key!r} {duplicate.row_count} times"
        )
    return findings
