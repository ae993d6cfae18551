"""Run a job from the command line: ``python -m cardloom <job> --data <folder> --output <folder>``."""

import argparse
import datetime
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardloom import queries
from cardloom.operators.binders import COMMON_FORMATS, NINE_POCKETS
from cardloom.plans import (
    binders,
    catalog,
    checklists,
    ingest,
    kits,
    orders,
    predictions,
    publishing,
    upkeep,
)
from cardloom.queries.inputs import today
from cardloom.session import build_session
from cardloom.sources.dumps import read_dump_folder
from cardloom.sources.folders import list_folder
from cardloom.sources.json_documents import read_json_documents
from cardloom.sources.script_reader import parse_card_lines
from cardloom.sources.sinks import write_table
from cardloom.sources.tables import Tables
from cardloom.sources.text_files import read_theme_lines
from cardloom.sources.vendor_csv import read_vendor_csv
from cardloom.streaming import box_marks, catalog_feed, dump_files, vendor_feed

_PAGE_FORMATS_BY_CAPACITY = {
    page_format.capacity: page_format for page_format in COMMON_FORMATS
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _parse_utc_timestamp(text: str) -> datetime.datetime:
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)


_OPTIONS = {
    "--dumps": {
        "metavar": "FOLDER",
        "help": "read <theme>.json and .jsonl files instead of the table dump_files",
    },
    "--market-field": {
        "default": "market",
        "help": "the field of a dump card that holds its prices",
    },
    "--scripts": {
        "metavar": "FOLDER",
        "help": "read one script folder per theme instead of the table checklist_lines",
    },
    "--stored": {
        "metavar": "FOLDER",
        "help": "read the output of 'nest', 'import-scripts' or 'generate', not checklist_sets",
    },
    "--vendor-csv": {
        "metavar": "PATH",
        "help": "read the CSV export instead of the table vendor_products",
    },
    "--as-of": {
        "type": datetime.date.fromisoformat,
        "help": "the date to stamp on documents (default: today)",
    },
    "--theme": {"action": "append", "help": "build only this theme; may be repeated"},
    "--pockets": {
        "type": int,
        "choices": list(_PAGE_FORMATS_BY_CAPACITY),
        "default": NINE_POCKETS.capacity,
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of only reporting it",
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most input files in one micro-batch",
    },
    "csv": {"help": "the export file, or a folder of them"},
    "batches": {
        "nargs": "+",
        "help": "Parquet paths of fetched records; a path that is in already is skipped",
    },
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}


@dataclass(frozen=True)
class Run:
    """Inputs for a job run, read from the data folder unless a CLI option overrides the location."""

    tables: Tables
    options: argparse.Namespace

    @property
    def output(self) -> str:
        return self.options.output

    @property
    def as_of(self) -> datetime.date:
        return self.options.as_of or today()

    def dump_files(self) -> DataFrame:
        folder = self.options.dumps
        return (
            read_dump_folder(self.tables.spark, folder)
            if folder
            else self.tables["dump_files"]
        )

    def script_lines(self) -> DataFrame:
        folder = self.options.scripts
        return (
            read_theme_lines(self.tables.spark, folder)
            if folder
            else self.tables["checklist_lines"]
        )

    @cached_property
    def stored(self) -> tuple[DataFrame, DataFrame]:
        """Load the stored checklist sets and the cover text of their themes."""
        spark = self.tables.spark
        folder = self.options.stored
        if not folder:
            return self.tables["checklist_sets"], self.tables["themes"]
        if "sets" in list_folder(spark, folder):
            return spark.read.parquet(f"{folder}/sets"), spark.read.parquet(
                f"{folder}/covers"
            )
        return read_json_documents(spark, f"{folder}/documents")

    def vendor_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        path = self.options.vendor_csv
        products = (
            read_vendor_csv(self.tables.spark, path)
            if path
            else self.tables["vendor_products"]
        )
        return products, self.tables["set_aliases"], self.tables["set_codes"]

    def stream(self, table: str) -> DataFrame:
        return self.tables.stream(table, self.options.files_per_batch)


@dataclass(frozen=True)
class Job:
    summary: str
    options: Sequence[str]
    start: Callable[[Run], object]


JOBS = {
    "publish": Job(
        "turn JSON dumps into documents, scripts, sheets, binders and order lists",
        ["--dumps", "--market-field", "--as-of"],
        lambda ctx: publishing.publish_collections(
            ctx.dump_files(),
            ctx.tables,
            ctx.output,
            ctx.as_of,
            ctx.options.market_field,
        ),
    ),
    "checklists": Job(
        "store each theme's cards in collecting order",
        ["--theme"],
        lambda ctx: checklists.build_checklists(
            ctx.tables, ctx.output, ctx.options.theme
        ),
    ),
    "nest": Job(
        "store the checklists as nested sets and covers",
        [],
        lambda ctx: checklists.store_nested_checklists(ctx.tables, ctx.output),
    ),
    "generate": Job(
        "turn JSON dumps into one JSON document per theme",
        ["--dumps", "--market-field", "--as-of"],
        lambda ctx: checklists.generate_checklists(
            ctx.dump_files(),
            ctx.tables,
            ctx.output,
            ctx.as_of,
            ctx.options.market_field,
        ),
    ),
    "sheets": Job(
        "store the printable rows of stored checklists",
        ["--stored"],
        lambda ctx: checklists.build_sheets(*ctx.stored, ctx.output),
    ),
    "export-scripts": Job(
        "write stored checklists as scripts",
        ["--stored", "--as-of"],
        lambda ctx: checklists.export_scripts(*ctx.stored, ctx.output, ctx.as_of),
    ),
    "import-scripts": Job(
        "store scripts as nested sets and covers",
        ["--scripts"],
        lambda ctx: ingest.import_scripts(ctx.script_lines(), ctx.output),
    ),
    "repair": Job(
        "mend the icons, columns, order and repeated cards of stored checklists",
        ["--stored"],
        lambda ctx: upkeep.repair_stored_checklists(
            ctx.stored[0],
            ctx.tables["catalog_cards"],
            ctx.tables.vocabulary(),
            ctx.output,
            ctx.stored[1],
        ),
    ),
    "find-gaps": Job(
        "work out what each theme collects, and list the catalog cards that it lacks",
        [],
        lambda ctx: upkeep.find_missing_theme_cards(
            ctx.tables["dump_cards"],
            ctx.tables["catalog_cards"],
            ctx.tables["themes"],
            ctx.output,
        ),
    ),
    "binders": Job(
        "lay out stored checklists in binder pages",
        ["--stored", "--pockets"],
        lambda ctx: binders.build_binders(
            ctx.stored[0], ctx.output, _PAGE_FORMATS_BY_CAPACITY[ctx.options.pockets]
        ),
    ),
    "orders": Job(
        "write one order list per checklist script",
        ["--scripts", "--vendor-csv"],
        lambda ctx: orders.build_order_lists(
            ctx.script_lines(), *ctx.vendor_tables(), ctx.output
        ),
    ),
    "verify-orders": Job(
        "write order lists without the lines that would be refused or bring another card",
        ["--scripts", "--vendor-csv"],
        lambda ctx: orders.verify_order_lists(
            ctx.script_lines(), *ctx.vendor_tables(), ctx.output
        ),
    ),
    "consolidated-order": Job(
        "write one order for all checklist scripts",
        ["--scripts", "--vendor-csv"],
        lambda ctx: orders.build_consolidated_order(
            ctx.script_lines(), *ctx.vendor_tables(), ctx.output
        ),
    ),
    "missing-cards": Job(
        "store each collector's order for the cards they lack",
        ["--stored", "--vendor-csv"],
        lambda ctx: orders.build_missing_card_lists(
            ctx.tables["box_marks"], ctx.stored[0], *ctx.vendor_tables(), ctx.output
        ),
    ),
    "kits": Job(
        "make checklists, binders and order lists in one restartable run",
        [],
        lambda ctx: kits.build_collector_kits(ctx.tables, ctx.output),
    ),
    "load-dumps": Job(
        "store the cards of JSON dumps",
        ["--dumps", "--market-field", "--strict"],
        lambda ctx: ingest.load_card_dumps(
            ctx.dump_files(), ctx.output, ctx.options.strict, ctx.options.market_field
        ),
    ),
    "profile-dumps": Job(
        "list the fields that JSON dumps have, and warn of prices that are not read",
        ["--dumps", "--market-field"],
        lambda ctx: ingest.profile_dumps(
            ctx.dump_files(), ctx.output, ctx.options.market_field
        ),
    ),
    "export-dumps": Job(
        "write a JSON dump from the catalog for each theme that has rules",
        [],
        lambda ctx: catalog.export_theme_dumps(
            ctx.tables["catalog_cards"], ctx.tables["themes"], ctx.output
        ),
    ),
    "load-vendor": Job(
        "store the distinct products of the vendor's CSV export",
        ["csv"],
        lambda ctx: ingest.load_vendor_export(
            ctx.tables.spark, ctx.options.csv, ctx.output
        ),
    ),
    "load-rules": Job(
        "store the corrections as one row per variant",
        [],
        lambda ctx: ingest.load_patch_rules(ctx.tables, ctx.output),
    ),
    "check-rules": Job(
        "report what is wrong with the rule tables",
        ["--strict"],
        lambda ctx: ingest.check_rule_tables(
            ctx.tables, ctx.output, ctx.options.strict
        ),
    ),
    "upsert-catalog": Job(
        "merge batches of fetched records into the current catalog",
        ["batches"],
        lambda ctx: catalog.upsert_catalog_files(
            ctx.tables.spark, ctx.options.batches, ctx.output
        ),
    ),
    "catalog-history": Job(
        "store each card's versions",
        [],
        lambda ctx: catalog.build_catalog_history(
            ctx.tables["catalog_cards"], ctx.output
        ),
    ),
    "store-variants": Job(
        "store each dump card's corrected variants",
        [],
        lambda ctx: catalog.store_card_variants(ctx.tables, ctx.output),
    ),
    "refresh-variants": Job(
        "merge added, edited and deleted corrections into the stored variants",
        [],
        lambda ctx: catalog.refresh_card_variants(ctx.tables, ctx.output),
    ),
    "predict-variants": Job(
        "learn the variants of cards without prices",
        [],
        lambda ctx: predictions.predict_variants(ctx.tables, ctx.output),
    ),
    "stream-checklists": Job(
        "rebuild the documents of themes with new dump files",
        ["--as-of", "--market-field", "--files-per-batch"],
        lambda ctx: dump_files.refresh_checklists(
            ctx.stream("dump_files"),
            ctx.tables,
            ctx.output,
            ctx.as_of,
            ctx.options.market_field,
        ),
    ),
    "stream-additions": Job(
        "note the cards that newly qualify for a theme",
        ["--files-per-batch"],
        lambda ctx: catalog_feed.track_theme_additions(
            ctx.stream("catalog_cards"), ctx.tables["themes"], ctx.output
        ),
    ),
    "stream-printings": Job(
        "note new printings of cards",
        ["--files-per-batch"],
        lambda ctx: catalog_feed.track_printings(
            ctx.stream("catalog_cards"), ctx.tables.vocabulary(), ctx.output
        ),
    ),
    "stream-quality": Job(
        "count gaps in the catalog feed per sliding week",
        ["--files-per-batch"],
        lambda ctx: catalog_feed.track_feed_quality(
            ctx.stream("catalog_cards"), ctx.output
        ),
    ),
    "stream-matches": Job(
        "keep each wanted card's best product current",
        ["--scripts", "--files-per-batch"],
        lambda ctx: vendor_feed.track_product_matches(
            ctx.stream("vendor_products"),
            parse_card_lines(ctx.script_lines()),
            ctx.tables["set_aliases"],
            ctx.output,
        ),
    ),
    "stream-listings": Job(
        "pair catalog records with offers made around the same time",
        ["--files-per-batch"],
        lambda ctx: vendor_feed.confirm_listings(
            ctx.stream("catalog_cards"),
            ctx.stream("vendor_products"),
            ctx.tables["set_aliases"],
            ctx.output,
        ),
    ),
    "stream-boxes": Job(
        "keep collectors' filled boxes current",
        ["--files-per-batch"],
        lambda ctx: box_marks.track_box_state(ctx.stream("box_marks"), ctx.output),
    ),
    "query": Job(
        "store the result of a ready-made query in <output>/<name>",
        ["name"],
        lambda ctx: write_table(
            get_named_queries()[ctx.options.name](ctx.tables.spark, ctx.tables.folder),
            f"{ctx.output}/{ctx.options.name}",
        ),
    ),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="cardloom",
        description="Checklists, binders and order lists for card collections.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.summary, description=job.summary
        )
        subparser.add_argument(
            "--data", default=".", metavar="FOLDER", help="where the input tables are"
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="where this job keeps its results",
        )
        for option in job.options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    JOBS[options.job].start(Run(Tables(spark, options.data), options))


def main() -> None:
    options = parse_arguments()
    with build_session() as spark:
        run_job(spark, options)
