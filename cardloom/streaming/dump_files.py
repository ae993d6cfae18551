"""Streaming job that refreshes checklists from downloaded dump files."""

import datetime
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import zero_if_null
from cardloom.operators.catalog import FILE_ORDER
from cardloom.operators.scans import last_row_per_group
from cardloom.plans.checklists import get_latest_valid_files, publish_documents
from cardloom.sources.dumps import bad_files, parse_dump_files
from cardloom.sources.merge_table import MergeTable
from cardloom.sources.tables import Tables
from cardloom.streaming.runs import merge_stream
from cardloom.workspace import checkpointed

_FILE_COLUMNS = ["theme_id", *FILE_ORDER, "good"]
_CHECKLIST_COLUMNS = ["file_id", "total_cards", "set_count", "printings"]


def refresh_checklists(
    files: DataFrame,
    rules: Tables,
    output: str,
    as_of: datetime.date,
    market_field: str = "market",
) -> DataFrame:
    """Rebuild each theme's document in ``<output>/documents`` from its latest valid file.

    ``<output>/ledger`` records every processed file and ``<output>/quarantine`` holds the invalid ones.
    The ledger is written last, so an interrupted batch is reprocessed in full. Returns each theme's
    file counts and the statistics of its stored checklist.
    """
    spark = rules.spark
    # When deduplicating a file's entries, prefer the one a checklist was built from.
    ledger = MergeTable(
        spark,
        f"{output}/ledger",
        ["file_id"],
        lambda df: last_row_per_group(df, ["file_id"], ["set_count"]),
    )
    quarantine = MergeTable(spark, f"{output}/quarantine", ["file_id"])

    def rebuild_checklists(batch: DataFrame) -> DataFrame:
        parsed_files = checkpointed(parse_dump_files(batch, market_field))
        quarantine.merge(uuid.uuid4().hex, bad_files(parsed_files))
        latest_files = get_latest_valid_files(parsed_files)
        if ledger.exists():
            published_files = get_latest_valid_files(
                ledger.read(only=latest_files.select("theme_id"))
            )
            published_files = published_files.select(
                "theme_id", F.struct(*FILE_ORDER).alias("in_use")
            )
            is_newer = F.isnull("in_use") | (F.struct(*FILE_ORDER) > F.col("in_use"))
            latest_files = latest_files.join(
                published_files, "theme_id", "left"
            ).filter(is_newer)
        sets, covers = publish_documents(
            parsed_files, latest_files, rules, output, as_of
        )
        printing_counts = sets.groupBy("theme_id").agg(
            F.sum(F.size(F.flatten("cards.variants"))).alias("printings")
        )
        checklist_stats = covers.join(printing_counts, "theme_id", "left").withColumn(
            "printings", zero_if_null("printings")
        )
        return parsed_files.select(*_FILE_COLUMNS).join(
            checklist_stats.select(*_CHECKLIST_COLUMNS), "file_id", "left"
        )

    is_valid = F.col("good")
    return (
        merge_stream(files, ledger, output, rebuild_checklists)
        .groupBy("theme_id")
        .agg(
            F.count_if(is_valid).alias("good_files"),
            F.count_if(~is_valid).alias("bad_files"),
            F.max_by(
                F.struct(*_CHECKLIST_COLUMNS), F.when(is_valid, F.struct(*FILE_ORDER))
            ).alias("checklist"),
        )
        .select("theme_id", "good_files", "bad_files", "checklist.*")
    )
