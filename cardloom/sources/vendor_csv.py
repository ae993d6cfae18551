"""Reader for the vendor's product export: UTF-8 CSV with a header and doubled quotes inside quoted fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import (
    entries,
    format_template,
    matching_condition_names,
    null_if_empty,
)
from cardloom.sources.csv_records import CsvFiles, split_raw_fields, unquoted
from cardloom.sources.folders import read_binary_files
from cardloom.sources.splits import file_key
from cardloom.sources.tables import InputError
from cardloom.workspace import staged

PRODUCT_COLUMNS = ("set_name", "product_name", "number_raw")

# Spark CSV writer options that produce this format.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SELECTED_COLUMNS = (*PRODUCT_COLUMNS, "pulled_at")


def read_vendor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read export files with LF or CRLF line endings into the ``vendor_products`` schema.

    Columns are resolved from each file's header, regardless of case or order. Fields are read as strings, so ``007``
    keeps its leading zeros, and ``6" Jumbo`` does not need quoting. Empty lines are skipped. A missing ``pulled_at``
    defaults to the file's modification time.

    The read fails on a missing product column, an unclosed quote or a record with the wrong number of fields.
    """
    files = CsvFiles.at(spark, path)
    # Safe to broadcast: one row per file is no larger than the file listing Spark already holds.
    records = (
        files.records()
        .filter("text != ''")
        .join(F.broadcast(_read_header_layouts(spark, path, files)), "file")
    )
    error_message = format_template(
        "record %s of %s has %s fields, not %s",
        "record_no",
        "path",
        F.size("fields"),
        "width",
    )
    validated_fields = F.when(
        F.size("fields") == F.col("width"), F.col("fields")
    ).otherwise(F.raise_error(error_message))
    *product_cols, pulled_at = (
        unquoted(F.get(validated_fields, F.col(name) - 1)).alias(name)
        for name in _SELECTED_COLUMNS
    )
    # The generator blocks predicate pushdown; otherwise Spark would re-split each record for every downstream filter.
    return records.withColumn(
        "fields", F.explode_outer(F.array(split_raw_fields("text")))
    ).select(
        *product_cols,
        F.ifnull(null_if_empty(pulled_at).cast("timestamp"), "modificationTime").alias(
            "pulled_at"
        ),
    )


def _read_header_layouts(spark: SparkSession, path: str, files: CsvFiles) -> DataFrame:
    """Return each file's column count and selected column positions. Raise ``InputError`` on invalid input."""
    header_names = entries(
        F.transform(
            split_raw_fields("header"), lambda field: F.lower(F.trim(unquoted(field)))
        )
    )
    layouts = staged(
        read_binary_files(spark, path)
        .select(file_key("path").alias("file"), "path", "modificationTime")
        .join(files.outlines(), "file", "left")
        .withColumns(
            {"width": F.size(header_names)}
            | {
                name: F.array_position(header_names, name).cast("int")
                for name in _SELECTED_COLUMNS
            }
        )
        .drop("header")
    )
    if layouts.isEmpty():
        raise InputError(f"there is no export in {path}")
    missing_columns = matching_condition_names(
        **{name: F.col(name) == 0 for name in PRODUCT_COLUMNS}
    )
    invalid_files = layouts.withColumn("missing", missing_columns).filter(
        "size(missing) > 0 OR unclosed IS NOT NULL"
    )
    if first_invalid := invalid_files.orderBy("path").first():
        if first_invalid.missing:
            raise InputError(
                f"the header of {first_invalid.path} lacks {', '.join(first_invalid.missing)}"
            )
        raise InputError(
            f"record {first_invalid.unclosed} of {first_invalid.path} opens a quote that is never closed"
        )
    return layouts
