"""Read and write checklists as JSON documents, one file per theme.

A document consists of a header line, one line per set and a footer line. The file is valid JSON,
but no single row ever has to hold an entire theme.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import entries
from cardloom.sources import schemas
from cardloom.sources.text_files import read_theme_lines
from cardloom.sources.theme_files import write_documents

DOCUMENT_FILE = "checklist.json"


def set_json() -> Column:
    """Serialize a nested set to its JSON object in the document, omitting ``notes`` when empty."""
    fields = F.struct(
        F.col("set_name").alias("name"),
        "series",
        F.col("release_date").alias("releaseDate"),
        "symbol",
        "variants",
        "cards",
        F.when(F.size("notes") > 0, F.col("notes")).alias("notes"),
    )
    return F.to_json(fields, {"ignoreNullFields": "true"})


def write_json_documents(
    nested_sets_df: DataFrame, covers_df: DataFrame, path: str, as_of: datetime.date
) -> None:
    """Write a document dated ``as_of`` for each row of ``covers_df``, leaving other themes' documents untouched.

    ``set_pos`` must number each theme's sets starting from 1.
    """
    header_fields = F.struct(
        F.lit(as_of.isoformat()).alias("generated"),
        "title",
        "subtitle",
        "description",
        F.col("total_cards").alias("totalCards"),
        "footnotes",
    )
    header = F.concat(F.rtrim(F.to_json(header_fields), F.lit("}")), F.lit(',"sets":['))
    errata = F.concat(
        F.lit(',"errata":'),
        F.to_json(F.col("errata").cast(f"ARRAY<{schemas.DOCUMENT_ERRATUM_SCHEMA}>")),
    )
    footer = F.concat_ws(
        "", F.lit("]"), F.when(F.size("errata") > 0, errata), F.lit("}")
    )
    set_line = F.concat_ws("", F.when(F.col("set_pos") > 1, ","), set_json())
    sets_df = nested_sets_df.withColumn("card_count", F.size("cards"))
    write_documents(covers_df, header, footer, sets_df, set_line, path, DOCUMENT_FILE)


def read_json_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse written documents line by line, returning the sets in their stored form and one cover row per theme."""
    lines_df = read_theme_lines(spark, path, DOCUMENT_FILE)
    json_options = {"mode": "FAILFAST"}
    is_header = F.col("line_no") == 1
    is_footer = F.col("line").startswith("]")

    parsed_set = F.from_json(
        F.ltrim("line", F.lit(",")), schemas.DOCUMENT_SET_SCHEMA, json_options
    )
    sets_df = (
        lines_df.filter(~is_header & ~is_footer)
        .select(
            "theme_id",
            (F.col("line_no") - 1).alias("set_pos"),
            F.inline(F.array(parsed_set)),
        )
        .withColumnsRenamed({"name": "set_name", "releaseDate": "release_date"})
        .withColumn("notes", entries("notes"))
    )

    cover_json = F.concat(
        *(
            F.max(F.when(condition, F.col("line")))
            for condition in (is_header, is_footer)
        )
    )
    covers_df = (
        lines_df.filter(is_header | is_footer)
        .groupBy("theme_id")
        .agg(
            F.from_json(cover_json, schemas.DOCUMENT_COVER_SCHEMA, json_options).alias(
                "cover"
            ),
            F.max("line_no").alias("lines"),
        )
        .select("theme_id", "cover.*", (F.col("lines") - 2).alias("set_count"))
        .withColumnRenamed("totalCards", "total_cards")
        .withColumn("errata", entries("errata").cast(schemas.ERRATA_SCHEMA))
    )
    return sets_df, covers_df
