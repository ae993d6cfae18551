"""Helpers for joining per-document results back to the input rows.

The join key is the document id plus a hash of the text. This distinguishes rows with duplicate or null ids, while
rows with the same id and text get the same results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc_no", "text_hash"]
DOC_KEY_SCHEMA = "doc_no long, text_hash long"

# Replaces null ids. It is the maximum long value, so null ids sort last.
NULL_ID_SENTINEL = 2**63 - 1


def doc_number(id_column: str = "doc_id") -> Column:
    return F.ifnull(F.col(id_column).cast("long"), F.lit(NULL_ID_SENTINEL)).alias(
        "doc_no"
    )


def key_columns() -> list[Column]:
    return [doc_number(), F.xxhash64("text").alias("text_hash")]


def doc_number_to_id(doc_no_column: str) -> Column:
    """Convert a ``doc_no`` back to the document id, mapping the sentinel to null."""
    return F.nullif(F.col(doc_no_column), F.lit(NULL_ID_SENTINEL))


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to read in Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.ifnull(F.col(column), F.lit("")))


def join_doc_results(
    docs: DataFrame, results: DataFrame, key_exprs: list[Column] | None = None
) -> DataFrame:
    """Left join ``results`` (at most one row per key) to ``docs``, nesting the original columns in a ``row`` struct."""
    return docs.select(F.struct("*").alias("row"), *(key_exprs or key_columns())).join(
        results, DOC_KEY, "left"
    )


def restore_doc_columns(joined: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original columns after ``join_doc_results`` and add ``columns``, replacing any of the same name."""
    doc_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in joined.schema["row"].dataType.names
    }
    return joined.select(
        *(
            doc_columns | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )
