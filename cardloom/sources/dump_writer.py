"""Write catalog records in the same format as downloaded dumps.

A dump has a header line, one line per card and a footer line, so it is valid JSON without any row holding a whole theme.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.joins import skew_safe_join
from cardloom.sources import schemas
from cardloom.sources.dumps import flatten_card_fields
from cardloom.sources.text_files import read_theme_lines
from cardloom.sources.theme_files import write_documents

DUMP_FILE = "dump.json"

_OPENING, _CLOSING = '{"data":[', "]}"


def write_dumps(themes: DataFrame, records: DataFrame, path: str) -> None:
    """Write one dump per theme in ``themes``, with ``records`` sorted by ``card_id``. Other dumps are unchanged."""
    card = F.struct(
        F.col("card_id").alias("id"),
        "number",
        "name",
        "rarity",
        F.col("card_set").alias("set"),
        "market",
    )
    card_json = F.to_json(
        card.cast(schemas.WRITTEN_DUMP_CARD_SCHEMA), {"ignoreNullFields": "false"}
    )
    first_card_ids = records.groupBy("theme_id").agg(F.min("card_id").alias("first_id"))
    cards = skew_safe_join(records, first_card_ids, ["theme_id"]).withColumns(
        {"set_pos": F.col("card_id"), "card_count": F.lit(1)}
    )
    line = F.concat_ws(
        "", F.when(F.col("card_id") != F.col("first_id"), ","), card_json
    )
    write_documents(
        themes, F.lit(_OPENING), F.lit(_CLOSING), cards, line, path, DUMP_FILE
    )


def read_written_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_dumps`` output line by line: one row per card (``status`` "ok") or empty dump ("empty")."""
    is_card = ~F.col("line").isin(_OPENING, _CLOSING)
    parsed = F.from_json(
        F.when(is_card, F.ltrim("line", F.lit(","))),
        schemas.WRITTEN_DUMP_CARD_SCHEMA,
        {"mode": "FAILFAST"},
    )
    lines = read_theme_lines(spark, path, DUMP_FILE).filter(
        is_card | (F.col("line_no") == 2)
    )
    return lines.select("*", F.explode(F.array(parsed)).alias("written")).select(
        "theme_id",
        F.when(is_card, F.col("line_no") - 1).otherwise(0).alias("src_pos"),
        F.when(is_card, "ok").otherwise("empty").alias("status"),
        F.col("written.id").alias("card_id"),
        *flatten_card_fields(
            F.col("written").dropFields("id").cast(schemas.DUMP_CARD_SCHEMA), is_card
        ),
    )
