"""Readers and parsers for raw card dumps: one JSON object per file, with the cards under ``data``."""

from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.cards import price_keys
from cardloom.functions.text import (
    join_with_commas,
    array_size_or_zero,
    to_one_based,
    zero_if_null,
)
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import Groups, running_sum
from cardloom.sources import schemas
from cardloom.sources.dump_parts import read_json_lines_parts, read_json_parts
from cardloom.sources.folders import read_binary_files
from cardloom.sources.splits import file_key
from cardloom.sources.text_files import parse_theme_partition
from cardloom.workspace import staged

WHOLE_DUMP_SETTING = "spark.cardloom.wholeDumpBytes"
DEFAULT_WHOLE_DUMP_BYTES = 16 * 2**20

_FILE_KEY = ["file_id", "theme_id", "fetched_at"]
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "damaged",
}


def read_dump_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.json`` and ``.jsonl`` files in a folder into the ``dump_files`` schema.

    ``theme_id`` is the file name up to its first dot, unless the file is in a ``theme_id=<theme>`` partition folder.
    ``fetched_at`` is the file's modification time.

    JSON Lines files and dumps larger than ``spark.cardloom.wholeDumpBytes`` are split across tasks. Each yields
    several rows with small bodies, ordered by a ``part`` column that is null for files read whole.
    """
    max_whole_bytes = int(
        spark.conf.get(WHOLE_DUMP_SETTING, str(DEFAULT_WHOLE_DUMP_BYTES))
    )
    files_df = read_binary_files(
        spark, folder, pathGlobFilter="*.{json,jsonl}", recursiveFileLookup=True
    )
    parent, stem = (
        F.regexp_extract("path", r"([^/]*)/([^/.]*)[^/]*\z", group) for group in (1, 2)
    )
    key_cols = [
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.ifnull(parse_theme_partition(parent), stem).alias("theme_id"),
        F.col("modificationTime").alias("fetched_at"),
    ]
    is_json = F.col("path").endswith(".json")
    length = F.col("length")
    is_large_json = is_json & (length > max_whole_bytes)
    is_nonempty_jsonl = ~is_json & (length > 0)
    # Spark only skips opening the larger files if the length predicate is a simple comparison that it can push down.
    small_files_df = files_df.filter(is_json & (length <= max_whole_bytes)).select(
        *key_cols, F.col("content").cast("string").alias("body")
    )
    whole_files_df = small_files_df.union(
        files_df.filter(F.isnull(length)).select(*key_cols, F.lit(""))
    )

    def create_reader(pattern: str) -> DataFrameReader:
        return spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)

    large_json_count, jsonl_count = files_df.agg(
        F.count_if(is_large_json), F.count_if(is_nonempty_jsonl)
    ).first()
    if not large_json_count and not jsonl_count:
        return whole_files_df
    chunked_files_df = staged(
        files_df.filter(is_large_json | is_nonempty_jsonl).select(
            *key_cols, file_key("path").alias("file"), "path", length
        )
    )
    part_dfs = (
        [read_json_lines_parts(create_reader("*.jsonl"), folder)] if jsonl_count else []
    )
    part_dfs += (
        [
            read_json_parts(
                create_reader("*.json"),
                folder,
                chunked_files_df.filter(is_large_json),
                max_whole_bytes,
            )
        ]
        if large_json_count
        else []
    )
    parts_df = skew_safe_join(
        reduce(DataFrame.union, part_dfs), chunked_files_df, ["file"], "inner"
    ).select(*_FILE_KEY, "body", "part")
    return whole_files_df.unionByName(parts_df, allowMissingColumns=True)


def split_whole_and_chunked_files(
    files_df: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the deduplicated whole files and the parts of chunked files (``None`` without a ``part`` column)."""
    if "part" not in files_df.columns:
        return files_df.dropDuplicates(["file_id"]), None
    return files_df.filter("part IS NULL").drop("part").dropDuplicates(
        ["file_id"]
    ), files_df.filter("part IS NOT NULL")


def strip_byte_order_mark(body: Column) -> Column:
    return F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)


def parse_dump_files(files_df: DataFrame, market_field: str = "market") -> DataFrame:
    """Parse each distinct file. Valid (``good``) files get ``cards``; invalid ones keep their ``body`` for quarantine.

    A file is valid if it is exactly one JSON object whose ``data`` is an array of cards with only string fields.
    Truncated files are not partially recovered.

    A valid chunked file has its cards in several rows, each with its offset in ``cards_before``. If any part is
    corrupt, the file yields a single invalid row whose body is the last corrupt part.
    """
    whole_files_df, parts_df = split_whole_and_chunked_files(files_df)
    parsed_df = _parse_bodies(whole_files_df, market_field).withColumn(
        "cards_before", F.lit(0).cast("long")
    )
    return (
        parsed_df
        if parts_df is None
        else parsed_df.unionByName(
            _validate_file_parts(staged(_parse_bodies(parts_df, market_field)))
        )
    )


def _validate_file_parts(parts_df: DataFrame) -> DataFrame:
    part_sizes_df = parts_df.withColumn(
        "size", array_size_or_zero("cards.number")
    ).drop("cards")
    last_corrupt_body = F.max_by("body", F.when(~F.col("good"), F.col("part")))
    files_df = staged(
        part_sizes_df.groupBy(*_FILE_KEY).agg(
            F.bool_and("good").alias("good"),
            last_corrupt_body.alias("body"),
            F.sum("size").alias("size"),
        )
    )
    has_cards = F.col("good") & (F.col("size") > 0)
    nonempty_parts_df = skew_safe_join(
        part_sizes_df.filter("size > 0"),
        files_df.filter(has_cards),
        ["file_id"],
        "left_semi",
    )
    running_totals_df = Groups.of(parts_df, "file_id").scan(
        nonempty_parts_df, ["part"], through=running_sum("size")
    )
    offsets_df = staged(
        running_totals_df.select(
            "file_id", "part", (F.col("through") - F.col("size")).alias("cards_before")
        )
    )
    empty_cards = F.when(
        F.col("good"), F.array().cast(parts_df.schema["cards"].dataType)
    )
    empty_or_invalid_df = (
        files_df.filter(~has_cards)
        .drop("size")
        .withColumns({"cards": empty_cards, "cards_before": F.lit(0)})
    )
    return (
        parts_df.join(offsets_df, ["file_id", "part"])
        .drop("part")
        .unionByName(empty_or_invalid_df)
    )


def _parse_bodies(files_df: DataFrame, market_field: str) -> DataFrame:
    """Parse each body inside a JSON array, followed by a sentinel, to detect trailing content.

    Spark's parser would otherwise stop after the first value. The sentinel is the body's own hash, so a body cannot
    forge it.
    """
    body = F.col("body")
    sentinel = F.xxhash64(body)
    envelope = F.from_json(
        F.concat(
            F.lit('{"values":['),
            strip_byte_order_mark(body),
            F.lit(',{"_seal":"'),
            sentinel,
            F.lit('"}]}'),
        ),
        f"values ARRAY<STRUCT<{schemas.dump_body(market_field)}, _seal: STRING>>, damaged STRING",
        _STRICT_JSON_OPTIONS,
    )
    has_sentinel = (F.size("values") == 2) & (
        F.get("values", 1)["_seal"] == sentinel.cast("string")
    )
    cards = F.get("values", 0)["data"]
    is_valid = (
        has_sentinel
        & F.isnull("damaged")
        & F.is_valid_utf8(body)
        & F.forall(cards, _has_only_string_fields)
    )
    return (
        # Generators block predicate pushdown; with a plain column, Spark would re-parse for each downstream filter.
        files_df.select("*", F.inline(F.array(envelope)))
        .select(
            *files_df.columns,
            F.explode(
                F.array(
                    F.when(is_valid, cards.cast(f"ARRAY<{schemas.DUMP_CARD_SCHEMA}>"))
                )
            ).alias("cards"),
        )
        .select(
            *(name for name in (*_FILE_KEY, "part") if name in files_df.columns),
            F.isnotnull("cards").alias("good"),
            "cards",
            F.when(F.isnull("cards"), F.make_valid_utf8(body)).alias("body"),
        )
    )


def _has_only_string_fields(card: Column) -> Column:
    leaf_fields = [card[name] for name in ("number", "name", "rarity")]
    leaf_fields += [
        card["set"][name] for name in ("id", "name", "series", "releaseDate")
    ]
    return F.least(
        *(F.schema_of_variant(field).isin("STRING", "VOID") for field in leaf_fields),
        F.lit(True),
    )


def bad_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("NOT good").select(*_FILE_KEY, "body")


def file_cards(parsed_df: DataFrame) -> DataFrame:
    """Explode the cards of valid files into the ``dump_cards`` schema plus ``file_id``."""
    cards_df = parsed_df.select("*", F.posexplode("cards").alias("index", "card"))
    return cards_df.select(
        "file_id", "theme_id", _position_in_file().alias("src_pos"), "card.*"
    )


def flatten_parsed_files(parsed_df: DataFrame) -> DataFrame:
    """Return flattened raw card rows with ``status`` "ok", plus one row for each "empty" or "bad" file."""
    has_card = F.isnotnull("index")
    return parsed_df.select(
        "*", F.posexplode_outer("cards").alias("index", "card")
    ).select(
        "file_id",
        zero_if_null(_position_in_file()).alias("src_pos"),
        "theme_id",
        F.when(has_card, "ok")
        .when(F.col("good"), "empty")
        .otherwise("bad")
        .alias("status"),
        *flatten_card_fields(F.col("card"), has_card),
    )


def _position_in_file() -> Column:
    return F.col("cards_before") + to_one_based("index")


def flatten_card_fields(card: Column, is_present: Column) -> list[Column]:
    """Flatten a dump card's raw string fields into columns, with ``price_keys`` as a comma-separated string."""
    set_fields = {
        "set_id": "id",
        "set_name": "name",
        "series": "series",
        "release_date": "release_date",
    }
    return [
        *(card[name].alias(name) for name in ("number", "name", "rarity")),
        *(card["card_set"][field].alias(name) for name, field in set_fields.items()),
        F.when(
            is_present,
            join_with_commas(F.array_distinct(price_keys(card["market"]["prices"]))),
        ).alias("price_keys"),
    ]
