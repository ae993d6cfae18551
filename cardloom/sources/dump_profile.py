"""Profile the fields in raw dumps to detect schema drift, since the declared schema ignores unknown fields."""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import skew_safe_join
from cardloom.sources.dumps import split_whole_and_chunked_files, strip_byte_order_mark
from cardloom.workspace import prepare_workers, staged

# Type reported for a file that cannot be parsed because it is nested thousands of levels deep.
TOO_DEEP_MARKER = "nested too deeply"

_CARD_PATH = "$.data[]"
# Card fields in the declared schema, excluding the price block.
_CARD_FIELDS = (
    "number",
    "name",
    "rarity",
    "set",
    "set.id",
    "set.name",
    "set.series",
    "set.releaseDate",
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_dump_fields(files: DataFrame, market_field: str = "market") -> DataFrame:
    """Return one row per JSON path (e.g. ``$.data[].set.id``) and type in the distinct files that are valid objects.

    Each row has a ``declared`` flag, the value, file and theme counts, and the first and last time the path was seen.
    Each file is pre-aggregated to its distinct paths before grouping.
    """
    prepare_workers(files.sparkSession)
    whole_files, parts = split_whole_and_chunked_files(files)
    fields = whole_files.select(
        "theme_id", "fetched_at", F.inline(_count_fields(F.lit(0)))
    )
    if parts is not None:
        fields = fields.unionByName(_profile_parts(parts))
    prices_path = f"{_CARD_PATH}.{market_field}.prices"
    declared_paths = [
        "$",
        "$.data",
        _CARD_PATH,
        prices_path,
        *(f"{_CARD_PATH}.{field}" for field in (*_CARD_FIELDS, market_field)),
    ]
    is_declared = (
        F.col("path").isin(declared_paths) | F.col("path").startswith(f"{prices_path}.")
    ).alias("declared")
    return fields.groupBy("path", "json_type", is_declared).agg(
        F.sum("values").alias("value_count"),
        F.count("*").alias("file_count"),
        F.count_distinct("theme_id").alias("theme_count"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def find_misplaced_price_blocks(profile: DataFrame) -> DataFrame:
    """Return the profile rows for ``prices`` objects at undeclared card paths, which no job reads."""
    is_price_block = F.col("path").startswith(f"{_CARD_PATH}.") & F.lower(
        "path"
    ).endswith(".prices")
    return profile.filter(
        is_price_block & (F.col("json_type") == "object") & ~F.col("declared")
    )


def _profile_parts(parts: DataFrame) -> DataFrame:
    """Count fields in files whose parts are all valid. The root object and its members are counted only in part 0."""
    part_counts = staged(
        parts.withColumn(
            "fields", _count_fields(F.when(F.col("part") == 0, 0).otherwise(2))
        ).drop("body")
    )
    corrupt_files = part_counts.filter("fields IS NULL").select("file_id").distinct()
    return (
        skew_safe_join(part_counts, corrupt_files, ["file_id"], "left_anti")
        .select("*", F.inline("fields"))
        .groupBy("file_id", "theme_id", "fetched_at", "path", "json_type")
        .agg(F.sum("values").alias("values"))
        .drop("file_id")
    )


def _count_fields(from_depth: Column) -> Column:
    """Count the values in ``body`` by path and type. Return null unless it is a single valid JSON object."""
    text = F.when(
        F.is_valid_utf8("body"), strip_byte_order_mark(F.col("body"))
    ).otherwise("")
    return F.arrow_udf(
        _count_values, "array<struct<path: string, json_type: string, values: long>>"
    )(text, from_depth)


def _count_values(bodies: pa.Array, from_depths: pa.Array) -> pa.Array:
    counts_per_body = map(
        _count_values_by_path, bodies.to_pylist(), from_depths.to_pylist()
    )
    rows = (
        None if counts is None else [(*field, count) for field, count in counts.items()]
        for counts in counts_per_body
    )
    return pa.array(
        rows,
        pa.list_(
            pa.struct(
                {"path": pa.string(), "json_type": pa.string(), "values": pa.int64()}
            )
        ),
    )


def _count_values_by_path(
    body: str, from_depth: int
) -> Counter[tuple[str, str]] | None:
    try:
        # NaN and Infinity are not valid JSON; ``int`` rejects them with a ValueError.
        root = json.loads(body, parse_int=float, parse_constant=int)
    except ValueError:
        return None
    except RecursionError:
        return Counter([("$", TOO_DEEP_MARKER)])
    if not isinstance(root, dict):
        return None
    counts, stack = Counter(), [("$", root, 0)]
    while stack:
        path, value, depth = stack.pop()
        if depth >= from_depth:
            counts[path, _JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            names = (key.encode(errors="replace").decode() for key in value)
            stack += [
                (f"{path}.{name}", member, depth + 1)
                for name, member in zip(names, value.values())
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element, depth + 1) for element in value]
    return counts
