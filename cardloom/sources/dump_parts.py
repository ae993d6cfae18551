"""Split a dump that is too large for one task into parts, each of which is itself a small dump.

This works for any JSON formatting: one card per line, indented or minified. Files are read with the opening brace as
the record delimiter, and the nesting depth and in-string state are propagated across splits. Each task uses them to
locate the arrays of the root object and split them between adjacent objects.

Part 0 is the envelope: the root object with its arrays emptied. Every other part holds a slice of one array. No
validation happens here: a file is valid if and only if all its parts are, and its cards are those of its parts in order.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

from cardloom.functions.text import format_template, zero_if_null
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import Groups, last_seen, running_sum
from cardloom.sources.splits import SPLIT_KEY, Splits, split_windows
from cardloom.workspace import staged

# A file is treated as corrupt if its envelope, or the distance between two split points, exceeds this size.
LONGEST_PART_BYTES = 2**28

_PART_BYTES = 2**20
_BYTE_ORDER_MARK_BYTES = 3
_FRAGMENT = [*SPLIT_KEY, "place"]

_IS_MARK = np.isin(np.arange(256), list(b'"{}[],'))
_DEPTH_STEP = np.isin(np.arange(256), list(b"{[")).astype(np.int8) - np.isin(
    np.arange(256), list(b"}]")
)


def read_json_parts(
    reader: DataFrameReader, path: str, files: DataFrame, threshold_bytes: int
) -> DataFrame:
    """Read the dumps larger than ``threshold_bytes`` as parts, each with a ``part`` number and a ``body``.

    ``files`` holds each dump's ``file`` and ``length``. An unsplittable file yields one part with an empty body.
    """
    # Hadoop skips records over this limit, which is detected later as a byte count mismatch.
    reader = reader.option(
        "mapreduce.input.linerecordreader.line.maxlength", LONGEST_PART_BYTES
    )
    splits = Splits.of(
        reader.text(path, lineSep="{").filter(
            F.col("_metadata.file_size") > threshold_bytes
        )
    )
    splits_with_state = splits.knowing(_compute_split_start_states(splits))
    fragments = staged(
        splits_with_state.read(
            _split_into_fragments, "place long, opener string, text binary, size long"
        )
    )

    fragment_metadata = _assign_part_numbers(fragments.drop("text"))
    unsplit_files = staged(_find_unsplit_files(fragment_metadata, files))
    assigned_fragments = skew_safe_join(
        fragment_metadata, unsplit_files, ["file"], "left_anti"
    ).join(fragments.select(*_FRAGMENT, "text"), _FRAGMENT)
    envelopes, arrays = _extract_envelopes(assigned_fragments.filter("part = 0"))
    return (
        _stretches(assigned_fragments.filter("part > 0"), arrays)
        .union(envelopes.select("file", F.lit(0), "body"))
        .union(unsplit_files.select("file", F.lit(0), F.lit("")))
    )


def read_json_lines_parts(reader: DataFrameReader, path: str) -> DataFrame:
    """Read JSON Lines files, with one card per non-blank line, into the same schema as ``read_json_parts``."""
    blocks = Splits.of(reader.text(path, lineSep="\n")).read(
        _join_lines, "place long, text binary"
    )
    # A split has more bytes than batches, so split offset plus batch index preserves the order.
    part = (F.col("split") + F.col("place")).alias("part")
    return blocks.select(
        "file",
        part,
        format_template('{"data":[%s]}', F.col("text").cast("string")).alias("body"),
    )


def _compute_split_start_states(splits: Splits) -> DataFrame:
    file_window, preceding_window = split_windows()
    in_string = (zero_if_null(F.sum("quotes").over(preceding_window)) % 2).cast("int")
    states = (
        splits.read(_summarize_split, "quotes long, deepening array<long>")
        .withColumns(
            {
                "in_string": in_string,
                "is_last": F.isnull(F.lead("split").over(file_window)),
            }
        )
        .withColumn(
            "depth",
            zero_if_null(F.sum(F.get("deepening", "in_string")).over(preceding_window)),
        )
    )
    return staged(states.drop("quotes", "deepening"))


def _assign_part_numbers(fragments: DataFrame) -> DataFrame:
    """Add each fragment's ``part`` number and the number of the most recently opened array (``list_no``)."""
    opener = F.col("opener")
    scanned = Groups.of(fragments, "file").scan(
        fragments,
        ["split", "place"],
        cuts=running_sum(F.isnotnull(opener).cast("int")),
        list_no=running_sum(opener.eqNullSafe("[").cast("int")),
        last_opener=last_seen(opener),
    )
    part = F.when(F.col("last_opener").isin("[", ","), F.col("cuts")).otherwise(0)
    return staged(scanned.select(*fragments.columns, "list_no", part.alias("part")))


def _find_unsplit_files(fragment_metadata: DataFrame, files: DataFrame) -> DataFrame:
    sizes = (
        fragment_metadata.groupBy("file", "part")
        .agg(F.sum("size").alias("size"))
        .groupBy("file")
        .agg(F.sum("size").alias("read"), F.max("size").alias("longest"))
    )
    is_fully_read = (F.col("length") - F.col("read")).isin(0, _BYTE_ORDER_MARK_BYTES)
    is_splittable = is_fully_read & (F.col("longest") <= LONGEST_PART_BYTES)
    return (
        files.join(sizes, "file", "left")
        .filter(~is_splittable.eqNullSafe(True))
        .select("file")
    )


def _extract_envelopes(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each file's envelope, and each array's ``key`` with a flag for the array that holds the cards.

    To recover the keys, each array is filled with a random sentinel, which cannot collide with file content, followed
    by the array's number.
    """
    sentinel = uuid.uuid4().hex
    text = F.col("text").cast("string")
    closes_array = F.col("opener") == "]"
    envelopes = staged(
        fragments.groupBy("file").agg(
            _concat_in_order(
                format_template("%s%s", F.when(closes_array, "["), text)
            ).alias("body"),
            _concat_in_order(
                format_template(
                    "%s%s",
                    F.when(
                        closes_array, format_template(f'["{sentinel}",%s', "list_no")
                    ),
                    text,
                )
            ).alias("tagged"),
        )
    )
    list_no = (
        F.regexp_extract("value", rf'^\["{sentinel}",([0-9]+)\]\z', 1)
        .try_cast("long")
        .alias("list_no")
    )
    members = envelopes.select(
        "file", F.explode(F.from_json("tagged", "MAP<STRING, STRING>"))
    )
    arrays = members.select("file", "key", list_no).dropna()
    # For duplicate keys, use the last occurrence.
    card_arrays = (
        arrays.filter("key = 'data'")
        .groupBy("file")
        .agg(F.max("list_no").alias("list_no"))
    )
    return envelopes, arrays.join(
        card_arrays.withColumn("has_cards", F.lit(True)), ["file", "list_no"], "left"
    )


def _stretches(fragments: DataFrame, arrays: DataFrame) -> DataFrame:
    without_opener = F.substr("text", F.nvl2("opener", F.lit(2), F.lit(1))).cast(
        "string"
    )
    array_slices = fragments.groupBy("file", "part", "list_no").agg(
        _concat_in_order(without_opener).alias("items")
    )
    key = F.btrim(F.to_json(F.array(F.ifnull("key", F.lit("data")))), F.lit("[]"))
    body = format_template(
        "{%s:[%s]%s}", key, "items", F.when(F.isnull("has_cards"), ',"data":[]')
    )
    return skew_safe_join(array_slices, arrays, ["file", "list_no"]).select(
        "file", "part", body.alias("body")
    )


def _concat_in_order(text: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "place", text.alias("text"))))[
            "text"
        ],
        "",
    )


def _join_bytes(values: pa.Array, separator: bytes) -> bytes:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values), separator
    )[0].as_py()


def _find_structural_chars(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, byte value and number of preceding unescaped quotes for each bracket, brace and comma."""
    data = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    offsets = np.flatnonzero(_IS_MARK[data])
    is_quote = data[offsets] == ord('"')
    return offsets[~is_quote], data[offsets[~is_quote]], np.cumsum(is_quote)[~is_quote]


def _summarize_split(split: dict, batches: Iterator[pa.Array]) -> Iterator[dict]:
    """Compute a split's quote count and its net depth change for both start states: outside and inside a string."""
    quote_count, depth_deltas = 0, np.zeros(2, int)
    for batch in batches:
        _, chars, quotes_before = _find_structural_chars(
            _join_bytes(batch, b"{") + b"{"
        )
        depth_deltas += np.bincount(
            (quote_count + quotes_before) % 2, _DEPTH_STEP[chars], 2
        ).astype(int)
        quote_count += int(quotes_before[-1])
    yield {"quotes": [quote_count], "deepening": [depth_deltas.tolist()]}


def _split_into_fragments(split: dict, batches: Iterator[pa.Array]) -> Iterator[dict]:
    """Split before each ``opener``: a top-level array's bracket or, at intervals, a comma between two of its objects.

    The first fragment of a batch has no opener and continues the previous fragment.
    """
    quote_count = split["in_string"]
    depth = split["depth"]
    fragment_idx = 0
    batch = next(batches)
    while batch is not None:
        text, batch = _join_bytes(batch, b"{") + b"{", next(batches, None)
        offsets, chars, quotes_before = _find_structural_chars(text)
        outside_string = (quote_count + quotes_before) % 2 == 0
        offsets = offsets[outside_string]
        chars = chars[outside_string]
        depths = depth + np.cumsum(_DEPTH_STEP[chars], dtype=int)
        quote_count = quote_count + quotes_before[-1]
        depth = depth + _DEPTH_STEP[chars].sum(dtype=int)

        brackets = offsets[
            (chars == ord("[")) & (depths == 2) | (chars == ord("]")) & (depths == 1)
        ]
        between_objects = (
            (chars[:-2] == ord("}"))
            & (chars[1:-1] == ord(","))
            & (chars[2:] == ord("{"))
        )
        commas = offsets[1:-1][between_objects & (depths[1:-1] == 2)]
        commas = commas[np.diff(commas // _PART_BYTES, prepend=-1) > 0]
        starts = np.union1d(brackets, commas).tolist()

        # The file's last record has no trailing delimiter, so drop the appended brace.
        end = len(text) - (split["is_last"] and batch is None)
        texts = [text[start:stop] for start, stop in zip([0, *starts], [*starts, end])]
        openers = [None, *(chr(text[start]) for start in starts)]
        yield {
            "place": fragment_idx + np.arange(len(texts)),
            "opener": openers,
            "text": texts,
            "size": list(map(len, texts)),
        }
        fragment_idx += len(texts)


def _join_lines(split: dict, batches: Iterator[pa.Array]) -> Iterator[dict]:
    if split["split"] == 0:
        yield {"place": [0], "text": [b""]}
    for batch_no, lines in enumerate(batches, 1):
        if cards := _join_bytes(
            lines.filter(pc.match_substring_regex(lines, r"\S")), b","
        ):
            yield {"place": [batch_no], "text": [cards]}
