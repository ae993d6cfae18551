"""Splittable CSV reader that supports line breaks inside quoted fields.

Spark's multiline CSV reader uses one task per file and converts a quoted CRLF to LF. This reader tracks the quote
state (inside or outside a quoted field) instead: each line either sets, preserves or toggles it. The same holds for
whole splits, so the state is propagated across splits and only records that span a split boundary are shuffled.

A quote opens a quoted field only at the start of the field, and is escaped by doubling. Elsewhere it is a literal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import ColumnOrName, zero_if_null
from cardloom.sources.splits import SPLIT_KEY, Splits, split_windows
from cardloom.workspace import staged

# Patterns for the contents of a quoted field and for unquoted text.
_QUOTED, _BARE = '(?:[^"]|"")*', '(?:[^",][^,]*)?'
_UNCLOSED_FIELD_PATTERN = f'(?:(?:"{_QUOTED}")?{_BARE},)*"{_QUOTED}'
# Match lines that end inside a quoted field, when starting outside and inside quotes respectively.
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_UNCLOSED_FIELD_PATTERN}$",
    f'^{_QUOTED}(?:"{_BARE},{_UNCLOSED_FIELD_PATTERN})?$',
)

# Field patterns for Java's regex engine. Possessive quantifiers avoid a stack overflow on long fields.
_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = f"((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+),"


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def unquoted(field: Column) -> Column:
    """Unquote and unescape a raw field, keeping any text after the closing quote."""
    quoted, suffix = (
        F.regexp_extract(field, f"(?s)^{_QUOTED_FIELD_PATTERN}(.*)", group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


@dataclass(frozen=True)
class CsvFiles:
    """Reader for UTF-8 CSV files with LF or CRLF line endings. Strips any byte order mark."""

    splits: Splits
    states: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "CsvFiles":
        """Scan the files once to compute each split's initial quote state and record offset."""
        splits = Splits.of(spark.read.text(path, lineSep="\n"))
        summaries = splits.read(
            _summarize_split, "header binary, exits array<int>, records array<long>"
        )
        file_window, preceding_window = split_windows()
        end_if_outside = F.col("exits")[0]
        end_if_inside = F.col("exits")[1]
        base_state = F.last(
            F.when(end_if_outside == end_if_inside, end_if_outside + F.col("turns")),
            ignorenulls=True,
        ).over(file_window)
        states = (
            summaries.withColumn(
                "turns", F.count_if(end_if_outside > end_if_inside).over(file_window)
            )
            .withColumn(
                "ends_open",
                ((zero_if_null(base_state) + F.col("turns")) % 2).cast("int"),
            )
            .withColumn("begins_open", F.lag("ends_open", default=0).over(file_window))
            .withColumn("records", F.get("records", "begins_open"))
            .withColumn(
                "records_before", zero_if_null(F.sum("records").over(preceding_window))
            )
        )
        return cls(splits, staged(states))

    def outlines(self) -> DataFrame:
        """Return one row per non-empty ``file``, with its ``header``.

        ``unclosed`` is the number of the record with an unterminated quote at end of file, or null if there is none.
        """
        unclosed_record_no = F.when(
            F.col("ends_open") == 1, F.col("records_before") + F.col("records")
        )
        return self.states.groupBy("file").agg(
            _decode_record(F.max("header")).alias("header"),
            F.max_by(unclosed_record_no, "split").alias("unclosed"),
        )

    def records(self) -> DataFrame:
        """Return the ``file``, 1-based ``record_no`` and ``text`` of each record after the header."""

        def read_records(states: DataFrame) -> DataFrame:
            splits_with_state = self.splits.knowing(
                states.select(*SPLIT_KEY, "begins_open", "records_before")
            )
            return splits_with_state.read(
                _assemble_records, "record_no long, text binary, is_whole boolean"
            )

        fragments = F.sort_array(F.collect_list(F.struct("split", "text")))[
            "text"
        ].cast("array<string>")
        cross_split_records = (
            read_records(self.states.filter("begins_open + ends_open > 0"))
            .filter("NOT is_whole")
            .groupBy("file", "record_no")
            .agg(_decode_record(F.array_join(fragments, "\n")).alias("text"))
        )
        complete_records = (
            read_records(self.states)
            .filter("is_whole")
            .select("file", "record_no", _decode_record(F.col("text")).alias("text"))
        )
        return complete_records.union(cross_split_records).filter("record_no > 0")


def _decode_record(record: Column) -> Column:
    return F.rtrim(record.cast("string"), F.lit("\r"))


def _compute_quote_states(lines: pa.Array, start_states: np.ndarray) -> np.ndarray:
    """Return one row per start state, flagging the lines that end inside a quoted field."""
    end_if_outside, end_if_inside = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    )
    toggle_counts = np.cumsum(end_if_outside & ~end_if_inside)
    last_reset_idx = np.maximum.accumulate(
        np.where(end_if_outside == end_if_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_idx < 0,
            start_states[:, None],
            (end_if_outside + toggle_counts)[last_reset_idx],
        )
        + toggle_counts
    ) % 2


def _summarize_split(split: dict, batches: Iterator[pa.Array]) -> Iterator[dict]:
    header = None
    end_states = np.array([0, 1])
    record_counts = np.zeros(2, int)
    for lines in batches:
        in_quotes = _compute_quote_states(lines, end_states)
        if split["split"] == 0 and header is None:
            header = b"\n".join(lines[: in_quotes[0].argmin() + 1].to_pylist())
        end_states = in_quotes[:, -1]
        record_counts = record_counts + (in_quotes == 0).sum(axis=1)
    yield {
        "header": [header],
        "exits": [end_states.tolist()],
        "records": [record_counts.tolist()],
    }


def _assemble_records(split: dict, batches: Iterator[pa.Array]) -> Iterator[dict]:
    """Concatenate lines into records. The first and last records are partial if they span a split boundary."""
    state = np.array([split["begins_open"]])
    record_no = split["records_before"]
    buffered_lines = []
    first_complete_no = record_no + split["begins_open"]
    for lines in batches:
        (in_quotes,) = _compute_quote_states(lines, state)
        state = in_quotes[-1:]
        record_ends = np.flatnonzero(in_quotes == 0) + 1
        if len(record_ends):
            offsets = np.append(0, record_ends + sum(map(len, buffered_lines)))
            texts = pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, pa.concat_arrays([*buffered_lines, lines])
                ),
                b"\n",
            )
            record_numbers = record_no + np.arange(len(record_ends))
            yield {
                "record_no": record_numbers,
                "text": texts,
                "is_whole": record_numbers >= first_complete_no,
            }
            record_no = record_no + len(record_ends)
            buffered_lines = []
            lines = lines[record_ends[-1] :]
        buffered_lines.append(lines)
    if state[0]:
        partial_record = b"\n".join(pa.concat_arrays(buffered_lines).to_pylist())
        yield {"record_no": [record_no], "text": [partial_record], "is_whole": [False]}
