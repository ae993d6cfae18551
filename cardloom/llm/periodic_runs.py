"""Detect periodic runs of repeated words in documents and collapse each run to a single period.

Such repetition comes from broken crawls, spam and degenerate model output. Runs never span documents, so each
document is processed within its input partition and no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    iter_row_ranges,
    concat_ranges,
    offsets_to_row_indices,
)
from cardloom.llm.documents import restore_doc_columns, sanitize_text
from cardloom.llm.lyndon import find_periodic_runs
from cardloom.llm.words import splitmix64_mix
from cardloom.workspace import prepare_workers

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_WORDS_PER_BATCH = 2**16


def find_runs(docs: DataFrame, min_words: int = 6, min_exponent: int = 4) -> DataFrame:
    """Add a ``runs`` column with the periodic runs in ``text`` and a ``collapsed`` column with the repeats removed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span that is
    at least ``min_words`` words long and at least ``min_exponent`` times its smallest period. ``runs`` lists each run's
    ``start``, ``length`` and ``period``, sorted by start and then period; runs may overlap or nest. ``collapsed`` drops
    every word that lies in a run after its first period and joins the rest with single spaces.

    Null, empty or blank text has no runs and collapses to the empty string. Very long texts are not split, so memory
    use is linear in text length. All rows, including duplicates, and all other columns are preserved. Empty input
    produces empty output. Existing ``runs`` and ``collapsed`` columns are overwritten.
    """
    if min_exponent < 2:
        raise ValueError("a run has at least two periods")
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        return find_runs_in_batch(texts, min_words, min_exponent)

    runs_df = docs.select(
        F.struct("*").alias("row"), find_runs_udf(sanitize_text()).alias("found")
    )
    return restore_doc_columns(
        runs_df, runs=F.col("found.runs"), collapsed=F.col("found.collapsed")
    )


def find_runs_in_batch(texts: pa.Array, min_words: int, min_exponent: int) -> pa.Array:
    """Return a struct of ``runs`` and ``collapsed`` for each text in a batch."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy())
    runs = _find_runs_in_symbols(
        pc.dictionary_encode(words).indices.to_numpy(), offsets, min_words, min_exponent
    )

    start, length, period = runs.T
    start_counts, end_counts = (
        np.bincount(start + shift, minlength=len(words) + 1)
        for shift in (period, length)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    retained_words = to_list_array(
        words.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]
    )

    text_run_offsets = np.searchsorted(start, offsets)
    run_structs = pa.StructArray.from_arrays(
        [start - offsets[offsets_to_row_indices(text_run_offsets)], length, period],
        _RUN_FIELDS,
    )
    collapsed = pc.binary_join(retained_words, pa.scalar(" ", words.type))
    return pa.StructArray.from_arrays(
        [to_list_array(run_structs, text_run_offsets), collapsed], ["runs", "collapsed"]
    )


def _find_runs_in_symbols(
    symbols: np.ndarray, offsets: np.ndarray, min_words: int, min_exponent: int
) -> np.ndarray:
    starts, lengths = _stretches(symbols, offsets, min_words, min_exponent)
    run_batches = [np.empty((0, 3), int)]
    for first, stop in iter_row_ranges(lengths_to_offsets(lengths), _WORDS_PER_BATCH):
        positions = concat_ranges(starts[first:stop], lengths[first:stop])
        runs = find_periodic_runs(
            symbols[positions],
            lengths_to_offsets(lengths[first:stop]),
            min_words,
            min_exponent,
        )
        runs[:, 0] = positions[runs[:, 0]]
        run_batches.append(runs)
    return np.concatenate(run_batches)


def _stretches(
    symbols: np.ndarray, offsets: np.ndarray, min_words: int, min_exponent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts wherever no run can cross, and return the starts and lengths of spans long enough to contain one.

    Every bigram in a run occurs at least ``min_exponent - 1`` times in its text. Bigrams are counted by hash, and
    collisions can only overcount, so there are no false negatives.
    """
    text_word_keys = offsets_to_row_indices(offsets).astype(
        np.uint64
    ) << 32 | symbols.astype(np.uint64)
    bigram_hashes = splitmix64_mix(
        splitmix64_mix(text_word_keys[:-1]) + symbols[1:].astype(np.uint64)
    )
    buckets = (bigram_hashes >> 63 - len(bigram_hashes).bit_length()).astype(int)
    is_frequent_bigram = np.zeros(len(symbols) + 1, bool)
    is_frequent_bigram[1:-1] = np.bincount(buckets)[buckets] >= min_exponent - 1
    is_frequent_bigram[offsets] = False
    starts, last_positions = (
        np.flatnonzero(is_frequent_bigram[1:] != is_frequent_bigram[:-1])
        .reshape(-1, 2)
        .T
    )
    lengths = last_positions + 1 - starts
    return starts[lengths >= min_words], lengths[lengths >= min_words]
