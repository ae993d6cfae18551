"""Pack tokenized documents into fixed-length training sequences.

Each document is split into full windows and a shorter remainder. The packing plan needs only the histogram of piece
lengths. A piece's position is then derived from its global rank among pieces of the same length: its rank within its
partition plus a prefix sum over partitions. This avoids skew, since pieces of one length are never collected into a
single task, however common that length is.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    unpack_binary,
)
from cardloom.llm.documents import sanitize_text
from cardloom.llm.packing_plan import PackingPlan, plan_packing
from cardloom.llm.tokens import TextEncoder
from cardloom.workspace import prepare_workers, staged

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    window: int = 1024,
    max_padding: int | None = None,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and pack them into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (within the document), ``length``, ``doc_tokens``, ``ids`` (binary,
    little-endian uint32), ``sequence_id`` (zero-based) and ``offset`` (within the sequence; pieces are contiguous).

    Every sequence except the last needs at most ``max_padding`` padding tokens (default ``window // 64``). Pieces that
    cannot be packed that tightly may be split once more; pass ``max_padding=window`` to disable this.

    Null or empty text encodes to just the EOS token. Every row is packed, including rows with null or duplicate ids.
    Pieces of equal length are assigned positions in input order. Other columns are ignored, and empty input produces
    empty output. A very long text is split into many full windows and a remainder.
    """
    prepare_workers(docs.sparkSession)
    stored_as = np.min_scalar_type(encoder.largest_id)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    tokenize_fn = partial(_tokenize_and_split, encoder, window, stored_as)
    pieces = staged(
        texts.mapInArrow(tokenize_fn, f"{_PIECE_SCHEMA}, task long, rank long")
    )

    partition_counts = pieces.groupBy("length", "task").count()
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    plan = plan_packing(histogram, window // 64 if max_padding is None else max_padding)

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    rank_offsets = partition_counts.select(
        "length", "task", (running_count - F.col("count")).alias("before")
    )
    ranked = pieces.join(rank_offsets, ["length", "task"], "left").withColumn(
        "rank", F.col("before") + F.col("rank")
    )
    assign_fn = partial(_assign_sequence_positions, plan, window, stored_as)
    return ranked.mapInArrow(
        assign_fn, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``sequence_id``, ``doc_ids``, ``lengths``, ``n_tokens`` and ``ids``.

    ``ids`` is padded to ``window`` tokens unless the sequence length is a power of two. Null ``doc_id`` values are
    preserved in ``doc_ids``. Other columns are ignored, and empty input produces empty output.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, concatenated_ids)
        .otherwise(padded_ids)
        .alias("ids"),
    )


def _tokenize_and_split(
    encoder: TextEncoder,
    window: int,
    stored_as: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    running_counts = np.zeros(window + 1, np.int64)
    for batch in batches:
        ids, offsets = encoder(batch["text"])
        doc_tokens = np.diff(offsets)
        piece_counts = -(-doc_tokens // window)
        row_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        starts = window * concat_ranges(0, piece_counts)
        lengths = np.minimum(doc_tokens[row_indices] - starts, window)

        histogram = np.bincount(lengths, minlength=window + 1)
        ranks = np.empty_like(lengths)
        ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
            running_counts, histogram
        )
        running_counts += histogram
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[row_indices],
                "ids": to_binary_array(
                    ids.astype(stored_as), lengths_to_offsets(lengths)
                ),
                "task": np.full(len(lengths), TaskContext.get().partitionId()),
                "rank": ranks,
            }
        )


def _assign_sequence_positions(
    plan: PackingPlan,
    window: int,
    stored_as: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        piece_lengths = batch["length"].to_numpy()
        positions = plan.positions(piece_lengths, batch["rank"].to_numpy())
        # Split any piece that crosses a sequence boundary into a head and a tail.
        head_lengths = np.minimum(piece_lengths, window - positions % window)
        split_lengths = np.stack([head_lengths, piece_lengths - head_lengths], axis=1)
        row_indices, is_tail = np.nonzero(split_lengths)
        lengths = split_lengths[row_indices, is_tail]
        split_offsets = is_tail * head_lengths[row_indices]
        sequence_ids, offsets = np.divmod(
            positions[row_indices] + split_offsets, window
        )
        ids, _ = unpack_binary(batch["ids"], stored_as)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": batch["start"].to_numpy()[row_indices] + split_offsets,
                "length": lengths,
                "doc_tokens": batch["doc_tokens"].take(row_indices),
                "ids": to_binary_array(ids.astype("<u4"), lengths_to_offsets(lengths)),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )
