"""Distributed SentencePiece encoding and decoding that can split a single very large text across many tasks.

Finding the best segmentation is equivalent to a chain of max-plus matrix products. Long texts are split into chunks at
arbitrary character positions. Each chunk yields a transfer matrix of the best scores from every entry state to every
exit state. A two-level reduction multiplies the matrices to determine the state at each chunk boundary, and each chunk
then backtraces its own part of the path. Texts that fit in one chunk are encoded directly, without a shuffle.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.documents import restore_doc_columns, sanitize_text
from cardloom.llm.piece_chunks import (
    Chunk,
    TransferEntry,
    load_segmenter,
    max_plus_product,
)
from cardloom.workspace import prepare_workers, staged

_CHUNKS_PER_BLOCK = 256

_CHUNKS_TYPE = pa.list_(
    pa.struct({"context": pa.string(), "begin": pa.int32(), "end": pa.int32()})
)
_CHUNKS_SCHEMA = "array<struct<context: string, begin: int, end: int>>"
_MATRIX_TYPE = pa.list_(
    pa.struct(
        {"score": pa.float64(), "entry": pa.int64(), "exits": pa.list_(pa.int64())}
    )
)
_MATRIX_SCHEMA = "array<struct<score: double, entry: long, exits: array<long>>>"


def encode_pieces(
    docs: DataFrame, model_file: str | Path, chunk_chars: int = 2**15
) -> DataFrame:
    """Replace ``text`` with its token ``ids`` under a unigram or BPE model, without BOS or EOS tokens.

    For BPE models, the ids match the SentencePiece library. For unigram models, they form a highest-scoring
    segmentation, but ties may be broken differently. ``is_lossless`` indicates whether they decode to the input text.

    Null or empty text produces no ids. All rows, including duplicates, are preserved along with their other columns.
    Existing ``ids`` and ``is_lossless`` columns are overwritten. Empty input gives empty output.
    """
    prepare_workers(docs.sparkSession)
    model_bytes = Path(model_file).read_bytes()
    model = load_segmenter(model_bytes).model
    if chunk_chars < model.reach:
        raise ValueError(
            f"a chunk must hold the longest piece, which has {model.reach} characters"
        )

    @F.arrow_udf("ids array<int>, is_lossless boolean")
    def encode(texts: pa.Array) -> pa.Array:
        segmenter = load_segmenter(model_bytes)
        ids = segmenter.encode(texts.to_pylist())
        is_lossless = pc.equal(segmenter.model.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "is_lossless"])

    # Replace the text with its hash in the pass-through row struct.
    text = sanitize_text()
    rows = docs.select(
        F.struct("*").withField("text", F.xxhash64(text)).alias("row"),
        text.alias("text"),
    )
    is_long = F.octet_length("text") > chunk_chars
    short_docs = (
        rows.filter(~is_long)
        .select("row", encode("text").alias("encoded"))
        .select("row", "encoded.*")
    )
    long_docs = _encode_by_prefix_scan(rows.filter(is_long), model_bytes, chunk_chars)
    encoded = short_docs.union(
        long_docs.select(
            "row", "ids", F.xxhash64(_decode_ids(model_bytes)) == F.col("row.text")
        )
    )
    ids = (
        F.col("ids")
        if model.byte_ids is not None
        else _collapse_unknown_runs(F.col("ids"), model.unknown)
    )
    return restore_doc_columns(encoded, ids=ids, is_lossless=F.col("is_lossless")).drop(
        "text"
    )


def decode_pieces(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``ids`` into ``text``, overwriting any existing column. Null or empty ids decode to an empty string.

    This is the inverse of ``encode_pieces``, up to the model's normalization. A literal U+2581 decodes to a space,
    and invalid UTF-8 bytes to U+FFFD.
    """
    prepare_workers(encoded.sparkSession)
    return encoded.withColumn(
        "text", F.make_valid_utf8(_decode_ids(Path(model_file).read_bytes()))
    )


def _decode_ids(model_bytes: bytes) -> Column:
    return F.arrow_udf(
        lambda ids: load_segmenter(model_bytes).model.decode(ids), "binary"
    )("ids").cast("string")


def _encode_by_prefix_scan(
    rows: DataFrame, model_bytes: bytes, chunk_chars: int
) -> DataFrame:
    @F.arrow_udf(_CHUNKS_SCHEMA)
    def split_text(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                load_segmenter(model_bytes).chunks(text, chunk_chars)
                for text in texts.to_pylist()
            ],
            _CHUNKS_TYPE,
        )

    @F.arrow_udf(_MATRIX_SCHEMA)
    def compute_transfer_matrices(chunks: pa.Array) -> pa.Array:
        return pa.array(
            load_segmenter(model_bytes).transfer_matrices(_parse_chunks(chunks)),
            _MATRIX_TYPE,
        )

    @F.arrow_udf("array<int>")
    def backtrace(chunks: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        return load_segmenter(model_bytes).backtrace(
            _parse_chunks(chunks), entries.to_pylist(), exits.to_pylist()
        )

    chunk_index = F.col("number")
    chunk_key = ["text_no", "number"]
    chunks = staged(
        rows.withColumn("text_no", F.monotonically_increasing_id())
        .select(
            "text_no",
            "row",
            F.posexplode_outer(split_text("text")).alias("number", "chunk"),
        )
        .withColumn("row", F.when(chunk_index == 0, F.col("row")))
    ).repartition(*chunk_key)
    product = F.arrow_udf(_multiply_transfer_matrices, _MATRIX_SCHEMA)(
        _collect_ordered("matrix")
    ).alias("matrix")
    best_paths = (
        chunks.select(
            "text_no", chunk_index, compute_transfer_matrices("chunk").alias("matrix")
        )
        .groupBy("text_no", F.floor(chunk_index / _CHUNKS_PER_BLOCK))
        .agg(F.min(chunk_index).alias("number"), product)
        .groupBy("text_no")
        .agg(product)
        .select("text_no", F.array_max("matrix").alias("path"))
    )
    entries = F.slice(
        F.array_prepend("path.exits", F.col("path.entry")), 1, F.size("path.exits")
    )
    boundaries = F.arrays_zip(entries.alias("entry"), F.col("path.exits").alias("exit"))
    return (
        chunks.join(
            best_paths.select(
                "text_no", F.posexplode_outer(boundaries).alias("number", "states")
            ),
            chunk_key,
        )
        .select(
            "text_no",
            chunk_index,
            "row",
            backtrace("chunk", "states.entry", "states.exit").alias("ids"),
        )
        .groupBy("text_no")
        .agg(
            F.min_by("row", chunk_index).alias("row"),
            F.flatten(_collect_ordered("ids")).alias("ids"),
        )
        .drop("text_no")
    )


def _collect_ordered(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("number", column)))[column]


def _parse_chunks(column: pa.Array) -> list[Chunk]:
    return [Chunk(**chunk) for chunk in column.to_pylist()]


def _multiply_transfer_matrices(rows: pa.Array) -> pa.Array:
    factors = (
        [[TransferEntry(**entry) for entry in matrix] for matrix in row]
        for row in rows.to_pylist()
    )
    return pa.array(list(map(max_plus_product, factors)), _MATRIX_TYPE)


def _collapse_unknown_runs(ids: Column, unknown_id: int) -> Column:
    """Collapse consecutive unknown tokens into one, as SentencePiece does for models without byte fallback."""
    return F.filter(
        ids,
        lambda token_id, i: (token_id != unknown_id)
        | ~F.get(ids, i - 1).eqNullSafe(unknown_id),
    )
