"""Read and write a corpus as a folder of bit-packed token files on any file system the Spark session can access.

Each task packs one range of document ids into size-bounded files. All I/O goes through Spark's own writer and reader,
so writes tolerate executor loss and no file is visible until all are complete. The ``manifest`` table lists the files.
"""

import io
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.llm.arrays import to_binary_array, iter_row_ranges
from cardloom.llm.bit_packing import MAGIC_BYTES, TokenFileReader, write_token_file
from cardloom.llm.documents import DOC_KEY, doc_number_to_id, key_columns, sanitize_text
from cardloom.llm.tokens import TextEncoder
from cardloom.operators.scans import Groups, running_sum
from cardloom.sources.drafts import FileSystemClient, for_each_concurrently, replacing
from cardloom.sources.folders import list_folder, get_size_in_bytes
from cardloom.sources.sinks import PLAIN_FILE_OPTIONS, writing_order
from cardloom.workspace import prepare_workers, staged

_FILE_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_MANIFEST_SCHEMA = f"{_FILE_SCHEMA}, start long"
_TOKENS_PER_READ = 2**21


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    files: int | None = None,
    block_ids: int = 2**16,
    file_tokens: int = 2**21,
) -> None:
    """Tokenize ``text`` and write the tokens in ascending ``doc_id`` order to a new or empty folder.

    Token ids use the bit width of the largest id in the vocabulary. Documents are range-partitioned into ``files``
    partitions, or as many as Spark chooses, and each partition rolls over to a new file once the current one reaches
    ``file_tokens``. File names sort in document id order. A task holds a few copies of one file in memory, so executors
    with more memory can use larger files.

    A null or empty text is written as just the end id, and a document is never split across files. Every row is
    written, including duplicates. Rows with equal ids are ordered by a hash of their text, and null ids sort last.
    Other columns are ignored. Empty input produces a folder with an empty manifest.
    """
    spark = docs.sparkSession
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    prepare_workers(spark)
    keyed_df = docs.select(*key_columns(), sanitize_text().alias("text"))
    partitioned_df = (
        keyed_df.repartitionByRange(files, *DOC_KEY)
        if files
        else keyed_df.repartitionByRange(*DOC_KEY)
    )
    pack_partition = partial(_pack_token_files, encoder, block_ids, file_tokens)
    packed_df = partitioned_df.sortWithinPartitions(*DOC_KEY).mapInArrow(
        pack_partition, "file binary"
    )

    with replacing(spark, folder) as staging_dir:
        # Each row is one file. The text writer leaves bytes unchanged, and its line separator supplies the last byte.
        writer = packed_df.select(F.col("file").cast("string")).write.options(
            **PLAIN_FILE_OPTIONS | {"maxRecordsPerFile": "1"}
        )
        writer.text(f"{staging_dir}/.parts", lineSep=chr(MAGIC_BYTES[-1]))
        fs = FileSystemClient(spark, staging_dir)
        # Spark writes a single zero-byte file for empty input.
        part_files = (
            fs.listing(f"{staging_dir}/.parts")
            if get_size_in_bytes(spark, f"{staging_dir}/.parts")
            else []
        )
        for_each_concurrently(
            part_files,
            lambda part_file: fs.move(
                part_file, f"{staging_dir}/{_format_file_name(part_file)}"
            ),
        )
        file_stats = staged(
            _read_binary_files(spark, staging_dir).mapInArrow(
                _summarize_files, _FILE_SCHEMA
            )
        ).withColumn("corpus", F.lit(0))
        cumulative_df = Groups.of(file_stats, "corpus").scan(
            file_stats, ["file"], through=running_sum("n_tokens")
        )
        manifest = cumulative_df.withColumn(
            "start", F.col("through") - F.col("n_tokens")
        ).drop("corpus", "through")
        manifest.write.parquet(f"{staging_dir}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, document id range, size and global token offset (``start``)."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, readable with ``numpy.frombuffer``. Raises
    ``FileNotFoundError`` if the number of token files does not match the manifest.
    """
    prepare_workers(spark)
    files_df = _read_binary_files(spark, folder)
    manifest = read_manifest(spark, folder).select("file", "start")
    if files_df.count() != manifest.count():
        raise FileNotFoundError(
            f"the token files in {folder} are not those of its manifest"
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, reader in _open_token_files(batches, "start"):
            yield from _read_document_batches(reader, start)

    joined_df = files_df.join(manifest, "file", "left")
    docs = joined_df.mapInArrow(
        read, "doc_no long, start long, n_tokens long, ids binary"
    )
    return docs.select(
        doc_number_to_id("doc_no").alias("doc_id"), "start", "n_tokens", "ids"
    )


def _pack_token_files(
    encoder: TextEncoder,
    block_ids: int,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def take_until_full(first_batch: tuple) -> Iterator[tuple]:
        token_count = 0
        for batch in chain([first_batch], encoded_batches):
            yield batch
            if (token_count := token_count + len(batch[1])) >= file_tokens:
                return

    encoded_batches = (
        (batch["doc_no"].to_numpy(), *encoder(batch["text"]))
        for batch in filter(len, batches)
    )
    for first_batch in encoded_batches:
        stream = io.BytesIO()
        write_token_file(
            stream,
            take_until_full(first_batch),
            max(1, encoder.largest_id.bit_length()),
            block_ids,
        )
        content = np.frombuffer(stream.getbuffer(), np.uint8)
        yield pa.record_batch(
            {"file": to_binary_array(content, np.array([0, len(content) - 1]))}
        )
        pa.default_memory_pool().release_unused()


def _format_file_name(part_file: str) -> str:
    return "tokens-{:08d}-{:06d}.bin".format(*writing_order(part_file))


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="tokens-*.bin")
        .load(folder)
    )
    return files_df.select(F.col("_metadata.file_name").alias("file"), "content")


def _open_token_files(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[object, TokenFileReader]]:
    for batch in batches:
        for value, content in zip(batch[column].to_pylist(), batch["content"]):
            yield value, TokenFileReader(pa.BufferReader(content.as_buffer()))


def _summarize_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, reader in _open_token_files(batches, "file"):
        doc_id_range = {
            "first_doc_id": reader.doc_ids[0],
            "last_doc_id": reader.doc_ids[-1],
        }
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "file": name,
                    **doc_id_range,
                    "n_docs": len(reader.doc_ids),
                    "n_tokens": len(reader),
                }
            ]
        )


def _read_document_batches(
    reader: TokenFileReader, base_offset: int
) -> Iterator[pa.RecordBatch]:
    for start, stop in iter_row_ranges(reader.token_offsets, _TOKENS_PER_READ):
        offsets = reader.token_offsets[start : stop + 1]
        yield pa.record_batch(
            {
                "doc_no": reader.doc_ids[start:stop],
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    reader.tokens(int(offsets[0]), int(offsets[-1])),
                    offsets - offsets[0],
                ),
            }
        )
