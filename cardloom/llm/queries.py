"""Predefined corpus queries. Each takes a SparkSession and a data directory and applies one operator to a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import format_template, integer_divide
from cardloom.llm.approximate_search import approximate_top_k
from cardloom.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs
from cardloom.llm.exact_search import exact_top_k
from cardloom.llm.html_extraction import extract_main_text
from cardloom.llm.jaccard_join import jaccard_components
from cardloom.llm.line_dedup import dedup_lines
from cardloom.llm.packing import pack_documents
from cardloom.llm.periodic_runs import find_runs
from cardloom.llm.quality import fit_quality_rules, score_quality
from cardloom.llm.repeated_passages import remove_repeats
from cardloom.llm.sentence_pieces import encode_pieces
from cardloom.llm.token_alignment import (
    align_tokens,
    alignment_digest,
    add_link_support,
)
from cardloom.llm.token_files import read_token_files, write_token_files
from cardloom.llm.tokens import TextEncoder, get_tokenizer_path
from cardloom.workspace import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_byte_level_encoder() -> TextEncoder:
    """Load the 50,000-token byte-level BPE encoder, with id 0 as the end-of-document token."""
    return TextEncoder.from_file(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)


def is_held_out() -> Column:
    """Return a predicate selecting a deterministic 20% holdout set for evaluating the classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and near-duplicate count at Jaccard similarity 0.85 on four-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).select("doc_id", "n_shingles", "component_id", "n_links")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with rules trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs,
        fit_quality_rules(docs, read_training_labels(spark, data_dir)),
        threshold=0.3,
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with the 32,000-piece SentencePiece model and flag whether it round-trips losslessly."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, get_tokenizer_path("piece_bpe_32k.model"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by integer inner product, quantizing in steps of 1/256."""
    quantized = F.transform(
        "embedding", lambda component: _floor_as_double(256 * component.cast("double"))
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return exact_top_k(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5, whole_numbers=True
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's position and token id checksum."""
    segments = pack_documents(
        read_table(spark, data_dir, "documents"), load_byte_level_encoder(), window=1024
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def approximate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbors of every 20th embedding by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes from each document and report the removed spans and counts.

    The digest covers the remaining bytes. If a span splits a character, its leftover bytes become U+FFFD in ``text``.
    """
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=400
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
        "spans",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files, read them back, and return each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, load_byte_level_encoder()
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of its runs and collapsed text.

    A run spans at least six words and four periods. Ties for the longest run go to the smallest start, then period.
    """
    with_runs = find_runs(docs.select("doc_id", "text"), min_words=6, min_exponent=4)
    longest = F.get(
        "runs",
        (F.array_position("runs.length", F.array_max("runs.length")) - 1).cast("int"),
    )
    lines = F.transform(
        "runs",
        lambda run: format_template(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return with_runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(longest[name].alias(name) for name in ("start", "length", "period")),
        integer_divide(1000 * longest["length"], longest["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align byte-level and SentencePiece tokens per document and report the frequency of pairs that share an end."""
    docs = read_table(spark, data_dir, "documents")
    aligned = align_tokens(
        docs,
        get_tokenizer_path("byte_bpe_50k.json"),
        get_tokenizer_path("piece_bpe_32k.model"),
        "end",
    )
    digests = aligned.select(
        "doc_id", alignment_digest(F.col("alignment")).alias("digest")
    )
    return add_link_support(digests.select("doc_id", "digest.*")).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    vocab_path = get_tokenizer_path("byte_bpe_50k.json")
    decoded = decode_byte_pairs(
        encode_byte_pairs(read_table(spark, data_dir, "documents"), vocab_path),
        vocab_path,
    )
    return decoded.select(
        "doc_id",
        integer_divide(F.length("ids"), 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _floor_as_double(value: Column) -> Column:
    """Return the floor as a double. Spark's built-in ``floor`` would convert NaN and infinity to finite values."""
    return F.rint(value) - (F.rint(value) > value).cast("double")
