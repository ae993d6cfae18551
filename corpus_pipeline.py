"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but the last preserve
their input columns. Documents are materialized as Parquet in shared storage between stages, so losing an executor
never requires recomputing more than one stage.

Only the quality stage filters null or empty text; later stages pass it through. Null IDs also pass through. Rows with
the same ID and text are deduplicated in the near-duplicate stage. Other columns are preserved regardless of their
names. Very long texts are never truncated, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.llm.documents import restore_doc_columns
from cardloom.llm.jaccard_join import drop_near_duplicates
from cardloom.llm.line_dedup import dedup_lines
from cardloom.llm.packing import pack_documents
from cardloom.llm.quality import fit_quality_rules, score_quality
from cardloom.llm.queries import (
    load_byte_level_encoder,
    read_table,
    read_training_labels,
)
from cardloom.llm.repeated_passages import remove_repeats
from cardloom.workspace import staged

# Low enough to detect a passage of fifty short words.
REPEATED_PASSAGE_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit quality rules on ``labels`` and drop the documents they reject."""
    model = fit_quality_rules(docs, read_training_labels(spark, sf_dir))
    return restore_doc_columns(
        score_quality(_pack_metadata_columns(docs), model).filter("predicted = 1"),
        text=F.col("text"),
    )


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence. Drop documents that become blank."""
    return _replace_text(dedup_lines(_pack_metadata_columns(docs)), F.col("text"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that still occurs more than once. Drop documents that become blank."""
    cleaned_docs = remove_repeats(
        _pack_metadata_columns(docs), REPEATED_PASSAGE_BYTES, whole_characters=True
    )
    return _replace_text(
        cleaned_docs, F.when(F.isnotnull("text"), F.col("kept").cast("string"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. Return each segment with its token IDs and their CRC32 checksum."""
    return pack_documents(docs, load_byte_level_encoder(), window=1024).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_copied_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _pack_metadata_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except the text into a ``row`` struct so that operator output columns cannot overwrite them."""
    metadata = F.struct("*").withField("text", F.lit(""))
    return docs.select(
        "doc_id",
        "text",
        metadata.alias("row"),
        _has_words(F.col("text")).alias("had_words"),
    )


def _replace_text(df: DataFrame, text: Column) -> DataFrame:
    # The explode stops Spark from evaluating the text expression twice, for the filter and for the projection.
    df = df.select("row", "had_words", F.explode(F.array(text)).alias("text"))
    filtered_df = df.filter(_has_words(F.col("text")) | ~F.col("had_words"))
    length_cols = (
        {"n_chars": F.length("text").cast("long")}
        if "n_chars" in df.schema["row"].dataType.names
        else {}
    )
    return restore_doc_columns(filtered_df, text=F.col("text"), **length_cols)


def _has_words(text: Column) -> Column:
    return F.ifnull(F.btrim(text, F.lit(" \t\n\v\f\r")) != "", F.lit(False))
