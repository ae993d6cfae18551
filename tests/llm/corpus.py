"""Small synthetic corpora and reference implementations for testing the operators."""

import hashlib
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é 🌙\0 梦\r\n\n  two  spaces   it's <|endoftext|> 1.5 ",
]

# Text fragments on which tokenizers are likely to differ.
FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0\u2003\u3000aZéŕσя×1.|<€🌙'",
    "'s",
    " the",
    "<|endoftext|>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "doc_no",
    "text_hash",
    "score",
    "removed",
    "found",
    "kept",
    "cut",
    "ids",
    "is_first",
    "number",
    "a.b",
]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus one column per name in ``CONFLICTING_COLUMN_NAMES``."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(2)
    return df.select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def components(sets: Sequence[set], threshold_pct: int) -> tuple[list[int], list[int]]:
    """Cluster sets by all-pairs Jaccard similarity. Return each set's component ID (minimum index) and degree."""
    adjacency = [
        [
            index
            for index, right in enumerate(sets)
            if left and 100 * len(left & right) >= threshold_pct * len(left | right)
        ]
        for left in sets
    ]
    labels = list(range(len(sets)))
    while labels != (
        updated := [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ):
        labels = updated
    return labels, [max(0, len(neighbors) - 1) for neighbors in adjacency]


def listed(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def write_documents_table(
    spark: SparkSession, data_dir: Path, rows: Iterable[tuple[int | None, str | None]]
) -> str:
    """Write the rows as the ``documents`` Parquet table and return the data directory."""
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def load_sample_texts() -> list[str]:
    return pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()
