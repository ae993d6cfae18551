"""Document-level statistics that distinguish prose from low-quality text in any space-delimited language."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardloom.llm.arrays import offsets_to_row_indices
from cardloom.llm.words import Words

_CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "stop",
    "comma",
    "symbol",
    "space",
    "line_break",
)

STATISTIC_NAMES = (
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "distinct_triple_share",
)

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 15


def text_statistics(text: Column) -> Column:
    """Return a struct with one double per name in ``STATISTIC_NAMES``. All fields are 0 for null or empty text."""
    return F.arrow_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTIC_NAMES)
    )(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    class_counts = np.array(
        [_count_character_classes(text or "") for text in texts.to_pylist()]
    ).reshape(-1, len(_CHARACTER_CLASSES))
    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    row_indices = offsets_to_row_indices(words.offsets)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(word_counts)) / np.maximum(
            word_counts, 1
        )

    def distinct_shingle_ratio(width: int) -> np.ndarray:
        return np.diff(words.shingle_sets(width)[1]) / np.maximum(
            word_counts - width + 1, 1
        )

    columns = [
        *(class_counts.T / np.maximum(class_counts.sum(axis=1), 1)),
        word_counts.astype(float),
        mean_per_text(words.sizes),
        mean_per_text(words.sizes <= _SHORT_WORD_BYTES),
        mean_per_text(words.sizes >= _LONG_WORD_BYTES),
        distinct_shingle_ratio(1),
        distinct_shingle_ratio(3),
    ]
    return pa.StructArray.from_arrays(columns, STATISTIC_NAMES)


def _count_character_classes(text: str) -> np.ndarray:
    class_ids = _build_character_class_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip"
    )
    return np.bincount(class_ids, minlength=len(_CHARACTER_CLASSES))


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class for the Basic Multilingual Plane.

    Higher code points are clipped to the last entry, so they count as symbols.
    """
    return np.array(
        [
            _CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
            for code_point in range(2**16)
        ]
    )


def _classify_character(character: str) -> str:
    if character.isspace():
        return "line_break" if character == "\n" else "space"
    if unicodedata.category(character)[0] in "LM":
        return "capital" if character.isupper() else "letter"
    return (
        "digit"
        if character.isdigit()
        else {".": "stop", ",": "comma"}.get(character, "symbol")
    )
