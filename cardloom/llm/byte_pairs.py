"""Byte-level BPE encoding and decoding of documents, using the automaton in ``merge_automaton``.

Encoding is map-only and needs no shuffle. Each worker compiles the automaton once, runs it once per distinct word in
a batch, and keeps a bounded cache of frequent words. Only the pre-tokenizer of the ``tokenizers`` library is used, so
that characters are classified as letters and digits exactly as in that library.
"""

import json
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from cardloom.llm.arrays import RaggedArray, to_binary_array, unpack_binary
from cardloom.llm.documents import sanitize_text
from cardloom.llm.merge_automaton import MergeAutomaton
from cardloom.llm.tokens import (
    CACHED_WORDS,
    PLAIN_WORD_PATTERN,
    WordCache,
    byte_to_unicode_table,
    punctuation_byte_mask,
    find_word_boundaries,
)
from cardloom.workspace import prepare_workers


def encode_byte_pairs(
    docs: DataFrame, vocabulary_file: str | Path, find_added_tokens: bool = True
) -> DataFrame:
    """Tokenize ``text`` and add the token ids as ``ids``, a binary column of little-endian uint32 values.

    The ids match the output of the ``tokenizers`` library for the same file without adding special tokens, padding or
    truncating. If ``find_added_tokens`` is true, a string such as ``<|endoftext|>`` is encoded as its added token.

    Null or empty text produces no ids, and invalid UTF-8 is treated as U+FFFD. Very long texts and words are encoded
    in full, in linear time. All rows, including duplicates, and all other columns are preserved. Empty input returns
    no rows. An existing ``ids`` column is replaced.
    """
    definition = _prepare_tokenizer_for_workers(docs, vocabulary_file)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return to_binary_array(*load_codec(definition).encode(texts, find_added_tokens))

    return docs.withColumn("ids", encode(sanitize_text()))


def decode_byte_pairs(
    encoded_docs: DataFrame, vocabulary_file: str | Path
) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``text`` column. An existing ``text`` column is replaced.

    Null or empty ids decode to an empty string. Out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. Rows of any length are otherwise unchanged, and empty input returns no rows.
    """
    definition = _prepare_tokenizer_for_workers(encoded_docs, vocabulary_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        decoded_bytes = load_codec(definition).decode(*unpack_binary(ids, "<u4"))
        return pa.array(
            [text.decode(errors="replace") for text in decoded_bytes.to_pylist()],
            pa.string(),
        )

    return encoded_docs.withColumn("text", decode("ids"))


def read_tokenizer_json(vocabulary_file: str | Path) -> str:
    """Read a ``tokenizers`` JSON file and validate that it is a plain byte-level BPE, as the automaton requires."""
    definition = Path(vocabulary_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{vocabulary_file} is not a plain byte-level BPE")
    return definition


class BytePairCodec:
    """Encodes and decodes batches of texts inside a task."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._splitter = ByteLevel(add_prefix_space=False)
        self._bytes = {
            code_point: byte
            for byte, code_point in enumerate(byte_to_unicode_table().tolist())
        }

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        token_bytes = [b""] * (max([*vocab.values(), *self._added.values()]) + 1)
        for token in vocab.keys() & {*map(chr, self._bytes), *map("".join, merges)}:
            token_bytes[vocab[token]] = self._unspelled(token)
        self.automaton = MergeAutomaton(
            token_bytes,
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merges
            ],
        )
        added_by_id = {token_id: content for content, token_id in self._added.items()}
        # The trailing empty entry is the fallback for all ids beyond the vocabulary.
        self.labels = pa.array(
            [
                *(
                    added_by_id.get(token_id, content)
                    for token_id, content in enumerate(token_bytes)
                ),
                b"",
            ]
        )
        self._cache = WordCache(self._encode_words, cached_words)

    def encode(self, texts: pa.Array, find_added_tokens: bool = True) -> RaggedArray:
        data, text_offsets = unpack_binary(texts)
        starts, stops, added_ids = (
            self._find_added(data, text_offsets)
            if find_added_tokens
            else np.empty((3, 0), int)
        )
        boundaries = find_word_boundaries(
            data, np.concatenate([text_offsets, starts, stops]), punctuation_byte_mask()
        )
        words = to_binary_array(data, boundaries)
        word_starts = boundaries[:-1]
        if len(added_ids):
            is_regular_word = np.searchsorted(
                starts, word_starts, "right"
            ) == np.searchsorted(stops, word_starts, "right")
            words = words.filter(is_regular_word)
            word_starts = word_starts[is_regular_word]
        ids, word_offsets = self._cache(words)
        offsets = word_offsets[
            np.searchsorted(word_starts, text_offsets)
        ] + np.searchsorted(starts, text_offsets)
        return (
            np.insert(
                ids, word_offsets[np.searchsorted(word_starts, starts)], added_ids
            ),
            offsets,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of token ids to bytes."""
        data, token_offsets = unpack_binary(
            self.labels.take(np.minimum(ids, len(self.labels) - 1))
        )
        return to_binary_array(data, token_offsets[offsets])

    def _find_added(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offsets, stop offsets and ids of added tokens, using leftmost-longest matching."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        )
        text_spans = pairwise(text_offsets.tolist()) if self._added else []
        match_spans = (
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        )
        matches = [
            (start, stop, self._added[data[start:stop].tobytes()])
            for start, stop in match_spans
        ]
        return np.array(matches, int).reshape(-1, 3).T

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        encode_word = self.automaton.path
        pre_tokenize = self._splitter.pre_tokenize_str
        ids = []
        offsets = [0]
        is_plain = pc.match_substring_regex(words.cast(pa.string()), PLAIN_WORD_PATTERN)
        for word, is_single_piece in zip(
            *(column.to_numpy(zero_copy_only=False) for column in (words, is_plain))
        ):
            if is_single_piece:
                ids += encode_word(word)
            else:
                for piece, _ in pre_tokenize(word.decode()):
                    ids += encode_word(self._unspelled(piece))
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)

    def _unspelled(self, token: str) -> bytes:
        return token.translate(self._bytes).encode("latin-1")


@lru_cache(maxsize=1)
def load_codec(definition: str, cached_words: int = CACHED_WORDS) -> BytePairCodec:
    """Return a codec cached per worker process, so that its automaton and word cache are reused across tasks."""
    return BytePairCodec(definition, cached_words)


def _prepare_tokenizer_for_workers(df: DataFrame, vocabulary_file: str | Path) -> str:
    prepare_workers(df.sparkSession)
    return read_tokenizer_json(vocabulary_file)
