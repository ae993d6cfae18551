"""Encode batches of texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from cardloom.llm.arrays import (
    RaggedArray,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    unpack_binary,
    unpack_list,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

CACHED_WORDS, _CACHED_WORD_BYTES = 600_000, 48
# Exponential decay factor applied to cached word frequencies after each batch.
_CACHE_DECAY = 0.95
_WORDS_PER_CALL = 256

# UTF-8 lead bytes of all non-ASCII whitespace, from U+0085 to U+3000.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Words the byte-level pre-tokenizer never splits: an optional space followed by Latin, Greek or Cyrillic letters.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]+$"


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)


@dataclass(frozen=True)
class TextEncoder:
    """A serializable tokenizer that is shipped to tasks, so only the driver needs the vocabulary file.

    Appends ``end_id`` to every text and adds no other special tokens.
    """

    definition: str = field(repr=False)
    largest_id: int
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int = 0) -> "TextEncoder":
        definition = Path(path).read_text(encoding="utf-8")
        return cls(
            definition,
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()),
            end_id,
        )

    def __call__(self, texts: pa.Array) -> RaggedArray:
        ids, offsets = _get_batch_encoder(self.definition)(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class WordCache:
    """A bounded LFU cache that encodes each distinct word once and retains the most frequent words across batches."""

    def __init__(
        self, encode: Callable[[pa.Array], RaggedArray], capacity: int = CACHED_WORDS
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0)

    def __call__(self, words: pa.Array) -> RaggedArray:
        num_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        word_indices = dict_encoded.indices[num_cached:]
        ids = pa.concat_arrays(
            [
                self._ids,
                to_list_array(*self._encode(dict_encoded.dictionary[num_cached:])),
            ]
        )
        frequencies = np.bincount(word_indices, minlength=len(ids)).astype(np.float32)
        frequencies[:num_cached] += self._uses
        keep_indices = np.flatnonzero(
            pc.binary_length(dict_encoded.dictionary).to_numpy() <= _CACHED_WORD_BYTES
        )
        if len(keep_indices) > self._capacity:
            keep_indices = np.sort(
                keep_indices[
                    np.argpartition(-frequencies[keep_indices], self._capacity)[
                        : self._capacity
                    ]
                ]
            )
        self._words, self._ids, self._uses = (
            dict_encoded.dictionary.take(keep_indices),
            ids.take(keep_indices),
            frequencies[keep_indices] * _CACHE_DECAY,
        )
        return unpack_list(ids.take(word_indices))


@lru_cache(maxsize=1)
def _get_batch_encoder(definition: str) -> Callable[[pa.Array], RaggedArray]:
    """Build the encoder once per worker process so that its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return (
        _make_word_level_encoder(tokenizer)
        if _splits_at_spaces(tokenizer)
        else _make_text_level_encoder(tokenizer)
    )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE whose tokens never cross a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or any(map(str.isspace, token.content))
            for token in added_tokens
        )
    )


def _make_text_level_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], RaggedArray]:
    def encode(texts: pa.Array) -> RaggedArray:
        id_lists = (
            tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return unpack_list(pa.array(id_lists, pa.list_(pa.int32())))

    return encode


def _make_word_level_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], RaggedArray]:
    added_tokens = {
        token_id: token.content
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    lengths_by_id = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths_by_id |= {
        token_id: len(content.encode()) for token_id, content in added_tokens.items()
    }
    token_byte_lengths = np.array(
        [lengths_by_id.get(token_id, 0) for token_id in range(max(lengths_by_id) + 1)]
    )
    is_punctuation = punctuation_byte_mask(but="".join(added_tokens.values()))

    def encode_words(words: pa.Array) -> RaggedArray:
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        parts = _encode_plain_words(
            tokenizer, words.filter(is_plain)
        ), _encode_with_pretokenizer(
            tokenizer, token_byte_lengths, words.filter(~is_plain)
        )
        original_order = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return unpack_list(
            pa.concat_arrays([to_list_array(*part) for part in parts]).take(
                original_order
            )
        )

    cache = WordCache(encode_words)

    def encode(texts: pa.Array) -> RaggedArray:
        data, text_offsets = unpack_binary(texts)
        boundaries = find_word_boundaries(data, text_offsets, is_punctuation)
        ids, word_offsets = cache(to_binary_array(data, boundaries))
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    return encode


def _encode_plain_words(tokenizer: Tokenizer, words: pa.Array) -> RaggedArray:
    """Encode words that need no pre-tokenization by calling the model directly, which takes a third of the time."""
    data, offsets = unpack_binary(words)
    byte_level_text = byte_to_unicode_table()[data].tobytes().decode("utf-16-le")
    tokenize = tokenizer.model.tokenize
    ids = []
    id_offsets = [0]
    for start, stop in pairwise(offsets.tolist()):
        ids += [token.id for token in tokenize(byte_level_text[start:stop])]
        id_offsets.append(len(ids))
    return np.array(ids, np.int32), np.array(id_offsets)


def _encode_with_pretokenizer(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, words: pa.Array
) -> RaggedArray:
    """Encode arbitrary words with the full tokenizer pipeline, recovering word offsets from token byte lengths."""
    encodings = (
        tokenizer.encode_batch_fast(
            [word_batch], is_pretokenized=True, add_special_tokens=False
        )[0].ids
        for word_batch in batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
    )
    ids = np.fromiter(chain.from_iterable(encodings), np.int32)
    return ids, np.searchsorted(
        lengths_to_offsets(token_byte_lengths[ids]), unpack_binary(words)[1]
    )


def byte_to_unicode_table() -> np.ndarray:
    """Map each byte to its vocabulary code point: printable bytes to themselves, the rest to U+0100 onward."""
    is_printable = np.isin(
        np.arange(256), list(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    )
    return np.where(
        is_printable, np.arange(256), 0xFF + (~is_printable).cumsum()
    ).astype("<u2")


def punctuation_byte_mask(but: str = "") -> np.ndarray:
    """Return a mask over all byte values that selects ASCII punctuation, excluding the characters in ``but``."""
    return np.isin(
        np.arange(256), [ord(char) for char in string.punctuation if char not in but]
    )


def find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which the byte-level pre-tokenizer is guaranteed to split.

    Besides text boundaries, these are a space or line feed after visible ASCII, a space before non-whitespace, and
    punctuation after an ASCII letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    candidates = np.flatnonzero(~is_letter[1:-1] & (data[1:-1] < 0x80)) + 1
    prev_byte = data[candidates - 1]
    curr_byte = data[candidates]
    next_byte = data[candidates + 1]
    ends_word = (
        ((curr_byte == 0x20) | (curr_byte == 0x0A))
        & (prev_byte > 0x20)
        & (prev_byte < 0x7F)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    starts_word = (
        (curr_byte == 0x20)
        & (next_byte > 0x20)
        & ~np.isin(next_byte, _UNICODE_SPACE_LEAD_BYTES, kind="sort")
        & ~is_boundary[candidates + 1]
    )
    is_boundary[
        candidates[
            ends_word
            | starts_word
            | (is_punctuation[curr_byte] & is_letter[candidates - 1])
        ]
    ] = True
    return np.flatnonzero(is_boundary)
