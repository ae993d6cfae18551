"""Vectorized hashing of words and word shingles in a batch of texts, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardloom.llm.arrays import lengths_to_offsets, sliding_byte_view, unpack_binary

_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """The hashed words of a batch of texts, split on ASCII whitespace with ASCII letters lowercased."""

    hashes: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, text_offsets = unpack_binary(pc.ascii_lower(texts))
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        sizes = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(
            _hash_words(data, starts, sizes),
            sizes,
            np.searchsorted(starts, text_offsets),
        )

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated hashes of ``width`` consecutive words, as values and offsets.

        A text with fewer than ``width`` words has a single shingle covering all of them. A text with no words has none.
        """
        word_counts = np.diff(self.offsets)
        shingles = self.hashes.copy()
        for step in range(1, width):
            short_text_starts = self.offsets[:-1][
                (word_counts > 0) & (word_counts <= step)
            ]
            short_text_hashes = shingles[short_text_starts]
            shingles[:-step] = splitmix64_mix(
                splitmix64_mix(shingles[:-step]) + self.hashes[step:]
            )
            shingles[short_text_starts] = short_text_hashes

        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        sorted_shingles = [
            np.sort(shingles[start : start + count])
            for start, count in zip(self.offsets.tolist(), shingle_counts.tolist())
        ]
        values = np.concatenate([shingles[:0], *sorted_shingles])
        offsets = lengths_to_offsets(shingle_counts)
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[offsets] = True
        return values[is_first_occurrence[:-1]], offsets - np.searchsorted(
            np.flatnonzero(~is_first_occurrence), offsets
        )


def _hash_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash all words in vectorized 8-byte steps. Long words are rare and are hashed individually with xxHash."""
    uint64_view = sliding_byte_view(data, "<u8")
    seeds = sizes.astype(np.uint64) * 0x9E3779B97F4A7C15
    hashes = splitmix64_mix(
        seeds ^ uint64_view[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]
    )
    pending = np.flatnonzero(sizes > 8)
    for byte_offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - byte_offset
        hashes[pending] = splitmix64_mix(
            hashes[pending]
            ^ uint64_view[starts[pending] + byte_offset]
            & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        pending = pending[remaining_bytes > 8]
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : starts[word_index] + sizes[word_index]]
        )
    return hashes
