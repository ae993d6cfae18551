"""Tokenize a batch of texts with two tokenizers and link their tokens using incidence matrix products.

With one row per token and one column per byte on each side, ``A @ B.T`` gives the byte overlap of each token pair. A
group ends where two overlapping tokens end at the same byte. With one column per group instead, the product pairs all
tokens within a group.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cardloom.llm.arrays import (
    RaggedArray,
    to_binary_array,
    to_list_array,
    iter_row_ranges,
    unpack_binary,
    unpack_list,
)
from cardloom.llm.byte_pairs import BytePairCodec, load_codec
from cardloom.llm.csr import Csr
from cardloom.llm.piece_model import SPACE_MARK
from cardloom.llm.tokens import WordCache

LinkKind = Literal["overlap", "group", "end"]

ALIGNMENT_SCHEMA = """
    a_ids array<int>, b_ids array<int>, groups array<struct<a: int, b: int>>, links array<struct<a: int, b: int>>,
    id_pairs binary"""

# Matrices covering this many bytes of text fit in the CPU cache.
_BYTES_PER_PRODUCT = 2**16
# A worker holds two tokenizers, so each uses smaller batches and a smaller cache than it would alone.
_BYTES_PER_ENCODING = 2**21
_CACHED_WORDS = 200_000


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch. ``offsets`` delimits the texts in ``ids``, and ``byte_offsets`` the tokens in ``data``."""

    ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    byte_offsets: np.ndarray

    @classmethod
    def of(cls, id_lists: pa.Array, labels: pa.Array) -> "Tokens":
        ids, offsets = unpack_list(id_lists)
        return cls(ids, offsets, *unpack_binary(labels.take(ids)))

    def spell(self, texts: pa.Array) -> pa.Array:
        """Return whether each text's tokens decode to exactly its original bytes."""
        return pc.equal(
            to_binary_array(self.data, self.byte_offsets[self.offsets]), texts
        )


class PieceEncoder:
    """A SentencePiece encoder with a word cache. Input texts must already include their leading space."""

    def __init__(self, definition: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=definition)
        if not processor.normalize("a").startswith(SPACE_MARK):
            raise ValueError("the model must put a space before each text")
        piece_ids = list(range(len(processor)))
        pieces = processor.id_to_piece(piece_ids)
        self.labels = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece, is_byte in zip(pieces, processor.is_byte(piece_ids))
        )
        self._splits_at_spaces = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )
        self._cache = WordCache(self._encode_words, _CACHED_WORDS)

    def encode(self, texts: pa.Array) -> RaggedArray:
        data, text_offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_boundary[text_offsets] = True
        if self._splits_at_spaces:
            is_boundary[1:-1] |= is_space[1:] & ~is_space[:-1] & ~is_boundary[2:]
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = self._cache(to_binary_array(data, boundaries))
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        stripped_words = [
            word[1:] for word in words.cast(pa.string()).to_numpy(zero_copy_only=False)
        ]
        return unpack_list(
            pa.array(
                self._processor.encode(stripped_words, num_threads=1),
                pa.list_(pa.int32()),
            )
        )


@lru_cache(maxsize=1)
def load_piece_encoder(definition: bytes) -> PieceEncoder:
    """Load the encoder once per worker process so that its word cache is reused across tasks."""
    return PieceEncoder(definition)


def align_texts(
    texts: pa.Array, a_definition: str, b_definition: bytes, link_kind: LinkKind
) -> Iterator[pa.Array]:
    """Yield a batch's alignments as ``ALIGNMENT_SCHEMA``, in chunks because they are ten times the size of the text."""
    codec = load_codec(a_definition, _CACHED_WORDS)
    piece_encoder = load_piece_encoder(b_definition)
    for start, stop in iter_row_ranges(unpack_binary(texts)[1], _BYTES_PER_ENCODING):
        yield from _align_batch(
            texts[start:stop].cast(pa.binary()), codec, piece_encoder, link_kind
        )
    pa.default_memory_pool().release_unused()


def _align_batch(
    texts: pa.Array,
    codec: BytePairCodec,
    piece_encoder: PieceEncoder,
    link_kind: LinkKind,
) -> Iterator[pa.Array]:
    prefixed_texts = pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, b" ")
    )
    a_id_lists = to_list_array(*codec.encode(prefixed_texts, find_added_tokens=False))
    b_id_lists = to_list_array(*piece_encoder.encode(prefixed_texts))

    def align_chunk(chunk: slice) -> pa.Array:
        sides = (a_id_lists[chunk], codec.labels), (
            b_id_lists[chunk],
            piece_encoder.labels,
        )
        a, b = (Tokens.of(id_lists, labels) for id_lists, labels in sides)
        is_lossless = pc.and_(
            a.spell(prefixed_texts[chunk]), b.spell(prefixed_texts[chunk])
        )
        if is_lossless.false_count:
            a, b = (
                Tokens.of(pc.if_else(is_lossless, id_lists, None), labels)
                for id_lists, labels in sides
            )
        return _build_alignment(a, b, link_kind)

    return (
        align_chunk(slice(*row_range))
        for row_range in iter_row_ranges(
            unpack_binary(prefixed_texts)[1], _BYTES_PER_PRODUCT
        )
    )


@lru_cache
def group_speller(id_bits: int) -> Callable[[pa.Array], pa.Array]:
    """Return a function that serializes each alignment's groups as ``a1,a2|b1;a3|b2,b3``, using decimal ids."""
    id_sep, side_sep, group_sep, no_sep = range(4)
    id_strings = pa.array(np.arange(2**id_bits)).cast(pa.string())
    suffixed_ids = pa.concat_arrays(
        [
            pc.binary_join_element_wise(id_strings, separator, "")
            for separator in (",", "|", ";", "")
        ]
    )

    def serialize_groups(alignments: pa.Array) -> pa.Array:
        (a_ids, a_offsets), (b_ids, b_offsets) = (
            unpack_list(alignments.field(name)) for name in ("a_ids", "b_ids")
        )
        groups = alignments.field("groups").flatten()
        group_counts = alignments.field("groups").value_lengths().to_numpy()
        a_ends, b_ends = (
            np.append(
                0,
                groups.field(side).to_numpy()
                + 1
                + np.repeat(offsets[:-1], group_counts),
            )
            for side, offsets in (("a", a_offsets), ("b", b_offsets))
        )
        ids = np.empty(len(a_ids) + len(b_ids), np.int32)
        separators = np.full(len(a_ids) + len(b_ids), id_sep, np.int32)
        ids[np.arange(len(a_ids)) + np.repeat(b_ends[:-1], np.diff(a_ends))] = a_ids
        ids[np.arange(len(b_ids)) + np.repeat(a_ends[1:], np.diff(b_ends))] = b_ids
        offsets = a_offsets + b_offsets
        separators[a_ends[1:] + b_ends[:-1] - 1] = side_sep
        separators[a_ends[1:] + b_ends[1:] - 1] = group_sep
        separators[offsets[offsets > 0] - 1] = no_sep
        data, id_offsets = unpack_binary(
            suffixed_ids.take(separators * len(id_strings) + ids)
        )
        return to_binary_array(data, id_offsets[offsets])

    return serialize_groups


def _build_alignment(a: Tokens, b: Tokens, link_kind: LinkKind) -> pa.Array:
    """Align all texts at once. Both sides cover the same bytes, so each can use one block-diagonal matrix."""
    overlaps = Csr.of_spans(a.byte_offsets) @ Csr.of_spans(b.byte_offsets).transposed
    links = overlaps.rows, overlaps.columns
    is_group_end = a.byte_offsets[1:][links[0]] == b.byte_offsets[1:][links[1]]
    group_ends = links[0][is_group_end], links[1][is_group_end]
    if link_kind == "end":
        links = group_ends
    elif link_kind == "group":
        a_membership, b_membership = (
            Csr.of_spans(np.append(0, last_indices + 1)) for last_indices in group_ends
        )
        same_group = a_membership.transposed @ b_membership
        links = same_group.rows, same_group.columns

    def split_by_text(a_indices: np.ndarray, b_indices: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(a_indices, a.offsets)
        local_indices = [
            (indices - np.repeat(side.offsets[:-1], np.diff(offsets))).astype(np.int32)
            for indices, side in ((a_indices, a), (b_indices, b))
        ]
        return to_list_array(
            pa.StructArray.from_arrays(local_indices, ["a", "b"]), offsets
        )

    id_pairs = np.column_stack([a.ids[links[0]], b.ids[links[1]]]).astype("<u4").ravel()
    fields = {
        "a_ids": to_list_array(a.ids, a.offsets),
        "b_ids": to_list_array(b.ids, b.offsets),
        "groups": split_by_text(*group_ends),
        "links": split_by_text(*links),
        "id_pairs": to_binary_array(id_pairs, 2 * np.searchsorted(links[0], a.offsets)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
