"""Executor-side tokenization of long texts: compute each chunk's max-plus transfer matrix, then backtrace its path."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardloom.llm.arrays import (
    RaggedArray,
    to_binary_array,
    to_list_array,
    sliding_byte_view,
    unpack_binary,
)
from cardloom.llm.piece_lattice import best_paths, border_states, encode_boundary_state
from cardloom.llm.piece_model import SPACE_MARK, PieceModel
from cardloom.llm.tokens import WordCache

_WORD_START_PATTERN = f"(?<=[^{SPACE_MARK}])(?={SPACE_MARK})"
_FIRST_WORD_START = re.compile(_WORD_START_PATTERN)
_LAST_WORD_START = re.compile(f".*{_WORD_START_PATTERN}", re.DOTALL)
_SPACE_MARK_BYTES = SPACE_MARK.encode()


class Chunk(NamedTuple):
    """The slice ``context[begin:end]``, with enough overlap on each side to cover pieces that cross its boundaries."""

    context: str
    begin: int
    end: int


class TransferEntry(NamedTuple):
    """A finite transfer matrix entry: the best path from an entry state, stored as its exit state after each chunk."""

    score: float
    entry: int
    exits: list[int]


def max_plus_product(matrices: Sequence[list[TransferEntry]]) -> list[TransferEntry]:
    """Multiply the transfer matrices of consecutive spans. The product is associative, so any grouping is valid."""
    if len(matrices) == 1:
        return matrices[0]
    mid = len(matrices) // 2
    right_by_entry = defaultdict(list)
    best = {}
    for right in max_plus_product(matrices[mid:]):
        right_by_entry[right.entry].append(right)
    for left in max_plus_product(matrices[:mid]):
        for right in right_by_entry[left.exits[-1]]:
            cell = (left.entry, right.exits[-1])
            score = left.score + right.score
            if cell not in best or score > best[cell].score:
                best[cell] = TransferEntry(score, left.entry, left.exits + right.exits)
    return list(best.values())


@lru_cache(maxsize=1)
def load_segmenter(definition: bytes) -> "Segmenter":
    """Load one segmenter per worker process so that its caches are reused across tasks."""
    return Segmenter(PieceModel(definition))


class Segmenter:
    """Viterbi segmenter with a fast path for models whose pieces never cross a word boundary.

    For such models, every path passes through every word boundary, so each distinct word is searched only once. The
    complete words inside a chunk add the same score to every entry of its transfer matrix and can be omitted from it.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.start = encode_boundary_state(model, 0, model.unknown)
        self._words = WordCache(partial(best_paths, model))

    def encode(self, texts: list[str]) -> pa.Array:
        return to_list_array(
            *self._encode_normalized(
                pa.array(map(self.model.normalize, texts), pa.string())
            )
        )

    def chunks(self, text: str, chunk_size: int) -> list[Chunk]:
        text, overlap = self.model.normalize(text), self.model.reach
        return [
            Chunk(
                text[context_start : start + chunk_size + overlap],
                start - context_start,
                min(start + chunk_size, len(text)) - context_start,
            )
            for start in range(0, max(1, len(text)), chunk_size)
            for context_start in [max(0, start - overlap)]
        ]

    def transfer_matrices(self, chunks: list[Chunk]) -> list[list[TransferEntry]]:
        candidates = [
            (
                chunk_idx,
                entry_state,
                self._stretches(chunk, entry_state, len(chunk.context))[0],
            )
            for chunk_idx, chunk in enumerate(chunks)
            for entry_state in self._entries(chunk)
        ]
        boundary_scores = iter(
            border_states(
                self.model,
                *_to_lattice_inputs(
                    [span for *_, spans in candidates for span in spans]
                ),
            )
        )
        matrices = [[] for _ in chunks]
        for chunk_idx, entry_state, spans in candidates:
            # Best score up to the chunk's first complete word; empty if that word is unreachable.
            head_scores = next(boundary_scores).values() if len(spans) == 2 else [0.0]
            exit_scores = next(boundary_scores)
            matrices[chunk_idx] += [
                TransferEntry(head_score + tail_score, entry_state, [exit_state])
                for head_score in head_scores
                for exit_state, tail_score in exit_scores.items()
            ]
        return matrices

    def backtrace(
        self, chunks: list[Chunk], entry_states: list[int], exit_states: list[int]
    ) -> pa.Array:
        """Return the ids of the pieces that start in each chunk, given the chunk's entry and exit states."""
        chunk_splits = [
            self._stretches(
                chunk, entry_state, chunk.end + exit_state // self.model.size
            )
            for chunk, entry_state, exit_state in zip(chunks, entry_states, exit_states)
        ]
        ids, offsets = best_paths(
            self.model,
            *_to_lattice_inputs([span for spans, _ in chunk_splits for span in spans]),
        )
        span_paths = iter(np.split(ids, offsets[1:-1]))
        ids, offsets = self._encode_normalized(
            pa.array([words for _, words in chunk_splits], pa.string())
        )
        paths = [
            np.concatenate(
                [next(span_paths), interior_ids, *(next(span_paths) for _ in spans[1:])]
            )
            for (spans, _), interior_ids in zip(
                chunk_splits, np.split(ids, offsets[1:-1])
            )
        ]
        return pa.array(paths, pa.list_(pa.int32()))

    def _entries(self, chunk: Chunk) -> list[int]:
        """Return all possible entry states of a chunk."""
        context, begin, _ = chunk
        spans = (
            (start, stop)
            for start in range(begin)
            for stop in range(begin, start + self.model.reach + 1)
        )
        pieces = (
            (stop - begin, self.model.ids.get(context[start:stop]))
            for start, stop in spans
            if stop <= len(context)
        )
        return [
            self.start,
            *(
                encode_boundary_state(self.model, overhang, piece_id)
                for overhang, piece_id in pieces
                if piece_id is not None
            ),
        ]

    def _stretches(
        self, chunk: Chunk, entry_state: int, stop: int
    ) -> tuple[list[tuple[str, int, int]], str]:
        """Return the spans to search, as (text, boundary, previous piece id), and the complete words between them."""
        context, begin, end = chunk
        overhang, prev_id = divmod(entry_state, self.model.size)
        start = begin + overhang
        word_match = self.model.splits_at_spaces and _FIRST_WORD_START.search(
            context, start, end
        )
        if not word_match:
            return [(context[start:stop], end - start, prev_id)], ""
        first_word_start = word_match.start()
        last_word_start = _LAST_WORD_START.match(context, start, end).end()
        head = (context[start:first_word_start], first_word_start - start, prev_id)
        tail = (
            context[last_word_start:stop],
            end - last_word_start,
            self.model.unknown,
        )
        return [head, tail], context[first_word_start:last_word_start]

    def _encode_normalized(self, texts: pa.Array) -> RaggedArray:
        data, text_offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.model.splits_at_spaces:
            space_positions = np.flatnonzero(data == _SPACE_MARK_BYTES[0])
            space_positions = space_positions[
                sliding_byte_view(data, ">u4")[space_positions] >> 8
                == int.from_bytes(_SPACE_MARK_BYTES)
            ]
            is_boundary[
                space_positions[
                    np.diff(space_positions, prepend=0) != len(_SPACE_MARK_BYTES)
                ]
            ] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = self._words(to_binary_array(data, boundaries))
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]


def _to_lattice_inputs(
    spans: list[tuple[str, int, int]],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    texts, boundaries, prev_ids = zip(*spans)
    return pa.array(texts, pa.string()), np.array(boundaries), np.array(prev_ids)
