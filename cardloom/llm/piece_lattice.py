"""Max-plus (Viterbi) search over piece lattices, vectorized across text spans and advancing one character per step."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    iter_row_ranges,
    concat_ranges,
    run_offsets,
    unpack_binary,
)
from cardloom.llm.piece_model import CODE_POINT_BITS, PieceModel

_CHARS_PER_LATTICE = 2**17


def best_paths(
    model: PieceModel,
    texts: pa.Array,
    borders: np.ndarray | None = None,
    before: np.ndarray | None = None,
) -> RaggedArray:
    """Return the piece ids on the best path through each span of normalized text.

    No piece may start at or after a span's boundary in ``borders``, which defaults to the end of the span. ``before``
    holds the id of the piece preceding each span.
    """
    paths = [
        lattice.paths() for lattice in _build_lattices(model, texts, borders, before)
    ]
    ids, lengths = (
        np.concatenate([np.empty(0, np.int32), *(path[i] for path in paths)])
        for i in range(2)
    )
    return ids, lengths_to_offsets(lengths)


def border_states(
    model: PieceModel, texts: pa.Array, borders: np.ndarray, before: np.ndarray
) -> list[dict[int, float]]:
    """For each span, return a mapping from every reachable boundary state to its best score."""
    return [
        states
        for lattice in _build_lattices(model, texts, borders, before)
        for states in lattice.border_states()
    ]


def encode_boundary_state(model: PieceModel, overhang: int, piece_id: int) -> int:
    """Encode the last piece that starts before a boundary and its overhang past it, in characters, as one integer."""
    return overhang * model.size + piece_id


def _build_lattices(
    model: PieceModel,
    texts: pa.Array,
    borders: np.ndarray | None,
    before: np.ndarray | None,
) -> Iterator["_Lattice"]:
    offsets = lengths_to_offsets(pc.utf8_length(texts.cast(pa.string())).to_numpy())
    borders = np.diff(offsets) if borders is None else borders
    before = np.full(len(texts), model.unknown) if before is None else before
    for first, stop in iter_row_ranges(offsets, _CHARS_PER_LATTICE):
        code_points = np.frombuffer(
            str(unpack_binary(texts[first:stop])[0], "utf-8").encode("utf-32-le"), "<i4"
        )
        yield _Lattice(
            model,
            code_points,
            offsets[first : stop + 1] - offsets[first],
            borders[first:stop],
            before[first:stop],
        )


class _Lattice:
    """Viterbi lattice with a node before each character and after each span, storing its best score and last piece."""

    def __init__(
        self,
        model: PieceModel,
        code_points: np.ndarray,
        offsets: np.ndarray,
        borders: np.ndarray,
        before: np.ndarray,
    ):
        # Terminate each span with a sentinel code point that no piece contains.
        self._model = model
        self._codes = np.insert(code_points, offsets[1:], 2**CODE_POINT_BITS - 1)
        self._offsets = offsets + np.arange(len(offsets))
        start_nodes = self._offsets[:-1]
        self._borders = start_nodes + borders
        self._scores = np.full(len(self._codes), -np.inf)
        self._pieces = np.full(len(self._codes), model.unknown, np.int32)
        self._scores[start_nodes], self._pieces[start_nodes] = 0, before

        ends, piece_ids = map(
            np.concatenate, zip(*self._matches(concat_ranges(start_nodes, borders)))
        )
        steps = concat_ranges(0, np.diff(self._offsets))
        steps = steps.astype(np.min_scalar_type(steps.max()))[ends]
        order = np.argsort(steps, kind="stable")
        ends, piece_ids = ends[order], piece_ids[order]
        for first, stop in pairwise(run_offsets(steps[order]).tolist()):
            self._advance(ends[first:stop], piece_ids[first:stop])

    def _matches(self, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the trie from all starts at once, yielding the ends and ids of matching pieces, shortest first."""
        ends = starts
        trie_nodes = np.zeros(len(starts), np.int64)
        for length, (keys, level_piece_ids) in enumerate(self._model.levels, 1):
            trie_nodes = (
                pc.index_in(trie_nodes << CODE_POINT_BITS | self._codes[ends], keys)
                .fill_null(-1)
                .to_numpy()
            )
            piece_ids = level_piece_ids[trie_nodes]
            ends = ends + 1
            if length == 1:
                piece_ids[piece_ids < 0] = self._model.unknown
            matched = np.flatnonzero(piece_ids >= 0)
            active = np.flatnonzero(trie_nodes >= 0)
            yield ends[matched], piece_ids[matched]
            ends = ends[active]
            trie_nodes = trie_nodes[active].astype(np.int64)
            if not len(ends):
                return

    def _advance(self, ends: np.ndarray, piece_ids: np.ndarray) -> None:
        """Update the best score and last piece at each end node, breaking ties in favor of the longest piece."""
        starts = ends - self._model.lengths[piece_ids]
        scores = self._scores[starts] + self._model.weights[piece_ids]
        if self._model.is_bpe:
            scores[~self._model.may_follow(self._pieces[starts], piece_ids)] = -np.inf
        np.maximum.at(self._scores, ends, scores)
        best = np.flatnonzero(scores == self._scores[ends])
        self._pieces[ends[best]] = piece_ids[best]

    def border_states(self) -> Iterator[dict[int, float]]:
        for boundary, stop in zip(self._borders, self._offsets[1:]):
            candidates = enumerate(
                zip(
                    self._pieces[boundary:stop].tolist(),
                    self._scores[boundary:stop].tolist(),
                )
            )
            yield {
                encode_boundary_state(self._model, overhang, piece_id): score
                for overhang, (piece_id, score) in candidates
                if score > -np.inf
            }

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Backtrace from the end of each span and return the piece ids and the number of ids per span."""
        on_path = np.zeros(len(self._codes), bool)
        start_nodes = self._offsets[:-1]
        nodes = self._offsets[1:] - 1
        while len(active := np.flatnonzero(nodes > start_nodes)):
            start_nodes = start_nodes[active]
            nodes = nodes[active]
            on_path[nodes] = True
            nodes = nodes - self._model.lengths[self._pieces[nodes]]
        nodes = np.flatnonzero(on_path)
        ids = self._pieces[nodes]

        unknown_indices = np.flatnonzero(ids == self._model.unknown)
        if self._model.byte_ids is not None and len(unknown_indices):
            code_points = self._codes[nodes[unknown_indices] - 1]
            counts = np.ones(len(ids), int)
            counts[unknown_indices] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, side="right"
            )
            ids = np.repeat(ids, counts)
            nodes = np.repeat(nodes, counts)
            utf8_bytes = np.frombuffer(
                code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[ids == self._model.unknown] = self._model.byte_ids[utf8_bytes]
        return ids, np.diff(np.searchsorted(nodes, self._offsets))
