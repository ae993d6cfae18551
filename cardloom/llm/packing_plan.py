"""Compute a sequence packing plan from a histogram of piece lengths.

Implements non-negative least squares histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). Runtime and plan size depend on the window size, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cardloom.llm.arrays import lengths_to_offsets

# Lengths are rounded up into this many buckets to keep the linear system small for any window size.
_LENGTH_CLASSES = 256

# The piece lengths packed into one sequence, and the number of sequences that use this pattern.
PackingPattern = tuple[list[int], int]


@dataclass(frozen=True)
class PackingPlan:
    """Runs of equal-length pieces, each laid out at a fixed stride across the concatenated sequences."""

    pieces_before: np.ndarray
    first_pieces: np.ndarray
    first_positions: np.ndarray
    strides: np.ndarray

    def positions(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each piece's start position, given its length and zero-based rank among pieces of that length."""
        piece_indices = self.pieces_before[lengths] + ranks
        run_indices = (
            np.searchsorted(self.first_pieces, piece_indices, side="right") - 1
        )
        return (
            self.first_positions[run_indices]
            + (piece_indices - self.first_pieces[run_indices])
            * self.strides[run_indices]
        )


def plan_packing(histogram: np.ndarray, max_padding: int) -> PackingPlan:
    """Pack ``histogram[n]`` pieces of each length ``n`` into sequences of ``len(histogram) - 1`` tokens.

    Least squares packs most pieces, and a greedy pass handles those left over from rounding. Patterns that would need
    more than ``max_padding`` padding tokens are discarded; their pieces are concatenated after all the others and may
    cross sequence boundaries.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    patterns = [
        _consume_pattern([window], remaining),
        *least_squares_patterns(remaining),
        *_greedy_patterns(remaining),
    ]

    pieces_before = lengths_to_offsets(histogram)
    next_piece = pieces_before[:-1].copy()
    position = 0
    runs = []
    for lengths, repeats in patterns:
        if repeats and window - sum(lengths) <= max_padding:
            for length, offset in zip(lengths, lengths_to_offsets(lengths)):
                runs.append((next_piece[length], position + offset, window))
                next_piece[length] += repeats
            position += repeats * window
    unassigned_counts = pieces_before[1:] - next_piece
    for length in np.flatnonzero(unassigned_counts)[::-1]:
        runs.append((next_piece[length], position, length))
        position += length * unassigned_counts[length]
    return PackingPlan(
        pieces_before, *np.array(sorted(runs), np.int64).reshape(-1, 3).T
    )


def least_squares_patterns(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Yield patterns of up to three pieces, fitted to the histogram by NNLS. Decrements ``remaining`` in place."""
    window = len(remaining) - 1
    num_buckets = min(window, _LENGTH_CLASSES)
    length_to_bucket = -(-np.arange(window + 1) * num_buckets // window)
    bucket_lengths = [
        np.flatnonzero(length_to_bucket == bucket)[::-1].tolist()
        for bucket in range(num_buckets + 1)
    ]
    candidates = np.array(
        [
            (num_buckets - second - third, second, third)
            for third in range(num_buckets // 3 + 1)
            for second in range(third, (num_buckets - third) // 2 + 1)
        ]
    )
    packing_matrix = np.zeros((num_buckets + 1, len(candidates)))
    np.add.at(packing_matrix, (candidates.T, np.arange(len(candidates))), 1)
    solution = non_negative_least_squares(
        packing_matrix[1:], np.bincount(length_to_bucket, remaining)[1:]
    )

    for idx in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        repeats_needed = round(solution[idx])
        while repeats_needed and (
            lengths := _pick_available_lengths(
                [bucket_lengths[bucket] for bucket in candidates[idx] if bucket],
                remaining,
            )
        ):
            _, repeats = _consume_pattern(lengths, remaining, repeats_needed)
            repeats_needed -= repeats
            yield lengths, repeats


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve NNLS with the Lawson-Hanson active-set method. At most ``len(matrix)`` weights are positive."""
    columns = np.ascontiguousarray(matrix.T)
    tolerance = 1e-9 * max(1, np.abs(target).max())
    active, weights = np.empty(0, int), np.empty(0)
    for _ in range(10 * len(target)):
        neg_gradient = columns @ (target - weights @ columns[active])
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        weights = np.append(weights, 0)
        while True:
            basis = columns[active]
            unconstrained = np.linalg.solve(basis @ basis.T, basis @ target)
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                break
            steps = weights[negative] / (weights[negative] - unconstrained[negative])
            leaving = negative[steps.argmin()]
            active = np.delete(active, leaving)
            weights = np.delete(
                weights + steps.min() * (unconstrained - weights), leaving
            )
        weights = unconstrained
    solution = np.zeros(len(columns))
    solution[active] = weights
    return solution


def _pick_available_lengths(
    buckets: list[list[int]], remaining: np.ndarray
) -> list[int] | None:
    """Return the first length in each bucket that still has a piece available, or None if a bucket is exhausted."""
    lengths = []
    for bucket in buckets:
        length = next(
            (length for length in bucket if remaining[length] > lengths.count(length)),
            None,
        )
        if length is None:
            return None
        lengths.append(length)
    return lengths


def _greedy_patterns(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Yield patterns built from the longest pieces that fit, repeating each as often as ``remaining`` allows."""
    while remaining.any():
        lengths, capacity = [], len(remaining) - 1
        candidates = np.flatnonzero(remaining)
        while len(candidates):
            length = int(candidates[-1])
            count = min(int(remaining[length]), capacity // length)
            lengths += [length] * count
            capacity -= length * count
            candidates = candidates[
                : np.searchsorted(candidates, min(capacity, length - 1), side="right")
            ]
        yield _consume_pattern(lengths, remaining)


def _consume_pattern(
    lengths: list[int], remaining: np.ndarray, max_repeats: float = np.inf
) -> PackingPattern:
    """Repeat a pattern as often as possible, up to ``max_repeats``, and subtract its pieces from ``remaining``."""
    length_counts = Counter(lengths)
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in length_counts.items()),
        )
    )
    for length, count in length_counts.items():
        remaining[length] -= count * repeats
    return lengths, repeats
