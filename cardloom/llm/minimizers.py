"""Split texts by minimizer so that identical byte windows always fall in pieces with the same anchor.

A window's anchor is its minimizer: the minimum hash over the seeds (k-grams) it contains (Schleimer et al.,
"Winnowing", SIGMOD 2003). It depends only on the window's bytes. Consecutive windows usually share an anchor and are
merged into one piece.
"""

from typing import NamedTuple

import numpy as np

from cardloom.llm.arrays import sliding_byte_view, run_offsets

_WINDOWS_PER_STEP = 2**15
# In periodic text the same seed anchors many consecutive windows. Split such pieces after this many windows.
_PERIODIC_WINDOWS = 1024
_MULTIPLIER = 0x9E3779B97F4A7C15


class TextPieces(NamedTuple):
    """Per-piece text index, byte offset, byte size, anchor hash and number of selected anchor seed occurrences."""

    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    seeds: np.ndarray


def split_by_minimizers(
    data: np.ndarray, offsets: np.ndarray, window: int, seed_size: int
) -> TextPieces:
    """Split texts into pieces so that every window contained in a single text belongs to exactly one piece."""
    change_points, anchors = _choices(data, window, seed_size)
    starts = np.union1d(change_points, offsets[:-1])
    text_indices = np.searchsorted(offsets[:-1], starts, side="right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_indices + 1] - window + 1
    )
    is_valid = starts < stops
    starts = starts[is_valid]
    stops = stops[is_valid]
    text_indices = text_indices[is_valid]
    anchors = anchors[np.searchsorted(change_points, starts, side="right") - 1]

    runs = run_offsets(text_indices, anchors)
    runs = run_offsets(
        text_indices,
        anchors,
        (starts - np.repeat(starts[runs[:-1]], np.diff(runs))) // _PERIODIC_WINDOWS,
    )
    first_idx, last_idx = runs[:-1], runs[1:] - 1
    sizes = stops[last_idx] - starts[first_idx] + window - 1
    return TextPieces(
        text_indices[first_idx],
        starts[first_idx],
        sizes,
        anchors[first_idx],
        np.diff(runs),
    )


def _choices(
    data: np.ndarray, window: int, seed_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions at which the selected seed changes, and the hashes of those seeds."""
    position_mask = 2 ** (_WINDOWS_PER_STEP + window).bit_length() - 1
    positions = np.arange(position_mask)
    prev_position = -1
    change_points = [positions[:0]]
    anchors = [positions[:0]]
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        hashes = _hash_seeds(
            data[start : start + _WINDOWS_PER_STEP + window - 1], seed_size
        )
        # Pack the position into the low bits so the sliding minimum also gives the argmin.
        minima = hashes & ~position_mask | positions[: len(hashes)]
        for step in _doubling_steps(1, window - seed_size + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        run_starts = run_offsets(minima)[:-1]
        seed_positions = minima[run_starts] & position_mask
        is_new = start + seed_positions != prev_position
        change_points.append(start + run_starts[is_new])
        anchors.append(hashes[seed_positions[is_new]])
        prev_position = start + seed_positions[-1]
    return np.concatenate(change_points), np.concatenate(anchors)


def _hash_seeds(data: np.ndarray, seed_size: int) -> np.ndarray:
    """Hash the seed at every position by combining the hashes of progressively longer substrings."""
    base_size = min(seed_size, 8)
    hashes = (
        sliding_byte_view(data, "<u8")[: len(data) - base_size + 1]
        & (2 ** (8 * base_size) - 1)
    ) * _MULTIPLIER
    hashes ^= hashes >> 32
    for step in _doubling_steps(base_size, seed_size):
        hashes = hashes[:-step] * pow(_MULTIPLIER, step, 2**64) + hashes[step:]
    return hashes.view(np.int64)


def _doubling_steps(size: int, target: int) -> list[int]:
    """Return the increments that grow a span from ``size`` to ``target``, at most doubling it at each step."""
    steps = []
    while size < target:
        steps.append(min(size, target - size))
        size += steps[-1]
    return steps
