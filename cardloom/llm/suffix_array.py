"""Suffix arrays by two-stage sorting (Itoh and Tanaka, SPIRE 1999), and longest common prefix (LCP) arrays."""

import numpy as np

from cardloom.llm.arrays import (
    lengths_to_offsets,
    sliding_byte_view,
    iter_row_ranges,
    concat_ranges,
    run_offsets,
)

_COPY_BATCH_BYTES = 2**21


def sort_suffixes(data: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions selected by ``mask``, sorted by the first ``depth`` bytes of their suffixes.

    Only S-type suffixes (smaller than their successor) are sorted by comparison. They fill the tail of their
    first-byte bucket. L-type suffixes (larger than their successor) are placed by induced sorting: a left-to-right scan
    of the buckets reaches the successor first and appends the suffix to the head section of its own bucket.
    """
    if not mask.any():
        return np.empty(0, np.int64)
    runs = run_offsets(data)
    is_s_type = np.repeat(
        np.append(data[runs[:-2]] < data[runs[1:-1]], False), np.diff(runs)
    )
    is_required = _include_successors(mask, is_s_type)
    # The extra entry is a sentinel for position -1.
    is_induced = np.append(is_required & ~is_s_type, False)

    s_suffixes = _sort_directly(data, np.flatnonzero(is_required & is_s_type), depth)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    buckets = lengths_to_offsets(
        s_counts + np.bincount(data[is_induced[:-1]], minlength=256)
    )
    order = np.empty(buckets[-1], np.int64)
    heads = buckets[:-1].copy()
    order[concat_ranges(buckets[1:] - s_counts, s_counts)] = s_suffixes

    def induce_from(successors: np.ndarray) -> None:
        positions = successors[is_induced[successors - 1]] - 1
        if len(positions):
            first_bytes = data[positions]
            counts = np.bincount(first_bytes, minlength=256)
            order[concat_ranges(heads, counts)] = positions[
                np.argsort(first_bytes, kind="stable")
            ]
            heads[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(buckets)):
        cursor = buckets[byte]
        while cursor < (head := heads[byte]):
            induce_from(order[cursor:head])
            cursor = head
        induce_from(order[cursor : buckets[byte + 1]])
    return order[mask[order]]


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length in bytes of each adjacent pair of suffixes in ``order``, capped at ``depth``."""
    prefixes = sliding_byte_view(data, f"V{depth}")
    step = _COPY_BATCH_BYTES // depth + 1
    lengths = len(data) - np.maximum(order[1:], order[:-1])
    for start in range(0, len(lengths), step):
        rows = (
            prefixes[order[start : start + step + 1]].view(np.uint8).reshape(-1, depth)
        )
        is_mismatch = rows[1:] != rows[:-1]
        first_mismatch = is_mismatch.argmax(axis=1)
        lcp = np.where(
            is_mismatch[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            depth,
        )
        np.minimum(
            lengths[start : start + step], lcp, out=lengths[start : start + step]
        )
    return lengths


def _include_successors(mask: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend each run in ``mask`` to the next S-type suffix, from which the run's last suffix can be induced."""
    run_ends = np.flatnonzero(mask & ~np.append(mask[1:], False))
    s_positions = np.append(np.flatnonzero(is_s_type), len(mask) - 1)
    stops = s_positions[np.searchsorted(s_positions, run_ends)]
    extended = mask.copy()
    extended[
        concat_ranges(
            run_ends + 1,
            np.minimum(stops, np.append(run_ends[1:], len(mask))) - run_ends,
        )
    ] = True
    return extended


def _sort_directly(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their leading bytes as integer keys, then break ties by comparing the first ``depth`` bytes."""
    bits = len(data).bit_length()
    # On equal keys, later positions sort first because the shorter suffix is the smaller one.
    keys = np.sort(
        sliding_byte_view(data, ">u8")[positions] >> bits << bits
        | (len(data) - positions).astype(np.uint64)
    )
    order = len(data) - (keys & (2**bits - 1)).astype(np.int64)
    tie_offsets = run_offsets(keys >> bits)
    prefixes = sliding_byte_view(data, f"V{depth}")
    for first, stop in iter_row_ranges(tie_offsets, _COPY_BATCH_BYTES // depth + 1):
        batch = order[tie_offsets[first] : tie_offsets[stop]]
        batch[:] = batch[np.argsort(prefixes[batch], kind="stable")]
    return order
