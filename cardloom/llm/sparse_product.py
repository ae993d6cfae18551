"""Compute one block of the product of a document-by-shingle incidence matrix with its transpose."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)

# Accumulating one pair in the sparse path costs about as much as this many cells of a dense product.
_DENSE_SPEEDUP = 256
_PANEL_CELLS = 2**22


def overlap_counts(
    shingles: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count the shingles shared by each pair of a ``left`` row and a ``right`` row.

    Rows are given in CSR layout, with distinct shingles per row. Columns that are empty on either side are skipped, the
    few frequent ones are multiplied as dense panels, and the rest are accumulated row by row (Gustavson, 1978).
    """
    encoded = pc.dictionary_encode(pa.array(shingles))
    all_columns = encoded.indices.to_numpy()
    n_columns = len(encoded.dictionary)
    sides = [
        (
            offsets_to_row_indices(offsets[side.start : side.stop + 1]),
            all_columns[offsets[side.start] : offsets[side.stop]],
        )
        for side in (left, right)
    ]
    counts = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    pair_counts = np.multiply(
        *(np.bincount(columns, minlength=n_columns) for _, columns in sides)
    )
    is_dense = pair_counts * _DENSE_SPEEDUP >= counts.size

    dense_columns = np.flatnonzero(is_dense)
    panel_width = max(1, _PANEL_CELLS // sum(counts.shape))
    for start in range(0, len(dense_columns), panel_width):
        selected = dense_columns[start : start + panel_width]
        lhs, rhs = (
            _build_dense_panel(*side, n_rows, selected, n_columns)
            for side, n_rows in zip(sides, counts.shape)
        )
        counts += (lhs @ rhs.T).astype(np.int64)

    is_sparse = (pair_counts > 0) & ~is_dense
    if is_sparse.any():
        entries = [
            (rows[is_sparse[columns]], columns[is_sparse[columns]])
            for rows, columns in sides
        ]
        _accumulate_sparse_counts(counts, *entries[0], *entries[1], n_columns)
    return counts


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given undirected edges ``src``-``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _build_dense_panel(
    rows: np.ndarray,
    columns: np.ndarray,
    n_rows: int,
    selected: np.ndarray,
    n_columns: int,
) -> np.ndarray:
    """Return the selected columns as a dense matrix. All other columns map to an extra column that is dropped."""
    column_map = np.full(n_columns, len(selected))
    column_map[selected] = np.arange(len(selected))
    panel = np.zeros((n_rows, len(selected) + 1), np.float32)
    panel[rows, column_map[columns]] = 1
    return panel[:, :-1]


def _accumulate_sparse_counts(
    counts: np.ndarray,
    left_rows: np.ndarray,
    left_columns: np.ndarray,
    right_rows: np.ndarray,
    right_columns: np.ndarray,
    n_columns: int,
) -> None:
    postings = right_rows[np.argsort(right_columns)]
    sizes = np.bincount(right_columns, minlength=n_columns)
    starts = lengths_to_offsets(sizes)
    row_offsets = run_offsets(left_rows)
    for first, stop in zip(row_offsets, row_offsets[1:]):
        cols = left_columns[first:stop]
        counts[left_rows[first]] += np.bincount(
            postings[concat_ranges(starts[cols], sizes[cols])],
            minlength=counts.shape[1],
        )
