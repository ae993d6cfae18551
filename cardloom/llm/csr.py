"""Compressed sparse row (CSR) matrices of positive integers, with multiplication by Gustavson's algorithm."""

from dataclasses import dataclass

import numpy as np

from cardloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)


@dataclass(frozen=True)
class Csr:
    """A CSR matrix. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``values`` and ``columns`` (ascending)."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, offsets: np.ndarray) -> "Csr":
        """Build the incidence matrix of consecutive spans: row ``i`` has ones in ``[offsets[i], offsets[i + 1])``."""
        width = int(offsets[-1])
        return cls(offsets, np.arange(width), np.ones(width, np.int32), width)

    @property
    def height(self) -> int:
        return len(self.offsets) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return offsets_to_row_indices(self.offsets)

    @property
    def transposed(self) -> "Csr":
        order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return Csr(offsets, self.rows[order], self.values[order], self.height)

    def __matmul__(self, other: "Csr") -> "Csr":
        """Compute the matrix product, building each output row as a linear combination of the rows of ``other``.

        As in Gustavson, "Two Fast Algorithms for Sparse Matrices" (1978), terms are summed in a dense accumulator.
        This is vectorized across rows, and each row's accumulator spans only its first to last nonzero column.
        """
        if self.width != other.height:
            raise ValueError(
                f"{self.width} columns cannot be multiplied by {other.height} rows"
            )
        term_counts = np.diff(other.offsets)[self.columns]
        other_indices = concat_ranges(other.offsets[self.columns], term_counts)
        rows = np.repeat(self.rows, term_counts)
        columns = other.columns[other_indices].astype(np.int64)

        min_column = np.full(self.height, other.width)
        max_column = np.full(self.height, -1)
        np.minimum.at(min_column, rows, columns)
        np.maximum.at(max_column, rows, columns)
        acc_offsets = lengths_to_offsets(np.maximum(max_column + 1 - min_column, 0))
        shifts = acc_offsets[:-1] - min_column
        sums = np.zeros(acc_offsets[-1], np.result_type(self.values, other.values))
        np.add.at(
            sums,
            columns + shifts[rows],
            np.repeat(self.values, term_counts) * other.values[other_indices],
        )

        nonzero = np.flatnonzero(sums)
        offsets = lengths_to_offsets(sums > 0)[acc_offsets]
        return Csr(
            offsets,
            nonzero - np.repeat(shifts, np.diff(offsets)),
            sums[nonzero],
            other.width,
        )
