"""Integer matrices in compressed sparse row (CSR) format, with Gustavson's multiplication (1978)."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from coppice.llm import arrays

# Approximate number of partial products held in memory at once, chosen to fit the CPU cache.
_TERMS_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class CsrMatrix:
    """A CSR matrix. Row ``i`` is ``columns`` and ``values`` sliced by ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(cls, sizes: np.ndarray, columns: np.ndarray, width: int) -> CsrMatrix:
        """Build a matrix of ones, where row ``i`` takes the next ``sizes[i]`` of ``columns``."""
        return cls(
            arrays.counts_to_offsets(sizes),
            columns,
            np.ones(len(columns), np.int64),
            width,
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self.starts) - 1), self.sizes)

    def transposed(self) -> CsrMatrix:
        order = np.argsort(self.columns, kind="stable")
        starts = arrays.counts_to_offsets(
            np.bincount(self.columns, minlength=self.width)
        )
        return CsrMatrix(
            starts, self.rows[order], self.values[order], len(self.starts) - 1
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.diff(
            arrays.counts_to_offsets(self.values * vector.take(self.columns))[
                self.starts
            ]
        )

    def __matmul__(self, other: CsrMatrix) -> CsrMatrix:
        """Multiply by ``other``, computing each output row as a weighted sum of its rows.

        Cost scales with the number of nonzero partial products rather than the matrix shape. Values
        must be non-negative. Column indices in the result are sorted within each row.
        """
        n_terms = other.sizes.take(self.columns)
        chunk_ids = (
            arrays.counts_to_offsets(n_terms)[self.starts[:-1]] // _TERMS_AT_ONCE
        )
        boundaries = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(chunk_ids)]
        chunks = [
            self._product_rows(*row_range, other, n_terms)
            for row_range in itertools.pairwise(boundaries)
        ]
        sizes, columns, values = map(np.concatenate, zip(*chunks))
        return CsrMatrix(arrays.counts_to_offsets(sizes), columns, values, other.width)

    def _product_rows(
        self, start_row: int, end_row: int, other: CsrMatrix, n_terms: np.ndarray
    ) -> tuple:
        starts = self.starts[start_row : end_row + 1]
        entry_slice = slice(starts[0], starts[-1])
        column_bits = other.width.bit_length()
        n_terms = n_terms[entry_slice]
        rows = np.repeat(np.arange(end_row - start_row), np.diff(starts))
        other_idx = arrays.concat_ranges(
            other.starts.take(self.columns[entry_slice]), n_terms
        )
        cell_keys = np.repeat(rows << column_bits, n_terms) | other.columns.take(
            other_idx
        )
        products = np.repeat(self.values[entry_slice], n_terms) * other.values.take(
            other_idx
        )
        cell_keys, values = sum_by_key(cell_keys, products)
        sizes = np.diff(
            np.searchsorted(
                cell_keys, np.arange(end_row - start_row + 1) << column_bits
            )
        )
        return sizes, cell_keys & ((1 << column_bits) - 1), values


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of values for each. Inputs must be non-negative."""
    value_bits = int(values.max(initial=0)).bit_length()
    if value_bits + int(keys.max(initial=0)).bit_length() < 64:
        # Sorting bit-packed key/value pairs is several times faster than argsort.
        packed = np.sort(keys << value_bits | values)
        keys = packed >> value_bits
        values = packed & ((1 << value_bits) - 1)
    else:
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
    group_ends = np.flatnonzero(np.roll(arrays.run_start_mask(keys), -1))
    return keys.take(group_ends), np.diff(values.cumsum().take(group_ends), prepend=0)
