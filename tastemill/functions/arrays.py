"""Dense and sparse NumPy views of Arrow list columns, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Entries per multiplication batch, sized to keep the operands in the CPU cache.
_STACK_ENTRIES = 1024
# Vector entries gathered per batch, to bound the size of a task's temporary arrays.
WORKING_ENTRIES = 1 << 18


def slice_batch(batch: pa.RecordBatch, n_rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, n_rows) for start in range(0, len(batch), n_rows))


def rebatch_by_cost(
    batches: Iterable[pa.RecordBatch],
    cost_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, flushing once their total cost reaches ``limit``. Costs must be positive."""
    buffer, budget = [], limit

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined

    for batch in filter(len, batches):
        cum_costs = cost_fn(batch).cumsum()
        while len(batch):
            end = min(len(batch), int(cum_costs.searchsorted(budget)) + 1)
            buffer.append(batch[:end])
            budget -= cum_costs[end - 1]
            batch = batch[end:]
            cum_costs = cum_costs[end:] - cum_costs[end - 1]
            if budget <= 0:
                budget = limit
                yield flush()
    if buffer:
        yield flush()


def flat_values(lists: ArrowColumn) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, treating null as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_matrix(lists: ArrowColumn) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return flat_values(lists).astype(np.float64, copy=False).reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def round_half_up(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round half away from zero, matching SQL semantics."""
    scale = 10.0**decimals
    return np.copysign(np.floor(np.abs(values) * scale + 0.5), values) / scale + 0.0


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


class SparseRows:
    """A compressed sparse row (CSR) matrix. Row i has ``lengths[i]`` column indices and values."""

    def __init__(
        self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> None:
        self.lengths = lengths
        self.columns = columns
        self.values = values
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])

    @classmethod
    def from_lists(
        cls, columns: ArrowColumn, values: ArrowColumn | None = None
    ) -> SparseRows:
        """Build a matrix from list columns of indices and values. Values default to 1."""
        indices = flat_values(columns)
        if indices.dtype != np.int32:
            indices = indices.astype(np.int64, copy=False)
        weights = np.ones(len(indices)) if values is None else flat_values(values)
        return cls(list_lengths(columns), indices, weights)

    @classmethod
    def from_dense(cls, matrix: np.ndarray, mask: np.ndarray) -> SparseRows:
        indices = np.flatnonzero(mask)
        row_starts = np.arange(len(matrix) + 1) * matrix.shape[1]
        lengths = np.diff(np.searchsorted(indices, row_starts))
        return cls(
            lengths,
            indices - np.repeat(row_starts[:-1], lengths),
            matrix.ravel()[indices],
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> SparseRows:
        return SparseRows(self.lengths, self.columns, values)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per stored entry."""
        sums = np.zeros(len(self))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums

    def norms(self) -> np.ndarray:
        return np.sqrt(self.row_sums(self.values**2))

    def unit_rows(self) -> SparseRows:
        return self.with_values(self.values / np.repeat(self.norms(), self.lengths))

    def where(self, mask: np.ndarray) -> SparseRows:
        lengths = np.bincount(self.rows[mask], minlength=len(self))
        return SparseRows(lengths, self.columns[mask], self.values[mask])

    def take(self, rows: np.ndarray) -> SparseRows:
        indices = concat_ranges(self.offsets[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows], self.columns[indices], self.values[indices]
        )

    def transposed(self, width: int) -> SparseRows:
        lengths = np.bincount(self.columns, minlength=width)
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(width)), kind="stable"
        )
        rows = np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)[order]
        return SparseRows(lengths, rows, self.values[order])

    def dense(self, width: int) -> np.ndarray:
        """Convert to a dense matrix, summing duplicate entries."""
        sums = np.bincount(
            self.rows * width + self.columns, self.values, len(self) * width
        )
        return sums.astype(np.float64, copy=False).reshape(len(self), width)

    def by_column(self, width: int) -> np.ndarray:
        """Return the transpose as a dense float32 matrix."""
        matrix = np.zeros((width, len(self)), np.float32)
        matrix[self.columns, self.rows] = self.values
        return matrix

    def times_dense(self, matrix: np.ndarray) -> np.ndarray:
        product = np.zeros((len(self), matrix.shape[1]), matrix.dtype)
        for rows, columns, values in self.stacks:
            product[rows] = (values[:, None] @ matrix.take(columns, axis=0))[:, 0]
        return product

    def to_lists(self, values: np.ndarray | pa.Array) -> pa.ListArray:
        """Group ``values`` (one per stored entry) into a list column with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    @cached_property
    def stacks(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Batches of equal-length rows, as (row indices, 2D column indices, 2D values)."""
        batches = []
        for length in np.unique(self.lengths[self.lengths > 0]):
            matching_rows = np.flatnonzero(self.lengths == length)
            batch_size = max(1, _STACK_ENTRIES // length)
            for rows in np.split(
                matching_rows, range(batch_size, len(matching_rows), batch_size)
            ):
                indices = self.offsets[rows, None] + np.arange(length)
                batches.append((rows, self.columns[indices], self.values[indices]))
        return batches
