"""Variable-length integer sequences stored in the layout of an Arrow list array."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


class RaggedArray:
    """Sequences stored as flat ``values`` and per-sequence ``lengths``. All methods are vectorised over sequences."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = lengths
        self.offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=self.offsets[1:])

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> RaggedArray:
        """Convert an Arrow list array, treating null lists as empty sequences."""
        return cls(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def to_arrow(self, null_mask: pa.Array | None = None) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values, mask=null_mask
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def slice(self, start: int, stop: int) -> RaggedArray:
        stop = min(stop, len(self))
        return RaggedArray(
            self.values[self.offsets[start] : self.offsets[stop]],
            self.lengths[start:stop],
        )

    def take(self, indexes: np.ndarray) -> RaggedArray:
        return self._gather(self.offsets[indexes], self.lengths[indexes])

    def head(self, limit: int) -> RaggedArray:
        """Truncate each sequence to its first ``limit`` values."""
        return self._gather(self.offsets[:-1], np.minimum(self.lengths, limit))

    def between(self, prefix: int, suffix: int) -> RaggedArray:
        """Prepend ``prefix`` and append ``suffix`` to each sequence."""
        wrapped = RaggedArray(
            np.full(len(self.values) + 2 * len(self), suffix, np.int32),
            self.lengths + 2,
        )
        wrapped.values[wrapped.offsets[:-1]] = prefix
        wrapped.values[np.arange(len(self.values)) + 2 * self.owners() + 1] = (
            self.values
        )
        return wrapped

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate each sequence. Values must be non-negative."""
        packed_keys = np.sort(self.owners() << 32 | self.values)
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        return RaggedArray(
            packed_keys.astype(np.int32),
            np.bincount(packed_keys >> 32, minlength=len(self)),
        )

    def padded(self, pad_value: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a right-padded matrix (one row per sequence, at least one column) and a mask of non-padding values."""
        mask = np.arange(self.lengths.max(initial=1)) < self.lengths[:, None]
        matrix = np.full(mask.shape, pad_value)
        matrix[mask] = self.values
        return matrix, mask

    def map_by_length(
        self, function: Callable[[RaggedArray], np.ndarray], max_values: int = 2048
    ) -> np.ndarray:
        """Apply ``function`` to small batches of equal-length sequences to avoid padding.

        ``function`` must return one row per sequence.
        """
        batches = []
        for length in np.unique(self.lengths):
            indexes = np.flatnonzero(self.lengths == length)
            batch_size = max(1, max_values // max(1, length))
            batches += np.split(indexes, range(batch_size, len(indexes), batch_size))
        if not batches:
            return function(self)
        rows = np.concatenate([function(self.take(batch)) for batch in batches])
        return rows[np.argsort(np.concatenate(batches))]

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def count(self, value: int) -> np.ndarray:
        """Count the occurrences of ``value`` in each sequence."""
        return np.bincount(self.owners()[self.values == value], minlength=len(self))

    def sum_rows(self, table: np.ndarray) -> np.ndarray:
        """Look up each value's row in ``table`` and sum the rows per sequence."""
        non_empty = np.flatnonzero(self.lengths)
        indexes = self.values.astype(np.intp)
        starts = self.offsets[non_empty]
        # NumPy is several times faster on one long column than on many short rows.
        sums = np.zeros((table.shape[1], len(self)))
        for total, column in zip(sums, table.T):
            total[non_empty] = np.add.reduceat(column[indexes], starts)
        return sums.T

    def spread_rows(self, rows: np.ndarray, table_size: int) -> np.ndarray:
        """Scatter-add each sequence's row to the table rows its values index (the transpose of :meth:`sum_rows`)."""
        indexes = self.values.astype(np.intp)
        table = np.zeros((table_size, rows.shape[1]))
        for column, updates in zip(table.T, rows.T.astype(np.float64, copy=False)):
            np.add.at(column, indexes, updates.repeat(self.lengths))
        return table

    def _gather(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        ends = np.cumsum(lengths)
        shifts = np.repeat(starts - (ends - lengths), lengths)
        return RaggedArray(self.values[np.arange(len(shifts)) + shifts], lengths)


def rows_to_arrow(
    matrix: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return RaggedArray(matrix.ravel(), np.full(len(matrix), matrix.shape[1])).to_arrow(
        null_mask
    )


def nest_like(lists: pa.Array, elements: pa.Array) -> pa.ListArray:
    """Group ``elements``, which must align with ``lists.flatten()``, into lists of the same lengths as ``lists``."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, elements, mask=lists.is_null())
