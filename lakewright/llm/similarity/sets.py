"""Pairwise intersection sizes for sets of 64-bit values."""

from dataclasses import dataclass

import numpy as np

from lakewright.llm.ragged import parent_indices, run_bounds

_CELLS_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class RaggedSets:
    """Sets stored as a flat array of values with offsets. Values must be unique within each set."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self, rows: slice) -> np.ndarray:
        return np.diff(self.bounds[rows.start : rows.stop + 1])

    def _members(self, rows: slice) -> np.ndarray:
        return self.values[self.bounds[rows.start] : self.bounds[rows.stop]]

    def _cells(self, rows: slice, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of every member found in ``columns``, which must be sorted."""
        members = self._members(rows)
        column_indices = np.searchsorted(columns, members)
        is_present = columns.take(column_indices, mode="clip") == members
        return (
            parent_indices(self.bounds[rows.start : rows.stop + 1])[is_present],
            column_indices[is_present],
        )

    def overlaps(self, left: slice, right: slice) -> np.ndarray:
        """Compute pairwise intersection sizes by multiplying indicator matrices over the shared values.

        ``left`` and ``right`` must be identical or adjacent slices. A set's entry against itself is undefined.
        """
        sorted_values = np.sort(self._members(slice(left.start, right.stop)))
        value_bounds = run_bounds(sorted_values)
        shared_values = sorted_values[value_bounds[:-1][np.diff(value_bounds) > 1]]
        counts = np.zeros((left.stop - left.start, right.stop - right.start))
        if not len(shared_values):
            return counts

        coordinates = [
            self._cells(rows, shared_values)
            for rows in ([left] if left == right else [left, right])
        ]
        chunk_width = min(len(shared_values), _CELLS_AT_ONCE // sum(counts.shape))
        for start in range(0, len(shared_values), chunk_width):
            matrices = [
                np.zeros((num_rows, chunk_width), np.float32)
                for num_rows in counts.shape[: len(coordinates)]
            ]
            for matrix, (row_indices, column_indices) in zip(matrices, coordinates):
                in_chunk = (column_indices >= start) & (
                    column_indices < start + chunk_width
                )
                matrix[row_indices[in_chunk], column_indices[in_chunk] - start] = 1
            counts += matrices[0] @ matrices[-1].T
        return counts
