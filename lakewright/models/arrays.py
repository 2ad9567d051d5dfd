"""Vectorised conversions between Arrow list arrays and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null lists of equal length to a float64 matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy().astype(np.float64)
    return values.reshape(len(lists), -1) if len(lists) else values.reshape(0, 0)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
