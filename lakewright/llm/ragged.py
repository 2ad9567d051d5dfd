"""NumPy helpers for ragged arrays: variable-length items stored contiguously.

A ragged array is a flat array of values plus an array of *bounds* (offsets) that starts at 0:
item ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process about this many bytes of text at a time, so that temporary arrays fit in the CPU cache.
CACHE_BYTES = 1 << 17


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def portions(bounds: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_values``. An oversized item gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of strings or binaries. Nulls count as empty; without nulls the bytes are not copied."""
    texts = texts.cast(pa.large_binary())
    texts = pc.fill_null(texts, b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def batch_texts_by_size(
    texts: pa.Array, max_bytes: int = CACHE_BYTES
) -> Iterator[pa.Array]:
    """Yield batches of consecutive texts totalling at most ``max_bytes``. An oversized text gets its own batch."""
    return (
        texts[batch_slice] for batch_slice in portions(byte_view(texts)[1], max_bytes)
    )


def list_bounds(lists: pa.Array) -> np.ndarray:
    """Return the bounds of a list array, treating nulls as empty."""
    return lengths_to_bounds(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a numeric list array, treating nulls as empty."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), list_bounds(lists)


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each item."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_ragged_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per item."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
