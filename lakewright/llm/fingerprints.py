"""Text fingerprinting with content-defined chunking.

A rolling gear hash is computed over the UTF-8 bytes, and a chunk ends where the top hash bits are zero.
Boundaries therefore depend on the content, and an insertion changes only nearby chunks. Chunking is
normalised: the boundary condition is stricter below the average size and looser above it, which narrows
the size distribution (Xia et al., "FastCDC", 2016). A fingerprint is the set of a text's chunks, each
stored as a digest and a length.

Both public functions are row-wise column expressions that support texts of any length. Duplicate rows
get identical results, other columns are ignored, and empty input returns no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.llm.ragged import (
    byte_view,
    mix64,
    parent_indices,
    run_bounds,
    batch_texts_by_size,
    to_binaries,
)

# A fingerprint is a sorted array of 64-bit values: a 48-bit digest followed by a 16-bit length.
CHUNK_TYPE = np.dtype(">u8")
LENGTH_MASK = np.uint64(0xFFFF)

# Hash width in bits, which is also the rolling window size in bytes.
GEAR_BITS = 16
GEAR = mix64(np.arange(256)).astype(np.uint16)
# Bits added to the boundary condition below the average chunk size, and removed above it.
NORMALISATION = 2


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks of about ``average`` bytes, from a quarter to four times that size."""

    average: int = 64

    def __post_init__(self):
        if self.average.bit_count() != 1 or not 4 * GEAR_BITS <= self.average <= 8192:
            raise ValueError(
                "the average chunk size must be a power of two from 64 to 8192"
            )

    def ends(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[int]:
        """Yield chunk end offsets for concatenated texts. The minimum size keeps the hash window within a chunk."""
        hashes = GEAR.take(data)
        for stride in (1 << power for power in range(GEAR_BITS.bit_length() - 1)):
            hashes[stride:] += hashes[:-stride] << stride
        unmasked_bits = GEAR_BITS - (self.average.bit_length() - 1)
        strict, loose = (
            (hashes < 1 << unmasked_bits + shift).tobytes()
            for shift in (-NORMALISATION, NORMALISATION)
        )

        min_size = self.average // 4
        avg_size = self.average
        max_size = self.average * 4
        for start, stop in pairwise(bounds.tolist()):
            while start < stop:
                end = strict.find(1, start + min_size - 1, start + avg_size) + 1
                end = (
                    end
                    or loose.find(1, start + avg_size, start + max_size) + 1
                    or start + max_size
                )
                start = min(end, stop)
                yield start

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        data, bounds = byte_view(texts)
        offsets = [0, *self.ends(data, bounds)]
        content = data.tobytes()
        digests = np.array(
            [xxh3_64_intdigest(content[start:end]) for start, end in pairwise(offsets)],
            np.uint64,
        )
        chunks = digests & ~LENGTH_MASK | np.diff(offsets).astype(np.uint64)
        text_indices = parent_indices(np.searchsorted(offsets, bounds))
        chunks = chunks[np.lexsort([chunks, text_indices])]
        distinct_indices = run_bounds(text_indices, chunks)[:-1]
        set_bounds = np.searchsorted(
            text_indices[distinct_indices], np.arange(len(bounds))
        )
        return to_binaries(chunks[distinct_indices].astype(CHUNK_TYPE), set_bounds)


def fingerprint(text: ColumnOrName, chunker: Chunker = Chunker()) -> Column:
    """Return the text's chunk set as a deterministic binary fingerprint, which is empty for null or ""."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunker.fingerprints(batch) for batch in batch_texts_by_size(texts)]
        )

    return F.arrow_udf(fingerprint_batch, "binary")(as_column(text))


def _containment_ratio(part: bytes | None, whole: bytes | None) -> float:
    if not part or not whole:
        return float(not part and not whole)
    chunks = np.frombuffer(part, CHUNK_TYPE)
    whole_chunks = np.frombuffer(whole, CHUNK_TYPE)
    lengths = chunks & LENGTH_MASK
    return (
        lengths[
            whole_chunks.take(whole_chunks.searchsorted(chunks), mode="clip") == chunks
        ].sum()
        / lengths.sum()
    )


def containment(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the length-weighted fraction (0 to 1) of chunks in fingerprint ``part`` that are also in ``whole``.

    Null is treated as empty. Returns 1 if both fingerprints are empty, and 0 if only one is.
    """

    def compute_ratios(parts: pa.Array, wholes: pa.Array) -> pa.Array:
        return pa.array(
            map(_containment_ratio, parts.to_pylist(), wholes.to_pylist()), pa.float64()
        )

    return F.arrow_udf(compute_ratios, "double")(as_column(part), as_column(whole))
