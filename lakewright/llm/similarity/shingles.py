"""Word shingling, MinHash signatures, and approximate and exact Jaccard comparers.

Text is lower-cased and split into words on ASCII whitespace. A text shorter than the shingle size
produces a single shingle of all its words, and a text without words produces none.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewright.llm.ragged import (
    lengths_to_bounds,
    byte_view,
    mix64,
    parent_indices,
    concat_ranges,
    run_bounds,
    batch_texts_by_size,
    to_binaries,
)
from lakewright.llm.similarity.buckets import Comparer
from lakewright.llm.similarity.sets import RaggedSets
from lakewright.models.arrays import to_lists

# Tokens per MinHash signature. Two sets match on a token with probability equal to their Jaccard similarity.
TOKENS = 128
# Bits of each token stored in a sketch (b-bit MinHash).
SKETCH_BITS = 4
SKETCH_BYTES = TOKENS * SKETCH_BITS // 8
EMBEDDING_TYPE = "struct<tokens: array<int>, sketch: binary>"

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit shingle hashes, including duplicates, and each text's offsets into them."""
    data, bounds = byte_view(pc.utf8_lower(texts))
    is_space = _IS_SPACE.take(data)
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_space[1:] != is_space[:-1]
    is_boundary[bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    starts = segment_bounds[:-1]
    is_word = ~is_space[segment_bounds[:-1]]
    offset_in_word = np.arange(len(data)) - np.repeat(starts, np.diff(segment_bounds))
    word_hashes = np.add.reduceat(mix64(offset_in_word * 256 + data), starts)[is_word]

    word_counts = np.diff(np.searchsorted(starts[is_word], bounds))
    padded_bounds = lengths_to_bounds(word_counts + words - 1)
    padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
    padded_hashes[concat_ranges(padded_bounds[:-1], word_counts)] = word_hashes
    shingle_counts = np.maximum(word_counts - words + 1, word_counts > 0)
    shingle_starts = concat_ranges(padded_bounds[:-1], shingle_counts)
    combined = sum(
        padded_hashes[shingle_starts + i] * factor
        for i, factor in enumerate(mix64(np.arange(words)) | 1)
    )
    return mix64(combined), lengths_to_bounds(shingle_counts)


def embed(texts: pa.Array, words: int, seed: int) -> pa.Array:
    """Compute each text's MinHash ``tokens`` and ``sketch``, or null for a text without words."""
    factors = mix64(np.arange(TOKENS) + seed * TOKENS) | 1
    chunks = []
    for batch in batch_texts_by_size(texts):
        hashes, bounds = shingle_hashes(batch, words)
        has_words = np.diff(bounds) > 0
        min_hashes = np.zeros((TOKENS, len(batch)), np.uint64)
        min_hashes[:, has_words] = [
            np.minimum.reduceat(hashes * factor, bounds[:-1][has_words])
            for factor in factors
        ]
        tokens = mix64(min_hashes).T.astype(np.int32, order="C")
        bit_planes = np.packbits(
            tokens[:, None] >> np.arange(SKETCH_BITS)[:, None] & 1, axis=2
        )
        sketches = to_binaries(
            bit_planes.ravel(), np.arange(len(batch) + 1) * SKETCH_BYTES
        )
        null_mask = pa.array(~has_words)
        chunks.append(
            pa.StructArray.from_arrays(
                [to_lists(tokens), sketches], ["tokens", "sketch"], mask=null_mask
            )
        )
    return pa.concat_arrays(chunks)


def sketch_comparer(min_matches: int) -> Comparer:
    """Build a comparer that accepts pairs whose sketches match on at least ``min_matches`` tokens."""

    def prepare(sketches: pa.Array) -> Callable[[slice, slice], np.ndarray]:
        bit_planes = (
            byte_view(sketches)[0]
            .copy()
            .view(np.uint64)
            .reshape(len(sketches), SKETCH_BITS, -1)
            .T.copy()
        )

        def is_similar(left: slice, right: slice) -> np.ndarray:
            mismatches = bit_planes[:, 0, left, None] ^ bit_planes[:, 0, None, right]
            for bit in range(1, SKETCH_BITS):
                mismatches |= (
                    bit_planes[:, bit, left, None] ^ bit_planes[:, bit, None, right]
                )
            return (
                np.bitwise_count(mismatches).sum(axis=0, dtype=np.uint8)
                <= TOKENS - min_matches
            )

        return is_similar

    return prepare


def jaccard_comparer(threshold: float, words: int) -> Comparer:
    """Build a comparer that accepts text pairs whose exact shingle Jaccard similarity is at least ``threshold``."""

    def prepare(texts: pa.Array) -> Callable[[slice, slice], np.ndarray]:
        values, sizes = [], []
        for batch in batch_texts_by_size(texts):
            hashes, bounds = shingle_hashes(batch, words)
            text_indices = parent_indices(bounds)
            hashes = hashes[np.lexsort([hashes, text_indices])]
            distinct_indices = run_bounds(text_indices, hashes)[:-1]
            values.append(hashes[distinct_indices])
            sizes.append(
                np.bincount(text_indices[distinct_indices], minlength=len(batch))
            )
        sets = RaggedSets(
            np.concatenate(values), lengths_to_bounds(np.concatenate(sizes))
        )

        def is_similar(left: slice, right: slice) -> np.ndarray:
            intersections = sets.overlaps(left, right)
            return (
                intersections
                / (sets.sizes(left)[:, None] + sets.sizes(right) - intersections)
                >= threshold
            )

        return is_similar

    return prepare
