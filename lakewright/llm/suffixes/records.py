"""Suffix record layout, and extraction of suffixes from documents.

Sorting every suffix would shuffle each byte dozens of times. Instead, each window of ``length``
bytes selects an *anchor*: the position of its minimizer, the short substring (*seed*) with the
smallest hash. The choice depends only on the window's bytes, so equal windows select the same
position, and sorting the suffixes at anchors groups all equal windows together. Adjacent windows
usually share an anchor, which leaves about one suffix in twenty for 50-byte windows. Each suffix is
truncated at the end of its last window and includes left context back to the start of its first.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakewright.llm.ragged import mix64, parent_indices, concat_ranges, run_bounds

RANGE_BYTES = 4
_POSITION_BITS = 16
_WINDOWS_PER_BATCH = (1 << _POSITION_BITS) - 256

# A document is keyed by id and variant, where the variant distinguishes texts with the same id. In periodic
# text, one suffix represents the duplicates that closely follow it; ``stretch`` is the byte distance to the last.
ORIGIN = np.dtype(
    [("id", "<i8"), ("variant", "<i8"), ("place", "<i4"), ("stretch", "<i4")]
)
SPAN = np.dtype([("id", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("end", "<i4")])


@dataclass(frozen=True)
class SortKeyLayout:
    """Byte layout of a suffix's sort key: range number, suffix bytes, right and left lengths, and left context.

    The range number is a hash of the seed. It replaces sampled splitters and distributes seeds evenly
    across tasks, keeping each seed's suffixes together. Unused bytes are zero.
    """

    length: int

    def __post_init__(self):
        if not 1 <= self.length <= 255:
            raise ValueError("repeats must be 1 to 255 bytes long")

    @property
    def seed(self) -> int:
        return min(self.length, 12)

    @property
    def reach(self) -> int:
        """Maximum number of bytes between the start of a window and its anchor."""
        return self.length - self.seed

    @property
    def lengths_at(self) -> int:
        return RANGE_BYTES + self.length

    @property
    def width(self) -> int:
        return self.lengths_at + 2 + self.reach

    def lengths(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of bytes each key stores to the left and right of its anchor."""
        return keys[:, self.lengths_at + 1].astype(np.int64), keys[
            :, self.lengths_at
        ].astype(np.int64)

    def set_lengths(
        self, keys: np.ndarray, left_lengths: np.ndarray, right_lengths: np.ndarray
    ) -> None:
        keys[:, self.lengths_at + 1], keys[:, self.lengths_at] = (
            left_lengths,
            right_lengths,
        )

    def used(self, left_lengths: np.ndarray, right_lengths: np.ndarray) -> np.ndarray:
        """Return a mask selecting the range number and text bytes of keys with the given lengths."""
        column = np.arange(self.width)
        count = np.arange(self.length + 1)[:, None]
        return (column < RANGE_BYTES + count).take(right_lengths, 0) | (
            column >= self.width - count
        ).take(left_lengths, 0)


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffixes, each with one row of sort key bytes and the location of its anchor."""

    keys: np.ndarray
    origins: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    def take(self, rows: np.ndarray) -> "Suffixes":
        return Suffixes(self.keys.take(rows, 0), self.origins.take(rows))

    @staticmethod
    def joined(chunks: Sequence["Suffixes"]) -> "Suffixes":
        return Suffixes(
            np.concatenate([chunk.keys for chunk in chunks]),
            np.concatenate([chunk.origins for chunk in chunks]),
        )

    def range_numbers(self) -> np.ndarray:
        return self.keys[:, :RANGE_BYTES].view(">u4").ravel().astype(np.int64)

    def spans(
        self, rows: np.ndarray, bytes_before: np.ndarray, bytes_after: np.ndarray
    ) -> np.ndarray:
        """Return the document spans extending ``bytes_before`` and ``bytes_after`` around the anchors of ``rows``."""
        origins = self.origins.take(rows)
        spans = np.empty(len(rows), SPAN)
        spans["id"], spans["variant"] = origins["id"], origins["variant"]
        spans["start"], spans["end"] = (
            origins["place"] - bytes_before,
            origins["place"] + origins["stretch"] + bytes_after,
        )
        return spans


def _seed_hashes(text: np.ndarray, count: int, seed_length: int) -> np.ndarray:
    """Hash the ``seed_length`` bytes at each of the first ``count`` positions, read as two 64-bit words."""
    second_word_offset = max(seed_length - 8, 0)
    words = np.ndarray(
        count + second_word_offset, "<u8", text, strides=(1,)
    ) << np.uint64(8 * max(8 - seed_length, 0))
    words ^= words >> 29
    return mix64(
        words[:count] * np.uint64(0x9FB21C651E98DF25)
        + (words[second_word_offset:] << 1)
    )


def _find_anchors(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``window_size`` hashes, leftmost on ties."""
    minima = (hashes << _POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & np.uint64((1 << _POSITION_BITS) - 1)).view(np.int64)


@dataclass(frozen=True)
class SuffixPartitioner:
    """Extracts suffixes from documents and hash-partitions them into ``range_count`` ranges.

    A seed in ``hot_seeds`` would skew its range, so each window that selects one becomes a separate
    suffix, anchored at the window start and partitioned by a hash of all its bytes. With multiple
    ``passes``, each pass has its own ranges, and only the suffixes for ``this_pass`` are kept.
    """

    layout: SortKeyLayout
    range_count: int
    hot_seeds: np.ndarray
    passes: int = 1
    this_pass: int = 0

    def cut(
        self, data: np.ndarray, bounds: np.ndarray, documents: np.ndarray
    ) -> Iterator[Suffixes]:
        """Yield the suffixes of concatenated texts in batches of bounded size."""
        num_windows = len(data) - self.layout.length + 1
        for start in range(0, num_windows, _WINDOWS_PER_BATCH):
            yield self._cut_stretch(
                data,
                bounds,
                documents,
                start,
                min(start + _WINDOWS_PER_BATCH, num_windows),
            )

    def seeds(self, suffixes: Suffixes) -> np.ndarray:
        """Return the hash of each suffix's seed."""
        seed_bytes = np.zeros((len(suffixes) + 1, 16), np.uint8)
        seed_bytes[:-1, : self.layout.seed] = suffixes.keys[
            :, RANGE_BYTES : RANGE_BYTES + self.layout.seed
        ]
        return _seed_hashes(seed_bytes.ravel(), 16 * len(suffixes), self.layout.seed)[
            ::16
        ]

    def _is_hot(self, seeds: np.ndarray) -> np.ndarray:
        if not len(self.hot_seeds):
            return np.zeros(len(seeds), dtype=bool)
        return (
            self.hot_seeds.take(np.searchsorted(self.hot_seeds, seeds), mode="clip")
            == seeds
        )

    def _cut_stretch(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        documents: np.ndarray,
        start: int,
        stop: int,
    ) -> Suffixes:
        """Extract the suffixes for windows that begin in ``[start, stop)``."""
        layout = self.layout
        length = self.layout.length
        max_left = self.layout.reach
        padded = np.pad(data[start : stop + length - 1], (max_left, length + 8))
        hashes = _seed_hashes(padded[max_left:], stop - start + max_left, layout.seed)

        first_doc, last_doc = np.searchsorted(bounds, [start, stop - 1], "right") - 1
        local_bounds = bounds[first_doc : last_doc + 2] - start
        doc_indices = parent_indices(np.clip(local_bounds, 0, stop - start))
        windows = np.flatnonzero(
            np.arange(length, stop - start + length)
            <= local_bounds[1:].take(doc_indices)
        )
        window_anchors = _find_anchors(hashes, max_left + 1).take(windows)
        anchor_bounds = run_bounds(window_anchors)
        anchors, first_window, last_window = (
            window_anchors[anchor_bounds[:-1]],
            windows[anchor_bounds[:-1]],
            windows[anchor_bounds[1:] - 1],
        )

        is_hot = self._is_hot(hashes[anchors])
        hot_windows = concat_ranges(
            first_window[is_hot], (last_window - first_window + 1)[is_hot]
        )
        anchors, first_window, last_window = (
            np.concatenate([hot_windows, positions[~is_hot]])
            for positions in (anchors, first_window, last_window)
        )

        left_lengths = anchors - first_window
        right_lengths = last_window + length - anchors
        context = sliding_window_view(padded, max_left + length)[anchors]
        keys = np.empty((len(anchors), layout.width), np.uint8)
        keys[:, RANGE_BYTES : layout.lengths_at] = context[:, max_left:]
        keys[:, layout.width - max_left :] = context[:, :max_left]
        keys *= layout.used(left_lengths, right_lengths)
        layout.set_lengths(keys, left_lengths, right_lengths)

        partition_hashes = hashes[anchors]
        partition_hashes[: len(hot_windows)] = context[
            : len(hot_windows), max_left:
        ] @ mix64(np.arange(length))
        pass_ids, range_ids = np.divmod(
            mix64(partition_hashes) % np.uint64(self.passes * self.range_count),
            self.range_count,
        )
        keys[:, :RANGE_BYTES].view(">u4")[:, 0] = range_ids
        origins = documents.take(first_doc + doc_indices[first_window])
        origins["place"] = anchors - local_bounds[doc_indices[first_window]]
        return Suffixes(keys, origins).take(np.flatnonzero(pass_ids == self.this_pass))
