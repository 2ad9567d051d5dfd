"""Sorted runs of suffixes and the front coding (prefix compression) used to shuffle them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard

from lakewright.llm.ragged import lengths_to_bounds, parent_indices, run_bounds
from lakewright.llm.suffixes.loser_tree import (
    as_strings,
    common_prefix_lengths,
    merge_runs,
)
from lakewright.llm.suffixes.records import ORIGIN, SortKeyLayout, Suffixes

_HEAD = np.dtype(
    [("shared", "<u2"), ("left", "u1"), ("right", "u1"), ("origin", ORIGIN)]
)


@dataclass(frozen=True)
class Run:
    """Suffixes sorted by key, with the longest common prefix (LCP) length of each key and its predecessor."""

    suffixes: Suffixes
    shared: np.ndarray


def sort_suffixes(suffixes: Suffixes) -> Run:
    """Sort the suffixes of one task's block."""
    suffixes = suffixes.take(np.argsort(as_strings(suffixes.keys), kind="stable"))
    lcp = np.zeros(len(suffixes), np.int64)
    lcp[1:] = common_prefix_lengths(suffixes.keys[:-1], suffixes.keys[1:])
    return Run(suffixes, lcp)


def deduplicate_suffixes(run: Run, layout: SortKeyLayout) -> tuple[Run, np.ndarray]:
    """For each key, keep the suffixes with the smallest document id and return the rest as repeated spans.

    Even a passage found in a third of all documents is therefore shuffled only once per run. The same holds
    for a long repetition of one character or word: equal keys with overlapping or adjacent windows
    are merged into the first.
    """
    origins = run.suffixes.origins
    is_duplicate = run.shared == layout.width
    group_bounds = np.append(np.flatnonzero(~is_duplicate), len(origins))
    group_ids = parent_indices(group_bounds)
    is_repeat = (
        origins["id"] > np.minimum.reduceat(origins["id"], group_bounds[:-1])[group_ids]
    )
    repeat_indices = np.flatnonzero(is_repeat)
    left, right = layout.lengths(run.suffixes.keys)
    spans = run.suffixes.spans(
        repeat_indices, left[repeat_indices], right[repeat_indices]
    )

    last_offset = origins["place"] + origins["stretch"]
    gap = origins["place"] - np.roll(last_offset, 1)
    merge_bounds = run_bounds(
        origins["id"],
        origins["variant"],
        np.cumsum(~is_duplicate | (gap < 0) | (gap > layout.length)),
    )
    keep_mask = ~is_repeat[merge_bounds[:-1]]
    first_indices = merge_bounds[:-1][keep_mask]
    last_indices = merge_bounds[1:][keep_mask] - 1
    deduplicated = run.suffixes.take(first_indices)
    deduplicated.origins["stretch"] = (
        last_offset[last_indices] - deduplicated.origins["place"]
    )

    lcp = np.full(len(deduplicated), layout.width)
    lcp[run_bounds(group_ids[first_indices])[:-1]] = run.shared[group_bounds[:-1]]
    return Run(deduplicated, lcp), spans


def _transmitted_bytes_mask(headers: np.ndarray, layout: SortKeyLayout) -> np.ndarray:
    """Return a mask of the key bytes to serialise, excluding padding and the prefix shared with the previous key."""
    column = np.arange(layout.width + 1)
    mask = (column[:-1] >= column[:, None]).take(headers["shared"], 0)
    mask &= layout.used(headers["left"], headers["right"])
    return mask


def front_code(
    run: Run, bounds: np.ndarray, layout: SortKeyLayout
) -> Iterator[tuple[bytes, bytes]]:
    """Split a run at ``bounds`` and yield each part's headers and non-shared key bytes, both compressed."""
    headers = np.empty(len(run.shared), _HEAD)
    headers["shared"], headers["origin"] = run.shared, run.suffixes.origins
    headers["left"], headers["right"] = layout.lengths(run.suffixes.keys)
    headers["shared"][bounds[:-1]] = 0
    mask = _transmitted_bytes_mask(headers, layout)
    compressor = zstandard.ZstdCompressor(level=1)
    for start, stop in pairwise(bounds):
        byte_planes = headers[start:stop].view(np.uint8).reshape(-1, _HEAD.itemsize).T
        tails = run.suffixes.keys[start:stop][mask[start:stop]]
        yield compressor.compress(byte_planes.tobytes()), compressor.compress(tails)


def _restore_prefixes(keys: np.ndarray, lcp: np.ndarray, layout: SortKeyLayout) -> None:
    """Copy each key's shared prefix from the previous key, in place."""
    rows = np.flatnonzero(lcp)
    for column in range(layout.width):
        rows = rows[lcp[rows] > column]
        is_consecutive = np.diff(rows, prepend=-1) == 1
        keys[rows, column] = keys[
            np.maximum.accumulate(np.where(is_consecutive, 0, rows - 1)), column
        ]


def merge_front_coded_runs(
    parts: Sequence[tuple[bytes, bytes]], layout: SortKeyLayout
) -> Run:
    """Decode front-coded runs and merge them into one."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(headers), np.uint8).reshape(_HEAD.itemsize, -1)
        for headers, _ in parts
    ]
    bounds = lengths_to_bounds([plane.shape[1] for plane in byte_planes])
    headers = np.ascontiguousarray(np.hstack(byte_planes).T).view(_HEAD).ravel()

    lcp = headers["shared"].astype(np.int64)
    keys = np.zeros((len(headers), layout.width), np.uint8)
    keys[_transmitted_bytes_mask(headers, layout)] = np.frombuffer(
        b"".join(decompress(tails) for _, tails in parts), np.uint8
    )
    layout.set_lengths(keys, headers["left"], headers["right"])
    _restore_prefixes(keys, lcp, layout)

    order, lcp = merge_runs(keys, lcp, bounds)
    return Run(Suffixes(keys, headers["origin"]).take(order), lcp)
