"""K-way merge using loser trees that track the longest common prefix (LCP).

Each key in a tree stores the length of its LCP with the key it last lost to. When two keys have
LCPs relative to the same smaller key, the one with the longer LCP sorts first, so no bytes are
read. Only equal LCPs require a byte comparison, which skips the known prefix. The merge produces
the LCP array of its output at no extra cost (Bingmann, Eberle and Sanders, "Engineering Parallel
String Sorting", 2017).

A single tree would need one Python iteration per key and level. The key range is therefore
partitioned into *lanes*, each with its own tree, and comparisons are vectorized across all trees.
"""

from itertools import pairwise

import numpy as np

from lakewright.llm.ragged import lengths_to_bounds

_MIN_LANE_KEYS = 64
_SAMPLES_PER_LANE = 8
# Sentinel LCP for an exhausted run. It loses every comparison.
_EXHAUSTED = -1


def as_strings(keys: np.ndarray) -> np.ndarray:
    """View rows of bytes as fixed-width strings, which NumPy sorts lexicographically."""
    return keys.view(f"S{keys.shape[1]}").ravel()


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes for each pair of rows."""
    mismatches = left != right
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        mismatches[:, 0] | (first_mismatch > 0), first_mismatch, left.shape[1]
    )


def _lane_split_points(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the split row for each lane boundary and run. Row numbers break ties between equal keys."""
    num_keys, num_runs = len(keys), len(bounds) - 1
    indexed_keys = as_strings(
        np.hstack(
            [keys, np.arange(num_keys, dtype=">u4").view(np.uint8).reshape(num_keys, 4)]
        )
    )
    num_lanes = num_keys // max(num_runs // 2, _MIN_LANE_KEYS)
    sample = np.sort(
        indexed_keys[
            np.random.default_rng(0).integers(
                num_keys, size=num_lanes * _SAMPLES_PER_LANE
            )
        ]
    )
    splitters = sample[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE]
    inner_splits = [
        start + np.searchsorted(indexed_keys[start:stop], splitters)
        for start, stop in pairwise(bounds)
    ]
    return np.vstack([bounds[:-1], np.transpose(inner_splits), bounds[1:]])


class _LoserForest:
    """One loser tree per lane, built over that lane's slice of every run. Node 0 of a tree holds its winner."""

    def __init__(self, keys: np.ndarray, starts: np.ndarray, stops: np.ndarray):
        self.width = keys.shape[1]
        # Overlapping key-width items at every byte offset, so each can be gathered with a single copy.
        self.bytes_from = np.ndarray(
            keys.size + 1,
            f"V{self.width}",
            np.pad(keys, ((0, 1), (0, 0))),
            strides=(1,),
        )
        num_lanes, num_runs = starts.shape
        self.leaves = 1 << (num_runs - 1).bit_length()

        rows, lcp = np.zeros((num_lanes, self.leaves), np.int64), np.full(
            (num_lanes, self.leaves), _EXHAUSTED
        )
        rows[:, :num_runs], lcp[:, :num_runs] = starts, np.where(
            starts < stops, 0, _EXHAUSTED
        )
        node_rows = np.empty_like(rows)
        node_lcp = np.empty_like(lcp)
        while (half := rows.shape[1] // 2) > 0:
            operands = (
                values[:, parity::2].ravel()
                for parity in (0, 1)
                for values in (rows, lcp)
            )
            results = (
                values.reshape(num_lanes, half) for values in self._play(*operands)
            )
            rows, lcp, node_rows[:, half : 2 * half], node_lcp[:, half : 2 * half] = (
                results
            )
        node_rows[:, :1], node_lcp[:, :1] = rows, lcp
        self.rows = node_rows.ravel()
        self.known = node_lcp.ravel()

    def _play(
        self,
        left: np.ndarray,
        left_lcp: np.ndarray,
        right: np.ndarray,
        right_lcp: np.ndarray,
    ) -> tuple:
        """Compare keys pairwise and return the winner rows, their LCPs, the loser rows and their LCPs with the winners."""
        right_wins = right_lcp > left_lcp
        winner_lcp = np.maximum(left_lcp, right_lcp)
        loser_lcp = np.minimum(left_lcp, right_lcp)
        tied = np.flatnonzero((left_lcp == right_lcp) & (left_lcp != _EXHAUSTED))
        if len(tied):
            known_lcp = left_lcp[tied]
            tails = self.bytes_from[
                np.array([left[tied], right[tied]]) * self.width + known_lcp
            ]
            left_tails, right_tails = tails.view(np.uint8).reshape(2, -1, self.width)
            tail_lcp = common_prefix_lengths(left_tails, right_tails)
            loser_lcp[tied] = np.minimum(known_lcp + tail_lcp, self.width)
            mismatch = np.arange(len(tied)), np.minimum(tail_lcp, self.width - 1)
            right_wins[tied] = (right_tails[mismatch] < left_tails[mismatch]) & (
                known_lcp + tail_lcp < self.width
            )
        winner = np.where(right_wins, right, left)
        return winner, winner_lcp, left + right - winner, loser_lcp

    def replay(
        self,
        roots: np.ndarray,
        run_indices: np.ndarray,
        rows: np.ndarray,
        lcp: np.ndarray,
    ) -> None:
        """Insert the next key from each winner's run and replay the comparisons from leaf to root."""
        nodes = run_indices + self.leaves
        for _ in range(self.leaves.bit_length() - 1):
            nodes >>= 1
            slots = roots + nodes
            rows, lcp, self.rows[slots], self.known[slots] = self._play(
                rows, lcp, self.rows[slots], self.known[slots]
            )
        self.rows[roots], self.known[roots] = rows, lcp


def merge_runs(
    keys: np.ndarray, lcp: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of fixed-width keys. Requires at least one key.

    ``lcp`` holds each key's LCP length with the previous key in its run. Returns the row indices in
    merged order and the corresponding LCP array.
    """
    split_points = _lane_split_points(keys, bounds)
    forest = _LoserForest(keys, split_points[:-1], split_points[1:])
    run_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    input_lcp = np.append(lcp, _EXHAUSTED)
    input_lcp[split_points.ravel()] = _EXHAUSTED

    order = np.empty(len(keys), np.int64)
    merged_lcp = np.empty(len(keys), np.int64)
    lane_bounds = lengths_to_bounds(np.diff(split_points, axis=0).sum(axis=1))
    roots = np.arange(len(split_points) - 1) * forest.leaves
    output_positions = lane_bounds[:-1]
    while (is_active := forest.known[roots] != _EXHAUSTED).any():
        roots = roots[is_active]
        output_positions = output_positions[is_active]
        winner = forest.rows[roots]
        order[output_positions], merged_lcp[output_positions] = (
            winner,
            forest.known[roots],
        )
        output_positions = output_positions + 1
        forest.replay(roots, run_indices[winner], winner + 1, input_lcp[winner + 1])

    inner_bounds = np.unique(lane_bounds)[1:-1]
    merged_lcp[inner_bounds] = common_prefix_lengths(
        keys[order[inner_bounds - 1]], keys[order[inner_bounds]]
    )
    return order, merged_lcp
