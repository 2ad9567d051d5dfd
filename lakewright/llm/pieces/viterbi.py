"""Viterbi search over a piece lattice, vectorised across words."""

from itertools import pairwise

import numpy as np

from lakewright.llm.ragged import parent_indices, run_bounds


def best_path(
    start: np.ndarray, end: np.ndarray, score: np.ndarray, size: int
) -> np.ndarray:
    """Return the ordered edge indices of the highest-scoring path from position 0 to ``size``.

    Ties at a position go to the highest edge index. Positions that no edge spans split the
    lattice into independent segments. All segments are processed together, one position per
    iteration, so the iteration count is the length of the longest segment.
    """
    span_counts = np.cumsum(
        np.bincount(start + 1, minlength=size + 1)
        - np.bincount(end, minlength=size + 1)
    )
    segment_bounds = np.flatnonzero(span_counts == 0)
    segment_start = segment_bounds[parent_indices(segment_bounds)][start]
    starts_segment = start == segment_start
    depth = (end - segment_start).astype(
        np.min_scalar_type(np.diff(segment_bounds).max())
    )
    depth_order = np.argsort(depth, kind="stable")

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for run_start, run_stop in pairwise(run_bounds(depth[depth_order])):
        edges = depth_order[run_start:run_stop]
        positions = end[edges]
        path_scores = (
            np.where(starts_segment[edges], 0.0, best_scores[start[edges]])
            + score[edges]
        )
        np.maximum.at(best_scores, positions, path_scores)
        is_best = path_scores == best_scores[positions]
        np.maximum.at(backpointers, positions[is_best], edges[is_best])

    on_path = np.zeros(size + 1, dtype=bool)
    positions = segment_bounds[1:]
    while len(positions):
        on_path[positions] = True
        edges = backpointers[positions]
        positions = start[edges[~starts_segment[edges]]]
    return backpointers[on_path]
