"""Find repeated windows in a merged range of sorted suffixes."""

import numpy as np

from lakewright.llm.ragged import parent_indices, run_bounds
from lakewright.llm.suffixes.records import RANGE_BYTES, SortKeyLayout
from lakewright.llm.suffixes.runs import Run


def find_repeated_windows(run: Run, layout: SortKeyLayout) -> np.ndarray:
    """Return the spans of all windows that also occur in a document with a smaller id, one per matching suffix.

    Two windows starting ``offset`` bytes before their anchors are equal if their suffixes share
    that many bytes of left context and fall in the same longest common prefix (LCP) interval, with
    a prefix extending to the end of the windows. Each iteration over the offsets refines the groups
    by one more byte of left context and drops singleton groups.
    """
    keys = run.suffixes.keys
    ids = np.ascontiguousarray(run.suffixes.origins["id"])
    left_lengths, right_lengths = layout.lengths(keys)
    lcp = np.minimum(
        run.shared - RANGE_BYTES, np.minimum(right_lengths, np.roll(right_lengths, 1))
    )
    rows = np.flatnonzero(
        np.maximum(lcp, np.roll(lcp, -1)) + left_lengths >= layout.length
    )
    group_ids = np.cumsum(lcp < layout.seed)[rows]
    lcp = lcp.astype(np.int16)

    bytes_before = np.zeros(len(keys), np.int64)
    bytes_after = np.zeros(len(keys), np.int64)
    for offset in range(layout.reach + 1):
        interval_ids = np.cumsum(lcp < layout.length - offset, dtype=np.int32)
        match_bounds = run_bounds(group_ids, interval_ids[rows])
        doc_ids = ids[rows]
        duplicate_rows = rows[
            doc_ids
            > np.repeat(
                np.minimum.reduceat(doc_ids, match_bounds[:-1]), np.diff(match_bounds)
            )
        ]
        bytes_before[duplicate_rows] = offset
        bytes_after[duplicate_rows] = np.maximum(
            bytes_after[duplicate_rows], layout.length - offset
        )

        has_left_context = left_lengths[rows] > offset
        rows = rows[has_left_context]
        group_keys = (
            group_ids[has_left_context] * 256 + keys[rows, layout.width - 1 - offset]
        )
        order = np.argsort(group_keys, kind="stable")
        group_bounds = run_bounds(group_keys[order])
        group_ids = parent_indices(group_bounds)
        has_match = np.diff(group_bounds)[group_ids] > 1
        rows = rows[order][has_match]
        group_ids = group_ids[has_match]
        if not len(rows):
            break

    matched_rows = np.flatnonzero(bytes_after)
    return run.suffixes.spans(
        matched_rows, bytes_before[matched_rows], bytes_after[matched_rows]
    )
