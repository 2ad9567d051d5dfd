"""Rebatch a sorted stream of Arrow batches so that no group is split across batches."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from lakewright.llm.ragged import run_bounds


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the bounds of each run of consecutive rows with equal numeric ``keys``."""
    return run_bounds(*(batch[key].to_numpy() for key in keys))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete groups, buffering until there are about ``min_rows`` rows."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            combined = pa.concat_batches(buffered)
            last_group_start = group_bounds(combined, keys)[-2]
            buffered = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)
