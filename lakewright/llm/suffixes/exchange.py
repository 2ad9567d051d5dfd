"""Distributed merge sort: sort blocks locally, shuffle front-coded runs, and merge them per range.

Each task splits its sorted block into at most ``fan_out`` runs. If there are more ranges than
that, additional shuffle rounds each merge about one block of runs and split the result further.
This keeps runs long enough for front coding to be effective and limits every merge to about one
block, regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from lakewright.llm.ragged import byte_view, mix64, run_bounds
from lakewright.llm.suffixes.matches import find_repeated_windows
from lakewright.llm.suffixes.records import ORIGIN, SPAN, SuffixPartitioner, Suffixes
from lakewright.llm.suffixes.runs import (
    Run,
    front_code,
    merge_front_coded_runs,
    deduplicate_suffixes,
    sort_suffixes,
)
from lakewright.session import get_parallelism

# ``settled`` holds duplicate spans found in earlier rounds, which are passed through to the final output.
_RUN_SCHEMA = "merger int, heads binary, tails binary, settled binary"
_SPAN_SCHEMA = "id long, variant long, start int, end int"


def suffix_blocks(
    batches: Iterable[pa.RecordBatch], partitioner: SuffixPartitioner, block_size: int
) -> Iterator[Suffixes]:
    """Yield the suffixes of ``(id, variant, text)`` rows in blocks of about ``block_size``."""
    chunks, count = [], 0
    for batch in batches:
        documents = np.zeros(batch.num_rows, ORIGIN)
        documents["id"], documents["variant"] = batch["id"], batch["variant"]
        for chunk in partitioner.cut(*byte_view(batch["text"]), documents):
            chunks.append(chunk)
            count += len(chunk)
            if count >= block_size:
                block = Suffixes.joined(chunks)
                chunks = []
                count = 0
                yield block
    if count:
        yield Suffixes.joined(chunks)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    spans = spans.take(np.lexsort([spans["start"], spans["variant"], spans["id"]]))
    doc_bounds = run_bounds(spans["id"], spans["variant"])
    doc_offsets = np.repeat(np.arange(len(doc_bounds) - 1) << 32, np.diff(doc_bounds))
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    group_starts = np.flatnonzero(
        doc_offsets + spans["start"] > np.append(-1, running_max_end)[:-1]
    )
    merged = spans.take(group_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


def round_strides(range_count: int, fan_out: int) -> list[int]:
    """Return the number of ranges a run covers in each shuffle round."""
    strides = [1]
    while strides[0] * fan_out < range_count:
        strides.insert(0, strides[0] * fan_out)
    return strides


@dataclass(frozen=True)
class SuffixSort:
    """A distributed suffix sort of a corpus, holding about ``block_size`` suffixes in memory per task."""

    cutter: SuffixPartitioner
    block_size: int
    fan_out: int

    def repeats(self, documents_df: DataFrame) -> DataFrame:
        """Return ``(id, variant, start, end)`` spans whose union covers exactly the repeated windows."""
        strides = round_strides(self.cutter.range_count, self.fan_out)
        # Sort first so that a retried task builds the same blocks regardless of input row order.
        runs_df = documents_df.sortWithinPartitions("id", "variant").mapInArrow(
            lambda batches: self._sorted_runs(batches, strides[0]), _RUN_SCHEMA
        )
        for stride in strides[1:]:
            runs_df = self._cut_finer(runs_df, stride)
        return self._by_merger(runs_df).applyInArrow(
            lambda encoded_runs: self._spans(encoded_runs), _SPAN_SCHEMA
        )

    def _by_merger(self, runs_df: DataFrame) -> GroupedData:
        return runs_df.repartitionById(
            get_parallelism(runs_df.sparkSession), "merger"
        ).groupBy("merger")

    def _sorted_runs(
        self, batches: Iterable[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        for block in suffix_blocks(batches, self.cutter, self.block_size):
            salt = int(
                mix64(block.origins["id"][:1] + block.origins["place"][:1])[0] >> 33
            )
            yield self._deal(sort_suffixes(block), np.empty(0, SPAN), stride, salt)

    def _cut_finer(self, runs_df: DataFrame, stride: int) -> DataFrame:
        def merge_and_partition(encoded_runs: pa.Table) -> pa.Table:
            return pa.table(
                self._deal(
                    *self._merge(encoded_runs),
                    stride,
                    encoded_runs["merger"][0].as_py()
                )
            )

        return self._by_merger(runs_df).applyInArrow(merge_and_partition, _RUN_SCHEMA)

    def _deal(
        self, run: Run, resolved_spans: np.ndarray, stride: int, salt: int
    ) -> pa.RecordBatch:
        """Deduplicate a run, split it every ``stride`` ranges, and assign each split to a merger.

        Each group of ranges is shared by as many mergers as it has ranges, and ``salt`` selects one.
        """
        run, duplicate_spans = deduplicate_suffixes(run, self.cutter.layout)
        first_range = run.suffixes.range_numbers() // stride * stride
        bounds = run_bounds(first_range)
        first_merger = first_range[bounds[:-1]]
        merger_ids = first_merger + salt % np.minimum(
            stride, self.cutter.range_count - first_merger
        )
        heads, tails = zip(*front_code(run, bounds, self.cutter.layout))
        span_chunks = np.array_split(
            merge_spans(np.concatenate([resolved_spans, duplicate_spans])),
            len(merger_ids),
        )
        columns = [
            merger_ids.astype(np.int32),
            list(heads),
            list(tails),
            [chunk.tobytes() for chunk in span_chunks],
        ]
        return pa.record_batch(columns, names=["merger", "heads", "tails", "settled"])

    def _merge(self, encoded_runs: pa.Table) -> tuple[Run, np.ndarray]:
        run = merge_front_coded_runs(
            list(
                zip(
                    encoded_runs["heads"].to_pylist(), encoded_runs["tails"].to_pylist()
                )
            ),
            self.cutter.layout,
        )
        return run, np.frombuffer(b"".join(encoded_runs["settled"].to_pylist()), SPAN)

    def _spans(self, encoded_runs: pa.Table) -> pa.Table:
        run, resolved_spans = self._merge(encoded_runs)
        spans = np.concatenate(
            [resolved_spans, find_repeated_windows(run, self.cutter.layout)]
        )
        return pa.table(
            {name: np.ascontiguousarray(spans[name]) for name in SPAN.names}
        )
