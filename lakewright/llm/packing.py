"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

The algorithm is online and uses only the number of open windows (bins) at each fill level. Each
document is assigned to the level that minimises the sum of squared counts, which keeps gaps of
every size available for later documents (Csirik et al., "On the Sum-of-Squares Algorithm
for Bin Packing", 2006). Partitions are packed independently, so no shuffle is needed.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import as_column
from lakewright.llm.ragged import byte_view, list_view, portions
from lakewright.llm.tokens import WORD_POOL_BYTES, TextTokenizer

# The dtype of the token ids in ``token_bytes``; deserialise them with ``numpy.frombuffer``.
TOKEN_TYPE = np.dtype("<u4")

_PIECE_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: Any
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, size: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:size]), self._replace(
            start=self.start + size, ids=self.ids[size:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Packs documents into windows of ``capacity`` tokens, emitting each window as soon as it is full."""

    def __init__(self, capacity: int, max_padding: float, max_open: int):
        self.capacity = capacity
        self.max_padding = max_padding
        self.max_open = max_open
        self.levels = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[Window]] = defaultdict(list)
        self.open_count = 0
        self.packed_ids = 0

    def best_level(self, size: int) -> int:
        """Return the fill level where adding ``size`` tokens minimises the sum of squares, the highest on ties.

        Level 0 opens a new window. Empty and full windows are excluded from the sum.
        """
        max_level = self.capacity - size
        cost_delta = 2 * (self.levels[size:] - self.levels[: max_level + 1]) + 2
        cost_delta[0] -= 1
        cost_delta[max_level] -= 1
        cost_delta[1:][self.levels[1 : max_level + 1] == 0] = np.iinfo(np.int64).max
        return max_level - int(cost_delta[::-1].argmin())

    def add(self, document: Piece) -> Iterator[Window]:
        """Add a document and yield finished windows. Oversized documents split into full windows and a remainder."""
        while len(document.ids) > self.capacity:
            head, document = document.split(self.capacity)
            yield [head]
        self.packed_ids += document.doc_tokens

        level = self.best_level(len(document.ids))
        window = [*(self._take(level) if level else ()), document]
        if (level := level + len(document.ids)) == self.capacity:
            yield window
            return
        self.open[level].append(window)
        self.levels[level] += 1
        self.open_count += 1
        if self.open_count >= self.max_open:
            yield from self.close()

    def _take(self, level: int) -> Window:
        self.levels[level] -= 1
        self.open_count -= 1
        return self.open[level].pop()

    def close(self) -> Iterator[Window]:
        """Flush all open windows.

        While the padding ratio exceeds ``max_padding``, the least-filled window is redistributed
        into the largest gaps in the others, which minimises the number of splits.
        """
        fill_levels = np.repeat(np.arange(self.capacity + 1), self.levels).tolist()
        windows = deque(
            (self.capacity - level, self._take(level)) for level in fill_levels
        )
        padding = sum(gap for gap, _ in windows)
        while padding >= self.capacity and padding > self.max_padding * self.packed_ids:
            padding -= self.capacity
            for remainder in windows.popleft()[1]:
                while len(remainder.ids):
                    gap, window = windows.popleft()
                    head, remainder = remainder.split(gap)
                    window.append(head)
                    if len(head.ids) == gap:
                        yield window
                    else:
                        windows.appendleft((gap - len(head.ids), window))
        self.packed_ids = 0
        yield from (window for _, window in windows)


def _build_piece_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], id_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    if rows:
        fields = {
            "doc_id": id_type,
            **dict.fromkeys(_PIECE_COLUMNS, pa.int64()),
            "token_bytes": pa.binary(),
        }
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], pa.schema(fields)
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    eos_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_padding: float = 0.002,
    max_open: int = 8192,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, contiguous from 0) and ``token_bytes``.
    Sequence ids are unique but not consecutive. They depend on the partitioning, but not on row order.

    A document that fits in a sequence is split only when open windows are flushed: at the end of a
    partition, or once ``max_open`` windows are buffered. Just enough documents are split to bring padding
    below the ``max_padding`` fraction of tokens, or below one window. ``math.inf`` disables these splits.

    A null or empty text produces only ``eos_id``. Each row is a document, even with a null or duplicate
    id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, id_type = tokenizer.load(), None
        packer = SumOfSquaresPacker(capacity, max_padding, max_open)
        partition_id = TaskContext.get().partitionId()
        sequence_ids = iter(range(partition_id << 32, (partition_id + 1) << 32))

        def pack_batch(sub_batch: pa.RecordBatch) -> Iterator[Window]:
            ids, bounds = list_view(encode(sub_batch["text"]))
            for doc_id, start, stop in zip(
                sub_batch["doc_id"].to_pylist(), bounds, bounds[1:]
            ):
                doc_token_ids = np.append(ids[start:stop], eos_id).astype(TOKEN_TYPE)
                yield from packer.add(
                    Piece(doc_id, len(doc_token_ids), 0, doc_token_ids)
                )

        for batch in batches:
            id_type = batch["doc_id"].type
            for row_slice in portions(byte_view(batch["text"])[1], WORD_POOL_BYTES):
                yield from _build_piece_batches(
                    pack_batch(batch[row_slice]), sequence_ids, id_type
                )
        yield from _build_piece_batches(packer.close(), sequence_ids, id_type)

    texts_df = docs.select(
        as_column(id_column).alias("doc_id"), as_column(text_column).alias("text")
    )
    numeric_fields = ", ".join(f"`{name}` long" for name in _PIECE_COLUMNS)
    schema = f"doc_id {texts_df.dtypes[0][1]}, {numeric_fields}, token_bytes binary"
    # Sort so that packing is deterministic across task retries, regardless of input row order.
    return texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``token_bytes`` padded to ``capacity``, and its pieces' ``doc_ids`` and ``lengths``.

    A trainer can derive position ids and block-diagonal attention masks from the lengths.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_bytes"))
    )
    concatenated = F.aggregate(
        "parts.token_bytes", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded = F.rpad(
        concatenated,
        capacity * TOKEN_TYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_TYPE).tobytes()),
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            padded.alias("token_bytes"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
