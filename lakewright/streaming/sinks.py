"""Streaming sinks with exactly-once semantics."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakewright.operators.aggregates import latest_per_key
from lakewright.storage.sinks import rebalance_partitions
from lakewright.storage.tables import VersionedFolder, read_folder, write_folder

STREAM_SETTINGS = {
    # RocksDB keeps state on disk and checkpoints it as a changelog, so state can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows before the shuffle to reduce a hot key to one row per session.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_START_LOCK = threading.Lock()


def checkpoint_path(table_path: str) -> str:
    return f"{table_path}/_checkpoint"


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, table_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or process the available data and stop if it is omitted.

    A query copies the session config at startup, so defaults for settings the caller has not set
    are applied only while it starts. A lock ensures that queries start one at a time.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = STREAM_SETTINGS | {
        "spark.sql.streaming.noDataMicroBatches.enabled": every is not None
    }
    with _START_LOCK:
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in missing_keys:
                spark.conf.set(key, defaults[key])
            return writer.trigger(**trigger).start(
                checkpointLocation=checkpoint_path(table_path)
            )
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def stream_append(
    stream: DataFrame, table_path: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table."""
    return _start_query(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", table_path),
        table_path,
        every,
    )


def stream_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    table_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows and its batch ID to ``handler``, which must be idempotent."""
    return _start_query(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(handler),
        table_path,
        every,
    )


class BatchLog:
    """An append-only table with one folder per batch. Replayed batches are skipped; partial writes are never read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._batches = VersionedFolder(spark, f"{path}/batches")
        self._folded = VersionedFolder(spark, f"{path}/folded")

    def _parts(self) -> dict[int, str]:
        """Return the table's active folders, keyed by the last batch ID in each."""
        parts = dict(list(self._folded.versions().items())[-1:])
        last_compacted_id = max(parts, default=-1)
        return parts | {
            batch_id: folder
            for batch_id, folder in self._batches.versions().items()
            if batch_id > last_compacted_id
        }

    def _read(self, parts: dict[int, str]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"no batch has reached {self._batches.path} yet")
        return self.spark.read.schema(
            read_folder(self.spark, parts[max(parts)]).schema
        ).parquet(*parts.values())

    def last_batch(self) -> int | None:
        return max(self._parts(), default=None)

    def has(self, batch_id: int) -> bool:
        return batch_id <= max(self._parts(), default=-1)

    def append(self, df: DataFrame, batch_id: int) -> None:
        if self.has(batch_id):
            # Use a no-op write, because a stateful query commits its state only when the batch is consumed.
            df.write.save(format="noop", mode="append")
            return
        with self._batches.new_version(batch_id) as folder:
            write_folder(df.withColumn("_batch", F.lit(batch_id).cast("long")), folder)

    def schema(self) -> StructType | None:
        """Return the schema of the latest batch, or None if no batch has been written."""
        parts = self._parts()
        return read_folder(self.spark, parts[max(parts)]).schema if parts else None

    def read(self) -> DataFrame:
        """Read all batches, including the ``_batch`` column. Columns added later are null in older rows."""
        return self._read(self._parts())

    def read_latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row per key, treating the table as a changelog."""
        return latest_per_key(self.read(), keys, ["_batch"]).drop("_batch")

    def fold(self, keys: Sequence[str] = (), sort_by: Sequence[str] = ()) -> list[str]:
        """Compact the existing batches into one folder, keeping only the latest row per key if ``keys`` is given.

        Safe to call while the stream is running. Returns the superseded folders that a retention policy can delete.
        """
        parts = self._parts()
        df = (
            latest_per_key(self._read(parts), keys, ["_batch"])
            if keys
            else rebalance_partitions(self._read(parts), sort_by)
        )
        df = df.sortWithinPartitions(*sort_by) if sort_by else df
        last_batch_id = max(parts)
        if last_batch_id not in self._folded.versions():
            with self._folded.new_version(last_batch_id) as folder:
                write_folder(df, folder)
        superseded_folders = [
            folder
            for batch_id, folder in self._batches.versions().items()
            if batch_id <= last_batch_id
        ]
        return superseded_folders + self._folded.superseded()
