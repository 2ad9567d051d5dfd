"""Stateful streaming operators for deduplication, sessionisation, sliding-window peaks and running features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.columns import all_not_null, fill_null
from lakewright.functions.times import seconds_between, utc_time
from lakewright.operators.checks import require
from lakewright.storage.published import publish
from lakewright.streaming.sinks import (
    BatchLog,
    checkpoint_path,
    stream_append,
    stream_batches,
)

# A watermark delay long enough that no row is ever late.
UNLIMITED_DURATION = "3650000 days"


def _to_watermark_timestamp(event_time: Column) -> Column:
    """Convert a UTC time to the timezone-aware timestamp that watermarks require.

    Seconds are counted from year 1, because a watermark starts at zero and would drop times before 1970.
    """
    return F.timestamp_seconds(
        seconds_between(utc_time(datetime.min), event_time.cast("timestamp_ntz"))
    )


def _dedupe_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    Streaming deduplication shuffles every row, so a heavily duplicated key would otherwise skew a single task.
    """

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream.mapInArrow(dedupe_batches, stream.schema)


def stream_dedupe(
    stream: DataFrame,
    keys: Sequence[str],
    table_path: str,
    remember: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first row per key to a table, dropping duplicates that arrive within ``remember`` of it.

    State expires by processing time, so no record is dropped as late data.
    """
    timestamped_df = _dedupe_within_batches(stream, list(keys)).withColumn(
        "_arrived", F.current_timestamp()
    )
    deduped_df = timestamped_df.withWatermark(
        "_arrived", remember
    ).dropDuplicatesWithinWatermark(list(keys))
    return stream_append(deduped_df.drop("_arrived"), table_path, every)


@dataclass(frozen=True)
class StreamedChains:
    """Per-key event chains (sessions), stored under ``path``. A chain closes when inactivity exceeds ``gap``."""

    path: str
    key: str
    time: str
    value: str
    gap: str = "24 hours"

    def _totals(self) -> dict[str, Column]:
        return {
            "chain_start": F.min(self.time),
            "chain_end": F.max(self.time),
            "events": F.count("*"),
            "total": F.sum(fill_null(self.value, 0).cast("long")),
        }

    def follow(
        self, stream: DataFrame, lateness: str, every: str | None = None
    ) -> StreamingQuery:
        """Append each chain to the ``closed`` table once no event within the allowed ``lateness`` can extend it."""
        events = stream.filter(all_not_null(self.time)).withColumn(
            "_clock", _to_watermark_timestamp(F.col(self.time))
        )
        sessions = events.withWatermark("_clock", lateness).groupBy(
            self.key, F.session_window("_clock", self.gap)
        )
        chains = sessions.agg(
            *[agg_expr.alias(name) for name, agg_expr in self._totals().items()]
        )
        return stream_append(
            chains.drop("session_window"), f"{self.path}/closed", every
        )

    def publish_open(self, spark: SparkSession) -> DataFrame:
        """Publish the open chains from the state store and return their union with the closed chains."""
        state_df = spark.read.format("statestore").load(
            checkpoint_path(f"{self.path}/closed")
        )
        buffers_df = state_df.select("value.*").drop("session_window")
        expected = [self.key, "min", "max", "count", "sum"]
        require(
            buffers_df.columns == expected,
            f"the stream's state holds {buffers_df.columns} instead of {expected}",
        )
        open_df = buffers_df.toDF(self.key, *self._totals())
        closed_df = spark.read.schema(open_df.schema).parquet(f"{self.path}/closed")
        return closed_df.unionByName(publish(open_df, f"{self.path}/open"))


@dataclass(frozen=True)
class StreamedPeaks:
    """Per-key ``peak`` value and ``row_count`` over sliding windows of ``window_days``, with a one-day slide."""

    path: str
    key: str
    day: str
    value: str
    window_days: Sequence[int] = (1, 7)

    def follow(
        self, stream: DataFrame, lateness: str, every: str | None = None
    ) -> StreamingQuery:
        """Write the windows updated by each micro-batch. A window accepts late data for ``lateness`` after its end."""
        windows = [
            F.struct(
                F.lit(days).alias("window_days"),
                F.date_sub(self.day, offset).alias("window_start"),
            )
            for days in self.window_days
            for offset in range(days)
        ]
        exploded_df = stream.filter(all_not_null(self.day, self.value)).select(
            self.key, self.value, F.inline(F.array(*windows))
        )
        windowed_df = exploded_df.withColumn(
            "_end",
            _to_watermark_timestamp(F.col("window_start") + F.col("window_days")),
        )
        # The watermark tracks window ends, which lead event time by the longest window, so add that to the delay.
        watermarked_df = windowed_df.withWatermark(
            "_end", f"{lateness} {max(self.window_days)} days"
        )
        peaks = watermarked_df.groupBy(
            self.key, "window_days", "window_start", "_end"
        ).agg(F.max(self.value).alias("peak"), F.count("*").alias("row_count"))
        return stream_batches(
            peaks.drop("_end"),
            BatchLog(stream.sparkSession, self.path).append,
            self.path,
            every,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return BatchLog(spark, self.path).read_latest(
            [self.key, "window_days", "window_start"]
        )


@dataclass(frozen=True)
class StreamedFeatures:
    """Per-key running ``row_count``, ``mean_value`` and ``latest`` row by ``order``, with its ``carried`` columns."""

    path: str
    key: str
    value: str
    order: Sequence[str]
    carried: Sequence[str] = ()

    def follow(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Write features for the keys updated by each micro-batch. Hot keys are pre-aggregated before the shuffle."""
        features = (
            stream.filter(all_not_null(self.key))
            .groupBy(self.key)
            .agg(
                F.count("*").alias("row_count"),
                F.avg(self.value).alias("mean_value"),
                F.max(F.struct(*self.order, *self.carried)).alias("latest"),
            )
        )
        return stream_batches(
            features, BatchLog(stream.sparkSession, self.path).append, self.path, every
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return BatchLog(spark, self.path).read_latest([self.key])
