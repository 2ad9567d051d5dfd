"""Maintain an SCD Type 2 table from a stream of snapshots that may arrive out of order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.columns import fill_null
from lakewright.functions.hashing import bucket
from lakewright.operators.aggregates import latest_per_key
from lakewright.operators.history import build_scd2_from_snapshots
from lakewright.operators.joins import join_on
from lakewright.operators.salting import salted_join
from lakewright.storage.scratch import materialize
from lakewright.streaming.sinks import BatchLog, stream_batches

# Number of key hash buckets. Snapshot files are sorted by bucket to enable data skipping.
KEY_BUCKETS = 4096
# Number of batches between compactions of the current-version log.
FOLD_EVERY = 16


@dataclass(frozen=True)
class StreamedHistory:
    """An SCD Type 2 table at ``path``, built from snapshots ordered by ``seen_at``, then ``row_id``.

    In-order snapshots are compared only with their key's current version. A late-arriving snapshot
    can split a version and cause a previously redundant snapshot to start a new one. All snapshots
    are therefore retained, and a key with late data is rebuilt from its full snapshot history.
    """

    path: str
    keys: Sequence[str]
    attributes: Sequence[str]
    seen_at: str
    row_id: str

    def _logs(self, spark: SparkSession) -> list[BatchLog]:
        """Return the batch logs for snapshots, expired versions and current versions.

        Each current version also stores ``_last``, the sort key of its key's latest snapshot, and
        ``_since``, the first batch whose expired versions are still valid for that key.
        """
        return [
            BatchLog(spark, f"{self.path}/{name}")
            for name in ("snapshots", "ended", "current")
        ]

    def _touched_keys(
        self, incoming_df: DataFrame, current: BatchLog, number: int
    ) -> DataFrame:
        """Return each batch key's ``_last``, ``_since``, ``_late`` flag and, unless late, current row (``_head``)."""
        sort_key = F.struct(self.seen_at, self.row_id)
        bounds_df = incoming_df.groupBy(*self.keys).agg(
            F.min(sort_key).alias("_first"), F.max(sort_key).alias("_newest")
        )
        empty_df = incoming_df.limit(0).withColumns(
            {"_last": sort_key, "_since": F.lit(0), "_batch": F.lit(0)}
        )
        current_df = (
            empty_df
            if current.last_batch() is None
            else join_on(current.read(), bounds_df, self.keys, "left_semi")
        )
        current_df = latest_per_key(current_df, self.keys, ["_batch"])
        current_df = current_df.select(
            *self.keys, F.struct(*incoming_df.columns).alias("_head"), "_last", "_since"
        )
        is_in_order = F.col("_first") > F.col("_last")
        return join_on(bounds_df, current_df, self.keys, "left").select(
            *self.keys,
            F.greatest("_last", "_newest").alias("_last"),
            F.when(is_in_order, F.col("_since")).otherwise(number).alias("_since"),
            fill_null(~is_in_order, False).alias("_late"),
            F.when(is_in_order, F.col("_head")).alias("_head"),
        )

    def merge_batch(self, batch_df: DataFrame, number: int) -> None:
        """Merge a micro-batch idempotently. After a partial failure, a replay performs only the missing writes."""
        snapshot_log, expired_log, current_log = self._logs(batch_df.sparkSession)
        if current_log.has(number):
            return
        key_bucket = bucket(KEY_BUCKETS, "history", *self.keys)
        incoming_df = materialize(
            batch_df.select(
                self.row_id, *self.keys, *self.attributes, self.seen_at
            ).distinct()
        )
        affected_keys_df = materialize(
            self._touched_keys(incoming_df, current_log, number)
        )

        snapshots_df = incoming_df.unionByName(
            affected_keys_df.dropna(subset="_head").select("_head.*")
        )
        late_keys_df = affected_keys_df.filter("_late")
        if late_buckets := late_keys_df.agg(F.collect_set(key_bucket)).first()[0]:
            prior_df = (
                snapshot_log.read()
                .filter(F.col("_bucket").isin(late_buckets))
                .select(*incoming_df.columns)
            )
            prior_df = salted_join(
                prior_df,
                late_keys_df.select(*self.keys),
                self.keys,
                "left_semi",
                scatter_by=[self.row_id],
            )
            snapshots_df = materialize(snapshots_df.unionByName(prior_df))
        versions_df = materialize(
            build_scd2_from_snapshots(
                snapshots_df, self.keys, self.attributes, self.seen_at, self.row_id
            )
        )

        is_current = F.col("current_version") == 1
        key_state_df = affected_keys_df.select(*self.keys, "_last", "_since")
        snapshot_log.append(
            incoming_df.withColumn("_bucket", key_bucket).sortWithinPartitions(
                "_bucket"
            ),
            number,
        )
        expired_log.append(versions_df.filter(~is_current), number)
        current_log.append(
            join_on(versions_df.filter(is_current), key_state_df, self.keys), number
        )
        self._fold(batch_df.sparkSession, number + 1)

    def _fold(self, spark: SparkSession, batches: int) -> None:
        """Compact logs when due. Append-only logs wait for the batch count to double, keeping total cost linear."""
        snapshot_log, expired_log, current_log = self._logs(spark)
        if batches % FOLD_EVERY == 0:
            current_log.fold(self.keys)
            if (batches // FOLD_EVERY).bit_count() == 1:
                snapshot_log.fold(sort_by=["_bucket"])
                expired_log.fold()

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return stream_batches(stream_df, self.merge_batch, self.path, every)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per version, as of the last fully merged batch."""
        _, expired_log, current_log = self._logs(spark)
        current_df = latest_per_key(current_log.read(), self.keys, ["_batch"])
        valid_ranges_df = current_df.select(
            *self.keys, "_since", F.col("_batch").alias("_until")
        )
        expired_df = salted_join(
            expired_log.read(), valid_ranges_df, self.keys, scatter_by=[self.row_id]
        )
        expired_df = expired_df.filter(
            F.col("_batch").between(F.col("_since"), F.col("_until"))
        ).drop("_until")
        return current_df.drop("_last").unionByName(expired_df).drop("_since", "_batch")
