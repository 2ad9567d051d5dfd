"""A persisted SCD Type 2 table, updated by merging change sets."""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.columns import as_column
from lakewright.functions.hashing import bucket
from lakewright.operators.history import MergeColumns, apply_scd2_changes, get_upserts
from lakewright.operators.reshape import detect_schema_drift
from lakewright.session import get_parallelism
from lakewright.storage import filesystem
from lakewright.storage.sinks import write_parquet
from lakewright.storage.tables import VersionedFolder

# Partition value for the rows that a merge expires, which are stored alongside the key buckets.
_EXPIRED = -1


class HistoryTable:
    """An SCD Type 2 table whose current rows are hash-partitioned by key into ``buckets`` folders.

    A merge reads the buckets that its change set's keys hash to, then writes the modified buckets
    and the newly expired rows as one new version. All other files are left untouched. The
    bucket count is fixed by the first merge and defaults to the session's parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: MergeColumns,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.columns = columns
        self._buckets = buckets or get_parallelism(spark)
        # Use a subfolder so that readers do not mistake the latest merge for the full table.
        self._folder = VersionedFolder(spark, f"{path}/merges")

    def _state(self) -> dict:
        """Load the table state: schema, last surrogate key, and the folders of each bucket and of the expired rows."""
        if not self._folder.versions():
            return {
                "buckets": self._buckets,
                "schema": None,
                "last_key": 0,
                "current": {},
                "expired": [],
            }
        return filesystem.load_json(self.spark, f"{self._folder.latest()}/_state.json")

    def _read(self, state: dict, partitions: list[str]) -> DataFrame | None:
        if state["schema"] is None:
            return None
        paths = [f"{self._folder.path}/{partition}" for partition in partitions]
        return self.spark.read.schema(StructType.fromJson(state["schema"])).parquet(
            *paths
        )

    def _current(self, state: dict, buckets: list[int]) -> DataFrame | None:
        return self._read(
            state,
            [
                path
                for bucket_id in buckets
                if (path := state["current"].get(str(bucket_id)))
            ],
        )

    def merge(
        self, changes: DataFrame, effective_date: date, only_where: Column | None = None
    ) -> None:
        """Merge one change set (see ``operators.history.scd2_merge``). If interrupted, the table is unchanged."""
        state = self._state()
        bucket_id = bucket(state["buckets"], "history", *self.columns.keys)

        def collect_bucket_ids(df: DataFrame) -> list[int]:
            return (
                df.agg(F.collect_set(bucket_id)).first()[0] if state["current"] else []
            )

        current_rows = self._current(state, collect_bucket_ids(changes))
        upserts = get_upserts(
            current_rows, changes, self.columns, effective_date, only_where
        )
        upsert_buckets = collect_bucket_ids(upserts)
        if (
            state["current"]
            and not upsert_buckets
            and not detect_schema_drift(changes.schema, current_rows.schema).added
        ):
            return

        merged = apply_scd2_changes(
            self._current(state, upsert_buckets),
            upserts,
            self.columns,
            effective_date,
            state["last_key"],
        )
        write_metrics = Observation()
        observed = merged.observe(
            write_metrics,
            F.max(as_column(self.columns.surrogate_key)).alias("last_key"),
        )
        partition_value = F.when(F.col("current_version") == 1, bucket_id).otherwise(
            _EXPIRED
        )
        with self._folder.new_version() as folder:
            write_parquet(
                observed.withColumn("_part", partition_value), folder, ["_part"]
            )
            version = folder.rpartition("/")[2]
            names = filesystem.list_child_names(self.spark, folder, prefix="_part=")
            state["current"] |= {
                name.removeprefix("_part="): f"{version}/{name}" for name in names
            }
            state["expired"] += filter(
                None, [state["current"].pop(str(_EXPIRED), None)]
            )
            state["last_key"] = max(
                state["last_key"], write_metrics.get.get("last_key") or 0
            )
            filesystem.save_json(
                self.spark,
                f"{folder}/_state.json",
                state | {"schema": merged.schema.jsonValue()},
            )

    def read(self) -> DataFrame:
        """Return all versions of all keys. Columns added by later merges are null in older rows."""
        state = self._state()
        if state["schema"] is None:
            raise FileNotFoundError(
                f"nothing has been merged into {self._folder.path} yet"
            )
        return self._read(state, [*state["current"].values(), *state["expired"]])

    def superseded(self) -> list[str]:
        """List the bucket folders that a later merge has rewritten, which a retention policy may delete."""
        state = self._state()
        active_paths = {
            f"{self._folder.path}/{path}"
            for path in [*state["current"].values(), *state["expired"]]
        }
        return [
            f"{folder}/{name}"
            for folder in self._folder.superseded()
            for name in filesystem.list_child_names(self.spark, folder, prefix="_part=")
            if f"{folder}/{name}" not in active_paths
        ]
