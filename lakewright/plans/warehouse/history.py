"""SCD Type 2 history for the machine inventory and ticket revisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators import history
from lakewright.operators.aggregates import latest_per_key
from lakewright.operators.history import VERSION_COLUMNS, MergeColumns
from lakewright.sources.history_table import HistoryTable
from lakewright.sources.layers import Source, land_layers
from lakewright.sources.scans import load_table, table_path
from lakewright.storage.scratch import scratch_folder
from lakewright.storage.tables import write_folder

MACHINE_KEY = ("node_id", "node_name", "tenant")
MACHINE_ATTRIBUTES = ("sku_id", "lifecycle", "bios_version", "memory_gb")
MACHINE_VERSION_COLUMNS = ("snapshot_id", *MACHINE_KEY, *MACHINE_ATTRIBUTES)

_SNAPSHOT_ORDER = ("snapshot_ts", "snapshot_id")


def medallion_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the inventory snapshots as bronze, silver and gold tables in three environments, and return gold."""
    source = Source(
        path=table_path(data_dir, "node_snapshots"),
        origin="inventory",
        table="node_snapshots",
        natural_key=["node_id"],
        changed_at="snapshot_ts",
        row_id="snapshot_id",
    )
    gold = land_layers(
        spark,
        source,
        output or scratch_folder(spark, "lake"),
        surrogate_key="snapshot_key",
    )
    metadata_columns = [
        "source_file",
        "snapshot_key",
        "current_version",
        "effective_date",
        "expiration_date",
    ]
    return gold.select(*gold.drop(*metadata_columns).columns, *metadata_columns)


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket revision with its effective date range, for point-in-time queries of ticket state."""
    revisions = load_table(spark, data_dir, "ticket_revisions").select(
        "ticket_id", "rev", "changed_at", "ticket_state"
    )
    return history.build_scd2_history(
        revisions, ["ticket_id"], "changed_at", "rev"
    ).drop("changed_at")


def scd2_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the daily inventory loads, oldest first, into a persisted SCD Type 2 table, and return the table."""
    snapshots = load_table(spark, data_dir, "node_snapshots")
    daily_latest = latest_per_key(
        snapshots, ["load_date", *MACHINE_KEY], _SNAPSHOT_ORDER
    ).select("load_date", *MACHINE_VERSION_COLUMNS)
    change_sets = write_folder(
        daily_latest, scratch_folder(spark, "change-sets"), partition_by=["load_date"]
    )
    columns = MergeColumns(
        MACHINE_KEY, surrogate_key="version_key", housekeeping=["snapshot_id"]
    )
    table = HistoryTable(spark, output or scratch_folder(spark, "machines"), columns)
    load_dates = sorted(snapshots.agg(F.collect_set("load_date")).first()[0])
    for load_date in load_dates or [date.today()]:
        table.merge(
            change_sets.filter(F.col("load_date") == load_date).drop("load_date"),
            load_date,
        )
    return table.read().select(
        "version_key", *MACHINE_VERSION_COLUMNS, *VERSION_COLUMNS
    )


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge of the latest inventory load, returning each machine's change type and changed columns."""
    snapshots = load_table(spark, data_dir, "node_snapshots")
    is_latest_load = F.col("load_date") == snapshots.agg(F.max("load_date")).first()[0]
    changes = latest_per_key(
        snapshots.filter(is_latest_load), MACHINE_KEY, _SNAPSHOT_ORDER
    )
    current_rows = latest_per_key(
        snapshots.filter(~is_latest_load), MACHINE_KEY, ["load_date", *_SNAPSHOT_ORDER]
    )
    preview = history.classify_changes(
        current_rows, changes, MACHINE_KEY, MACHINE_ATTRIBUTES
    )
    return preview.select("snapshot_id", *MACHINE_KEY, "change_kind", "changed_columns")
