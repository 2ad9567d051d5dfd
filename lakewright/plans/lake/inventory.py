"""Storage inventory: recent files, schema drift in CSV drops and table high-water marks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.profiling import column_max, build_column_structs
from lakewright.operators.reshape import union_all
from lakewright.sources.csv_files import detect_header_drift
from lakewright.sources.files import filter_recent_files, filter_stored_files
from lakewright.sources.scans import load_table

# Columns that increase monotonically as rows are ingested.
WATERMARK_COLUMNS = {
    "node_states": ("record_id", "from_ts"),
    "node_snapshots": ("snapshot_id", "load_date"),
    "repair_tickets": ("ticket_id",),
    "license_usage": ("usage_date",),
}


def filter_csv_drops(objects: DataFrame) -> DataFrame:
    """Return the CSV files uploaded by test rigs."""
    return filter_stored_files(objects, "raw/drops/", ".csv")


def recent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files modified within 24 hours of the latest modification, for an incremental load.

    ``sources.listing.list_files`` does the same for a directory tree on a filesystem.
    """
    objects = load_table(spark, data_dir, "lake_files")
    return filter_recent_files(
        filter_stored_files(objects),
        hours=24,
        now=objects.agg(F.max("last_modified")).scalar(),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column in the CSV drops with its type, flagging columns added after the first file."""
    return detect_header_drift(
        filter_csv_drops(load_table(spark, data_dir, "lake_files"))
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum of each watermark column as a string, marking where the next incremental load starts."""

    def compute_watermarks(table: str) -> DataFrame:
        max_values = column_max(
            load_table(spark, data_dir, table).select(*WATERMARK_COLUMNS[table])
        )
        structs = build_column_structs(
            max_values.columns,
            lambda name: {"high_water_mark": F.col(name).cast("string")},
        )
        return max_values.select(F.lit(table).alias("table_name"), F.inline(structs))

    return union_all(map(compute_watermarks, WATERMARK_COLUMNS))
