"""Streaming jobs that process all available input and return the cumulative result.

Rerunning a job with the same ``output`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import as_column
from lakewright.operators.history import VERSION_COLUMNS
from lakewright.plans.lake.extracts import HISTORY_COLUMNS
from lakewright.plans.lake.inventory import filter_csv_drops
from lakewright.plans.repairs.tickets import parse_ticket_dates
from lakewright.plans.warehouse.history import (
    MACHINE_ATTRIBUTES,
    MACHINE_KEY,
    MACHINE_VERSION_COLUMNS,
)
from lakewright.sources.scans import table_path
from lakewright.storage.scratch import scratch_folder
from lakewright.streaming import stateful
from lakewright.streaming.bronze import read_bronze, stream_bronze
from lakewright.streaming.history import StreamedHistory
from lakewright.streaming.sources import MAX_BATCH_BYTES, stream_raw_files, stream_table
from lakewright.streaming.stateful import (
    UNLIMITED_DURATION,
    StreamedChains,
    StreamedFeatures,
    StreamedPeaks,
)

RESULT_HEADERS = ("run_key", "syndrome", "speed_bin", "retries", "voltage", "lane.map")


def _load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, table_name))


def ingest_csv_folder(
    spark: SparkSession,
    source_dir: str,
    bronze_path: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Append new CSV files from a directory tree to a bronze table, and return the table."""
    stream_bronze(
        stream_raw_files(spark, source_dir, "*.csv", max_bytes), bronze_path
    ).awaitTermination()
    return read_bronze(spark, bronze_path)


def bronze_csv_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all stored CSV drops into one bronze table, tolerating schema drift in their headers."""
    bronze_path = output or scratch_folder(spark, "bronze")
    stream_bronze(
        filter_csv_drops(_load_stream(spark, data_dir, "lake_files")),
        bronze_path,
        RESULT_HEADERS,
    ).awaitTermination()
    result_columns = [
        as_column(header).alias(header.replace(".", "_")) for header in RESULT_HEADERS
    ]
    return read_bronze(spark, bronze_path).select(
        "source_file", "partition_name", *result_columns
    )


def stream_scd2_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the inventory's SCD Type 2 history in event-time order, however late a snapshot arrives."""
    output_path = output or scratch_folder(spark, "machine-history")
    history = StreamedHistory(
        output_path,
        MACHINE_KEY,
        MACHINE_ATTRIBUTES,
        seen_at="snapshot_ts",
        row_id="snapshot_id",
    )
    history.follow(_load_stream(spark, data_dir, "node_snapshots")).awaitTermination()
    return history.read(spark).select(*MACHINE_VERSION_COLUMNS, *VERSION_COLUMNS)


def stream_repair_chains(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: str = UNLIMITED_DURATION,
) -> DataFrame:
    """Sessionize each machine's tickets into chains with a 24-hour inactivity gap, including open chains."""
    chains = StreamedChains(
        output or scratch_folder(spark, "chains"),
        "node_id",
        "created_at",
        "minutes_in_production",
    )
    chains.follow(
        parse_ticket_dates(_load_stream(spark, data_dir, "repair_tickets")), lateness
    ).awaitTermination()
    return chains.publish_open(spark).withColumnsRenamed(
        {"events": "tickets", "total": "total_minutes"}
    )


def stream_dedupe(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    remember: str = "365 days",
) -> DataFrame:
    """Deduplicate the state log by ``record_id`` so that redelivered records are not written to the table."""
    output_path = output or scratch_folder(spark, "records")
    records = _load_stream(spark, data_dir, "node_states").select(*HISTORY_COLUMNS)
    stateful.stream_dedupe(
        records, ["record_id"], output_path, remember
    ).awaitTermination()
    return spark.read.schema(records.schema).parquet(output_path)


def stream_usage_peaks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: str = UNLIMITED_DURATION,
) -> DataFrame:
    """Compute each feature's peak over daily and sliding 7-day windows, applying late-arriving corrections."""
    peaks = StreamedPeaks(
        output or scratch_folder(spark, "peaks"),
        "feature_name",
        "usage_date",
        "feature_peak",
    )
    peaks.follow(
        _load_stream(spark, data_dir, "license_usage"), lateness
    ).awaitTermination()
    return peaks.read(spark)


def stream_running_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each machine's record count, mean state duration and latest state for online scoring."""
    output_path = output or scratch_folder(spark, "machine-features")
    features = StreamedFeatures(
        output_path,
        "node_id",
        "duration_minutes",
        order=["from_ts", "record_id"],
        carried=["from_state"],
    )
    features.follow(_load_stream(spark, data_dir, "node_states")).awaitTermination()
    return features.read(spark).select(
        "node_id",
        "row_count",
        F.col("mean_value").alias("mean_minutes"),
        F.col("latest.from_ts").alias("last_from_ts"),
        F.col("latest.from_state").alias("last_state"),
    )
