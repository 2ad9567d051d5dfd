"""Extract a subset of a large table for downstream use."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import as_columns
from lakewright.sources.scans import scan_parquet, table_path
from lakewright.storage.published import publish
from lakewright.storage.scratch import scratch_folder
from lakewright.storage.sinks import rebalance_partitions

HISTORY_COLUMNS = (
    "record_id",
    "node_id",
    "from_ts",
    "from_state",
    "to_state",
    "fault_code",
)


def extract_by_year(
    spark: SparkSession,
    source_path: str,
    predicate: Column | str,
    columns: Sequence[str],
    time_column: str,
    output: str,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Write the selected rows and columns partitioned by ``year_number``, and read the result back."""
    filtered = scan_parquet(spark, source_path, where=predicate)
    projected = filtered.select(
        *as_columns(columns), F.year(time_column).alias("year_number")
    )
    return publish(
        rebalance_partitions(projected, ["year_number"]),
        output,
        ["year_number"],
        rows_per_file,
    )


def node_history_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    node_id: str | None = None,
) -> DataFrame:
    """Extract one node's full state history for analysis. Defaults to the node with the most rows."""
    source_path = table_path(data_dir, "node_states")
    if node_id is None:
        row_counts = (
            scan_parquet(spark, source_path, ["node_id"])
            .dropna()
            .groupBy("node_id")
            .count()
        )
        node_id = row_counts.agg(
            F.min_by("node_id", F.struct(-F.col("count"), "node_id"))
        ).first()[0]
    output = output or scratch_folder(spark, "extract")
    return extract_by_year(
        spark,
        source_path,
        F.col("node_id") == node_id,
        HISTORY_COLUMNS,
        "from_ts",
        output,
    )
