"""Flatten and aggregate monitoring JSON documents, nested as resource > metrics > time series > data points."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, fill_null
from lakewright.functions.times import parse_iso
from lakewright.sources.files import read_files, filter_stored_files
from lakewright.sources.json_files import parse_documents
from lakewright.sources.scans import load_table

_DOCUMENT_SCHEMA = """
    resource string,
    metrics array<struct<
        name: string,
        timeseries: array<struct<data: array<struct<timestamp: string, total: double>>>>>>
"""
_METRIC_KEYS = ["file_path", "metric_name", "resource_name"]


def _explode_points(files: DataFrame) -> DataFrame:
    """Return one row per data point. A metric with no points produces one row with ``is_point`` set to false."""
    metrics = parse_documents(files, _DOCUMENT_SCHEMA).select(
        "file_path",
        F.col("document.resource").alias("resource_name"),
        F.explode_outer("document.metrics").alias("metric"),
    )
    point_array = F.flatten(F.array_compact("metric.timeseries.data"))
    points = metrics.filter(all_not_null("metric")).select(
        "*", F.col("metric.name").alias("metric_name"), F.posexplode_outer(point_array)
    )
    return points.select(
        *_METRIC_KEYS,
        all_not_null("pos").alias("is_point"),
        parse_iso(F.col("col.timestamp")).alias("measured_at"),
        "col.total",
    )


def aggregate_metrics(files: DataFrame) -> DataFrame:
    """Compute the number of ``points``, their ``total`` and the latest timestamp per file and metric."""
    return (
        _explode_points(files)
        .groupBy(*_METRIC_KEYS)
        .agg(
            F.count_if("is_point").alias("points"),
            fill_null(F.sum("total"), 0.0).alias("total"),
            F.max("measured_at").alias("newest_at"),
        )
    )


def list_points(files: DataFrame) -> DataFrame:
    """Return all data points ranked by ``recency`` within each metric, where 1 is the latest.

    Each window partition is bounded by the size of a single file.
    """
    recency_window = Window.partitionBy(*_METRIC_KEYS).orderBy(
        F.desc("measured_at"), F.desc("total")
    )
    return (
        _explode_points(files)
        .filter("is_point")
        .drop("is_point")
        .withColumn("recency", F.row_number().over(recency_window))
    )


def aggregate_metric_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`aggregate_metrics` on the JSON files under ``folder``, recursively."""
    return aggregate_metrics(read_files(spark, folder, "*.json"))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_stored_files(
        load_table(spark, data_dir, "lake_files"), "raw/metrics/", ".json"
    )


def metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total of each monitored metric as a measure of resource usage."""
    return aggregate_metrics(_load_documents(spark, data_dir))


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points of each monitored metric, ranked from latest to earliest."""
    return list_points(_load_documents(spark, data_dir))
