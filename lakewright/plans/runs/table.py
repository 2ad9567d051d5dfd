"""Helpers for loading the test runs table and selecting its splits and feature columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.sources.scans import load_table

FEATURE_PREFIX = "input_"


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "test_runs")


def in_split(split: str) -> Column:
    return F.col("test_split") == split


def get_feature_columns(columns: Iterable[str]) -> list[str]:
    """Return the names of the columns that hold a run's input settings."""
    return [name for name in columns if name.startswith(FEATURE_PREFIX)]
