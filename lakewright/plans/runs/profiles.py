"""Profile the raw feature columns before modelling."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.operators import profiling
from lakewright.plans.runs.table import get_feature_columns, in_split, load_runs
from lakewright.storage.published import publish
from lakewright.storage.scratch import materialize, scratch_folder


def schema_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each feature's narrowest type, and publish the downcast table with missing values filled and masked."""
    runs = load_runs(spark, data_dir)
    profile = materialize(
        profiling.infer_column_types(runs, get_feature_columns(runs.columns))
    )
    publish(
        profiling.downcast_types(runs, profile),
        output or scratch_folder(spark, "narrow-runs"),
    )
    return profile


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feature as binary, continuous, categorical or other, to determine its encoding."""
    train = load_runs(spark, data_dir).filter(in_split("train"))
    return profiling.classify_columns(train, get_feature_columns(train.columns))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts by column and split, to identify the columns that need imputation."""
    return profiling.null_report(load_runs(spark, data_dir), "test_split")
