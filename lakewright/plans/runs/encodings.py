"""Encode and scale the runs in every split using statistics fitted on the train split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakewright.functions.columns import all_not_null
from lakewright.operators import encoding
from lakewright.operators.encoding import CategoryCodes
from lakewright.operators.profiling import numeric_columns
from lakewright.operators.reshape import union_all
from lakewright.operators.scaling import Imputer, Standardiser
from lakewright.plans.runs.table import (
    FEATURE_PREFIX,
    get_feature_columns,
    in_split,
    load_runs,
)
from lakewright.storage.filesystem import save_json
from lakewright.storage.published import PublishedTable
from lakewright.storage.scratch import scratch_folder
from lakewright.storage.sinks import rebalance_partitions
from lakewright.storage.tables import VersionedFolder, write_folder


def count_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode high-cardinality columns as each category's count and smoothed failure rate in the train split."""
    runs = load_runs(spark, data_dir)
    categories = {"combo": ["test_name", "test_suite", "ci_name"]} | {
        name: [name] for name in ("ci_job", "project", "test_type")
    }
    encoded = encoding.count_target_encode(
        runs, runs.filter(in_split("train")), categories, "failed"
    )
    return encoded.select(
        "run_id",
        "test_split",
        *[f"{name}_{kind}" for name in categories for kind in ("ce", "te")],
    )


def out_of_fold_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each training run's ``ci_job`` as that job's failure rate in the other nine folds."""
    train = load_runs(spark, data_dir).filter(in_split("train"))
    encoded = encoding.out_of_fold_target_encode(
        train, "ci_job", "failed", identity=["run_id"]
    )
    return encoded.select("run_id", "ci_job", "fold", "other_rows", "ci_job_te")


def one_hot_encoding(
    spark: SparkSession, data_dir: str, expand: bool = False
) -> DataFrame:
    """One-hot encode low-cardinality columns as arrays. If ``expand`` is set, also add one column per element."""
    columns = ["ci_repo", "job_type", "project", "ci_name"]
    runs = load_runs(spark, data_dir).select("run_id", "test_split", *columns)
    return encoding.one_hot_columns(
        runs, runs.filter(in_split("train")), columns, expand
    ).drop(*columns)


def ordinal_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode categories as embedding indices, and save the codes and the required embedding table shapes."""
    runs = load_runs(spark, data_dir)
    code_columns = {
        name: f"{name}_code"
        for name in ("test_name", "ci_job", "input_speed_bin", "input_hazard")
    }
    with VersionedFolder(
        spark, output or scratch_folder(spark, "ordinal-codes")
    ).new_version() as folder:
        codes = CategoryCodes.fit(
            runs.filter(in_split("train")), list(code_columns), folder
        )
        save_json(spark, f"{folder}/embedding_shapes.json", codes.embedding_shapes())
        encoded = codes.transform(runs, code_columns).select(
            "run_id", *code_columns.values()
        )
        encoding.assert_no_padding_code(encoded, list(code_columns.values()))
    return encoded


def label_classes(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Prepare the imbalanced syndrome label for training: merge rare classes, then add class indices and weights."""
    runs = (
        load_runs(spark, data_dir)
        .filter(all_not_null("syndrome"))
        .withColumnRenamed("syndrome", "label")
    )
    labels = encoding.prepare_label(runs, in_split("train"), "label", min_share)
    return labels.select("run_id", "label", "label_index", "class_weight")


def impute_standardise(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute and standardise features. An unset watchdog never fires, so it is imputed far above the train maximum."""
    runs = load_runs(spark, data_dir)
    train = runs.filter(in_split("train"))
    imputer = Imputer.fit(
        train,
        median=["input_voltage", "input_temp_c", "input_duty"],
        max_times={"input_watchdog": 10},
    )
    scaler = Standardiser.fit(imputer.transform(train), list(imputer.fills))
    with VersionedFolder(
        spark, output or scratch_folder(spark, "imputed")
    ).new_version() as folder:
        imputer.save(spark, f"{folder}/imputer.json")
        scaler.save(spark, f"{folder}/scaler.json")
    scaled_columns = [
        scaler.scaled(name).alias(f"{name.removeprefix(FEATURE_PREFIX)}_z")
        for name in imputer.fills
    ]
    return imputer.transform(runs).select("run_id", *scaled_columns)


def publish_scaled_features(
    splits: Sequence[DataFrame], columns: Sequence[str], output: str
) -> DataFrame:
    """Fit a scaler on the first split and publish all splits, standardised, as one table with its ``_scaler.json``.

    Columns missing from a split are null. Partitions are rebalanced on write, so no separate compaction is needed.
    """
    scaler = Standardiser.fit(splits[0], columns, sample_deviation=True)
    table = PublishedTable(splits[0].sparkSession, output)
    with table.replacing() as folder:
        write_folder(
            rebalance_partitions(
                scaler.transform(union_all(splits, allow_missing=True), "float")
            ),
            folder,
        )
        scaler.save(table.spark, f"{folder}/_scaler.json")
    return table.read()


def feature_scaling_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all runs as one gold table, with numeric features standardised using train split statistics."""
    runs = load_runs(spark, data_dir)
    feature_columns = get_feature_columns(numeric_columns(runs))
    runs = runs.select(
        "run_id", "test_split", "syndrome", "test_name", *feature_columns
    )
    splits = [runs.filter(in_split("train")), runs.filter(~in_split("train"))]
    return publish_scaled_features(
        splits, feature_columns, output or scratch_folder(spark, "scaled-runs")
    )
