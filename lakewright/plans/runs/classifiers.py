"""Classifiers that predict failures and their syndromes from a test run's settings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null
from lakewright.models.attributions import (
    AdditiveModel,
    assert_additive,
    attribution_summary,
)
from lakewright.models.inference import Model, batch_infer
from lakewright.models.trees import (
    BoostedClassifier,
    FeaturePacker,
    ForestClassifier,
    rank_features,
)
from lakewright.operators.metrics import classification_report
from lakewright.operators.profiling import numeric_columns
from lakewright.plans.runs.table import get_feature_columns, in_split, load_runs
from lakewright.session import run_concurrently
from lakewright.storage.scratch import scratch_folder
from lakewright.storage.tables import VersionedFolder, latest_folder, write_folder


def _filter_labelled_runs(runs: DataFrame, split: str, label_column: str) -> DataFrame:
    return runs.filter(in_split(split) & all_not_null(label_column))


def forest_feature_ranking(
    spark: SparkSession,
    data_dir: str,
    num_trees: int = 50,
    min_leaf_rows: int = 50,
    num_bins: int = 12,
) -> DataFrame:
    """Rank numeric features by their importance in predicting the syndrome, for feature selection.

    A cause must appear in at least ``min_leaf_rows`` runs to be detected. Each feature is split into ``num_bins`` bins.
    """
    train = _filter_labelled_runs(load_runs(spark, data_dir), "train", "syndrome")
    feature_columns = get_feature_columns(numeric_columns(train))
    return rank_features(
        train,
        feature_columns,
        "syndrome",
        num_trees,
        min_leaf_rows=min_leaf_rows,
        bins=num_bins,
    )


def boosted_failure_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weight: str | None = None,
    max_trees: int = 500,
) -> DataFrame:
    """Predict each held-out run's failure probability, saving the best model, tuning results and a test report.

    Boosting uses early stopping on the validation split; ``max_trees`` is only an upper bound.
    """
    runs = load_runs(spark, data_dir)
    train, valid = (
        _filter_labelled_runs(runs, split, "failed") for split in ("train", "valid")
    )
    with VersionedFolder(
        spark, output or scratch_folder(spark, "boosted")
    ).new_version() as folder:
        trials = BoostedClassifier.tune(
            train,
            valid,
            get_feature_columns(runs.columns),
            "failed",
            f"{folder}/model",
            weight=weight,
            max_trees=max_trees,
        )
        scored = BoostedClassifier.load(spark, f"{folder}/model").score(
            runs.filter(in_split("test"))
        )
        scores = write_folder(
            scored.select("run_id", "failed", "probability", "predicted"),
            f"{folder}/scores",
        )
        run_concurrently(
            spark,
            lambda: write_folder(trials.coalesce(1), f"{folder}/trials"),
            lambda: write_folder(
                classification_report(scores, "failed", "predicted"),
                f"{folder}/test_report",
            ),
        )
    return scores


def score_syndromes(
    runs: DataFrame,
    model_dir: str,
    load_model: Callable[[], Model] | None = None,
    batch_size: int = 1_024,
) -> DataFrame:
    """Add ``y_pred`` using the forest saved in ``model_dir``, or a custom model that takes ``x_cat`` and ``x_cont``."""
    spark = runs.sparkSession
    folder = latest_folder(spark, model_dir)
    if load_model is None:
        return ForestClassifier.load(spark, folder, "syndrome").predict(runs, "y_pred")
    packed = FeaturePacker.load(spark, folder).pack(runs)
    return batch_infer(
        packed, load_model, ["x_cat", "x_cont"], "y_pred", "string", batch_size
    )


def syndrome_batch_inference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a syndrome classifier on all features, then reload it and score the test split."""
    runs = load_runs(spark, data_dir)
    output = output or scratch_folder(spark, "syndrome-model")
    with VersionedFolder(spark, output).new_version() as folder:
        ForestClassifier.train(
            _filter_labelled_runs(runs, "train", "syndrome"),
            get_feature_columns(runs.columns),
            "syndrome",
            folder,
        )
    return score_syndromes(runs.filter(in_split("test")), output).select(
        "run_id", F.col("syndrome").alias("y_true"), "y_pred"
    )


def feature_attributions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute feature contributions to each failure prediction in the test split, and write a per-feature summary."""
    runs = load_runs(spark, data_dir)
    model = AdditiveModel.fit(
        _filter_labelled_runs(runs, "train", "failed"),
        get_feature_columns(numeric_columns(runs)),
        "failed",
    )
    attributions = model.explain(
        runs.filter(in_split("test")), kept=["run_id", "failed"]
    )
    flagged = attributions.withColumn(
        "misclassified", (F.col("margin") > 0) != (F.col("failed") == 1)
    ).drop("failed")
    with VersionedFolder(
        spark, output or scratch_folder(spark, "attributions")
    ).new_version() as folder:
        contributions = write_folder(flagged, f"{folder}/contributions")
        run_concurrently(
            spark,
            lambda: assert_additive(contributions, "run_id"),
            lambda: write_folder(
                attribution_summary(contributions), f"{folder}/summary"
            ),
        )
    return contributions
