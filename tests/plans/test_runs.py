import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakewright.operators.scaling import Standardiser
from lakewright.plans.runs import classifiers, encodings, profiles
from lakewright.plans.runs.table import load_runs
from lakewright.storage.published import read_table
from lakewright.storage.tables import latest_folder, read_folder
from tests.support import assert_proportions, query, collect_sorted_rows


def load_split_runs(data_dir: str, split: str) -> pd.DataFrame:
    return query(data_dir, f"FROM test_runs WHERE test_split = '{split}'").to_pandas()


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    positive_scores = scores[labels == 1].to_numpy()
    negative_scores = scores[labels == 0].to_numpy()
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_target_encoding_uses_out_of_fold_labels(spark, data_dir):
    train = load_split_runs(data_dir, "train")[["run_id", "failed"]]
    rows = (
        encodings.out_of_fold_target_encoding(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(train, validate="1:1")
    )
    assert len(rows) == len(train)
    assert_proportions(rows["fold"], dict.fromkeys(range(10), 0.1))
    by_job = rows.groupby("ci_job")["failed"]
    by_fold = rows.groupby(["ci_job", "fold"])["failed"]
    count, total = (
        (by_job.transform(agg) - by_fold.transform(agg)).fillna(0)
        for agg in ("count", "sum")
    )
    assert (rows["other_rows"] == count).all()
    np.testing.assert_allclose(
        rows["ci_job_te"], (total + 10 * rows["failed"].mean()) / (count + 10)
    )


def test_schema_discovery_writes_inferred_types_and_masks(spark, tiny_data, tmp_path):
    profile = profiles.schema_discovery(spark, tiny_data, str(tmp_path)).collect()
    downcast_df = read_table(spark, str(tmp_path))
    dtypes = dict(downcast_df.dtypes)
    table = downcast_df.toArrow()
    for column in profile:
        mask_column = f"{column.column_name}_attnmask"
        assert (dtypes[column.column_name], dtypes[mask_column]) == (
            column.chosen_type,
            "tinyint",
        )
        assert table[column.column_name].null_count == 0
        assert sum(table[mask_column].to_pylist()) == column.present_rows


def test_republishing_scaled_features_overwrites_rows_and_schema(
    spark, frame, tmp_path
):
    encodings.publish_scaled_features(
        [frame([(9.0,)], "old double")], ["old"], str(tmp_path)
    )
    splits = [
        frame([(1.0, "a"), (3.0, "b"), (5.0, "c")], "x double, note string"),
        frame([(7.0,)], "x double"),
    ]
    scaled_df = encodings.publish_scaled_features(splits, ["x"], str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (-1.0, "a"),
        (0.0, "b"),
        (1.0, "c"),
        (2.0, None),
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    restored_df = Standardiser.load(spark, f"{tmp_path}/_scaler.json").inverse(
        scaled_df, whole_numbers=True
    )
    assert collect_sorted_rows(restored_df, "x") == [(1.0,), (3.0,), (5.0,), (7.0,)]


def test_random_forest_ranks_informative_features_first(spark, large_data):
    ranking = (
        classifiers.forest_feature_ranking(spark, large_data)
        .orderBy("feature_rank")
        .toArrow()
        .to_pandas()
    )
    assert list(ranking["feature_rank"]) == list(range(1, len(ranking) + 1))
    assert ranking["importance"].is_monotonic_decreasing and ranking[
        "importance"
    ].sum() == pytest.approx(1)
    assert "input_spec_rev" not in set(ranking["feature"])
    assert set(ranking["feature"][:2]) <= {
        "input_stall_pct",
        "input_voltage",
        "input_temp_c",
        "input_skew_ps",
    }


def test_boosted_trees_meet_roc_auc_threshold(spark, data_dir, tmp_path):
    scores = (
        classifiers.boosted_failure_scores(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert sorted(scores["run_id"]) == sorted(
        load_split_runs(data_dir, "test")["run_id"]
    )
    assert (
        scores["probability"].between(0, 1).all()
        and (scores["predicted"] == (scores["probability"] > 0.5)).all()
    )
    assert roc_area(scores["failed"], scores["probability"]) >= 0.78

    folder = latest_folder(spark, str(tmp_path))
    best_flags = [
        is_best
        for _, is_best in collect_sorted_rows(
            read_folder(spark, f"{folder}/trials"), "pr_area", "is_best"
        )
    ]
    assert best_flags == [False, True]
    assert collect_sorted_rows(
        read_folder(spark, f"{folder}/test_report"), "failed"
    ) == [(0,), (1,)]


def test_syndrome_model_beats_majority_class_baseline(spark, data_dir, tmp_path):
    predictions = (
        classifiers.syndrome_batch_inference(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    class_counts = load_split_runs(data_dir, "train")["syndrome"].value_counts()
    assert sorted(predictions["run_id"]) == sorted(
        load_split_runs(data_dir, "test")["run_id"]
    )
    assert predictions["y_pred"].isin(class_counts.index).all()
    labelled = predictions.dropna()
    assert (labelled["y_pred"] == labelled["y_true"]).mean() >= (
        labelled["y_true"] == class_counts.idxmax()
    ).mean() + 0.08

    def load_stub_model():
        return lambda batch: [
            f"{len(batch) <= 7} {len(codes)} {len(numerics)}"
            for codes, numerics in batch.to_numpy()
        ]

    stub_df = classifiers.score_syndromes(
        load_runs(spark, data_dir), str(tmp_path), load_stub_model, batch_size=7
    )
    assert collect_sorted_rows(stub_df.select("y_pred").distinct()) == [("True 6 12",)]


def test_feature_attributions_sum_to_predictive_margin(spark, data_dir, tmp_path):
    test = load_split_runs(data_dir, "test")[["run_id", "failed"]]
    rows = (
        classifiers.feature_attributions(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .merge(test)
    )
    assert len(rows) == 12 * len(test) and rows["base_value"].nunique() == 1
    total_contribution = rows.groupby("run_id")["contribution"].transform("sum")
    np.testing.assert_allclose(
        rows["base_value"] + total_contribution, rows["margin"], atol=1e-9
    )
    assert (rows["contribution"][rows["feature"] == "input_spec_rev"] == 0).all()

    per_run = rows.drop_duplicates("run_id")
    labelled = per_run.dropna(subset="failed")
    assert per_run["misclassified"].count() == len(labelled)
    assert (
        labelled["misclassified"] == ((labelled["margin"] > 0) != labelled["failed"])
    ).all()
    assert roc_area(labelled["failed"], labelled["margin"]) >= 0.68
    summary = read_folder(spark, f"{latest_folder(spark, str(tmp_path))}/summary")
    top_features = (
        rows["contribution"].abs().groupby(rows["feature"]).mean().nlargest(5).index
    )
    assert collect_sorted_rows(
        summary.where(F.col("is_top")), "feature_rank", "feature"
    ) == list(enumerate(top_features, 1))
