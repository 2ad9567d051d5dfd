import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewright.models.attributions import AdditiveModel
from lakewright.models.trees import BoostedClassifier, ForestClassifier, rank_features
from lakewright.operators.checks import DataCheckError
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "id int, level double, noise double, mode string"
EDGE_CASE_ROWS = [
    (0, None, None, None),
    (1, math.nan, math.inf, "unseen"),
    (2, 1e300, 0.0, "fast"),
]


@pytest.fixture(scope="module")
def train(frame):
    """Return training data labelled ``hot`` if ``level`` > 0.6, else by ``mode``. ``noise`` is uninformative."""
    rng = np.random.default_rng(8)
    rows = [
        (row_id, rng.random(), rng.random(), ["slow", "fast"][row_id % 2])
        for row_id in range(400)
    ]
    label = F.when(F.col("level") > 0.6, "hot").otherwise(F.col("mode"))
    return frame(rows, SCHEMA).withColumns(
        {"kind": label, "failed": (label == "hot").cast("int")}
    )


def test_ranking_does_not_depend_on_input_order(train):
    ranking_df = rank_features(train, ["noise", "level"], "kind", trees=5)
    assert collect_sorted_rows(ranking_df, "feature_rank", "feature")[0] == (1, "level")
    assert_same_rows(
        rank_features(train.orderBy("noise"), ["noise", "level"], "kind", trees=5),
        ranking_df,
    )


def test_forest_uses_categorical_features_and_scores_edge_cases(
    spark, frame, train, tmp_path
):
    ForestClassifier.train(
        train.filter("id < 300"),
        ["level", "noise", "mode"],
        "kind",
        str(tmp_path),
        depth=3,
    )
    model = ForestClassifier.load(spark, str(tmp_path), "kind")
    assert (
        model.predict(train.filter("id >= 300"), "guess").filter("guess = kind").count()
        >= 90
    )
    predictions = collect_sorted_rows(
        model.predict(frame(EDGE_CASE_ROWS, SCHEMA), "guess"), "guess"
    )
    assert len(predictions) == 3 and set(predictions) <= {
        ("hot",),
        ("slow",),
        ("fast",),
    }


def test_classifiers_learn_label_from_single_rare_category(spark, frame, tmp_path):
    rows = [
        (f"mode {rank}", int(rank == 20))
        for rank in range(1, 41)
        for _ in range(70 - rank)
    ]
    train_df = frame(rows, "mode string, failed int").withColumn(
        "kind", F.col("failed").cast("string")
    )
    ForestClassifier.train(
        train_df, ["mode"], "kind", str(tmp_path / "forest"), trees=2, depth=2
    )
    forest = ForestClassifier.load(spark, str(tmp_path / "forest"), "kind")
    assert forest.predict(train_df, "guess").filter("guess != kind").count() == 0
    BoostedClassifier.tune(
        train_df,
        train_df,
        ["mode"],
        "failed",
        str(tmp_path / "boosted"),
        [{"maxDepth": 1}],
        max_trees=2,
    )
    assert (
        BoostedClassifier.load(spark, str(tmp_path / "boosted"))
        .score(train_df)
        .filter("predicted != failed")
        .isEmpty()
    )


def test_sample_weights_resolve_conflicting_labels(spark, train, tmp_path):
    flipped_labels_df = train.withColumns(
        {"failed": 1 - F.col("failed"), "trust": F.lit(9.0)}
    )
    weighted_df = train.withColumn("trust", F.lit(1.0)).union(flipped_labels_df)
    options = {"settings": [{"maxDepth": 1}], "weight": "trust", "max_trees": 2}
    BoostedClassifier.tune(
        weighted_df, weighted_df.limit(0), ["level"], "failed", str(tmp_path), **options
    )
    assert (
        BoostedClassifier.load(spark, str(tmp_path))
        .score(train)
        .filter("predicted != failed")
        .count()
        >= 380
    )


def test_training_requires_labelled_rows(train, tmp_path):
    with pytest.raises(DataCheckError):
        ForestClassifier.train(train.limit(0), ["level"], "kind", str(tmp_path))


def test_contribution_equals_margin_change_from_marginalising_feature(frame, train):
    model = AdditiveModel.fit(train, ["level", "noise"], "failed")
    mean_margin = model.explain(train, []).agg(F.avg("margin")).first()[0]
    fixed_level_df = model.explain(train.withColumn("level", F.lit(0.9)), []).filter(
        "feature = 'level'"
    )
    margin, contribution, base_value = (
        fixed_level_df.groupBy().avg("margin", "contribution", "base_value").first()
    )
    assert (contribution, base_value) == pytest.approx(
        (margin - mean_margin, mean_margin)
    )
    assert np.isfinite(
        collect_sorted_rows(
            model.explain(frame(EDGE_CASE_ROWS, SCHEMA), []), "contribution", "margin"
        )
    ).all()
