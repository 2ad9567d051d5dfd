import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewright.operators import metrics
from lakewright.operators.conformal import AdaptivePredictionSets
from lakewright.operators.kendall import kendall_tau_b
from tests.support import get_query_plan, collect_sorted_rows


def test_kendall_tau_matches_brute_force_pair_counts(frame, tiny_slices):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.integers(-300, 300, (500, 2)),
        "tied": rng.integers(0, 3, (200, 2)),
    }
    rows = [
        (key, float(x), int(x + y)) for key, points in groups.items() for x, y in points
    ]
    rows += [
        ("tied", math.nan, 1),
        ("tied", 1.0, None),
        ("constant", 0.0, 1),
        ("constant", -0.0, 2),
        ("alone", 1.0, 1),
    ]
    expected = [("alone", 1, 0, 0, None), ("constant", 2, 0, 0, None)]
    for key, points in groups.items():
        dx, dy = (
            np.sign(values[:, None] - values)
            for values in (points[:, 0], points.sum(axis=1))
        )
        tau = (dx * dy).sum() / math.sqrt((dx**2).sum() * (dy**2).sum())
        expected.append(
            (
                key,
                len(points),
                (dx * dy > 0).sum() / 2,
                (dx * dy < 0).sum() / 2,
                pytest.approx(tau),
            )
        )
    result_df = kendall_tau_b(
        frame(rows, "key string, x double, y long"), ["key"], "x", "y"
    )
    assert collect_sorted_rows(
        result_df
    ) == expected and "SortMergeJoin" not in get_query_plan(result_df)


def test_classification_report_includes_predicted_classes_with_zero_support(frame):
    df = frame(
        [(0, 0, True), (0, 2, True), (1, 0, True), (None, 3, True), (4, 4, False)],
        "y int, guess int, real boolean",
    )
    report_df = metrics.classification_report(df, "y", "guess", mask=F.col("real"))
    assert collect_sorted_rows(report_df) == [
        (0, 2, 2, 0.5, 0.5, 0.5, 1 / 3),
        (1, 1, 0, 0, 0, 0, 1 / 3),
        (2, 0, 1, 0, 0, 0, 1 / 3),
    ]


def test_computes_pr_and_roc_auc(frame):
    df = frame(
        [(0, 1, 0.9), (0, 0, 0.8), (0, 1, 0.8), (0, 0, 0.1)], "key int, y int, p double"
    )
    assert collect_sorted_rows(metrics.compute_auc(df, ["key"], "y", "p")) == [
        pytest.approx((0, (1 + 2 / 3) / 2, 3.5 / 4))
    ]


def test_metrics_with_zero_denominator_are_null(frame):
    df = frame(
        [
            (0, 1, 5, None, False),
            (0, 2, 5, None, False),
            (0, 3, 0, 2, True),
            (0, 4, 4, 2, True),
        ],
        "key int, ds int, y int, f int, is_holdout boolean",
    )
    [scores] = metrics.forecast_errors(df, ["key"], "f").collect()
    assert (scores.mae, scores.mape, scores.mase) == (2, None, None)
    assert (scores.smape, scores.pinball) == pytest.approx(((200 + 400 / 6) / 2, 1.0))


def test_perplexity_overflows_to_infinity(frame):
    assert collect_sorted_rows(
        metrics.perplexity_by(frame([(1000.0,)], "loss double"), [], F.col("loss"))
    ) == [(1, 1000, math.inf)]


def test_prediction_sets_break_ties_by_class_and_require_calibration(frame):
    schema = "scores array<float>, label int"
    predictor = AdaptivePredictionSets("scores", "label")
    threshold = predictor.calibrate(
        frame([([0.5, 0.5], 0), ([0.5, 0.5], 7), ([0.5, 0.5], None)], schema)
    )
    test_df = frame([([0.25, 0.5, 0.25], 2), ([0.0, 1.0], None)], schema)
    actual = collect_sorted_rows(
        predictor.predict(test_df, threshold), "prediction_set", "covered", "qhat"
    )
    assert actual == [([1], None, 0.5), ([1, 0], False, 0.5)]
    assert (
        predictor.predict(test_df, predictor.calibrate(frame([], schema))).count() == 0
    )
