from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakewright.forecasting import pooled, solvers
from lakewright.forecasting.ensemble import ensemble
from lakewright.forecasting.per_series import forecast_by_series
from lakewright.forecasting.pooled import PooledModel
from tests.support import collect_sorted_rows

PACKED_SCHEMA = "key string, last_ds date, values array<int>"


@pytest.mark.parametrize(
    "name", ["arima", "ets", "theta", "seasonal_median", "seasonal_naive"]
)
def test_solvers_forecast_noisy_seasonal_series(name):
    signal = np.resize([50.0, 60, 70, 60, 50, 10, 10], 314)
    noisy = signal + np.random.default_rng(0).normal(size=len(signal))
    assert np.abs(solvers.SOLVERS[name](noisy[:-14], 7, 14) - signal[-14:]).mean() < 1.5


@pytest.mark.parametrize("name", solvers.SOLVERS)
def test_solvers_forecast_constant_series(name):
    np.testing.assert_allclose(solvers.SOLVERS[name](np.full(200, 4.0), 7, 3), 4)


def test_drift_and_autoregression_extrapolate_linear_trend():
    trend = np.arange(200.0)
    for solver in (solvers.drift, solvers.autoregression):
        np.testing.assert_allclose(solver(trend, 7, 2), [200, 201])


def test_smoothing_matches_iterative_reference():
    values = np.random.default_rng(1).normal(size=255).cumsum()
    forecast, level_rate = solvers._smooth(
        values, season=5, horizon=7, season_rates=(0.1,)
    )
    level, seasonal = values[:28].mean(), np.zeros(5)
    for step, value in enumerate(values):
        error = value - level - seasonal[step % 5]
        level += level_rate * error
        seasonal[step % 5] += 0.1 * error
    np.testing.assert_allclose(forecast, level + np.resize(seasonal, 7), atol=1e-5)


def test_series_without_usable_model_fall_back_to_seasonal_naive(frame):
    model_configs = {
        "chosen": ("naive", 7),
        "unknown": (None, None),
        "too short": ("ets", 60),
    }
    rows = [
        (key, date(2024, 1, 31), list(range(31)), *config)
        for key, config in model_configs.items()
    ]
    forecast = forecast_by_series(
        frame(rows, f"{PACKED_SCHEMA}, model string, season_length int"),
        ["key"],
        horizon=1,
    )
    assert collect_sorted_rows(forecast, "key", "ds", "model", "prediction", "actual")[
        :4
    ] == [
        ("chosen", date(2024, 1, 31), "naive", 29, 30),
        ("chosen", date(2024, 2, 1), "naive", 30, None),
        ("too short", date(2024, 1, 31), "seasonal_naive", 23, 30),
        ("too short", date(2024, 2, 1), "seasonal_naive", 24, None),
    ]
    assert forecast.filter("key = 'unknown' AND model = 'seasonal_naive'").count() == 2


def test_pooled_model_forecasts_without_training_rows(frame):
    packed_df = frame(
        [("a", date(2024, 1, 31), [3] * 30), ("idle", date(2024, 1, 31), [0] * 5)],
        PACKED_SCHEMA,
    )
    forecast = PooledModel.fit(packed_df, ["key"], horizon=2).forecast(
        packed_df, ["key"]
    )
    assert (
        collect_sorted_rows(forecast, "key", "prediction")
        == [("a", 3)] * 4 + [("idle", 0)] * 4
    )


def test_ensemble_fits_three_weights_and_averages_collinear_forecasts(frame):
    base_forecasts = np.random.default_rng(2).integers(1, 50, (7, 3)).tolist()
    rows = [
        ("exact", step, a, b, c, 2 * a - b + 3 * c)
        for step, (a, b, c) in enumerate(base_forecasts)
    ]
    rows += [
        ("collinear", step, a, 3 * a, c, 1)
        for step, (a, _, c) in enumerate(base_forecasts)
    ]
    series = frame(rows, "key string, at int, a int, b int, c int, y int")
    collinear, exact = collect_sorted_rows(
        ensemble(series, ["key"], ["a", "b", "c"], F.col("at") < 6).drop(
            "at", "a", "b", "c"
        )
    )
    assert exact[2:] == pytest.approx((2, -1, 3, exact[1])) and collinear[
        2:5
    ] == pytest.approx([1 / 3] * 3)


def test_large_batch_features_are_yielded_in_small_chunks():
    series = pa.array([[level] * 10 for level in range(1, 1_001)], pa.list_(pa.int32()))
    chunks = list(pooled._described(series, horizon=90))
    assert max(chunk.nbytes for chunk in chunks) < 2_000_000
    scales, features = pa.concat_arrays(chunks).flatten()
    assert scales.to_pylist() == list(range(1, 1_001))
    np.testing.assert_array_equal(
        features.flatten(), np.tile([1, 0, 0, 1, 1, 1, 1, 1, 1], 90 * 1_000)
    )
