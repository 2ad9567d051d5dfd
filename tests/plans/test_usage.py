import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakewright.forecasting.per_series import ModelGrid
from lakewright.plans.usage import forecasts, series
from lakewright.plans.usage.expected_sql import (
    DAILY_USAGE_SERIES_SQL,
    MONTHLY_SCALED_SERIES_SQL,
)
from lakewright.plans.warehouse.expected_sql import DATE_DIMENSION_SQL
from lakewright.storage.published import read_table
from tests.support import assert_same_rows, query, collect_sorted_rows


def forecastable(data_dir: str) -> dict[str, pd.Series]:
    daily_usage = query(
        data_dir, f"FROM ({DAILY_USAGE_SERIES_SQL}) WHERE dataset = 'All' ORDER BY ds"
    ).to_pandas()
    by_feature = {
        name: rows.set_index("ds")["y"]
        for name, rows in daily_usage.groupby("feature_name")
    }
    return {
        name: values
        for name, values in by_feature.items()
        if len(values) >= 365 and (values == 0).mean() < 0.7
    }


def error_relative_to_mean_baseline(predictions: pd.DataFrame, data_dir: str) -> float:
    """Validate backtest and forecast rows, and return their absolute error relative to a per-series mean baseline."""
    actuals = forecastable(data_dir)
    assert (
        set(predictions["feature_name"]) == set(actuals)
        and (predictions["prediction"] >= 0).all()
    )
    for name, forecast in predictions.sort_values("ds").groupby("feature_name"):
        assert list(forecast["ds"]) == list(
            pd.date_range(actuals[name].index[-90], periods=180).date
        )
        np.testing.assert_array_equal(
            forecast["actual"], [*actuals[name][-90:], *[np.nan] * 90]
        )
    np.testing.assert_allclose(
        predictions["absolute_error"],
        (predictions["actual"] - predictions["prediction"]).abs(),
    )
    return predictions["absolute_error"].sum() / sum(
        (values[-90:] - values[:-90].mean()).abs().sum() for values in actuals.values()
    )


def test_model_selection_evaluates_full_grid(spark, data_dir):
    trials = forecasts.forecast_model_selection(spark, data_dir).toArrow().to_pandas()
    actuals = forecastable(data_dir)
    assert (
        trials.groupby("feature_name").size().to_dict() == dict.fromkeys(actuals, 24)
        and trials["mse"].notna().all()
    )
    for trial in trials[trials["model"] == "seasonal_naive"].itertuples():
        history = actuals[trial.feature_name][:-90]
        assert trial.mse == pytest.approx(
            (history.diff(trial.season_length)[-10:] ** 2).mean()
        )
    best_trials = trials.sort_values(["mse", "model", "season_length"]).drop_duplicates(
        "feature_name"
    )
    assert set(best_trials.index) == set(trials.index[trials["is_best"]])


def test_per_series_forecasts_beat_mean_baseline_with_calibrated_intervals(
    spark, large_data
):
    rows = forecasts.usage_forecast(spark, large_data).toArrow().to_pandas()
    assert error_relative_to_mean_baseline(rows, large_data) <= 0.85
    assert (rows["low_80"] >= 0).all() and rows["prediction"].between(
        rows["low_80"], rows["high_80"]
    ).all()
    assert (
        rows["month_end"]
        == (pd.to_datetime(rows["ds"]) + pd.offsets.MonthEnd(0)).dt.date
    ).all()
    backtest = rows.dropna(subset="actual")
    assert (
        0.6
        <= backtest["actual"].between(backtest["low_80"], backtest["high_80"]).mean()
        <= 0.97
    )


def test_global_model_beats_mean_baseline(spark, large_data):
    rows = forecasts.global_usage_forecast(spark, large_data).toArrow().to_pandas()
    assert error_relative_to_mean_baseline(rows, large_data) <= 0.85


@pytest.mark.parametrize(
    "job", [forecasts.usage_forecast, forecasts.global_usage_forecast]
)
def test_backtest_does_not_leak_holdout_data(spark, data_dir, tmp_path, job):
    original_df = job(spark, data_dir)
    assert (
        error_relative_to_mean_baseline(original_df.toArrow().to_pandas(), data_dir) < 1
    )

    usage = series.load_usage(spark, data_dir)
    factor = F.when(
        F.col("usage_date") > F.date_sub(series.last_day(usage), 90), 3
    ).otherwise(1)
    usage.withColumn("feature_peak", F.col("feature_peak") * factor).write.parquet(
        f"{tmp_path}/license_usage.parquet"
    )
    backtests = [
        df.dropna(subset="actual").drop("actual", "absolute_error")
        for df in (original_df, job(spark, str(tmp_path)))
    ]
    assert_same_rows(*backtests)


def test_project_forecast_uses_saved_selection_of_custom_models(
    spark, small_data, tmp_path
):
    def raise_fit_error(history, season, horizon):
        raise ArithmeticError("no fit")

    solvers = {
        "broken": raise_fit_error,
        "seventeen": lambda history, season, horizon: np.full(horizon, 17),
    }
    usage = series.load_usage(spark, small_data)
    selection_path = str(tmp_path / "choices")
    trials = forecasts.select_models(
        usage, selection_path, "Tin Harbor", ModelGrid(solvers, seasons=[7])
    )
    outcomes = trials.select("model", F.isnull("mse"), "is_best").distinct()
    assert collect_sorted_rows(outcomes) == [
        ("broken", True, False),
        ("seventeen", False, True),
    ]

    forecasts.publish_forecast(
        usage, str(tmp_path), "Tin Harbor", selection_path, solvers
    )
    published_df = read_table(
        spark, forecasts.project_table_path(str(tmp_path), "Tin Harbor")
    )
    assert collect_sorted_rows(
        published_df.select("project", "model", "prediction").distinct()
    ) == [("Tin Harbor", "seventeen", 17)]


def test_sampled_quantiles_are_close_to_the_exact_distribution(spark, data_dir):
    quantiles = (
        forecasts.forecast_quantiles(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(["feature_name", "step"])
    )
    monthly_usage = query(
        data_dir, f"{MONTHLY_SCALED_SERIES_SQL} ORDER BY month_end"
    ).to_pandas()
    assert len(quantiles) == 6 * monthly_usage["feature_name"].nunique()
    for name, history in monthly_usage.groupby("feature_name"):
        diffs, probs = np.diff(history["y"]), np.ones(1)
        for step in range(1, 7):
            probs = np.convolve(probs, np.bincount(diffs - diffs.min()) / len(diffs))
            values = history["y"].iloc[-1] + step * diffs.min() + np.arange(len(probs))
            forecast = quantiles.loc[name, step]
            assert (
                forecast["month_end"]
                == (history["month_end"].iloc[-1] + pd.offsets.MonthEnd(step)).date()
            )
            for percentile in (25, 50, 75, 95):
                quantile_levels = [
                    percentile / 100 - 0.09,
                    min(percentile / 100 + 0.09, 1),
                ]
                low, high = np.quantile(
                    values, quantile_levels, weights=probs, method="inverted_cdf"
                )
                assert low <= forecast[f"q{percentile}"] <= high


def test_fiscal_quarter_peaks_separate_workdays_from_non_workdays(spark, data_dir):
    sql = f"""
        SELECT feature_name, fiscal_label AS fiscal_year_quarter, fiscal_order AS fiscal_quarter_order,
               count(DISTINCT usage_date) FILTER (feature_peak IS NOT NULL) AS days_used,
               max(feature_peak) FILTER (is_weekend + is_holiday = 0) AS workday_peak,
               max(feature_peak) FILTER (is_weekend + is_holiday > 0) AS day_off_peak
        FROM license_usage JOIN ({DATE_DIMENSION_SQL}) ON usage_date = calendar_date GROUP BY ALL
    """
    assert_same_rows(
        series.fiscal_usage_peaks(spark, data_dir).drop("peak_work_week"),
        query(data_dir, sql),
    )


def test_multi_project_forecast_matches_single_project_forecast(
    spark, data_dir, tmp_path
):
    all_projects_df = forecasts.project_usage_forecast(spark, data_dir)
    single_project_df = forecasts.publish_forecast(
        series.load_usage(spark, data_dir), str(tmp_path), "Ombrel"
    )
    assert single_project_df.count() > 0
    assert_same_rows(
        all_projects_df.where(F.col("project") == "Ombrel"), single_project_df
    )


def test_model_comparison_naive_scores_match_reference_sql(spark, data_dir):
    report = forecasts.monthly_model_comparison(spark, data_dir)
    sql = f"""
        WITH months AS (
            SELECT *, arg_max(y, month_end) FILTER (NOT is_holdout) OVER w AS naive FROM ({MONTHLY_SCALED_SERIES_SQL})
            WINDOW w AS (PARTITION BY feature_name) QUALIFY count(*) OVER w >= 18 AND min(y) OVER w >= 0)
        SELECT unnest([false, true]) AS boxcox, avg(smape) AS mean_smape, median(smape) AS median_smape,
               count(*) AS series, 0 AS failed
        FROM (SELECT avg(200 * abs(y - naive) / (y + naive + 2)) AS smape FROM months WHERE is_holdout
              GROUP BY feature_name)
    """
    assert report.count() == 12
    assert_same_rows(
        report.where(F.col("model") == "naive").drop("model"), query(data_dir, sql)
    )
