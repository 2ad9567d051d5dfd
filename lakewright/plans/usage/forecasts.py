"""Forecast seat demand for each licensed feature."""

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.forecasting import baselines
from lakewright.forecasting.backtest import finalize_forecast, drop_last_periods
from lakewright.forecasting.ensemble import ensemble
from lakewright.forecasting.per_series import (
    ModelGrid,
    cv_grid,
    forecast_by_series,
    forecast_with_all_models,
    get_solvers,
    with_best_model,
)
from lakewright.forecasting.pooled import PooledModel
from lakewright.forecasting.solvers import SOLVERS, Solver
from lakewright.functions.columns import fill_non_finite
from lakewright.operators.joins import lookup
from lakewright.operators.metrics import (
    FORECAST_METRICS,
    forecast_errors,
    summarise_metrics,
)
from lakewright.operators.series import DAY, MONTH, inverse_boxcox, pack_series
from lakewright.plans.usage.series import (
    ALL_PROJECTS,
    FEATURE_KEY,
    HOLDOUT_MONTHS,
    PROJECT_FEATURE_KEY,
    build_forecastable_project_series,
    build_forecastable_series,
    load_usage,
    build_monthly_series,
    build_peak_series,
    build_monthly_boxcox_series,
)
from lakewright.storage.published import publish, read_table
from lakewright.storage.scratch import materialize, scratch_folder
from lakewright.storage.tables import VersionedFolder, write_folder

HORIZON_DAYS = 90
FORECAST_COLUMNS = (
    "ds",
    "prediction",
    "low_80",
    "high_80",
    "actual",
    "absolute_error",
    "month_end",
    "model",
)

# Offset added to each series during model selection, so that models requiring positive values can be evaluated.
SELECTION_SHIFT = 10

# Cross-validation grid used when there is no saved model selection. Each fold is as long as the forecast horizon.
HORIZON_GRID = ModelGrid(
    get_solvers("ets", "seasonal_median", "theta"),
    folds=2,
    fold_length=HORIZON_DAYS,
    criterion="mae",
)


def project_table_path(output: str, project: str) -> str:
    """Return the path of a project's table under ``output``."""
    return f"{output}/project-{quote(project, safe='')}"


def select_models(
    usage: DataFrame,
    output: str,
    project: str = ALL_PROJECTS,
    grid: ModelGrid | None = None,
) -> DataFrame:
    """Grid-search a project's series, save the best model per series under ``output``, and return all trials."""
    train_series = drop_last_periods(
        build_forecastable_series(usage, project), HORIZON_DAYS
    )
    shifted_series = train_series.withColumn(
        "values",
        F.transform("values", lambda value: value.cast("long") + SELECTION_SHIFT),
    )
    trials = materialize(cv_grid(shifted_series, FEATURE_KEY, grid or ModelGrid()))
    publish(
        trials.filter("is_best").drop("is_best"), project_table_path(output, project)
    )
    return trials


def _forecast_with_intervals(
    series_with_model: DataFrame, keys: tuple[str, ...], solvers: Mapping[str, Solver]
) -> DataFrame:
    forecast = forecast_by_series(
        series_with_model, keys, HORIZON_DAYS, level=0.8, solvers=solvers
    )
    return finalize_forecast(
        forecast, ["low", "prediction", "high"]
    ).withColumnsRenamed({"low": "low_80", "high": "high_80"})


def publish_forecast(
    usage: DataFrame,
    output: str,
    project: str = ALL_PROJECTS,
    model_selection_dir: str | None = None,
    solvers: Mapping[str, Solver] = SOLVERS,
) -> DataFrame:
    """Write and return a project's backtest and forecast.

    ``model_selection_dir`` is the ``output`` of :func:`select_models`. If omitted, models are selected in this call.
    """
    packed_series = build_forecastable_series(usage, project)
    if model_selection_dir is None:
        series_with_model = with_best_model(
            packed_series, FEATURE_KEY, HORIZON_GRID, unseen_tail=HORIZON_DAYS
        )
    else:
        series_with_model = lookup(
            packed_series,
            read_table(
                usage.sparkSession, project_table_path(model_selection_dir, project)
            ),
            FEATURE_KEY,
        )
    forecast = _forecast_with_intervals(
        series_with_model, FEATURE_KEY, solvers
    ).withColumn("project", F.lit(project))
    return publish(forecast, project_table_path(output, project))


def forecast_model_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate four models and six season lengths on each daily series, then flag and save the best."""
    trials = select_models(
        load_usage(spark, data_dir), output or scratch_folder(spark, "model-choices")
    )
    return trials.select(*FEATURE_KEY, "model", "season_length", "mse", "is_best")


def usage_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a 90-day backtest and forecast of each daily series using its best model, with 80% prediction intervals."""
    forecast = publish_forecast(
        load_usage(spark, data_dir), output or scratch_folder(spark, "forecasts")
    )
    return forecast.select(*FEATURE_KEY, *FORECAST_COLUMNS)


def project_usage_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a 90-day backtest and forecast of every project's daily series in one job, writing a single table."""
    packed_series = build_forecastable_project_series(load_usage(spark, data_dir))
    series_with_model = with_best_model(
        packed_series, PROJECT_FEATURE_KEY, HORIZON_GRID, unseen_tail=HORIZON_DAYS
    )
    forecast = _forecast_with_intervals(
        series_with_model, PROJECT_FEATURE_KEY, SOLVERS
    ).select(*PROJECT_FEATURE_KEY, *FORECAST_COLUMNS)
    return publish(
        forecast.sortWithinPartitions("project"),
        output or scratch_folder(spark, "project-forecasts"),
    )


def global_usage_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a 90-day backtest and forecast of all daily series with one pooled model, saved alongside the forecast."""
    packed_series = materialize(build_forecastable_series(load_usage(spark, data_dir)))
    with VersionedFolder(
        spark, output or scratch_folder(spark, "global-forecast")
    ).new_version() as version_dir:
        PooledModel.fit(
            drop_last_periods(packed_series, HORIZON_DAYS), FEATURE_KEY, HORIZON_DAYS
        ).save(spark, f"{version_dir}/model.json")
        return write_folder(
            PooledModel.load(spark, f"{version_dir}/model.json").forecast(
                packed_series, FEATURE_KEY
            ),
            f"{version_dir}/forecast",
        )


def seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest and forecast the seasonal naive baseline, which repeats the last observed week for 90 days."""
    packed_series = pack_series(
        build_peak_series(
            load_usage(spark, data_dir), DAY, min_length=HORIZON_DAYS + 7
        ),
        FEATURE_KEY,
    )
    forecast = baselines.seasonal_naive(
        packed_series, FEATURE_KEY, season=7, horizon=HORIZON_DAYS
    )
    return forecast.select(*FEATURE_KEY, "ds", "prediction", "actual", "absolute_error")


def forecast_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout months with a weighted ensemble of the naive and seasonal naive baselines.

    The weights are fitted on the six months before the holdout.
    """
    monthly_series = build_monthly_series(
        load_usage(spark, data_dir), min_months=24, shift=1
    )
    base_forecasts = {
        "a": baselines.last_before_block(FEATURE_KEY, HOLDOUT_MONTHS),
        "b": baselines.seasonal_lag(FEATURE_KEY, 12),
    }
    recent_months = monthly_series.withColumns(base_forecasts).filter(
        F.col("age") < 2 * HOLDOUT_MONTHS
    )
    forecast = ensemble(
        recent_months,
        FEATURE_KEY,
        list(base_forecasts),
        is_fitting=~F.col("is_holdout"),
    )
    return forecast.select(
        *FEATURE_KEY,
        "month_end",
        "weight_a",
        "weight_b",
        "prediction",
        F.col("y").alias("actual"),
    )


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six error metrics per series for a seasonal naive (12-month lag) forecast of the holdout months.

    :func:`forecast_error_summary` aggregates them across all series.
    """
    monthly_series = build_monthly_series(
        load_usage(spark, data_dir), min_months=18, shift=1
    )
    return forecast_errors(
        monthly_series.withColumn("forecast", baselines.seasonal_lag(FEATURE_KEY, 12)),
        FEATURE_KEY,
        "forecast",
    )


def forecast_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error metric's mean and median across series, and the number of series where it is undefined."""
    return summarise_metrics(forecast_error_metrics(spark, data_dir), FORECAST_METRICS)


def monthly_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models by median and mean holdout sMAPE, fitting each with and without a Box-Cox transform."""
    target_variants = F.stack(
        F.lit(2), F.lit(False), F.col("y").cast("double"), F.lit(True), "transformed"
    )
    monthly_series = build_monthly_boxcox_series(
        load_usage(spark, data_dir), min_months=18
    ).select("*", target_variants.alias("boxcox", "fitted"))
    monthly_series = materialize(monthly_series)
    keys = [*FEATURE_KEY, "boxcox"]
    packed_series = pack_series(
        monthly_series.filter(~F.col("is_holdout")).withColumn("y", F.col("fitted")),
        keys,
    )
    solvers = get_solvers("autoregression", "croston", "drift", "ets", "naive", "theta")
    forecasts = forecast_with_all_models(
        packed_series, keys, solvers, season=2, horizon=HOLDOUT_MONTHS, grain=MONTH
    )
    back_transformed = F.when(F.col("boxcox"), inverse_boxcox("prediction")).otherwise(
        F.col("prediction")
    )
    forecasts_with_actuals = forecasts.join(monthly_series, [*keys, "ds"]).withColumn(
        "prediction", fill_non_finite(back_transformed, None)
    )
    errors = forecast_errors(forecasts_with_actuals, [*keys, "model"], "prediction")
    column_renames = {
        "mean_value": "mean_smape",
        "median_value": "median_smape",
        "defined": "series",
        "undefined": "failed",
    }
    return (
        summarise_metrics(errors, ["smape"], ["model", "boxcox"])
        .drop("metric")
        .withColumnsRenamed(column_renames)
    )


def forecast_quantiles(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Forecast quantiles of each feature's monthly peak over the next six months, for capacity planning.

    The quantiles are estimated from 1,000 bootstrap sample paths.
    """
    packed_series = pack_series(
        build_peak_series(load_usage(spark, data_dir), MONTH, min_length=12),
        FEATURE_KEY,
    )
    sample_paths = baselines.bootstrap_paths(
        packed_series, FEATURE_KEY, paths=1_000, horizon=6, seed=seed
    )
    quantile_levels = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
    quantiles = baselines.sample_quantiles(
        sample_paths, [*FEATURE_KEY, "last_ds", "step"], quantile_levels
    )
    return quantiles.select(
        *FEATURE_KEY,
        "step",
        MONTH.shift("last_ds", F.col("step")).alias("month_end"),
        *quantile_levels,
    )
