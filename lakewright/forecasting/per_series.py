"""Select and fit one model per series, distributed across Spark tasks. A failed fit never fails the job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.forecasting.backtest import explode_forecasts, with_forecast_origins
from lakewright.forecasting.solvers import SOLVERS, Solver
from lakewright.functions.columns import fill_non_finite
from lakewright.operators.partitioning import repartition_by_hash
from lakewright.operators.series import DAY, Grain

SEASON_LENGTHS = (7, 15, 20, 30, 40, 60)

# Used when the model assigned to a series is unknown or fails to fit.
FALLBACK_MODEL = "seasonal_naive"
FALLBACK_SEASON = 7


def get_solvers(*names: str) -> dict[str, Solver]:
    """Look up built-in solvers by name."""
    return {name: SOLVERS[name] for name in names}


@dataclass(frozen=True)
class ModelGrid:
    """Candidate models and seasons, scored by ``mse`` or ``mae`` on the last ``folds`` blocks of ``fold_length`` periods."""

    solvers: Mapping[str, Solver] = field(
        default_factory=lambda: get_solvers("arima", "ets", "theta", "seasonal_naive")
    )
    seasons: Sequence[int] = SEASON_LENGTHS
    folds: int = 5
    fold_length: int = 2
    criterion: str = "mse"


def _try_forecast(
    solver: Solver, history: np.ndarray, season: int, horizon: int
) -> np.ndarray:
    """Return the solver's forecast, or an all-NaN array on any failure."""
    try:
        with np.errstate(all="ignore"):
            return np.asarray(
                solver(history.copy(), season, horizon), dtype=float
            ).reshape(horizon)
    except Exception:
        return np.full(horizon, np.nan)


def _fold_errors(
    solver: Solver, values: np.ndarray, season: int, folds: int, fold_length: int
) -> np.ndarray:
    """Return expanding-window cross-validation errors over the last ``folds`` blocks of the series."""
    if len(values) <= folds * fold_length:
        return np.full(1, np.nan)
    cutoffs = range(len(values) - folds * fold_length, len(values), fold_length)
    return np.concatenate(
        [
            values[cutoff : cutoff + fold_length]
            - _try_forecast(solver, values[:cutoff], season, fold_length)
            for cutoff in cutoffs
        ]
    )


def _with_cv_results(
    packed_df: DataFrame, keys: Sequence[str], grid: ModelGrid
) -> DataFrame:
    """Add ``trials``, the cross-validation scores for each model and season length, sorted best first."""

    def cross_validate(values: np.ndarray) -> list[dict]:
        trials = []
        for model, solver in sorted(grid.solvers.items()):
            for season in sorted(grid.seasons):
                errors = _fold_errors(
                    solver, values.astype(float), season, grid.folds, grid.fold_length
                )
                scores = {"mse": np.mean(errors**2), "mae": np.mean(np.abs(errors))}
                trials.append(
                    {"model": model, "season_length": season}
                    | (scores if np.isfinite(scores["mse"]) else {})
                )
        return sorted(trials, key=lambda trial: trial.get(grid.criterion, np.inf))

    @F.pandas_udf(
        "array<struct<model string, season_length int, mse double, mae double>>"
    )
    def cross_validate_udf(series: pd.Series) -> pd.Series:
        return series.map(cross_validate)

    return repartition_by_hash(packed_df, keys).withColumn(
        "trials", cross_validate_udf("values")
    )


def cv_grid(packed_df: DataFrame, keys: Sequence[str], grid: ModelGrid) -> DataFrame:
    """Return cross-validation scores per series, ``model`` and ``season_length``. Failed fits have null scores.

    ``is_best`` flags the lowest error. Ties are broken by model name, then season length, both ascending.
    """
    trials_df = _with_cv_results(packed_df, keys, grid).select(
        *keys, F.posexplode_outer("trials")
    )
    return trials_df.select(*keys, "col.*", (F.col("pos") == 0).alias("is_best"))


def with_best_model(
    packed_df: DataFrame, keys: Sequence[str], grid: ModelGrid, unseen_tail: int = 0
) -> DataFrame:
    """Add the best ``model`` and ``season_length``, holding out the last ``unseen_tail`` periods from selection."""
    train_values = F.slice(
        "values", 1, F.greatest(F.size("values") - unseen_tail, F.lit(0))
    )
    cv_df = _with_cv_results(
        packed_df.withColumns({"_whole": F.col("values"), "values": train_values}),
        keys,
        grid,
    )
    best_trial = F.col("trials")[0]
    output_columns = {
        "values": F.col("_whole"),
        "model": best_trial["model"],
        "season_length": best_trial["season_length"],
    }
    return cv_df.withColumns(output_columns).drop("_whole", "trials")


def forecast_with_all_models(
    packed_df: DataFrame,
    keys: Sequence[str],
    solvers: Mapping[str, Solver],
    season: int,
    horizon: int,
    grain: Grain = DAY,
) -> DataFrame:
    """Forecast each series with every ``model`` for comparison or ensembling. Failed fits have a null ``prediction``."""

    @F.pandas_udf("array<double>")
    def forecast_udf(series: pd.Series, models: pd.Series) -> pd.Series:
        pairs = zip(series, models)
        return pd.Series(
            [
                _try_forecast(solvers[model], values.astype(float), season, horizon)
                for values, model in pairs
            ]
        )

    trials_df = repartition_by_hash(packed_df, keys).withColumn(
        "model", F.explode(F.lit(list(solvers)))
    )
    steps_df = trials_df.select(
        *keys, "model", "last_ds", F.posexplode(forecast_udf("values", "model"))
    )
    forecast_ds = grain.shift("last_ds", F.col("pos") + 1)
    return steps_df.select(
        *keys,
        "model",
        forecast_ds.alias("ds"),
        fill_non_finite("col", None).alias("prediction")
    )


def forecast_by_series(
    series_df: DataFrame,
    keys: Sequence[str],
    horizon: int,
    level: float = 0.8,
    solvers: Mapping[str, Solver] = SOLVERS,
    grain: Grain = DAY,
) -> DataFrame:
    """Backtest and forecast each series with its own ``model`` and ``season_length``.

    Returns ``ds``, ``prediction``, ``actual`` and the ``model`` that was used. ``low`` and
    ``high`` bound a prediction interval with coverage ``level``, estimated from the model's
    errors on the most recent part of the same history.
    """
    probabilities = [(1 - level) / 2, (1 + level) / 2]
    solvers = {FALLBACK_MODEL: SOLVERS[FALLBACK_MODEL], **solvers}

    def forecast_with_interval(
        history: np.ndarray, model: str, season: int
    ) -> np.ndarray:
        errors = _fold_errors(
            solvers[model], history, season, 2, max(1, min(horizon, len(history) // 4))
        )
        errors = errors[np.isfinite(errors)]
        lower, upper = np.quantile(
            errors if len(errors) else history - history.mean(), probabilities
        )
        return _try_forecast(solvers[model], history, season, horizon)[:, None] + [
            min(lower, 0),
            0,
            max(upper, 0),
        ]

    def backtest_and_forecast(
        values: np.ndarray, model: str, season: float
    ) -> tuple[str, list]:
        histories = [
            history.astype(float)
            for history in (values[:-horizon], values)
            if len(history)
        ]
        candidates = [(model, int(season))] if model in solvers and season > 0 else []
        for model_name, season_length in [
            *candidates,
            (FALLBACK_MODEL, FALLBACK_SEASON),
        ]:
            forecasts = np.array(
                [
                    forecast_with_interval(history, model_name, season_length)
                    for history in histories
                ]
            )
            if np.isfinite(forecasts).all():
                break
        return model_name, forecasts.tolist()

    @F.pandas_udf("model string, origins array<array<array<double>>>")
    def forecast_udf(
        values: pd.Series, model: pd.Series, season: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(backtest_and_forecast, values, model, season),
            columns=["model", "origins"],
        )

    fitted_df = repartition_by_hash(series_df, keys).withColumn(
        "_fit", forecast_udf("values", "model", "season_length")
    )
    steps = F.element_at("_fit.origins", F.when(F.size("actuals") > 0, 1).otherwise(-1))
    forecast = F.transform(
        steps,
        lambda step: F.struct(
            step[0].alias("low"), step[1].alias("prediction"), step[2].alias("high")
        ),
    )
    origins_df = with_forecast_origins(fitted_df, horizon, grain).withColumns(
        {"model": F.col("_fit.model"), "forecast": forecast}
    )
    return explode_forecasts(origins_df, [*keys, "model"], grain)
