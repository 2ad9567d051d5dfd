"""A pooled (global) forecasting model shared by all series.

Each series contributes training rows from rolling forecast origins. Features use only the history
up to the origin, normalised by the series' scale, and labels are the actuals over the horizon.
A single regression is fitted on all rows, so short series benefit from the other series' data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.forecasting.backtest import (
    explode_forecasts,
    with_absolute_error,
    with_forecast_origins,
)
from lakewright.forecasting.per_series import SEASON_LENGTHS
from lakewright.forecasting.solvers import seasonal_median
from lakewright.functions.columns import sum_of
from lakewright.models.arrays import to_lists
from lakewright.operators.partitioning import repartition_by_hash
from lakewright.storage.filesystem import load_json, save_json
from lakewright.storage.scratch import materialize

MIN_HISTORY = 126
ORIGIN_STRIDE = 45
_LEVEL_WINDOWS = (14, 42, 120)
_MIN_RESIDUAL = 0.05
# Approximate number of forecast steps whose features a task keeps in memory, regardless of series count.
_STEPS_PER_BATCH = 20_000


def _build_features(history: np.ndarray, horizon: int) -> np.ndarray:
    """Build one feature row per forecast step from recent levels and the dominant seasonality."""
    recent = history[-360:]

    def fit_seasonal_profile(season: int) -> tuple[float, int, np.ndarray]:
        phase = np.arange(-len(recent), 0) % season
        means = np.bincount(phase, recent - recent.mean()) / np.bincount(phase)
        gcv_score = np.var(recent - means[phase]) / (1 - season / len(recent)) ** 2
        return gcv_score, season, means

    candidates = [
        fit_seasonal_profile(season)
        for season in SEASON_LENGTHS
        if 2 * season <= len(recent)
    ]
    _, season, means = min(
        candidates, key=lambda candidate: candidate[:2], default=(0, 1, np.zeros(1))
    )
    nonzero_rate = np.count_nonzero(history[-42:]) / 42
    levels = [
        agg_fn(history[-window:])
        for window in _LEVEL_WINDOWS
        for agg_fn in (np.mean, np.median)
    ]
    seasonal = np.resize(means, horizon)
    return np.column_stack(
        [
            seasonal_median(history, season, horizon),
            seasonal,
            seasonal * nonzero_rate,
            np.tile(levels, (horizon, 1)),
        ]
    )


def _described(series: pa.Array, horizon: int) -> Iterator[pa.Array]:
    """Yield each series' ``scale`` and flattened feature matrix (``table``) in batches."""
    batch_size = _STEPS_PER_BATCH // horizon + 1
    for offset in range(0, len(series), batch_size):
        batch = [
            values.values.to_numpy(zero_copy_only=False)
            for values in series.slice(offset, batch_size)
        ]
        scales = [np.abs(values.astype(float)).mean() or 1.0 for values in batch]
        features = np.array(
            [
                _build_features(values / scale, horizon).ravel()
                for values, scale in zip(batch, scales)
            ]
        )
        yield pa.StructArray.from_arrays(
            [pa.array(scales, pa.float64()), to_lists(features)], ["scale", "table"]
        )


def _build_feature_rows(
    origins_df: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Return one row per origin and forecast step, with ``features`` normalised by the series' ``scale``."""

    @F.arrow_udf("scale double, table array<double>")
    def extract_features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for series in batches:
            yield from _described(series, horizon)

    flat_features = F.col("_described.table")
    num_features = (F.size(flat_features) / horizon).cast("int")
    starts = F.sequence(F.lit(1), F.size(flat_features), num_features)
    steps = F.transform(
        starts,
        lambda start: F.struct(
            F.slice(flat_features, start, num_features).alias("features")
        ),
    )
    features_df = origins_df.withColumn(
        "_described", extract_features_udf("values")
    ).withColumn("scale", F.col("_described.scale"))
    return explode_forecasts(
        features_df.withColumn("forecast", steps), [*keys, "scale"]
    )


def _weighted_sum(coefficients: Sequence[float]) -> Column:
    return sum_of(
        F.col("features")[index] * weight for index, weight in enumerate(coefficients)
    )


@dataclass(frozen=True)
class PooledModel:
    """Linear forecasting model with coefficients shared across all daily series."""

    coefficients: list[float]
    horizon: int

    @classmethod
    def fit(
        cls,
        packed_df: DataFrame,
        keys: Sequence[str],
        horizon: int,
        num_iterations: int = 3,
    ) -> "PooledModel":
        """Fit by iteratively reweighted least squares (IRLS) to approximately minimise absolute error."""
        size, cutoff = F.size("values"), F.col("_cut")
        cutoffs = F.explode(
            F.sequence(size - horizon, F.lit(MIN_HISTORY), F.lit(-ORIGIN_STRIDE))
        )
        origins_df = repartition_by_hash(
            packed_df.filter(size >= MIN_HISTORY + horizon), keys
        ).withColumn("_cut", cutoffs)
        split_columns = {
            "values": F.slice("values", 1, cutoff),
            "actuals": F.slice("values", cutoff + 1, horizon),
        }
        label = (F.col("actual") / F.col("scale")).alias("label")
        train_df = materialize(
            _build_feature_rows(
                origins_df.withColumns(split_columns), [], horizon
            ).select("features", label)
        )
        if train_df.isEmpty():
            # Without training data, the first feature (the seasonal median) is a reasonable fallback.
            return cls([1.0], horizon)

        regression = LinearRegression(
            weightCol="weight", regParam=1e-4, fitIntercept=False, solver="normal"
        )
        weight = F.lit(1.0)
        for _ in range(num_iterations):
            weighted_df = train_df.withColumns(
                {"weight": weight, "features": array_to_vector("features")}
            )
            coefficients = regression.fit(weighted_df).coefficients.toArray().tolist()
            weight = 1 / F.greatest(
                F.abs(F.col("label") - _weighted_sum(coefficients)),
                F.lit(_MIN_RESIDUAL),
            )
        return cls(coefficients, horizon)

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(
            spark, path, {"coefficients": self.coefficients, "horizon": self.horizon}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PooledModel":
        return cls(**load_json(spark, path))

    def forecast(self, packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Backtest and forecast every series, returning ``ds``, ``prediction``, ``actual`` and ``absolute_error``."""
        features_df = _build_feature_rows(
            with_forecast_origins(repartition_by_hash(packed_df, keys), self.horizon),
            keys,
            self.horizon,
        )
        prediction = F.greatest(
            _weighted_sum(self.coefficients) * F.col("scale"), F.lit(0.0)
        )
        return with_absolute_error(
            features_df.select(*keys, "ds", prediction.alias("prediction"), "actual")
        )
