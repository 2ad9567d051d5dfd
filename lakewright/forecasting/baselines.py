"""Baseline forecasts implemented as native Spark expressions, with no solver required."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.forecasting.backtest import (
    explode_forecasts,
    with_absolute_error,
    with_forecast_origins,
)
from lakewright.functions.hashing import bucket
from lakewright.operators.partitioning import repartition_by_hash
from lakewright.operators.sequences import expand_over_spine
from lakewright.operators.series import DAY, Grain


def seasonal_naive(
    packed_df: DataFrame,
    keys: Sequence[str],
    season: int,
    horizon: int,
    grain: Grain = DAY,
) -> DataFrame:
    """Backtest and forecast every series by repeating the last season before each origin."""
    season_start = F.size("values") - season
    forecast = F.transform(
        F.sequence(F.lit(0), F.lit(horizon - 1)),
        lambda step: F.struct(
            F.get("values", season_start + step % season).alias("prediction")
        ),
    )
    origins_df = with_forecast_origins(packed_df, horizon, grain).withColumn(
        "forecast", forecast
    )
    return with_absolute_error(explode_forecasts(origins_df, keys, grain))


def seasonal_lag(keys: Sequence[str], season: int) -> Column:
    """Return ``y`` lagged by one season. Requires a gap-filled series."""
    return F.lag("y", season).over(Window.partitionBy(*keys).orderBy("ds"))


def last_before_block(keys: Sequence[str], block_size: int) -> Column:
    """Return the last ``y`` of the previous block, with blocks aligned to the end of a gap-filled series."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("ds")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(
        F.when(F.col("age") % block_size == 0, F.col("y")), ignorenulls=True
    ).over(preceding_window)


def bootstrap_paths(
    packed_df: DataFrame, keys: Sequence[str], paths: int, horizon: int, seed: int
) -> DataFrame:
    """Resample past differences into random walks from the last value, with one ``value`` per ``path`` and ``step``."""
    paths_df = expand_over_spine(
        repartition_by_hash(packed_df.filter(F.size("values") > 1), keys),
        "path",
        F.lit(1),
        F.lit(paths),
    )
    value = F.element_at("values", -1).cast("double")
    steps = []
    for step in range(1, horizon + 1):
        sample_index = bucket(
            F.size("values") - 1, seed, *keys, "path", F.lit(step)
        ).cast("int")
        paths_df = paths_df.withColumn(
            f"_value_{step}",
            value + F.get("values", sample_index + 1) - F.get("values", sample_index),
        )
        value = F.col(f"_value_{step}")
        steps.append(F.struct(F.lit(step).alias("step"), value.alias("value")))
    return paths_df.select(*keys, "last_ds", "path", F.inline(F.array(*steps)))


def sample_quantiles(
    samples_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of ``value`` per key. Each key has one value per path, so group size is fixed."""
    quantiles_df = samples_df.groupBy(*keys).agg(
        F.percentile("value", list(probabilities.values())).alias("quantiles")
    )
    return quantiles_df.select(
        *keys,
        *[
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(probabilities)
        ],
    )
