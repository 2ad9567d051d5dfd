"""Shared helpers for backtesting on the latest periods and forecasting the same number of future periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.series import DAY, Grain


def drop_last_periods(
    packed_df: DataFrame, periods: int, grain: Grain = DAY
) -> DataFrame:
    """Drop the last ``periods`` values of each series and shift ``last_ds`` back to match."""
    truncated_values = F.slice(
        "values", 1, F.greatest(F.size("values") - periods, F.lit(0))
    )
    return packed_df.withColumns(
        {"values": truncated_values, "last_ds": grain.shift("last_ds", -periods)}
    )


def with_forecast_origins(
    packed_df: DataFrame, horizon: int, grain: Grain = DAY
) -> DataFrame:
    """Return two rows per series: one with the last ``horizon`` periods held out as ``actuals``, and one in full."""
    holdout_size = F.col("_held_out")
    size = F.size("values")
    origins_df = packed_df.withColumn(
        "_held_out", F.explode(F.lit([horizon, 0]))
    ).filter(size > holdout_size)
    split_columns = {
        "values": F.slice("values", 1, size - holdout_size),
        "actuals": F.slice("values", size - holdout_size + 1, holdout_size),
        "last_ds": grain.shift("last_ds", -holdout_size),
    }
    return origins_df.withColumns(split_columns).drop("_held_out")


def explode_forecasts(
    origins_df: DataFrame, passthrough_columns: Sequence[str], grain: Grain = DAY
) -> DataFrame:
    """Explode each origin's ``forecast`` array into one row per step, with its fields, ``ds`` and any ``actual``."""
    steps = F.transform(
        "forecast",
        lambda step, index: step.withField("actual", F.get("actuals", index)).withField(
            "_ahead", index + 1
        ),
    )
    steps_df = origins_df.select(*passthrough_columns, "last_ds", F.inline(steps))
    return steps_df.withColumn("ds", grain.shift("last_ds", F.col("_ahead"))).drop(
        "last_ds", "_ahead"
    )


def with_absolute_error(df: DataFrame) -> DataFrame:
    """Add ``absolute_error``, which is null for future periods."""
    return df.withColumn("absolute_error", F.abs(F.col("actual") - F.col("prediction")))


def finalize_forecast(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Round and clip forecast columns to non-negative integers, and add ``absolute_error`` and ``month_end``."""
    counts = {
        name: F.least(F.greatest(F.rint(name), F.lit(0)), F.lit(2**31 - 1)).cast("int")
        for name in columns
    }
    return with_absolute_error(df.withColumns(counts)).withColumn(
        "month_end", F.last_day("ds")
    )
