"""Regular time series in long format: key columns, the period end date ``ds``, and value columns.

Raw rows are first aggregated to one row per series and period. Series length is then bounded
by the date range regardless of key skew, so ordinary window functions are safe.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column, fill_null
from lakewright.operators.sequences import collect_in_order, expand_over_spine

# Search range for the Box-Cox lambda, in units of 1/20: -1, -0.95, ..., 2.
_LAMBDA_RANGE_TWENTIETHS = (-20, 40)


@dataclass(frozen=True)
class Grain:
    """A time granularity: ``number`` maps a date to its period index, and ``last_day`` an index to its end date."""

    number: Callable[[Column], Column]
    last_day: Callable[[Column], Column]

    def shift(self, day: ColumnOrName, periods: Column | int) -> Column:
        """Shift the period containing ``day`` forward by ``periods`` and return its end date."""
        return self.last_day((self.number(as_column(day)) + periods).cast("int"))


DAY = Grain(F.unix_date, F.date_from_unix_date)
# Weeks run from Monday to Sunday; the Unix epoch was a Thursday.
WEEK = Grain(
    lambda day: F.floor((F.unix_date(day) + 3) / 7).cast("int"),
    lambda week: F.date_from_unix_date(week * 7 + 3),
)
MONTH = Grain(
    lambda day: (F.year(day) - 1970) * 12 + F.month(day) - 1,
    lambda month: F.last_day(F.add_months(F.date_from_unix_date(F.lit(0)), month)),
)


def resample_max(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    values: Mapping[str, str],
    grain: Grain,
) -> DataFrame:
    """Resample each series to ``grain``, taking the maximum of each value column. Empty periods are omitted."""
    maxima = [F.max(column).alias(name) for name, column in values.items()]
    return df.groupBy(*keys, grain.shift(day, 0).alias("ds")).agg(*maxima)


def drop_leading_nulls(
    series: DataFrame, keys: Sequence[str], value: str = "y"
) -> DataFrame:
    """Drop the periods before each series' first non-null value. All-null series are dropped entirely."""
    first_date = F.min(F.when(F.col(value).isNotNull(), F.col("ds"))).over(
        Window.partitionBy(*keys)
    )
    return (
        series.withColumn("_first", first_date)
        .filter(F.col("ds") >= F.col("_first"))
        .drop("_first")
    )


def fill_series(
    series: DataFrame,
    keys: Sequence[str],
    end_date: Column,
    grain: Grain,
    min_length: int = 1,
    fill_value: object = 0,
) -> DataFrame:
    """Gap-fill every series through ``end_date``, keeping those with at least ``min_length`` periods.

    Missing values become ``fill_value``. Adds the series' ``length`` and each period's ``age``, which
    is 0 for the latest. Each row is exploded to fill the gap after it, which avoids a join.
    """
    value_columns = [name for name in series.columns if name not in (*keys, "ds")]
    window = Window.partitionBy(*keys).orderBy("_at")
    source_period = F.col("_at")
    period = F.col("_period")
    end = grain.number(end_date)
    spans = (
        series.withColumn("_at", grain.number(F.col("ds")))
        .withColumn("_through", fill_null(F.lead(source_period).over(window) - 1, end))
        .withColumn("length", end - F.first(source_period).over(window) + 1)
    )
    expanded = expand_over_spine(
        spans.filter(F.col("length") >= min_length),
        "_period",
        source_period,
        F.least("_through", end),
    )
    filled = [
        fill_null(F.when(period == source_period, F.col(name)), fill_value).alias(name)
        for name in value_columns
    ]
    return expanded.select(
        *keys,
        grain.last_day(period).alias("ds"),
        *filled,
        "length",
        (end - period).alias("age")
    )


def pack_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series, with its ``last_ds`` and an array of its ``values`` in date order."""
    return series.groupBy(*keys).agg(
        F.max("ds").alias("last_ds"), collect_in_order("y", ["ds"]).alias("values")
    )


def flag_holdout(series: DataFrame, periods: int) -> DataFrame:
    """Flag the last ``periods`` of every gap-filled series as ``is_holdout``."""
    return series.withColumn("is_holdout", F.col("age") < periods)


def zero_percent(values: ColumnOrName) -> Column:
    """Return the percentage of zeros in a packed series."""
    values = as_column(values)
    return 100.0 * (F.size(values) - F.size(F.array_remove(values, 0))) / F.size(values)


def summarise_series_history(
    daily_series: DataFrame, keys: Sequence[str], end_date: Column
) -> DataFrame:
    """Return each series' first and last non-null date, day count to ``end_date``, and percent zero or missing."""
    grouped = daily_series.filter(F.col("y").isNotNull()).groupBy(*keys)
    summary = grouped.agg(
        F.min("ds").alias("first_date"),
        F.max("ds").alias("last_date"),
        F.count_if(F.col("y") != 0).alias("_busy"),
    )
    summary = summary.withColumn("series_days", F.datediff(end_date, "first_date") + 1)
    zero_day_percent = (
        100.0 * (F.col("series_days") - F.col("_busy")) / F.col("series_days")
    )
    return summary.withColumn("zero_percent", zero_day_percent).drop("_busy")


def scale_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``scale_factor``, the maximum absolute ``y`` before the holdout (1 if that is 0), and ``scaled``."""
    max_abs = F.max(F.when(~F.col("is_holdout"), F.abs("y"))).over(
        Window.partitionBy(*keys)
    )
    with_factor = series.withColumn(
        "scale_factor", F.when(max_abs > 0, max_abs).otherwise(1)
    )
    return with_factor.withColumn("scaled", F.col("y") / F.col("scale_factor"))


def unscale(
    scaled: ColumnOrName, scale_factor: ColumnOrName = "scale_factor"
) -> Column:
    """Invert the scaling applied by :func:`scale_series`."""
    return as_column(scaled) * as_column(scale_factor)


def estimate_guerrero_lambdas(
    series: DataFrame, keys: Sequence[str], block_size: int = 2
) -> DataFrame:
    """Estimate the ``boxcox_lambda`` that best stabilises the variance of each positive series.

    Uses Guerrero's criterion (1993) over complete blocks of periods, counted back from the end.
    """
    reverse_index = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("ds").desc())) - 1
    )
    blocks = series.withColumn("_block", F.floor(reverse_index / block_size)).groupBy(
        *keys, "_block"
    )
    blocks = blocks.agg(
        F.avg("y").alias("level"),
        F.stddev("y").alias("spread"),
        F.count("*").alias("periods"),
    )
    grid = expand_over_spine(
        blocks.filter(F.col("periods") == block_size),
        "_twentieths",
        *map(F.lit, _LAMBDA_RANGE_TWENTIETHS)
    )
    power = (F.col("_twentieths") / 20).alias("power")
    score = F.col("spread") / F.pow("level", 1 - power)
    criteria = grid.groupBy(*keys, power).agg(
        F.try_divide(F.stddev(score), F.avg(score)).alias("criterion")
    )
    is_minimum = (
        F.col("criterion") <= F.min("criterion").over(Window.partitionBy(*keys)) + 1e-9
    )
    candidates = criteria.withColumn("power", F.when(is_minimum, F.col("power")))
    return candidates.groupBy(*keys).agg(
        fill_null(F.min("power"), 1.0).alias("boxcox_lambda")
    )


def boxcox(value: ColumnOrName, power: ColumnOrName = "boxcox_lambda") -> Column:
    """Apply the Box-Cox transform: (value ** power - 1) / power, or log(value) when power is 0."""
    value, power = as_column(value), as_column(power)
    return F.when(power == 0, F.log(value)).otherwise((F.pow(value, power) - 1) / power)


def inverse_boxcox(
    transformed: ColumnOrName, power: ColumnOrName = "boxcox_lambda"
) -> Column:
    """Restore a :func:`boxcox` value or forecast to the original scale."""
    transformed = as_column(transformed)
    power = as_column(power)
    return F.when(power == 0, F.exp(transformed)).otherwise(
        F.pow(transformed * power + 1, 1 / power)
    )
