"""Exact quantiles for groups too large for a single task.

Spark's ``percentile`` collects all distinct values of a group in one buffer. This module counts
each value first, then uses a sliced cumulative count to find the values at the requested positions.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import fill_null
from lakewright.operators.ordered import group_sum, ordered_scan, running_sum
from lakewright.operators.salting import salted_lookup
from lakewright.storage.scratch import materialize

# Maps a group's value count to a zero-based position in its sorted values.
PositionFn = Callable[[Column], Column]


def exact(fraction: float) -> Column:
    """Return ``fraction`` as a decimal literal to avoid floating-point error in products such as 0.9 * 10."""
    return F.lit(Decimal(str(fraction)))


def rounded_position(fraction: float) -> PositionFn:
    """Return a function that computes the position ``round(fraction * n)``, rounding half to even."""
    return lambda size: F.bround(exact(fraction) * size)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, PositionFn],
) -> DataFrame:
    """Return each group's non-null count ``n`` and the value at each position, clamped to the last index."""
    counts_df = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    ).filter(F.col(value_col).isNotNull())
    ranked_df = ordered_scan(
        counts_df,
        keys,
        [value_col],
        {"_through": running_sum("_rows"), "n": group_sum("_rows")},
    )
    size = F.col("n")
    agg_exprs = [
        F.min(
            F.when(
                F.col("_through") > F.least(position_fn(size), size - 1),
                F.col(value_col),
            )
        ).alias(name)
        for name, position_fn in positions.items()
    ]
    return ranked_df.groupBy(*keys).agg(F.max(size).alias("n"), *agg_exprs)


def interpolated_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, fraction: float
) -> DataFrame:
    """Return each group's ``quantile`` at ``fraction``, interpolating linearly between the two nearest values."""

    def get_position(size: Column) -> Column:
        return exact(fraction) * (size - 1)

    bounds = {
        "low": lambda size: F.floor(get_position(size)),
        "high": lambda size: F.ceil(get_position(size)),
    }
    low = F.col("low")
    high = F.col("high")
    weight = get_position(F.col("n")) % 1
    quantile = F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)
    return order_statistics(df, keys, value_col, bounds).select(
        *keys, quantile.cast("double").alias("quantile")
    )


def _to_single_group(df: DataFrame, value_col: str) -> DataFrame:
    return df.select(
        F.lit(value_col).alias("column_name"), F.col(value_col).alias("value")
    )


def table_quantile(df: DataFrame, value_col: str, fraction: float) -> float | None:
    """Return the interpolated quantile of a whole column, or None if it has no non-null values."""
    row = interpolated_quantile(
        _to_single_group(df, value_col), ["column_name"], "value", fraction
    ).first()
    return row["quantile"] if row else None


def table_order_statistic(
    df: DataFrame, value_col: str, position_fn: PositionFn
) -> float | None:
    """Return the value at a given position in the sorted column, or None if it has no non-null values."""
    row = order_statistics(
        _to_single_group(df, value_col),
        ["column_name"],
        "value",
        {"found": position_fn},
    ).first()
    return row["found"] if row else None


def group_size_quantile(df: DataFrame, keys: Sequence[str], fraction: float) -> int:
    """Return the interpolated quantile of the group row counts, rounded down, or 0 for empty input."""
    return int(table_quantile(df.groupBy(*keys).count(), "count", fraction) or 0)


def join_with_median_default(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Look up ``value_col`` by key. Missing values get the lookup table's median, with ``seen`` set to false."""
    median = F.lit(table_quantile(lookup_df, value_col, 0.5)).cast("double")
    joined_df = salted_lookup(df, lookup_df, keys)
    return joined_df.withColumns(
        {"seen": F.col(value_col).isNotNull(), value_col: fill_null(value_col, median)}
    )
