"""Grouped aggregations and per-key row selection. All of them reduce each partition before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import (
    ColumnOrName,
    all_not_null,
    as_column,
    as_columns,
    number,
    fill_null,
)
from lakewright.operators.joins import lookup
from lakewright.operators.numbering import add_row_numbers
from lakewright.operators.quantiles import exact
from lakewright.operators.salting import MAX_BROADCAST_ROWS, salted_lookup


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group, or overall if there are no keys, ranked from 1.

    Spark applies limits of up to 1,000 within each partition before the shuffle, so only a few
    rows are shuffled for a hot key.
    """
    order = as_columns(order)
    df = df if keys else df.orderBy(*order).limit(limit)
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*as_columns(keys)).orderBy(*order)),
    )
    return ranked.filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order``. Null is treated as a regular key value."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order``."""
    return first_per_key(df, keys, [column.desc() for column in as_columns(order)])


def flag_singletons(
    df: DataFrame, keys: Sequence[str], row_id: str, output_col: str = "singleton"
) -> DataFrame:
    """Flag rows whose key occurs exactly once, treating nulls as equal.

    The flags are joined back on the unique ``row_id``, so hot keys cannot skew the join.
    """
    groups = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.min(row_id).alias(row_id)
    )
    singletons = groups.filter(F.col("_rows") == 1).select(
        row_id, F.lit(True).alias(output_col)
    )
    return lookup(df, singletons, [row_id], {output_col: False})


def entropy_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``rows``, ``distinct_values`` and natural-log ``entropy`` per key, ignoring null keys and values."""
    counts = df.filter(all_not_null(*keys, value_col)).groupBy(*keys, value_col).count()
    count = F.col("count")
    num_rows = F.sum("count")
    num_distinct = F.count("*")
    # -sum(p ln p) equals ln N - sum(n ln n) / N, which avoids a second pass to compute N.
    entropy = F.log(num_rows) - F.sum(count * F.log(count)) / num_rows
    clamped_entropy = F.least(F.greatest(entropy, F.lit(0.0)), F.log(num_distinct))
    return counts.groupBy(*keys).agg(
        num_rows.alias("rows"),
        num_distinct.alias("distinct_values"),
        clamped_entropy.alias("entropy"),
    )


def profile_workers(
    df: DataFrame, worker: str, mean_cols: Mapping[str, str], topic: str, action: str
) -> DataFrame:
    """Compute each worker's ``mean_cols`` averages, ``experience``, ``action_diversity`` and ``specialisation``.

    Experience is the number of rows with a non-null topic, and specialisation is the entropy of those topics.
    """
    df = df.filter(all_not_null(worker))
    averages = [F.avg(number(column)).alias(name) for name, column in mean_cols.items()]
    counts = [
        F.count(topic).alias("experience"),
        F.count_distinct(action).alias("action_diversity"),
    ]
    topic_entropy = entropy_by(df, [worker], topic).select(
        worker, F.col("entropy").alias("specialisation")
    )
    profile = (
        df.groupBy(worker).agg(*averages, *counts).join(topic_entropy, worker, "left")
    )
    return profile.withColumn("specialisation", fill_null("specialisation", 0.0))


def frequent_values(df: DataFrame, column: str, min_freq: float) -> DataFrame:
    """Return non-null values that reach ``min_freq``: a fraction of non-null rows if below 1, otherwise a row count."""
    non_null = df.filter(all_not_null(column))
    min_count = (
        exact(min_freq) * non_null.agg(F.count("*")).scalar()
        if min_freq < 1
        else F.lit(min_freq)
    )
    return (
        non_null.groupBy(column)
        .count()
        .filter(F.col("count") >= min_count)
        .select(column)
    )


def collapse_rare(
    df: DataFrame,
    column: str,
    min_freq: float,
    replacement: str = "Other",
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Replace values whose frequency in ``fit_on`` (default: ``df``) is below ``min_freq``. Nulls are preserved."""
    frequent = frequent_values(
        df if fit_on is None else fit_on, column, min_freq
    ).withColumn("_frequent", F.lit(True))
    if 1 / MAX_BROADCAST_ROWS <= min_freq < 1:
        # Safe to broadcast: at most 1 / min_freq values can reach that fraction.
        frequent = F.broadcast(frequent)
    value = as_column(column)
    collapsed = F.when(F.col("_frequent") | value.isNull(), value).otherwise(
        replacement
    )
    return (
        lookup(df, frequent, [column]).withColumn(column, collapsed).drop("_frequent")
    )


def index_by_first_occurrence(
    df: DataFrame, column: str, order: str, output_col: str
) -> DataFrame:
    """Assign each distinct value of a column a zero-based index in order of first occurrence."""
    first_seen = df.groupBy(column).agg(F.min(order).alias("_first"))
    indices = add_row_numbers(first_seen, ["_first", column], output_col, first=0).drop(
        "_first"
    )
    return salted_lookup(
        df,
        indices,
        [column],
        nulls_match=True,
        scatter_by=[order],
        table_rows=first_seen.count(),
    )
