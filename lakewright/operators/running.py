"""Running features without lookahead, and the saved state used to compute them incrementally."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import number, fill_null
from lakewright.functions.json_text import concat_json_arrays
from lakewright.operators.ordered import (
    OrderedGroups,
    following,
    ordered_scan,
    position,
    previous,
    running_max,
    running_sum,
    running_sum_with_ties,
)
from lakewright.operators.reshape import union_all
from lakewright.operators.salting import salted_lookup
from lakewright.operators.sequences import collect_in_order
from lakewright.storage.scratch import materialize


def salted_cumsum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add a cumulative sum per key, splitting hot keys across tasks. Rows tied on ``order`` get the same total."""
    groups = OrderedGroups.of(df, keys, order)
    if not groups.has_hot_ties:
        return groups.scan(df, {output_col: running_sum_with_ties(value)})
    preaggregated_df = materialize(
        df.groupBy(*keys, *order).agg(F.sum(value).alias(output_col))
    )
    totals_df = ordered_scan(
        preaggregated_df, keys, order, {output_col: running_sum(output_col)}
    )
    return salted_lookup(df, totals_df, [*keys, *order], nulls_match=True)


def _merge_state(
    state_df: DataFrame, saved: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    if saved is None:
        return state_df
    sum_exprs = [
        F.sum(name).alias(name) for name in state_df.columns if name not in keys
    ]
    return state_df.unionByName(saved).groupBy(*keys).agg(*sum_exprs)


def _join_state(
    df: DataFrame,
    saved: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object],
    scatter_by: Sequence[str],
) -> DataFrame:
    return salted_lookup(
        df,
        saved,
        keys,
        defaults,
        nulls_match=True,
        scatter_by=scatter_by,
        table_rows=saved.count(),
    )


def build_count_state(
    df: DataFrame, keys: Sequence[str], saved: DataFrame | None = None
) -> DataFrame:
    """Return the row count per key as ``saved_count``, merged with any previously saved state."""
    return _merge_state(
        df.groupBy(*keys).agg(F.count("*").alias("saved_count")), saved, keys
    )


def resume_count(
    df: DataFrame, keys: Sequence[str], count_col: str, saved: DataFrame | None
) -> DataFrame:
    """Offset ``count_col`` by each key's saved count from :func:`build_count_state`."""
    if saved is None:
        return df
    joined_df = _join_state(df, saved, keys, {"saved_count": 0}, scatter_by=[count_col])
    return joined_df.withColumn(
        count_col, F.col(count_col) + F.col("saved_count")
    ).drop("saved_count")


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Add row numbers per key, starting at 1 or resuming from a :func:`build_count_state` result."""
    return resume_count(
        ordered_scan(df, keys, order, {output_col: position()}), keys, output_col, saved
    )


def mean_state(
    df: DataFrame, keys: Sequence[str], value: str, saved: DataFrame | None = None
) -> DataFrame:
    """Return the ``saved_sum`` and ``saved_count`` of values per key, merged with any previously saved state."""
    state_df = df.groupBy(*keys).agg(
        F.sum(number(value)).alias("saved_sum"),
        F.count(number(value)).alias("saved_count"),
    )
    return _merge_state(state_df, saved, keys)


def running_mean_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Add the count (``earlier_values``) and mean (``mean_before``) of the preceding values for each key."""
    valid_flag = number(value).isNotNull().cast("long")
    measures = {
        "_sum": running_sum(number(value), False),
        "_count": running_sum(valid_flag, False),
    }
    result_df = ordered_scan(df, keys, order, measures)
    total = fill_null("_sum", 0.0)
    count = fill_null("_count", 0)
    if saved is not None:
        result_df = _join_state(
            result_df,
            saved,
            keys,
            {"saved_sum": 0.0, "saved_count": 0},
            scatter_by=order,
        )
        total = total + F.col("saved_sum")
        count = count + F.col("saved_count")
    result_df = result_df.withColumns(
        {"earlier_values": count, "mean_before": F.try_divide(total, count)}
    )
    return result_df.drop("_sum", "_count", "saved_sum", "saved_count")


def _union_usage_counts(df: DataFrame, saved: DataFrame | None) -> DataFrame:
    """Union the new rows, each with a count of 1, with the saved per-value counts."""
    usage_df = df.withColumns({"uses": F.lit(1).cast("long"), "_is_new": F.lit(True)})
    return (
        usage_df if saved is None else union_all([usage_df, saved], allow_missing=True)
    )


def mode_state(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Return the frequency (``uses``) and the latest occurrence's order columns for each key and value."""
    grouped = _union_usage_counts(df.filter(F.col(value).isNotNull()), saved).groupBy(
        *keys, value
    )
    state_df = grouped.agg(
        F.sum("uses").alias("uses"), F.max(F.struct(*order)).alias("last")
    )
    return state_df.select(*keys, value, "uses", "last.*")


def running_mode_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Add the mode of each key's preceding values (``usual_value``) and its frequency (``times_used``).

    Ties are broken by the most recent occurrence. Each row is tagged with the running count of
    its value, so the maximum (count, order) among preceding rows identifies the mode.
    """
    usage_df = _union_usage_counts(df, saved)
    groups = OrderedGroups.of(usage_df, keys, order)
    counts_df = groups.divided_by(usage_df, [value]).scan(
        usage_df, {"uses": running_sum("uses")}
    )
    candidate = F.when(F.col(value).isNotNull(), F.struct("uses", *order, value))
    result_df = groups.scan(
        counts_df, {"_leader": running_max(candidate, include_current=False)}
    ).filter("_is_new")
    mode = F.col("_leader")
    result_df = result_df.withColumns(
        {"usual_value": mode[value], "times_used": fill_null(mode["uses"], 0)}
    )
    return result_df.drop("uses", "_is_new", "_leader")


def sessionise_events(
    df: DataFrame, groups: OrderedGroups, max_gap: timedelta
) -> DataFrame:
    """Add a session number (``chain_number``) and a ``chained`` flag for sessions with multiple events.

    A gap longer than ``max_gap`` starts a new session. The first order column of ``groups`` is the event time.
    """
    event_time = F.col(groups.order[0])
    lag_lead_df = groups.scan(
        df,
        {"_before": previous(event_time), "_after": following(event_time)},
        scan_follows=True,
    )
    previous_within_gap = fill_null(
        event_time - F.col("_before") <= F.lit(max_gap), False
    )
    next_within_gap = fill_null(F.col("_after") - event_time <= F.lit(max_gap), False)
    sessionised_df = groups.scan(
        lag_lead_df, {"chain_number": running_sum((~previous_within_gap).cast("int"))}
    )
    return sessionised_df.withColumn(
        "chained", previous_within_gap | next_within_gap
    ).drop("_before", "_after")


def joined_json_arrays(json_col: str, order: Sequence[str]) -> Column:
    """Concatenate a group's JSON arrays in ``order``. The result is a single value that grows with the group."""
    return concat_json_arrays(collect_in_order(json_col, order))


def aggregate_chains(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Return one row per session with its last event, event count (``chain_size``) and the given aggregations."""
    session_keys = [*keys, "chain_number"]
    non_key_cols = [column for column in df.columns if column not in session_keys]
    sessions_df = df.groupBy(*session_keys).agg(
        F.max_by(F.struct(*non_key_cols), F.struct(*order)).alias("last"),
        F.count("*").alias("chain_size"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    )
    return sessions_df.select(*session_keys, "last.*", "chain_size", *aggregations)
