"""Salted joins that split hot keys on the left side based on row count.

Adaptive query execution (AQE) splits skewed partitions by compressed size, but rows with the same
key compress so well that it creates too few splits. Here each hot key gets one salt per slice,
and its right-side rows are replicated once per salt. Other keys are unaffected.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import fill_null
from lakewright.functions.hashing import uniform
from lakewright.operators.joins import join_on
from lakewright.operators.ordered import OrderedGroups

# Narrow tables with at most this many rows are broadcast, so no salting is needed.
MAX_BROADCAST_ROWS = 100_000


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = True,
    scatter_by: Sequence[str] = (),
    right_rows: int | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti :func:`join_on`. Hot key detection scans ``left_df`` two extra times.

    The salt is derived from a row's input partition and ``scatter_by`` columns, so it can separate
    identical rows and is stable across task retries. If ``right_rows`` is within the broadcast
    threshold, the right side is broadcast instead and its rows must be narrow.
    """
    if right_rows is not None and right_rows <= MAX_BROADCAST_ROWS:
        return join_on(left_df, F.broadcast(right_df), keys, how, nulls_match)
    hashed_df = left_df.withColumn(
        "_scatter", uniform(0, F.spark_partition_id(), *scatter_by)
    )
    groups = OrderedGroups.of(hashed_df, keys, ["_scatter"], left_df.count())
    if not groups.cuts:
        return join_on(left_df, right_df, keys, how, nulls_match)

    salt = groups.slice_number()
    for bound_col, bound_value in {"_first": 0.0, "_last": 1.0}.items():
        right_df = right_df.withColumn("_scatter", F.lit(bound_value)).withColumn(
            bound_col, salt
        )
    replicated_df = right_df.withColumn(
        "_salt", F.explode(F.sequence("_first", "_last"))
    ).drop("_scatter", "_first", "_last")
    salted_df = hashed_df.withColumn("_salt", salt).drop("_scatter")
    return join_on(salted_df, replicated_df, [*keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )


def salted_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object] | None = None,
    nulls_match: bool = False,
    scatter_by: Sequence[str] = (),
    table_rows: int | None = None,
) -> DataFrame:
    """Left join a lookup table, salting hot keys unless ``table_rows`` is small enough to broadcast."""
    joined_df = salted_join(
        df, table, keys, "left", nulls_match, scatter_by, table_rows
    )
    return joined_df.withColumns(
        {name: fill_null(name, value) for name, value in (defaults or {}).items()}
    )


def join_lookup_tables(
    df: DataFrame,
    steps: Iterable[tuple[DataFrame, Sequence[str]]],
    scatter_by: Sequence[str],
) -> DataFrame:
    """Enrich rows by joining each stored ``(table, keys)`` lookup in sequence."""
    for lookup_df, keys in steps:
        df = salted_lookup(
            df, lookup_df, keys, scatter_by=scatter_by, table_rows=lookup_df.count()
        )
    return df
