"""Equi-join helpers that let Spark choose the join strategy from size statistics.

No broadcast hints are used. Spark broadcasts a side it has measured as small enough, and
otherwise shuffles. Join keys are compared null-safely, which gives each side its own shuffle
even if it was just grouped by those keys. Adaptive query execution (AQE) needs that plan shape
to split skewed partitions across tasks. See ``operators.salting`` for explicit skew handling.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import (
    all_of,
    all_not_null,
    as_column,
    as_columns,
    fill_null,
)


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = True,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the left side's key columns. The join is null-safe by default."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    right_df = right_df if nulls_match else right_df.filter(all_not_null(*keys))
    condition = all_of(
        as_column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object] | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Left join ``lookup_df``, which must have one row per key. Unmatched rows get ``defaults`` or null."""
    joined_df = join_on(df, lookup_df, keys, "left", nulls_match)
    return joined_df.withColumns(
        {name: fill_null(name, value) for name, value in (defaults or {}).items()}
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key has at least one match in ``other_df``."""
    return join_on(
        df,
        other_df.select(*as_columns(keys)).distinct(),
        keys,
        "left_semi",
        nulls_match,
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key has no match in ``other_df``."""
    return join_on(
        df,
        other_df.select(*as_columns(keys)).distinct(),
        keys,
        "left_anti",
        nulls_match,
    )
