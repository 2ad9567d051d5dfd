"""Exact Kendall tau-b for groups of any size, without enumerating pairs.

Tied pairs are derived from group counts. To count discordant pairs, each x is replaced by its
rank in base 8. Any two distinct ranks have exactly one most significant differing digit. So
among rows that share the prefix before a digit, ordered by y, a row is discordant with every
earlier row whose digit is greater. This takes a few running counts per digit: O(n log n) overall.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, number, fill_null
from lakewright.operators.ordered import (
    OrderedGroups,
    differs_from_previous,
    group_sum,
    ordered_scan,
    running_sum,
)
from lakewright.operators.reshape import union_all
from lakewright.storage.scratch import materialize

_DIGIT_BITS = 3
_BASE = 2**_DIGIT_BITS


def _pair_count(row_count: Column) -> Column:
    return row_count.cast("decimal(18,0)") * (row_count - 1).cast("decimal(18,0)") / 2


def _ranked_cells(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Return each group's distinct (x, y) with its count ``rows``, zero-based dense ``rank`` of x, and ``top_rank``."""
    points_df = df.filter(all_not_null(number(x), number(y))).select(
        *keys, F.col(x).alias("x"), F.col(y).alias("y")
    )
    counts_df = materialize(
        points_df.groupBy(*keys, "x", "y").agg(F.count("*").alias("rows"))
    )
    groups = OrderedGroups.of(counts_df, keys, ["x", "y"])
    flagged_df = groups.scan(
        counts_df, {"rises": differs_from_previous("x")}, scan_follows=True
    )
    rank_increment = F.col("rises").cast("long")
    ranked_df = groups.scan(
        flagged_df,
        {"rank": running_sum(rank_increment), "top_rank": group_sum(rank_increment)},
    )
    return materialize(ranked_df.drop("x", "rises"))


def _count_discordant_pairs(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return partial counts of ``discordant`` pairs, to be summed per group."""
    shifts = F.sequence(F.lit(0), F.length(F.bin("top_rank")) - 1, F.lit(_DIGIT_BITS))
    shifted_rank = F.call_function("shiftright", F.col("rank"), F.col("shift"))
    digits_df = ranked_df.withColumn("shift", F.explode(shifts)).select(
        *keys,
        "shift",
        F.shiftright(shifted_rank, _DIGIT_BITS).alias("above"),
        "y",
        (shifted_rank % _BASE).alias("digit"),
        "rank",
        "rows",
    )
    greater_digit_counts = {
        f"over_{digit}": running_sum(F.when(F.col("digit") > digit, F.col("rows")))
        for digit in range(_BASE - 1)
    }
    # Break ties in y by rank so that tied rows are never counted as discordant.
    counts_df = ordered_scan(
        digits_df, [*keys, "shift", "above"], ["y", "rank"], greater_digit_counts
    )
    inversions = F.get(F.array(*greater_digit_counts), F.col("digit").cast("int"))
    return counts_df.select(
        *keys,
        (inversions.cast("decimal(18,0)") * F.col("rows").cast("decimal(18,0)")).alias(
            "discordant"
        ),
    )


def _count_ties(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return partial counts of rows and of pairs tied in x, in y and in both, to be summed per group."""
    grouping_sets = [[*keys, "rank"], [*keys, "y"]]
    counts_df = ranked_df.groupingSets(grouping_sets, *keys, "rank", "y").agg(
        F.sum("rows").alias("rows"), F.sum(_pair_count(F.col("rows"))).alias("both")
    )
    is_x_group = F.col("rank").isNotNull()
    return counts_df.select(
        *keys,
        F.when(is_x_group, F.col("rows")).alias("rows"),
        F.when(is_x_group, _pair_count(F.col("rows"))).alias("tied_x"),
        F.when(~is_x_group, _pair_count(F.col("rows"))).alias("tied_y"),
        F.when(is_x_group, F.col("both")).alias("tied_both"),
    )


def kendall_tau_b(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Return ``rows``, the ``concordant`` and ``discordant`` pair counts, and ``tau_b`` for each group.

    ``tau_b`` is null if either variable is constant. Rows with a null or NaN are ignored.
    Pair counts that overflow 64 bits are returned as null, without affecting ``tau_b``.
    """
    ranked_df = _ranked_cells(df, keys, x, y)
    partial_counts_df = union_all(
        [_count_ties(ranked_df, keys), _count_discordant_pairs(ranked_df, keys)],
        allow_missing=True,
    )
    totals_df = partial_counts_df.groupBy(*keys).agg(
        *[
            fill_null(F.sum(name), 0).alias(name)
            for name in partial_counts_df.columns
            if name not in keys
        ]
    )
    total_pairs = _pair_count(F.col("rows"))
    discordant = F.col("discordant")
    concordant = (
        total_pairs
        - F.col("tied_x")
        - F.col("tied_y")
        + F.col("tied_both")
        - discordant
    )
    denominator = F.sqrt(
        (total_pairs - F.col("tied_x")).cast("double")
        * (total_pairs - F.col("tied_y")).cast("double")
    )
    return totals_df.select(
        *keys,
        "rows",
        concordant.try_cast("long").alias("concordant"),
        discordant.try_cast("long").alias("discordant"),
        F.try_divide((concordant - discordant).cast("double"), denominator).alias(
            "tau_b"
        ),
    )
