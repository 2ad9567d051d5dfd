"""Consecutive row numbers for a whole table, without a single-partition sort.

Rows are assigned to ordered buckets. A first pass counts the rows in each bucket. The global
row number is the total count of the preceding buckets plus the row number within the bucket.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import as_columns
from lakewright.functions.hashing import bucket
from lakewright.operators.ordered import MAX_SLICES, SLICES_PER_TASK, OrderedGroups
from lakewright.session import get_parallelism


def _number_by_bucket(
    df: DataFrame,
    order: Sequence[Column],
    output_col: str,
    first: int,
    ordered_output: bool,
) -> DataFrame:
    bucket_sizes = dict(df.groupBy("_bucket").count().collect())
    counts = [
        bucket_sizes.get(index, 0) for index in range(max(bucket_sizes, default=0))
    ]
    offsets = np.array(list(accumulate(counts, initial=first - 1)), dtype=np.int64)
    df = df.repartitionById(len(offsets), "_bucket") if ordered_output else df
    bucket_row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*order)
    )
    return df.withColumn(
        output_col, F.get(F.lit(offsets), "_bucket") + bucket_row_number
    ).drop("_bucket")


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add row numbers in ascending ``order``. The order columns must uniquely identify each row."""
    bucketed_df = df.withColumn(
        "_bucket", OrderedGroups.of(df, [], order).slice_number()
    )
    return _number_by_bucket(
        bucketed_df, as_columns(order), output_col, first, ordered_output=False
    )


def add_shuffled_row_numbers(
    df: DataFrame,
    id_cols: Sequence[str],
    output_col: str,
    seed: int,
    first: int = 1,
    ordered_output: bool = False,
) -> DataFrame:
    """Add row numbers in a pseudo-random order determined only by ``id_cols`` and ``seed``.

    With ``ordered_output``, the partitions follow the same order, so they can be written without a sort.
    """
    num_buckets = min(
        get_parallelism(df.sparkSession) * (1 if ordered_output else SLICES_PER_TASK),
        MAX_SLICES,
    )
    # Buckets are contiguous hash ranges, so the order does not depend on the number of buckets.
    row_hash = bucket(2**40, seed, *id_cols)
    bucketed_df = df.withColumn(
        "_bucket", F.shiftright(row_hash * num_buckets, 40).cast("int")
    )
    return _number_by_bucket(
        bucketed_df, [row_hash, *as_columns(id_cols)], output_col, first, ordered_output
    )


def assign_surrogate_keys(
    df: DataFrame, id_cols: Sequence[str], output_col: str, existing_max: int = 0
) -> DataFrame:
    """Assign unique, consecutive surrogate keys starting at ``existing_max + 1``."""
    return add_shuffled_row_numbers(
        df, id_cols, output_col, seed=0, first=existing_max + 1
    )
