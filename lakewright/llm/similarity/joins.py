"""A skew join that salts hot keys using precomputed counts, avoiding a sampling pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import fill_null
from lakewright.functions.hashing import bucket
from lakewright.operators.ordered import MAX_SLICES, SLICES_PER_TASK
from lakewright.session import get_parallelism

_ROWS_PER_SALT = 64


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    count_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_key``, salting hot keys to reduce skew.

    ``df`` must have an ``id`` column. ``lookup_df`` must have one row per key, with that key's row
    count in ``count_column``.

    Only the most frequent keys are salted, a few per task, which bounds the broadcast size. Every
    other key has less than one task's share of the rows.
    """
    parallelism = get_parallelism(df.sparkSession)
    frequent_keys_df = lookup_df.filter(F.col(count_column) > _ROWS_PER_SALT).orderBy(
        F.desc(count_column), join_key
    )
    num_salts = F.least(
        F.ceil(F.col(count_column) / _ROWS_PER_SALT),
        F.lit(SLICES_PER_TASK * parallelism),
    ).alias("salts")
    hot_keys_df = F.broadcast(
        frequent_keys_df.limit(min(SLICES_PER_TASK * parallelism, MAX_SLICES)).select(
            join_key, num_salts
        )
    )

    num_salts = fill_null("salts", 1)
    salted_df = df.join(hot_keys_df, join_key, "left").withColumn(
        "salts", bucket(num_salts, "salt", "id")
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        "salts", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "salts"], how).drop(
        "salts", count_column
    )
