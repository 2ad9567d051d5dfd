"""Averaging, imputation and pooling for vector columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.vectors import l2_normalise, mean_pool
from lakewright.operators.aggregates import top_n_per_key
from lakewright.operators.sequences import collect_in_order


def vector_mean(
    df: DataFrame, keys: Sequence[str], vector: str, dimension: int | None = None
) -> DataFrame:
    """Return the element-wise mean of the non-null vectors per key, keeping the column name.

    If all vectors have the same length, pass it as ``dimension`` to avoid exploding to one row per element.
    """
    if dimension:
        mean = F.array(*[F.avg(F.col(vector)[index]) for index in range(dimension)])
        return (
            df.filter(F.col(vector).isNotNull()).groupBy(*keys).agg(mean.alias(vector))
        )
    elements = df.select(*keys, F.posexplode(vector).alias("_axis", "_value"))
    means = elements.groupBy(*keys, "_axis").agg(F.avg("_value").alias("_value"))
    return means.groupBy(*keys).agg(collect_in_order("_value", ["_axis"]).alias(vector))


def fill_vector(df: DataFrame, vector: str) -> list[float] | None:
    """Return the mean of all vectors, or None if there are none."""
    return vector_mean(df, [], vector).first()[0] or None


def impute_vectors(
    df: DataFrame, vector: str, fill_value: Sequence[float] | None
) -> DataFrame:
    """Replace null vectors with ``fill_value`` and flag those rows as ``imputed``."""
    fill_literal = F.lit(None if fill_value is None else np.array(fill_value)).cast(
        df.schema[vector].dataType
    )
    return df.withColumns(
        {"imputed": F.col(vector).isNull(), vector: F.coalesce(vector, fill_literal)}
    )


def pool_sequence_embeddings(
    df: DataFrame, keys: Sequence[str], order: str, vector: str, max_steps: int
) -> DataFrame:
    """Return the L2-normalised mean (``pooled``) and count (``steps``) of each key's first ``max_steps`` vectors."""
    first_rows = top_n_per_key(df, keys, [order], max_steps, "_step")
    sequences = first_rows.groupBy(*keys).agg(
        collect_in_order(vector, ["_step"]).alias("_vectors")
    )
    means = sequences.select(
        *keys, F.size("_vectors").alias("steps"), mean_pool("_vectors").alias("pooled")
    )
    return means.withColumn("pooled", l2_normalise("pooled"))
