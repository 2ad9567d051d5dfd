"""Repartitioning for small but compute-intensive rows, since Spark sizes tasks by bytes alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakewright.functions.hashing import seeded_hash
from lakewright.session import get_parallelism


def repartition_by_hash(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Repartition rows across all tasks by a hash of ``id_cols``.

    Partitioning on the columns directly would let Spark reuse an earlier shuffle whose small
    partitions it has already coalesced into one.
    """
    return df.repartition(get_parallelism(df.sparkSession), seeded_hash(0, *id_cols))


def spread(df: DataFrame, min_tasks: int = 0) -> DataFrame:
    """Repartition a scan with few input splits across all cores, as its rows may all be in one row group.

    Creates at least ``min_tasks`` partitions. A scan with two or more splits per core is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(max(num_cores, min_tasks))
        if df.rdd.getNumPartitions() < 2 * num_cores
        else df
    )
