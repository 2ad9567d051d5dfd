"""Deterministic pseudo-random numbers generated by hashing a row's key columns.

Unlike ``rand()``, they do not depend on partitioning or input order, so task retries
and reruns with the same seed produce the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_columns


def seeded_hash(seed: int | str, *identity: ColumnOrName) -> Column:
    """Return a deterministic 64-bit hash of the seed and the ``identity`` columns."""
    return F.xxhash64(F.lit(seed), *as_columns(identity))


def uniform(seed: int | str, *identity: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) from the top 53 hash bits, which a double represents exactly."""
    return F.shiftrightunsigned(seeded_hash(seed, *identity), 11) / float(2**53)


def bucket(buckets: int | Column, seed: int | str, *identity: ColumnOrName) -> Column:
    """Return a hash bucket index from 0 to ``buckets - 1``."""
    return F.pmod(seeded_hash(seed, *identity), F.lit(buckets))
