"""Consistent-hash sharding using only native Spark expressions.

Jump consistent hashing (Lamping and Veach, 2014) needs no lookup table: each key seeds a random
number generator that yields the increasing shard counts at which the key is reassigned. Going from
n to n + 1 shards moves 1 / (n + 1) of the keys, all of them to the new shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import as_columns
from lakewright.operators.ordered import ordered_scan, position
from lakewright.storage.published import publish

# The multiplier of the algorithm's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757
# A key jumps about ln(n_shards) times. The probability of exceeding this limit is below 1e-50 for any shard count.
_MAX_JUMPS = 128
_HALF_MASK = 0xFFFFFFFF


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * MULTIPLIER + 1`` modulo 2**64, on 32-bit halves to avoid overflow errors in ANSI mode.

    The multiplier's lower half is treated as signed, so that every product fits in a long.
    """
    multiplier_high = (MULTIPLIER + 2**31) >> 32
    multiplier_low = MULTIPLIER - (multiplier_high << 32)
    product = low * multiplier_low + 1
    cross_terms = (high * multiplier_low).bitwiseAND(_HALF_MASK) + (
        low * multiplier_high
    ).bitwiseAND(_HALF_MASK)
    return (F.shiftright(product, 32) + cross_terms).bitwiseAND(
        _HALF_MASK
    ), product.bitwiseAND(_HALF_MASK)


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``n_shards - 1``. The result matches the published algorithm."""
    if not 1 <= n_shards < 2**31:
        raise ValueError("there must be 1 to 2**31 - 1 shards")

    def make_state(shard: Column, target: Column, high: Column, low: Column) -> Column:
        return F.struct(
            shard.alias("shard"),
            target.alias("target"),
            high.alias("high"),
            low.alias("low"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_lcg_state(state["high"], state["low"])
        target = F.floor(
            (state["target"] + 1) * (float(2**31) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            state["target"] < n_shards, make_state(state["target"], target, high, low)
        ).otherwise(state)

    zero = F.lit(0).cast("long")
    initial_state = make_state(
        zero, zero, F.shiftrightunsigned(key, 32), key.bitwiseAND(_HALF_MASK)
    )
    iterations = F.array_repeat(F.lit(0), min(n_shards, _MAX_JUMPS))
    return F.aggregate(
        iterations,
        initial_state,
        jump,
        lambda final_state: final_state["shard"].cast("int"),
    )


def shard_id(keys: Sequence[str], n_shards: int) -> Column:
    """Return a row's shard, which depends only on the values and types of its ``keys``. Null is a valid key."""
    return jump_hash(F.xxhash64(*as_columns(keys)), n_shards)


def assign_shards(
    df: DataFrame, keys: Sequence[str], n_shards: int, order: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless zero-based row number per shard ordered by ``keys`` and then ``order``.

    Rows are numbered in slices, so a shard need not pass through a single task. Rows with equal keys get
    the same shard and consecutive slots; if keys can be skewed, pass tie-breaker columns in ``order``.
    Existing ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty input gives empty output.
    """
    sort_columns = {
        f"place_{index}": column
        for index, column in enumerate(as_columns([*keys, *order]))
    }
    row_struct = F.struct(*as_columns(df.drop("shard", "slot").columns)).alias("row")
    aliased_columns = [column.alias(name) for name, column in sort_columns.items()]
    sharded = df.select(
        row_struct, shard_id(keys, n_shards).alias("shard"), *aliased_columns
    )
    numbered = ordered_scan(
        sharded, ["shard"], list(sort_columns), {"number": position()}
    )
    return numbered.select("row.*", "shard", (F.col("number") - 1).alias("slot"))


def write_shards(
    df: DataFrame,
    keys: Sequence[str],
    n_shards: int,
    output: str,
    order: Sequence[str] = (),
    rows_per_file: int = 0,
) -> DataFrame:
    """Publish the result of :func:`assign_shards` as Parquet partitioned by shard, and read it back.

    The tasks that number a shard's slices also write them, so the rows are shuffled only once. Empty
    shards have no partition directory.
    """
    return publish(
        assign_shards(df, keys, n_shards, order), output, ["shard"], rows_per_file
    )


def rows_to_move(
    df: DataFrame, keys: Sequence[str], n_shards: int, new_n_shards: int
) -> DataFrame:
    """Return the rows that resharding would reassign, with their ``shard`` and ``new_shard``."""
    assigned = df.withColumns(
        {"shard": shard_id(keys, n_shards), "new_shard": shard_id(keys, new_n_shards)}
    )
    return assigned.filter(F.col("shard") != F.col("new_shard"))
