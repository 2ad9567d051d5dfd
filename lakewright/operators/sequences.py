"""Build sequence model inputs from each entity's ordered rows."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, all_of, as_column
from lakewright.operators.aggregates import top_n_per_key
from lakewright.operators.checks import assert_empty
from lakewright.operators.joins import join_on
from lakewright.operators.ordered import group_size, group_sum, ordered_scan, position
from lakewright.operators.salting import salted_lookup

FULL = "_full"
INVERTED = "_inverted"
WINDOW_SLICE = "_window_slice"


def collect_in_order(value: ColumnOrName, order: Sequence[str]) -> Column:
    """Collect a group's values, including nulls, into an array sorted by ascending ``order``."""
    return F.sort_array(
        F.collect_list(F.struct(F.struct(*order), as_column(value).alias("value")))
    )["value"]


def collect_sequences(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, ColumnOrName],
    rows_per_part: int | None = None,
) -> DataFrame:
    """Return one row per key, with its ``sequence_length`` and an aligned array for each entry in ``columns``.

    Each sequence must fit in a single row. If a hot key makes that too large, set
    ``rows_per_part`` to split sequences losslessly into consecutive chunks numbered by ``part``.
    """
    if rows_per_part:
        df = ordered_scan(df, keys, order, {"part": position()})
        df = df.withColumn("part", F.floor((F.col("part") - 1) / rows_per_part))
        keys = [*keys, "part"]
    element = F.struct(
        *[as_column(value).alias(name) for name, value in columns.items()]
    )
    sequences = df.groupBy(*keys).agg(collect_in_order(element, order).alias("_steps"))
    steps = F.col("_steps")
    return sequences.select(
        *keys,
        F.size(steps).alias("sequence_length"),
        *[steps[name].alias(name) for name in columns],
    )


def augment_sequences(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    outcome: str,
    slice_length: int = 2,
    kinds: Collection[str] = (FULL, INVERTED, WINDOW_SLICE),
) -> DataFrame:
    """Emit each row once for every training sequence it belongs to.

    Each key yields its full sequence; the reversed sequence, if it has at least two rows and a nonzero
    ``outcome`` sum; and every sliding window of ``slice_length`` rows, if the sequence is longer than
    that. Adds ``sequence_id``, ``sequence_type``, ``slice_number`` (the window's start position) and ``step``.
    """
    measures = {
        "_at": position(),
        "_size": group_size(),
        "_total": group_sum(F.col(outcome).cast("decimal(28,6)")),
    }
    pos, size = F.col("_at"), F.col("_size")

    def build_entry(kind: str, step: Column, start: Column | None = None) -> Column:
        start = F.lit(0).cast("long") if start is None else start
        return F.struct(
            F.lit(kind).alias("sequence_type"),
            start.alias("slice_number"),
            step.cast("long").alias("step"),
        )

    last_start = size - slice_length + 1
    entries_by_kind = {
        FULL: [build_entry(FULL, pos)],
        INVERTED: [
            F.when(
                (size >= 2) & (F.col("_total") != 0),
                build_entry(INVERTED, size - pos + 1),
            )
        ],
        WINDOW_SLICE: [
            F.when(
                (last_start > 1) & (pos - offset).between(1, last_start),
                build_entry(WINDOW_SLICE, F.lit(offset + 1), pos - offset),
            )
            for offset in range(slice_length)
        ],
    }
    entries = F.array_compact(
        F.array(*[entry for kind in kinds for entry in entries_by_kind[kind]])
    )
    augmented = (
        ordered_scan(df, [key], order, measures)
        .select("*", F.inline(entries))
        .drop(*measures)
    )
    return augmented.withColumn(
        "sequence_id", F.concat(F.col(key).cast("string"), "sequence_type")
    )


def expand_over_spine(
    df: DataFrame, name: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one row per integer or date from ``first`` to ``last`` inclusive, without a join."""
    return df.withColumn(
        name, F.explode(F.when(first <= last, F.sequence(first, last)))
    )


def pad_sequences(
    df: DataFrame, length: int, carried: Sequence[str], fills: Mapping[str, object]
) -> DataFrame:
    """Truncate or pad every sequence to ``length`` rows, and add ``mask``, which is false for padding.

    ``df`` must have ``step`` and ``sequence_length`` columns. Padding rows are generated from a sequence's
    last row: they copy the ``carried`` columns and use ``fills`` or null for the others.
    """
    step = F.col("step")
    last = F.when(step == F.col("sequence_length"), length).otherwise(step)
    expanded = expand_over_spine(
        df.filter(step <= length), "_step", step, last
    ).withColumn("mask", F.col("_step") == step)
    value_columns = [
        name for name in df.columns if name not in (*carried, "step", "sequence_length")
    ]
    padded = [
        F.when(F.col("mask"), F.col(name)).otherwise(fills.get(name)).alias(name)
        for name in value_columns
    ]
    return expanded.select(
        *carried, F.col("_step").cast("int").alias("step"), "mask", *padded
    )


def assert_padded(padded: DataFrame, keys: Sequence[str], length: int) -> None:
    """Assert that every sequence has ``length`` rows, including at least one non-padding row."""
    sizes = padded.groupBy(*keys).agg(
        F.count("*").alias("steps"), F.count_if("mask").alias("real_steps")
    )
    is_invalid = (F.col("steps") != length) | (F.col("real_steps") == 0)
    assert_empty(
        sizes.filter(is_invalid),
        f"a sequence is all padding or does not have {length} steps",
    )


def prefixes_until(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flag: str,
    required: Collection[object],
    stop_value: object,
    max_rows: int,
) -> DataFrame:
    """Return each sequence's prefix up to its first ``stop_value``: exclusive (``stage`` 1) and inclusive (2).

    Only sequences with at most ``max_rows`` rows and every ``required`` flag value qualify.
    ``records`` holds the prefix rows. At most ``max_rows + 1`` rows are collected per key,
    which is enough to detect a sequence that exceeds the limit.
    """
    record = F.struct(*[name for name in df.columns if name not in keys])
    first_rows = top_n_per_key(df, keys, order, max_rows + 1, "_step")
    sequences = first_rows.groupBy(*keys).agg(
        collect_in_order(record, ["_step"]).alias("records")
    )
    flags = F.col("records")[flag]
    is_eligible = (F.size("records") <= max_rows) & all_of(
        F.array_contains(flags, value) for value in required
    )
    length = (F.array_position(flags, stop_value) + F.col("stage") - 2).cast("int")
    stages = expand_over_spine(
        sequences.filter(is_eligible), "stage", F.lit(1), F.lit(2)
    ).withColumn("sequence_length", length)
    return stages.filter(F.col("sequence_length") > 0).withColumn(
        "records", F.slice("records", 1, "sequence_length")
    )


def lookup_sequence_prefixes(
    requests: DataFrame, records: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Join each request to an array of the first ``head_length`` ``records`` with matching keys.

    Records are deduplicated on ``keys`` and ``order``. Unmatched requests get an empty array. Each
    sequence is collected once, up to the longest prefix requested for it.
    """
    numbered = ordered_scan(
        records, keys, order, {"_step": position()}, drop_copies=True
    )
    # Filter on the global maximum prefix length to drop most of a hot key's rows before the join.
    prefiltered = numbered.filter(
        F.col("_step") <= requests.agg(F.max("head_length")).scalar()
    )
    max_lengths = requests.groupBy(*keys).agg(F.max("head_length").alias("_reach"))
    prefix_rows = join_on(prefiltered, max_lengths, keys, nulls_match=False).filter(
        F.col("_step") <= F.col("_reach")
    )
    record = F.struct(*[name for name in records.columns if name not in keys])
    prefixes = prefix_rows.groupBy(*keys).agg(
        collect_in_order(record, ["_step"]).alias("records")
    )
    length = F.least(F.greatest("head_length", F.lit(0)), F.size("records")).cast("int")
    joined = salted_lookup(requests, prefixes, keys, {"records": F.array()})
    return joined.withColumn("records", F.slice("records", 1, length))
