"""Skew-tolerant window functions for groups of any size.

A standard window sends all rows of a key to one task, and adaptive query execution (AQE) cannot
split it. This module detects hot keys from a small sample and range-partitions each into slices.
Windows run per key and slice. State carried between slices, such as the preceding row count or
the adjacent value, comes from a broadcast table with one row per hot-key slice.

The sample only determines the slice boundaries, so results are always exact. The rows are
shuffled once, and without hot keys the plan is a standard window.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakewright.functions.columns import ColumnOrName, as_column, as_columns
from lakewright.operators.joins import join_on
from lakewright.session import get_parallelism

# Session config: keys with fewer rows than this are never split.
MIN_SLICE_ROWS_SETTING = "spark.lakewright.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 1_000

# These cap the sample size, boundary count and broadcast table size regardless of data volume.
MAX_SLICES = 20_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 20

_SLICE = "_slice"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class WindowFrames:
    """Window frames that share the same partitioning and ordering."""

    def __init__(self, partition_cols: Sequence[str], order: Sequence[str]):
        self.ordered: WindowSpec = Window.partitionBy(
            *as_columns(partition_cols)
        ).orderBy(*as_columns(order))

    @property
    def whole(self) -> WindowSpec:
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def up_to(self, include_current: bool) -> WindowSpec:
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice and then merged.

    ``inside`` computes the value within the row's slice. ``summary`` aggregates a slice to one
    value, given the order columns as a struct. ``across`` derives the value carried over from
    other slices using their summaries, and ``combine`` merges it with the within-slice value.
    """

    inside: Callable[[WindowFrames], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowFrames], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda value: value


def _null_safe_add(inside: Column, carried: Column) -> Column:
    return F.coalesce(inside + carried, inside, carried)


def _sum_preceding_slices(summary: Column, slices: WindowFrames) -> Column:
    return F.sum(summary).over(slices.up_to(False))


def position() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return WindowMeasure(
        lambda frames: F.row_number().over(frames.ordered).cast("long"),
        lambda _: F.count("*"),
        _sum_preceding_slices,
        _null_safe_add,
    )


def running_sum(value: ColumnOrName, include_current: bool = True) -> WindowMeasure:
    """Return the cumulative sum, which is null until the frame contains a non-null value."""
    value = as_column(value)
    return WindowMeasure(
        lambda frames: F.sum(value).over(frames.up_to(include_current)),
        lambda _: F.sum(value),
        _sum_preceding_slices,
        _null_safe_add,
    )


def running_sum_with_ties(value: ColumnOrName) -> WindowMeasure:
    """Return the cumulative sum, including all rows tied with the current row in the sort order."""
    return replace(
        running_sum(value),
        inside=lambda frames: F.sum(as_column(value)).over(frames.ordered),
    )


def running_max(value: ColumnOrName, include_current: bool = True) -> WindowMeasure:
    """Return the cumulative maximum. Pass a struct to get a running argmax."""
    value = as_column(value)
    return WindowMeasure(
        lambda frames: F.max(value).over(frames.up_to(include_current)),
        lambda _: F.max(value),
        lambda summary, slices: F.max(summary).over(slices.up_to(False)),
        F.greatest,
    )


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    value = as_column(value)
    return WindowMeasure(
        lambda frames: F.last(value, ignorenulls=True).over(frames.up_to(True)),
        lambda order: F.max_by(value, F.when(value.isNotNull(), order)),
        lambda summary, slices: F.last(summary, ignorenulls=True).over(
            slices.up_to(False)
        ),
        F.coalesce,
    )


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over the whole group."""
    value = as_column(value)
    return WindowMeasure(
        lambda frames: F.sum(value).over(frames.whole),
        lambda _: F.sum(value),
        lambda summary, slices: F.sum(summary).over(slices.whole),
        lambda inside, carried: F.coalesce(carried, inside),
    )


def group_size() -> WindowMeasure:
    """Return the number of rows in the whole group."""
    return group_sum(F.lit(1))


def _shift_measure(
    value: ColumnOrName, shift_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    wrapped_value = F.struct(as_column(value).alias("value"))
    return WindowMeasure(
        lambda frames: shift_fn(wrapped_value).over(frames.ordered),
        lambda order: boundary_agg(wrapped_value, order),
        lambda summary, slices: shift_fn(summary).over(slices.ordered),
        F.coalesce,
        lambda shifted: shifted["value"],
    )


def previous(value: ColumnOrName) -> WindowMeasure:
    """Return the previous row's value (lag), or null for the first row."""
    return _shift_measure(value, F.lag, F.max_by)


def following(value: ColumnOrName) -> WindowMeasure:
    """Return the next row's value (lead), or null for the last row."""
    return _shift_measure(value, F.lead, F.min_by)


def differs_from_previous(value: ColumnOrName, first: bool = False) -> WindowMeasure:
    """Return whether the value differs from the previous row's, using null-safe equality."""
    value = as_column(value)
    return replace(
        previous(value),
        finish=lambda lagged: F.when(lagged.isNull(), first).otherwise(
            ~lagged["value"].eqNullSafe(value)
        ),
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *as_columns(keys))


def _global_sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a struct that sorts rows across all groups, by key hash and then by the order columns."""
    order_fields = [
        column.alias(f"order_{index}") for index, column in enumerate(as_columns(order))
    ]
    return F.struct(_key_hash(keys).alias("key_hash"), *order_fields)


def _sample_slice_boundaries(
    sort_keys_df: DataFrame, row_count: int, num_tasks: int
) -> list[dict]:
    """Return sorted, evenly spaced boundaries sampled from keys large enough to fill a slice."""
    spark = sort_keys_df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    num_slices = min(row_count // min_rows, SLICES_PER_TASK * num_tasks, MAX_SLICES)
    if num_slices < 2:
        return []
    stride = min(SAMPLES_PER_SLICE, row_count // num_slices)
    sample_df = sort_keys_df.sample(num_slices * stride / row_count, seed=0).agg(
        F.sort_array(F.collect_list("point")).alias("line")
    )

    def is_hot_key_boundary(_: Column, index: Column) -> Column:
        hash_before, hash_after = (
            F.get("line", index + offset)["key_hash"]
            for offset in (-(stride // 2), stride // 2)
        )
        return (index % stride == 0) & (hash_before == hash_after)

    return json.loads(
        sample_df.select(
            F.to_json(
                F.filter("line", is_hot_key_boundary), _MICROSECOND_TIMESTAMP_OPTIONS
            )
        ).first()[0]
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A grouping by ``keys`` in ascending ``order``, with slice boundaries (``cuts``) for hot keys.

    Null is treated as a regular key value. The order columns should be unique within each group.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    rows: int
    cuts: list[dict]
    cuts_type: ArrayType
    tasks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        min_tasks: int = 0,
    ) -> "OrderedGroups":
        """Sample slice boundaries. ``df`` may be a cheaper proxy with the same distribution as the data to scan."""
        sort_keys_df = df.select(_global_sort_key(keys, order).alias("point"))
        row_count = df.count() if row_count is None else row_count
        num_tasks = max(get_parallelism(df.sparkSession), min_tasks)
        boundaries = _sample_slice_boundaries(sort_keys_df, row_count, num_tasks)
        return cls(
            tuple(keys),
            tuple(order),
            row_count,
            boundaries,
            ArrayType(sort_keys_df.schema[0].dataType),
            num_tasks,
        )

    def divided_by(self, df: DataFrame, extra_keys: Sequence[str]) -> "OrderedGroups":
        """Subdivide the groups by ``extra_keys``. Resampling is only needed if there are hot keys."""
        keys = (*self.keys, *extra_keys)
        return (
            OrderedGroups.of(df, keys, self.order, self.rows, self.tasks)
            if self.cuts
            else replace(self, keys=keys)
        )

    @property
    def has_hot_ties(self) -> bool:
        """Whether rows with identical key and order values, which cannot be split, fill a slice."""
        return any(
            boundary == next_boundary
            for boundary, next_boundary in zip(self.cuts, self.cuts[1:])
        )

    @property
    def partition(self) -> list[str]:
        """The partition columns for a scan: the keys, plus the slice if there are boundaries or no keys."""
        return [*self.keys, _SLICE] if self.cuts or not self.keys else list(self.keys)

    def _is_hot(self) -> Column:
        if not self.keys:
            return F.lit(True)
        return _key_hash(self.keys).isin(
            sorted({boundary["key_hash"] for boundary in self.cuts})
        )

    def slice_number(self) -> Column:
        """Count the boundaries at or before a hot-key row using binary search. Other rows get 0."""
        boundaries = F.from_json(
            F.lit(json.dumps(self.cuts)), self.cuts_type, _MICROSECOND_TIMESTAMP_OPTIONS
        )
        sort_key = _global_sort_key(self.keys, self.order)
        strides = F.lit(
            [2**power for power in reversed(range(len(self.cuts).bit_length()))] or [1]
        )

        def advance_search(index: Column, stride: Column) -> Column:
            return F.when(
                F.try_element_at(boundaries, index + stride) <= sort_key, index + stride
            ).otherwise(index)

        return F.when(
            self._is_hot(), F.aggregate(strides, F.lit(0), advance_search)
        ).otherwise(0)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition across all tasks before a scan, for rows that are small but compute-intensive."""
        sliced_df = (
            df.withColumn(_SLICE, self.slice_number())
            if _SLICE in self.partition
            else df
        )
        return sliced_df.repartition(self.tasks, *as_columns(self.partition))

    def scan(
        self,
        df: DataFrame,
        measures: dict[str, WindowMeasure],
        drop_copies: bool = False,
        scan_follows: bool = False,
    ) -> DataFrame:
        """Add one column per measure. ``drop_copies`` deduplicates on the key and order columns.

        ``scan_follows`` retains the slice column, so the next scan of these groups avoids a shuffle.
        """
        partition_cols = self.partition
        if _SLICE in partition_cols and _SLICE not in df.columns:
            df = df.withColumn(_SLICE, self.slice_number())
        if drop_copies:
            # Share one shuffle with the window, unless heavy duplication calls for map-side deduplication first.
            df = (
                df if self.has_hot_ties else df.repartition(*as_columns(partition_cols))
            )
            df = df.dropDuplicates([*partition_cols, *self.order])

        frames = WindowFrames(partition_cols, self.order)
        local_cols = {name: f"_inside_{index}" for index, name in enumerate(measures)}
        carry_cols = {name: f"_carried_{index}" for index, name in enumerate(measures)}
        result_df = df.withColumns(
            {
                local_cols[name]: measure.inside(frames)
                for name, measure in measures.items()
            }
        )
        values = {name: F.col(local_cols[name]) for name in measures}
        if self.cuts:
            carry_df = self._carries(
                df, {carry_cols[name]: measure for name, measure in measures.items()}
            )
            result_df = join_on(
                result_df, F.broadcast(carry_df), partition_cols, "left"
            )
            values = {
                name: measures[name].combine(value, F.col(carry_cols[name]))
                for name, value in values.items()
            }
        result_df = result_df.withColumns(
            {name: measures[name].finish(value) for name, value in values.items()}
        )
        result_df = result_df.drop(*local_cols.values(), *carry_cols.values())
        return result_df if scan_follows else result_df.drop(_SLICE)

    def _carries(
        self, sliced_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the values carried between slices of each hot key, with at most two rows per boundary."""
        partition_cols = as_columns([*self.keys, _SLICE])
        order = F.struct(*as_columns(self.order))
        summaries = [
            measure.summary(order).alias(name) for name, measure in measures.items()
        ]
        frames = WindowFrames(self.keys, [_SLICE])
        carry_exprs = {
            name: measure.across(F.col(name), frames)
            for name, measure in measures.items()
        }
        return (
            sliced_df.filter(self._is_hot())
            .groupBy(*partition_cols)
            .agg(*summaries)
            .withColumns(carry_exprs)
        )


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
    drop_copies: bool = False,
) -> DataFrame:
    """Add window measures per key, in ascending order, splitting hot keys across tasks."""
    return OrderedGroups.of(df, keys, order).scan(df, measures, drop_copies)
