"""Test that sliced windows match native Spark windows and distribute hot keys across partitions."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakewright.operators import numbering, ordered, quantiles
from lakewright.operators.ordered import OrderedGroups, ordered_scan
from lakewright.session import session_settings
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows

ORDER = ["at", "id"]


@pytest.fixture(scope="module")
def events(frame):
    """Return events with two hot keys (one null), tied and null timestamps, and long runs of null values."""
    rng = random.Random(7)
    start = datetime(2023, 1, 1)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(40)}"]),
            rng.choice(
                [None] + [start + timedelta(microseconds=rng.randrange(60))] * 9
            ),
            rng.choice([None] * 6 + [rng.randrange(-5, 50)]),
        )
        for row_id in range(600)
    ]
    return frame(rows, "id long, key string, at timestamp_ntz, value long")


def test_measures_match_native_window_functions(events, tiny_slices):
    window = Window.partitionBy("key").orderBy(*ORDER)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    has_changed = (F.row_number().over(window) > 1) & ~F.lag("value").over(
        window
    ).eqNullSafe(F.col("value"))
    cases = {
        "position": (ordered.position(), F.row_number().over(window)),
        "size": (ordered.group_size(), F.count("*").over(Window.partitionBy("key"))),
        "total": (
            ordered.group_sum("value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
        "sum": (ordered.running_sum("value"), F.sum("value").over(window)),
        "sum_before": (
            ordered.running_sum("value", False),
            F.sum("value").over(preceding_window),
        ),
        "max_before": (
            ordered.running_max("value", False),
            F.max("value").over(preceding_window),
        ),
        "known": (
            ordered.last_non_null("value"),
            F.last("value", ignorenulls=True).over(window),
        ),
        "previous": (ordered.previous("value"), F.lag("value").over(window)),
        "following": (ordered.following("value"), F.lead("value").over(window)),
        "changed": (ordered.differs_from_previous("value"), has_changed),
    }
    groups = OrderedGroups.of(events, ["key"], ORDER)
    assert len(groups.cuts) > 15
    sliced_df = groups.scan(
        events, {name: measure for name, (measure, _) in cases.items()}
    )
    assert_same_rows(
        sliced_df,
        events.withColumns(
            {name: native_expr for name, (_, native_expr) in cases.items()}
        ),
    )


@pytest.mark.parametrize("copies_of_one_row", [1, 400])
def test_scan_deduplicates_rows(events, tiny_slices, copies_of_one_row):
    repeat_expr = F.explode(
        F.array_repeat(
            F.lit(0), F.when(F.col("id") == 5, copies_of_one_row).otherwise(2)
        )
    )
    duplicated_df = events.select("*", repeat_expr).drop("col")
    groups = OrderedGroups.of(duplicated_df, ["key"], ORDER)
    measures = {"step": ordered.position()}
    assert groups.has_hot_ties == (copies_of_one_row > 1)
    assert_same_rows(
        groups.scan(duplicated_df, measures, drop_copies=True),
        ordered_scan(events, ["key"], ORDER, measures),
    )


def test_hot_key_is_split_across_partitions(spark):
    skewed_df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000)
    )
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        numbered_df = ordered_scan(
            skewed_df, ["key"], ["id"], {"step": ordered.position()}
        )
        partition_stats = collect_sorted_rows(
            numbered_df.groupBy(F.spark_partition_id()).agg(
                F.count("step"), F.max("step")
            )
        )
    assert (
        max(size for _, size, _ in partition_stats) < 9_000
        and max(max_step for *_, max_step in partition_stats) == 30_000
    )


def test_plan_has_no_join_without_hot_keys(spark):
    df = spark.range(50_000).withColumn("key", F.col("id") % 5_000)
    assert "Join" not in get_query_plan(
        ordered_scan(df, ["key"], ["id"], {"step": ordered.position()})
    )


def test_chained_scans_reuse_shuffle(events, tiny_slices):
    groups = OrderedGroups.of(events, ["key"], ORDER)

    def chain_scans(scan_follows):
        first_scan_df = groups.scan(
            events, {"step": ordered.position()}, scan_follows=scan_follows
        )
        return groups.scan(first_scan_df, {"total": ordered.running_sum("step")})

    assert_same_rows(chain_scans(True), chain_scans(False))
    assert get_query_plan(chain_scans(True)).count(") Exchange") < get_query_plan(
        chain_scans(False)
    ).count(") Exchange")


def test_empty_input(events):
    assert (
        ordered_scan(
            events.limit(0), ["key"], ORDER, {"step": ordered.position()}
        ).count()
        == 0
    )
    assert numbering.add_row_numbers(events.limit(0), ORDER, "number").count() == 0
    assert quantiles.table_quantile(events.limit(0), "value", 0.5) is None


def test_row_numbers_follow_sort_order(events, tiny_slices):
    numbered_df = numbering.add_row_numbers(events, ORDER, "number", first=0)
    assert [
        row[-1] for row in collect_sorted_rows(numbered_df, *ORDER, "number")
    ] == list(range(600))
    assert "SinglePartition" not in get_query_plan(numbered_df)


def test_shuffled_row_numbers_depend_on_seed_not_partitioning(spark, events):
    baseline = collect_sorted_rows(
        numbering.add_shuffled_row_numbers(events, ["id"], "number", seed=1),
        "number",
        "id",
    )
    assert [row_number for row_number, _ in baseline] == list(range(1, 601))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        actual = collect_sorted_rows(
            numbering.add_shuffled_row_numbers(
                events.repartition(5), ["id"], "number", seed=1
            ),
            "number",
            "id",
        )
        assert actual == baseline
    assert (
        collect_sorted_rows(
            numbering.add_shuffled_row_numbers(events, ["id"], "number", seed=2),
            "number",
            "id",
        )
        != baseline
    )


@pytest.mark.parametrize("share", [0, 0.5, 0.95, 1])
def test_quantiles_are_exact(events, tiny_slices, share):
    expected_df = (
        events.dropna(subset="value")
        .groupBy("key")
        .agg(F.percentile("value", share).alias("quantile"))
    )
    assert_same_rows(
        quantiles.interpolated_quantile(events, ["key"], "value", share), expected_df
    )


def test_quantile_positions_round_half_to_even(spark):
    actual = [
        quantiles.table_order_statistic(
            spark.range(size), "id", quantiles.rounded_position(0.99)
        )
        for size in (50, 150, 250)
    ]
    assert actual == [49, 148, 248]


def test_group_size_quantile_is_rounded_down(events):
    group_sizes = [
        size for _, size in collect_sorted_rows(events.groupBy("key").count())
    ]
    assert quantiles.group_size_quantile(events, ["key"], 0.96) == int(
        np.quantile(group_sizes, 0.96)
    )
