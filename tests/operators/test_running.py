import math
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakewright.operators import running
from lakewright.operators.ordered import OrderedGroups
from tests.support import assert_same_rows, collect_sorted_rows


def test_salted_cumsum_matches_window_sum_with_many_ties(spark, tiny_slices):
    df = spark.range(900).select(
        "id",
        F.lit(None).cast("int").alias("key"),
        F.when(F.col("id") % 3 == 0, 20).otherwise(F.col("id") % 50).alias("at"),
    )
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(
        running.salted_cumsum(df, ["key"], ["at"], "id", "total"), expected_df
    )


def test_running_count_resumes_from_saved_state(frame):
    state = running.build_count_state(
        frame([("a", 1), ("a", 2), (None, 3)], "key string, at int"), ["key"]
    )
    new_df = frame([("a", 4), (None, 5), ("new", 6)], "key string, at int")
    assert collect_sorted_rows(
        running.running_count(new_df, ["key"], ["at"], "n", state), "at", "n"
    ) == [(4, 3), (5, 2), (6, 1)]


def test_running_mean_excludes_missing_values_and_current_row(frame):
    df = frame(
        [
            (0, index, value)
            for index, value in enumerate([None, 2.0, math.nan, 4.0, 100.0])
        ],
        "key int, at int, x double",
    )
    means_df = running.running_mean_before(df, ["key"], ["at"], "x")
    actual = [
        row[1:]
        for row in collect_sorted_rows(means_df, "at", "earlier_values", "mean_before")
    ]
    assert actual == [(0, None), (0, None), (1, 2), (1, 2), (2, 3)]


def test_running_mode_breaks_ties_by_recency(frame, tiny_slices):
    df = frame(
        [
            (0, index, value)
            for index, value in enumerate([None, "b", "a", "b", None, "a", "c", "c"])
        ],
        "key int, at int, x string",
    )
    modes = collect_sorted_rows(
        running.running_mode_before(df, ["key"], ["at"], "x"),
        "at",
        "usual_value",
        "times_used",
    )
    assert [row[1:] for row in modes] == [
        (None, 0),
        (None, 0),
        ("b", 1),
        ("a", 1),
        ("b", 2),
        ("b", 2),
        ("a", 2),
        ("a", 2),
    ]


def test_session_gap_threshold_is_inclusive(frame, tiny_slices):
    start = datetime(2023, 11, 4, 12)
    day = timedelta(hours=24)
    timestamps = [
        start,
        start + day,
        start + day,
        start + 2 * day + timedelta(microseconds=1),
    ]
    df = frame(
        [
            (0, timestamp, event_id, f"[ {event_id} ]")
            for event_id, timestamp in enumerate(timestamps)
        ],
        "key int, at timestamp_ntz, id int, steps string",
    )
    sessionised_df = running.sessionise_events(
        df, OrderedGroups.of(df, ["key"], ["at", "id"]), day
    )
    all_steps = running.joined_json_arrays("steps", ["at", "id"])
    sessions_df = running.aggregate_chains(
        sessionised_df, ["key"], ["at", "id"], {"all_steps": all_steps}
    )
    assert collect_sorted_rows(
        sessions_df, "chain_number", "chain_size", "id", "chained", "all_steps"
    ) == [
        (1, 3, 2, True, "[0,1,2]"),
        (2, 1, 3, False, "[3]"),
    ]
