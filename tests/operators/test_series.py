from datetime import date

import pytest
from pyspark.sql import functions as F

from lakewright.operators import series
from lakewright.operators.checks import DataCheckError, assert_unique
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "key string, ds date, y int"


@pytest.mark.parametrize(
    "grain, until, expected",
    [
        (
            series.WEEK,
            date(2024, 1, 8),
            [(date(2023, 12, 31), 5), (date(2024, 1, 7), -2), (date(2024, 1, 14), 0)],
        ),
        (
            series.MONTH,
            date(2024, 2, 1),
            [(date(2023, 12, 31), 5), (date(2024, 1, 31), -2), (date(2024, 2, 29), 0)],
        ),
    ],
)
def test_fills_missing_periods_through_end_date(frame, grain, until, expected):
    df = frame(
        [
            ("a", date(2023, 12, 25), 5),
            ("a", date(2023, 12, 31), 3),
            ("a", date(2024, 1, 1), -2),
            ("short", until, 1),
        ],
        SCHEMA,
    )
    filled_df = series.fill_series(
        series.resample_max(df, ["key"], "ds", {"y": "y"}, grain),
        ["key"],
        F.lit(until),
        grain,
        2,
    )
    assert collect_sorted_rows(filled_df, "ds", "y") == expected
    with pytest.raises(DataCheckError):
        assert_unique(filled_df.union(filled_df), ["key", "ds"])


def test_scaling_is_fitted_without_holdout_and_is_invertible(frame):
    df = frame(
        [("a", -4, False), ("a", 8, True), ("idle", 0, False), ("idle", 3, True)],
        "key string, y int, is_holdout boolean",
    )
    scaled_df = series.scale_series(df, ["key"])
    assert collect_sorted_rows(scaled_df, "key", "scaled") == [
        ("a", -1),
        ("a", 2),
        ("idle", 0),
        ("idle", 3),
    ]
    assert_same_rows(
        scaled_df.select(series.unscale("scaled").alias("y")), df.select("y")
    )


def test_guerrero_lambda_estimation_and_boxcox_round_trip(frame):
    values_by_key = {
        "proportional": [999, 10, 30, 100, 300],
        "steady": [10, 30, 110, 130],
        "flat": [5, 5, 7, 7],
    }
    df = frame(
        [
            (key, date(2024, 1, day), y)
            for key, ys in values_by_key.items()
            for day, y in enumerate(ys, 1)
        ],
        SCHEMA,
    )
    lambdas_df = series.estimate_guerrero_lambdas(df, ["key"])
    assert collect_sorted_rows(lambdas_df) == [
        ("flat", 1),
        ("proportional", 0),
        ("steady", 1),
    ]
    restored_df = df.join(lambdas_df, "key").select(
        series.inverse_boxcox(series.boxcox("y")).alias("y")
    )
    assert_same_rows(restored_df, df.select("y"))
