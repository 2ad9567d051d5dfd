from datetime import date

import pandas as pd
import pytest
from pandas.tseries import holiday

from lakewright.operators import calendar
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def dimension(spark):
    return (
        calendar.dim_date(spark)
        .toArrow()
        .to_pandas(date_as_object=False)
        .set_index("date_key")
        .sort_index()
    )


def test_date_attributes_match_pandas(dimension):
    days = pd.date_range(calendar.FIRST_DAY, calendar.LAST_DAY)
    fiscal_quarters = days.to_period("Q-JUN")
    formats = {
        "iso_year": "%G",
        "iso_week": "%-V",
        "iso_day": "%u",
        "american_week": "%-W",
        "day_of_year": "%-j",
    }
    formats |= {
        "date_text": "%Y%m%d",
        "day_name": "%A",
        "month_name": "%B",
        "month_year": "%b-%Y",
    }
    formats |= {"iso_work_week": "%-gww%-V.%u", "american_work_week": "%-yww%-W.%u"}
    expected = {name: days.strftime(pattern) for name, pattern in formats.items()} | {
        "monday_key": days.to_period("W").start_time.strftime("%Y%m%d"),
        "days_in_month": days.days_in_month,
        "is_weekend": (days.weekday > 4).astype(int),
        "fiscal_year": fiscal_quarters.qyear,
        "fiscal_year_quarter": fiscal_quarters.strftime("Q%qFY%f"),
        "fiscal_quarter_order": pd.factorize(fiscal_quarters)[0],
        "month_order": pd.factorize(days.to_period("M"))[0],
    }
    for name, values in expected.items():
        assert list(dimension.loc[1:, name].astype(str)) == list(
            values.astype(str)
        ), name


def test_holidays_are_observed_on_workdays(dimension):
    rules = [
        holiday.USMartinLutherKingJr,
        holiday.USPresidentsDay,
        holiday.USMemorialDay,
        holiday.USLaborDay,
        holiday.USThanksgivingDay,
    ]
    friday_offsets = [holiday.USThanksgivingDay.offset, pd.offsets.Day()]
    rules.append(
        holiday.Holiday(
            "Day After Thanksgiving", month=11, day=1, offset=friday_offsets
        )
    )
    for month, day in [(1, 1), (7, 4), (12, 24), (12, 25)]:
        rules.append(
            holiday.Holiday(
                "Fixed", month=month, day=day, observance=holiday.nearest_workday
            )
        )
    expected = {
        day
        for rule in rules
        for day in rule.dates(calendar.FIRST_DAY, calendar.LAST_DAY)
    }
    assert set(dimension["day"][dimension["is_holiday"] == 1]) == expected
    assert list(dimension.loc[[20221125, 20231124, 20231127], "is_holiday"]) == [
        1,
        1,
        0,
    ]


def test_first_office_week_contains_new_years_day(dimension):
    office_weeks = list(
        dimension.loc[
            [20211226, 20211227, 20220102, 20220103, 20231231, 20240101], "office_week"
        ]
    )
    assert office_weeks == [52, 1, 1, 2, 53, 1]


def test_sentinel_keys_sort_last(dimension):
    assert list(dimension.loc[:0, "date_text"]) == ["<missing>", "<not yet occurred>"]
    assert (dimension.loc[:0, "month_order"] == dimension["month_order"].max()).all()


def test_role_playing_view_detects_date_keys_by_name(frame):
    rows = [(1, 20240229, 0, 1), (2, 20230229, None, 0), (3, 20121231, 20991231, 0)]
    view_df = calendar.role_playing_date_view(
        frame(
            rows,
            "candidate_key int, ShipDateKey int, due_date_key int, current_version int",
        )
    )
    assert view_df.columns == [
        "current_version",
        "ShipDate",
        "due_date",
        "candidate_key",
    ]
    assert collect_sorted_rows(view_df, "candidate_key", "ShipDate", "due_date") == [
        (1, str(date(2024, 2, 29)), "<missing>"),
        (2, "<missing>", "<missing>"),
        (3, "<missing>", "2099-12-31"),
    ]
