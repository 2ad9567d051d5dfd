"""Date dimension and role-playing views that resolve date keys against it."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import MISSING, any_of, as_columns
from lakewright.functions.times import date_key
from lakewright.operators.joins import lookup

FIRST_DAY = date(2013, 1, 1)
LAST_DAY = date(2099, 12, 31)
FISCAL_YEAR_FIRST_MONTH = 7

# Sentinel keys that do not correspond to a calendar date.
MISSING_KEY = -9999
SENTINEL_KEYS = {0: "<not yet occurred>", MISSING_KEY: MISSING}

# Fixed-date holidays as (month, day). Those falling on a weekend are observed on the nearest weekday.
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1),
    "Independence Day": (7, 4),
    "Christmas Eve": (12, 24),
    "Christmas": (12, 25),
}

# Floating holidays as (month, earliest day, weekday), where Monday is 0.
# Each falls on the first matching weekday on or after the earliest day.
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, 15, 0),
    "Presidents' Day": (2, 15, 0),
    "Memorial Day": (5, 25, 0),
    "Labor Day": (9, 1, 0),
    "Thanksgiving": (11, 22, 3),
    "Day After Thanksgiving": (11, 23, 4),
}

_DATE_KEY_NAME = re.compile(r"(.*(?:(?<![A-Za-z])(?:date|DATE)|Date))_?(?:key|Key|KEY)")


def week_start(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))


def is_holiday(day: Column) -> Column:
    """Return whether the date is an observed holiday."""
    weekday = F.weekday(day)

    def is_fixed_holiday(candidate: Column) -> Column:
        return (date_key(candidate) % 10_000).isin(
            [
                month * 100 + day_of_month
                for month, day_of_month in FIXED_HOLIDAYS.values()
            ]
        )

    floating = [
        (F.month(day) == month)
        & F.dayofmonth(day).between(earliest, earliest + 6)
        & (weekday == holiday_weekday)
        for month, earliest, holiday_weekday in FLOATING_HOLIDAYS.values()
    ]
    observed = [
        (weekday < 5) & is_fixed_holiday(day),
        (weekday == 4) & is_fixed_holiday(day + 1),
        (weekday == 0) & is_fixed_holiday(day - 1),
    ]
    return any_of(floating + observed)


def _date_attributes(day: Column, first_day: date) -> dict[str, Column]:
    iso_year = F.extract(F.lit("YEAROFWEEK"), day)
    iso_day = F.weekday(day) + 1
    american_week = ((F.dayofyear(day) + 7 - iso_day) / 7).cast("int")
    fiscal_date = F.add_months(day, 13 - FISCAL_YEAR_FIRST_MONTH)
    fiscal_year = F.year(fiscal_date)
    fiscal_quarter = F.quarter(fiscal_date)
    year_offset = F.year(day) - first_day.year
    return {
        "iso_year": iso_year,
        "iso_week": F.weekofyear(day),
        "iso_day": iso_day,
        "year_number": F.year(day),
        "quarter_number": F.quarter(day),
        "month_number": F.month(day),
        "day_of_month": F.dayofmonth(day),
        "day_of_year": F.dayofyear(day),
        "days_in_month": F.dayofmonth(F.last_day(day)),
        "day_name": F.date_format(day, "EEEE"),
        "month_name": F.date_format(day, "MMMM"),
        "short_month_name": F.date_format(day, "MMM"),
        "month_year": F.date_format(day, "MMM-yyyy"),
        "monday_key": date_key(week_start(day)),
        # Week 1 starts on the year's first Monday.
        "american_week": american_week,
        # Week 1 is the Monday-to-Sunday week that contains 1 January.
        "office_week": ((F.dayofyear(week_start(day) + 6) + 6) / 7).cast("int"),
        "iso_work_week": F.format_string(
            "%dww%d.%d", iso_year % 100, F.weekofyear(day), iso_day
        ),
        "american_work_week": F.format_string(
            "%dww%d.%d", F.year(day) % 100, american_week, iso_day
        ),
        "fiscal_year": fiscal_year,
        "fiscal_quarter": fiscal_quarter,
        "fiscal_quarter_name": F.format_string("Q%d", fiscal_quarter),
        "fiscal_year_quarter": F.format_string(
            "Q%dFY%02d", fiscal_quarter, fiscal_year % 100
        ),
        "is_weekday": (iso_day <= 5).cast("int"),
        "is_weekend": (iso_day > 5).cast("int"),
        "is_holiday": is_holiday(day).cast("int"),
        "month_order": year_offset * 12 + F.month(day) - first_day.month,
        "fiscal_quarter_order": year_offset * 4
        + F.quarter(day)
        - F.quarter(F.lit(first_day)),
    }


def _build_date_spine(
    spark: SparkSession, first_day: date, last_day: date
) -> DataFrame:
    day = F.date_add(F.lit(first_day), F.col("id").cast("int"))
    return spark.range((last_day - first_day).days + 1).select(
        date_key(day).alias("date_key"), day.alias("day")
    )


def dim_date(
    spark: SparkSession, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension with one row per day and one per sentinel key.

    Sentinel rows use the attributes of ``last_day`` so that they sort last.
    """
    dates_df = _build_date_spine(spark, first_day, last_day).withColumn(
        "date_text", F.col("date_key").cast("string")
    )
    for key, text in SENTINEL_KEYS.items():
        dates_df = dates_df.union(
            spark.range(1, numPartitions=1).select(
                F.lit(key), F.lit(last_day), F.lit(text)
            )
        )
    return dates_df.withColumns(_date_attributes(F.col("day"), first_day))


def date_key_columns(df: DataFrame) -> dict[str, str]:
    """Map date key columns (e.g. ``install_date_key``, ``InstallDateKey``) to their names without the key suffix."""
    return {
        name: match[1]
        for name in df.columns
        if (match := _DATE_KEY_NAME.fullmatch(name))
    }


def role_playing_date_view(
    df: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Replace each date key with its date string, or ``<missing>`` if the key is not in the date spine.

    The current-version flag comes first, then the dates, then the other columns. The date spine
    is broadcast because it has one narrow row per day, regardless of the input size.
    """
    dates_df = _build_date_spine(df.sparkSession, first_day, last_day)
    roles = {
        key: name if name not in df.columns else f"{name}_text"
        for key, name in date_key_columns(df).items()
    }
    metadata_cols = [name for name in df.columns if name == "current_version"]
    attribute_cols = [
        name for name in df.columns if name not in roles and name not in metadata_cols
    ]
    for key, name in roles.items():
        role_df = dates_df.select(
            F.col("date_key").alias(key), F.col("day").cast("string").alias(name)
        )
        df = lookup(df, F.broadcast(role_df), [key], {name: MISSING})
    return df.select(*as_columns([*metadata_cols, *roles.values(), *attribute_cols]))
