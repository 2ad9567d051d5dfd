"""The warehouse's date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import fill_null
from lakewright.operators.aggregates import index_by_first_occurrence
from lakewright.operators.calendar import FIRST_DAY, LAST_DAY, MISSING_KEY, dim_date
from lakewright.operators.joins import lookup
from lakewright.session import map_concurrently
from lakewright.sources.scans import load_table
from lakewright.storage.scratch import materialize

# Maps each warehouse column to its source column in ``dim_date``.
_COLUMNS = {
    "date_key": "date_key",
    "calendar_date": "day",
    "date_string": "date_text",
    "iso_year": "iso_year",
    "iso_week": "iso_week",
    "iso_weekday": "iso_day",
    "calendar_year": "year_number",
    "calendar_quarter": "quarter_number",
    "month_number": "month_number",
    "day_of_month": "day_of_month",
    "day_of_year": "day_of_year",
    "days_in_month": "days_in_month",
    "day_name": "day_name",
    "month_name": "month_name",
    "month_year": "month_year",
    "monday_key": "monday_key",
    "american_week": "american_week",
    "outlook_week": "office_week",
    "is_weekend": "is_weekend",
    "is_holiday": "is_holiday",
    "fiscal_year": "fiscal_year",
    "fiscal_quarter": "fiscal_quarter",
    "fiscal_label": "fiscal_year_quarter",
    "work_week": "iso_work_week",
    "american_work_week": "american_work_week",
}
_SORT_ORDERS = {"month_order": "month_year", "fiscal_order": "fiscal_label"}


def build_warehouse_dates(
    spark: SparkSession, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Build one row per day, plus two placeholder rows that copy the last day but are labelled January of its year.

    The sort order columns rank the month and quarter labels by first date, so reports can sort them chronologically.
    """
    is_placeholder = F.col("date_key") <= 0
    january_labels = {"month_name": "January", "month_year": f"Jan-{last_day.year}"}
    dates = (
        dim_date(spark, first_day, last_day).select(*_COLUMNS.values()).toDF(*_COLUMNS)
    )
    labels = {
        name: F.when(is_placeholder, label).otherwise(F.col(name))
        for name, label in january_labels.items()
    }
    dates = materialize(dates.withColumns(labels))

    def add_sort_order(order_column: str) -> DataFrame:
        return index_by_first_occurrence(
            dates, _SORT_ORDERS[order_column], "calendar_date", order_column
        )

    by_month, by_quarter = map_concurrently(spark, add_sort_order, _SORT_ORDERS)
    return by_month.join(by_quarter.select("date_key", "fiscal_order"), "date_key")


def date_dimension(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the date dimension with daily machine install counts. Null and unmatched date keys count as missing."""
    date_keys = dim_date(spark, first_day, last_day).select(
        F.col("date_key").alias("install_date_key"), "date_key"
    )
    # Safe to broadcast: the calendar has one narrow row per day, regardless of inventory size.
    installs = lookup(
        load_table(spark, data_dir, "node_snapshots"),
        F.broadcast(date_keys),
        ["install_date_key"],
    )
    installs_by_date = installs.groupBy(
        fill_null("date_key", MISSING_KEY).alias("date_key")
    )
    counts = installs_by_date.agg(F.count_distinct("node_id").alias("installed_nodes"))
    return lookup(
        build_warehouse_dates(spark, first_day, last_day),
        counts,
        ["date_key"],
        {"installed_nodes": 0},
    )
