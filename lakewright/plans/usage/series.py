"""Gap-filled daily, weekly and monthly time series of seat usage per licensed feature."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null
from lakewright.functions.times import date_key
from lakewright.operators import series
from lakewright.operators.calendar import dim_date
from lakewright.operators.checks import assert_unique
from lakewright.operators.series import DAY, MONTH, WEEK, Grain
from lakewright.sources.scans import load_table
from lakewright.storage.scratch import materialize

FEATURE_KEY = ("feature_name",)
PROJECT_FEATURE_KEY = ("project", *FEATURE_KEY)

# Dataset label for usage across all projects.
ALL_PROJECTS = "All"

# A daily series is forecastable if it has at least this many days and less than this percentage of zeros.
MIN_FORECAST_DAYS = 365
MAX_ZERO_PERCENT = 70

HOLDOUT_MONTHS = 6


def load_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "license_usage")


def last_day(usage: DataFrame) -> Column:
    """Return the table's latest ``usage_date`` as a literal, used as the end date of every series."""
    return F.lit(usage.agg(F.max("usage_date")).first()[0]).cast("date")


def _project_peak() -> Column:
    """Return a row's project-level peak. Features with a digit in their name are not tracked by project."""
    return F.when(
        (F.col("project") != ALL_PROJECTS) & ~F.col("feature_name").rlike("[0-9]"),
        F.col("project_peak"),
    )


def _build_gap_filled_series(
    usage: DataFrame,
    peaks: DataFrame,
    keys: tuple[str, ...],
    grain: Grain,
    min_length: int,
) -> DataFrame:
    resampled_peaks = series.resample_max(
        peaks.filter(all_not_null("y")), keys, "usage_date", {"y": "y"}, grain
    )
    return series.fill_series(resampled_peaks, keys, last_day(usage), grain, min_length)


def build_peak_series(
    usage: DataFrame, grain: Grain, min_length: int, project: str = ALL_PROJECTS
) -> DataFrame:
    """Build a series of each feature's peak ``y`` per period, overall or for one project.

    Each series runs from the feature's first recorded peak to the latest date in the table.
    """
    if project == ALL_PROJECTS:
        peaks = usage.withColumn("y", F.col("feature_peak"))
    else:
        peaks = usage.filter(F.col("project") == project).withColumn(
            "y", _project_peak()
        )
    return _build_gap_filled_series(usage, peaks, FEATURE_KEY, grain, min_length)


def _pack_dense_series(daily_series: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return series.pack_series(daily_series, keys).filter(
        series.zero_percent("values") < MAX_ZERO_PERCENT
    )


def build_forecastable_series(
    usage: DataFrame, project: str = ALL_PROJECTS
) -> DataFrame:
    """Build the packed daily series, overall or for one project, that are long and dense enough to forecast."""
    return _pack_dense_series(
        build_peak_series(usage, DAY, MIN_FORECAST_DAYS, project), FEATURE_KEY
    )


def build_forecastable_project_series(usage: DataFrame) -> DataFrame:
    """Build the same series as :func:`build_forecastable_series` for every project at once."""
    daily_series = _build_gap_filled_series(
        usage,
        usage.withColumn("y", _project_peak()),
        PROJECT_FEATURE_KEY,
        DAY,
        MIN_FORECAST_DAYS,
    )
    return _pack_dense_series(daily_series, PROJECT_FEATURE_KEY)


def build_monthly_series(
    usage: DataFrame, min_months: int, shift: int = 0
) -> DataFrame:
    """Build monthly peak series with the last months flagged as holdout.

    ``shift`` is added to ``y``. A value of 1 keeps ratios and logarithms defined when usage is zero.
    """
    monthly_series = series.flag_holdout(
        build_peak_series(usage, MONTH, min_months), HOLDOUT_MONTHS
    )
    return monthly_series.withColumns(
        {"y": F.col("y") + shift, "month_end": F.col("ds")}
    )


def build_monthly_boxcox_series(usage: DataFrame, min_months: int) -> DataFrame:
    """Build monthly series of peaks plus 1, with their ``boxcox_lambda`` and ``transformed`` values.

    Series that contain a negative peak are excluded.
    """
    monthly_series = build_monthly_series(usage, min_months, shift=1)
    positive_series = monthly_series.withColumn(
        "_least", F.min("y").over(Window.partitionBy(*FEATURE_KEY))
    ).filter(F.col("_least") > 0)
    boxcox_lambdas = series.estimate_guerrero_lambdas(
        positive_series.filter(~F.col("is_holdout")), FEATURE_KEY
    )
    return (
        positive_series.join(boxcox_lambdas, list(FEATURE_KEY))
        .withColumn("transformed", series.boxcox("y"))
        .drop("_least")
    )


def daily_usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily peaks per feature, overall and per project, with missing days filled with 0."""
    usage = load_usage(spark, data_dir)
    dataset_peaks = F.stack(
        F.lit(2), F.lit(ALL_PROJECTS), "feature_peak", "project", _project_peak()
    ).alias("dataset", "y")
    keys = ("dataset", *FEATURE_KEY)
    daily_series = _build_gap_filled_series(
        usage,
        usage.select(*FEATURE_KEY, "usage_date", dataset_peaks),
        keys,
        DAY,
        min_length=90,
    )
    daily_series = materialize(daily_series.select(*keys, "ds", "y"))
    assert_unique(daily_series, [*keys, "ds"])
    return daily_series


def weekly_usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly peaks per feature, with each week's maximum daily count of distinct users."""
    usage = load_usage(spark, data_dir)
    daily_peaks = usage.groupBy(*FEATURE_KEY, F.col("usage_date").alias("ds")).agg(
        F.max("feature_peak").alias("y"), F.count_distinct("user_id").alias("users")
    )
    weekly_peaks = series.resample_max(
        series.drop_leading_nulls(daily_peaks, FEATURE_KEY),
        FEATURE_KEY,
        "ds",
        {"y": "y", "peak_users": "users"},
        WEEK,
    )
    weekly_series = series.fill_series(
        weekly_peaks, FEATURE_KEY, last_day(usage), WEEK, min_length=13
    )
    return weekly_series.select(
        *FEATURE_KEY, F.col("ds").alias("week_end"), "y", "peak_users"
    )


def monthly_scaled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide monthly peaks by each series' pre-holdout maximum, so one model can fit series of any magnitude."""
    scaled_series = series.scale_series(
        build_monthly_series(load_usage(spark, data_dir), min_months=12), FEATURE_KEY
    )
    return scaled_series.select(
        *FEATURE_KEY, "month_end", "y", "is_holdout", "scale_factor", "scaled"
    )


def boxcox_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a per-series Box-Cox transform to monthly peaks, to stabilize variance that grows with the level."""
    monthly_series = build_monthly_boxcox_series(
        load_usage(spark, data_dir), min_months=12
    )
    return monthly_series.select(
        *FEATURE_KEY, "month_end", "boxcox_lambda", "transformed"
    )


def series_sparsity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's history length, its percentage of zero-usage days, and whether it is forecastable."""
    usage = load_usage(spark, data_dir)
    daily_peaks = series.resample_max(
        usage, FEATURE_KEY, "usage_date", {"y": "feature_peak"}, DAY
    )
    is_forecastable = (F.col("series_days") >= MIN_FORECAST_DAYS) & (
        F.col("zero_percent") < MAX_ZERO_PERCENT
    )
    return series.summarise_series_history(
        daily_peaks, FEATURE_KEY, last_day(usage)
    ).withColumn("forecastable", is_forecastable)


def fiscal_usage_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workday and non-workday peaks per feature and fiscal quarter, for license renewals."""
    daily_peaks = series.resample_max(
        load_usage(spark, data_dir),
        FEATURE_KEY,
        "usage_date",
        {"y": "feature_peak"},
        DAY,
    )
    peaks_with_calendar = daily_peaks.join(
        F.broadcast(dim_date(spark)), date_key("ds") == F.col("date_key"), "left"
    )
    is_workday = (F.col("is_weekday") == 1) & (F.col("is_holiday") == 0)
    return peaks_with_calendar.groupBy(
        *FEATURE_KEY, "fiscal_year_quarter", "fiscal_quarter_order"
    ).agg(
        F.count("y").alias("days_used"),
        F.max(F.when(is_workday, F.col("y"))).alias("workday_peak"),
        F.max(F.when(~is_workday, F.col("y"))).alias("day_off_peak"),
        F.max_by("iso_work_week", F.struct("y", "ds")).alias("peak_work_week"),
    )
