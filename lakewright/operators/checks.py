"""Data quality checks that fail a job before it publishes bad data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import as_columns


class DataCheckError(ValueError):
    """Raised when a data quality check fails."""


def require(condition: bool, message: str) -> None:
    """Raise :class:`DataCheckError` if the condition is false."""
    if not condition:
        raise DataCheckError(message)


def assert_empty(invalid_df: DataFrame, message: str) -> None:
    """Fail if ``invalid_df`` is not empty, including up to three example rows in the error."""
    examples = invalid_df.take(3)
    require(
        not examples, f"{message}, for example {[row.asDict() for row in examples]}"
    )


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail if there are duplicate ``keys``, treating nulls as equal."""
    duplicates_df = (
        df.groupBy(*as_columns(keys))
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    assert_empty(duplicates_df, f"a value of ({', '.join(keys)}) occurs more than once")


def assert_disjoint(
    df: DataFrame, group_col: str, split_col: str, expected_rows: int | None = None
) -> None:
    """Fail if a group leaks across splits, or if the splits' total row count differs from ``expected_rows``."""
    groups_df = df.groupBy(group_col).agg(
        (F.min(split_col) != F.max(split_col)).alias("leaks"),
        F.count(split_col).alias("rows"),
    )
    leak_count, row_count = groups_df.agg(
        F.count_if("leaks"), F.coalesce(F.sum("rows"), F.lit(0))
    ).first()
    require(
        leak_count == 0,
        f"{leak_count} values of {group_col} lie in more than one split",
    )
    require(
        expected_rows in (None, row_count),
        f"the splits hold {row_count} rows instead of {expected_rows}",
    )
