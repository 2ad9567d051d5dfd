"""Data profiling for wide tables. Each profile takes a single pass, regardless of column count."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from lakewright.functions.columns import (
    MISSING,
    as_column,
    map_values,
    number,
    fill_null,
)
from lakewright.functions.text import truncate_text

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOAT_TYPES = ("float", "double")

# Warehouse type names that differ from Spark's, followed by warehouse text and storage limits.
WAREHOUSE_TYPES = {
    "double": "float",
    "boolean": "bit",
    "timestamp": "datetime2(7)",
    "timestamp_ntz": "datetime2(7)",
}
WIDTH_MARGIN = 5
MAX_SIZED_WIDTH = 8_000
TEXT_LIMIT = 400_000
COLUMNSTORE_ROWS = 60_000_000


def text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if dtype in INTEGER_BITS or dtype in FLOAT_TYPES
    ]


def build_column_structs(
    columns: Sequence[str], fields_fn: Callable[[str], Mapping[str, Column]]
) -> Column:
    """Build an array with one struct per column: ``column_name`` plus the given fields. Use ``inline`` to get rows."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[value.alias(key) for key, value in fields_fn(name).items()],
        )
        for name in columns
    ]
    return F.array(*structs)


def column_max(df: DataFrame) -> DataFrame:
    """Return one row with the maximum value of each column."""
    return df.agg(*[F.max(as_column(name)).alias(name) for name in df.columns])


def column_max_length(df: DataFrame) -> DataFrame:
    """Return one row with the maximum length, in code points, of each string column."""
    return column_max(
        df.select(*[F.length(as_column(name)).alias(name) for name in text_columns(df)])
    )


def truncate_long_strings(df: DataFrame, max_length: int = TEXT_LIMIT) -> DataFrame:
    """Truncate strings that exceed the warehouse length limit."""
    return df.withColumns(
        {name: truncate_text(name, max_length) for name in text_columns(df)}
    )


def replace_sentinels_with_null(
    df: DataFrame, columns: Sequence[str], sentinel: str = MISSING
) -> DataFrame:
    """Replace the missing-value sentinel with null in the given string columns."""
    string_cols = [name for name in text_columns(df) if name in columns]
    return df.withColumns(
        {name: F.nullif(as_column(name), F.lit(sentinel)) for name in string_cols}
    )


def add_presence_masks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_attnmask``: 1 where the value is present, 0 where it is null."""
    return df.withColumns(
        {
            f"{name}_attnmask": as_column(name).isNotNull().cast("tinyint")
            for name in columns
        }
    )


def _parse_numeric(value: Column, dtype: str) -> dict[str, Column]:
    """Parse a value as both an exact integer and a double. Each is null if the value is not valid for that type."""
    if dtype == "string":
        is_integer = value.rlike(r"\A-?\d+\z")
        is_numeric = value.rlike(r"\A-?\d+(\.\d+)?\z")
    elif dtype in INTEGER_BITS:
        is_integer = is_numeric = F.lit(True)
    elif dtype in FLOAT_TYPES or dtype.startswith("decimal"):
        is_integer = (value % 1 == 0) & (value < 2.0**63)
        is_numeric = F.lit(True)
    else:
        return _parse_numeric(F.when(value.isNotNull(), ""), "string")
    return {
        "present": value.isNotNull(),
        "whole": F.when(is_integer, value.try_cast("long")),
        "numeric": F.when(is_numeric, value.try_cast("double")),
    }


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type for each column, along with its value range and null fill value."""
    dtypes = dict(df.dtypes)
    parsed_df = replace_sentinels_with_null(df, columns).select(
        F.inline(
            build_column_structs(
                columns, lambda name: _parse_numeric(as_column(name), dtypes[name])
            )
        )
    )
    non_null_count = F.count_if("present")
    integer_candidates = [
        F.when(
            (F.min("whole") >= -(2 ** (bits - 1)))
            & (F.max("whole") <= 2 ** (bits - 1) - 1),
            dtype,
        )
        for dtype, bits in INTEGER_BITS.items()
    ]
    is_numeric = (non_null_count > 0) & (F.count("numeric") == non_null_count)
    inferred_type = (
        F.when(~is_numeric, "string")
        .when(F.count("whole") == non_null_count, F.coalesce(*integer_candidates))
        .otherwise("double")
    )
    return parsed_df.groupBy("column_name").agg(
        inferred_type.alias("chosen_type"),
        F.when(is_numeric, F.min(number("numeric"))).alias("min_value"),
        F.when(is_numeric, F.max(number("numeric"))).alias("max_value"),
        non_null_count.alias("present_rows"),
        (F.count("*") - non_null_count).alias("missing_rows"),
        F.when(is_numeric, "0").otherwise(MISSING).alias("fill_value"),
    )


def downcast_types(df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Apply an :func:`infer_column_types` profile: add presence masks, cast columns and fill nulls."""
    profiles = {row.column_name: row for row in profile_df.collect()}
    columns = [name for name in df.columns if name in profiles]
    cast_exprs = {
        name: fill_null(
            as_column(name).cast(profile.chosen_type),
            F.lit(profile.fill_value).cast(profile.chosen_type),
        )
        for name, profile in profiles.items()
    }
    return add_presence_masks(
        replace_sentinels_with_null(df, columns), columns
    ).withColumns(cast_exprs)


def classify_columns(
    df: DataFrame,
    columns: Sequence[str],
    max_distinct_percent: int = 5,
    continuous_cardinality: int = 101,
) -> DataFrame:
    """Classify each column by its exact distinct count.

    A count of two is ``binary``, and ``continuous_cardinality`` (101, as in a 0-100 percentage) is
    ``continuous``. Any other count above two and below ``max_distinct_percent`` of the rows is ``categorical``.
    """
    float_cols = {name for name, dtype in df.dtypes if dtype in FLOAT_TYPES}

    def cast_to_string(name: str) -> dict[str, Column]:
        # Adding zero normalises -0.0 to 0.0, so both cast to the same string.
        return {
            "value": (
                as_column(name) + 0.0 if name in float_cols else as_column(name)
            ).cast("string")
        }

    grouped = (
        replace_sentinels_with_null(df, columns)
        .select(F.inline(build_column_structs(columns, cast_to_string)))
        .groupBy("column_name", "value")
    )
    distinct_count = F.count("value")
    row_count = F.sum("count")
    role = F.coalesce(
        map_values(distinct_count, {2: "binary", continuous_cardinality: "continuous"}),
        F.when(
            (distinct_count > 2)
            & (distinct_count * 100 < row_count * max_distinct_percent),
            "categorical",
        ).otherwise("other"),
    )
    return (
        grouped.count()
        .groupBy("column_name")
        .agg(distinct_count.alias("distinct_values"), role.alias("column_role"))
    )


def estimate_cardinalities(df: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Return each scalar column's non-null count and HyperLogLog distinct count estimate (about 1% error)."""

    def build_count_aggs(name: str) -> dict[str, Column]:
        value = as_column(name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), log2_registers
        )
        return {
            "non_null_rows": F.count(value),
            "distinct_estimate": F.hll_sketch_estimate(sketch),
        }

    scalar_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return df.agg(
        build_column_structs(scalar_cols, build_count_aggs).alias("columns")
    ).select(F.inline("columns"))


def null_report(df: DataFrame, split_col: str) -> DataFrame:
    """Report ``null_rows`` per split for each column that contains a null or NaN in any split."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name != split_col}

    def count_nulls(name: str) -> dict[str, Column]:
        return {
            "null_rows": F.count_if(
                (
                    number(name) if dtypes[name] in FLOAT_TYPES else as_column(name)
                ).isNull()
            )
        }

    split_stats_df = df.groupBy(split_col).agg(
        F.count("*").alias("split_rows"),
        build_column_structs(list(dtypes), count_nulls).alias("columns"),
    )
    counts_df = split_stats_df.select(split_col, "split_rows", F.inline("columns"))
    has_nulls = F.max("null_rows").over(Window.partitionBy("column_name")) > 0
    return (
        counts_df.withColumn("_any", has_nulls)
        .filter("_any")
        .select("column_name", split_col, "null_rows", "split_rows")
    )


def warehouse_profile(df: DataFrame) -> DataFrame:
    """Return each column's warehouse type and text width, with the table's row count and storage class."""
    dtypes = dict(df.dtypes)

    def build_type_fields(name: str) -> dict[str, Column]:
        width = (
            fill_null(F.max(F.length(as_column(name))), 0) + WIDTH_MARGIN
            if dtypes[name] == "string"
            else F.lit(None)
        )
        return {
            "plain_type": F.lit(WAREHOUSE_TYPES.get(dtypes[name], dtypes[name])),
            "width": width.cast("int"),
        }

    width = F.col("width")
    varchar_type = F.concat(
        F.lit("varchar("),
        F.when(width >= MAX_SIZED_WIDTH, "max").otherwise(width.cast("string")),
        F.lit(")"),
    )
    all_widths_bounded = fill_null(F.array_max("columns.width"), 0) < MAX_SIZED_WIDTH
    storage_class = F.when(
        (F.col("row_count") >= COLUMNSTORE_ROWS) & all_widths_bounded, "columnstore"
    ).otherwise("heap")
    stats_df = df.agg(
        F.count("*").alias("row_count"),
        build_column_structs(df.columns, build_type_fields).alias("columns"),
    )
    return stats_df.select(
        "row_count", storage_class.alias("storage_class"), F.inline("columns")
    ).select(
        "column_name",
        F.coalesce(varchar_type, "plain_type").alias("warehouse_type"),
        "width",
        fill_null(width >= TEXT_LIMIT, False).alias("over_long"),
        "row_count",
        "storage_class",
    )
