import math

from pyspark.sql import functions as F

from lakewright.operators import profiling, reshape
from tests.support import collect_sorted_rows


def test_infers_narrowest_type_that_fits_min_and_max(frame):
    string_columns = {
        "tinyint": ["-128", "127", "<missing>"],
        "smallint": ["-129", "9", None],
        "bigint": [str(2**63 - 1), "007", None],
        "double": [str(2**63), "1", None],
        "double fraction": ["1.0", "2", None],
        "string exponent": ["1e3", "2", None],
        "string spaced": ["1\n", "2", None],
        "string empty": ["<missing>", None, None],
    }
    float_columns = {
        "int float": [70_000.0, -0.0, None],
        "double float": [0.5, math.nan, math.inf],
    }
    schema = ", ".join(
        [f"`{name}` string" for name in string_columns]
        + [f"`{name}` double" for name in float_columns]
    )
    df = frame(list(zip(*string_columns.values(), *float_columns.values())), schema)
    profile = profiling.infer_column_types(df, df.columns)
    assert dict(collect_sorted_rows(profile, "column_name", "chosen_type")) == {
        name: name.split()[0] for name in df.columns
    }
    downcast_df = profiling.downcast_types(df, profile)
    assert collect_sorted_rows(
        downcast_df, "tinyint", "tinyint_attnmask", "bigint"
    ) == [(-128, 1, 2**63 - 1), (0, 0, 0), (127, 1, 7)]


def test_classifies_columns_by_cardinality(spark):
    df = spark.range(2_100).select(
        *[(F.col("id") % count).alias(str(count)) for count in (1, 2, 3, 101, 104, 105)]
    )
    roles = collect_sorted_rows(
        profiling.classify_columns(df, df.columns), "distinct_values", "column_role"
    )
    assert [role for _, role in roles] == [
        "other",
        "binary",
        "categorical",
        "continuous",
        "categorical",
        "other",
    ]


def test_null_report_counts_nan_but_not_empty_strings(frame):
    df = frame(
        [("a", math.nan, ""), ("a", None, "<missing>"), ("b", 1.0, "x")],
        "split string, x double, note string",
    )
    assert collect_sorted_rows(profiling.null_report(df, "split")) == [
        ("x", "a", 2, 2),
        ("x", "b", 0, 1),
    ]


def test_varchar_lengths_count_code_points(frame):
    df = frame(
        [("\N{GRINNING FACE} ", "x" * 7_995, None, True)],
        "a string, b string, c string, d boolean",
    )
    assert collect_sorted_rows(
        profiling.warehouse_profile(df), "column_name", "warehouse_type"
    ) == [
        ("a", "varchar(7)"),
        ("b", "varchar(max)"),
        ("c", "varchar(5)"),
        ("d", "bit"),
    ]
    assert collect_sorted_rows(
        profiling.column_max_length(profiling.truncate_long_strings(df, 10))
    ) == [(2, 10, None)]


def test_storage_class_switches_to_columnstore_at_row_threshold(spark):
    storage_classes = [
        profiling.warehouse_profile(spark.range(count)).first().storage_class
        for count in (59_999_999, 60_000_000)
    ]
    assert storage_classes == ["heap", "columnstore"]


def test_flatten_explodes_only_specified_arrays(frame):
    df = frame(
        [({"items": [{"n": 1}, {"n": 2}], "tags": ["t"]},), (None,)],
        "a struct<items: array<struct<n: int>>, tags: array<string>>",
    )
    flat_df = reshape.tidy_columns(
        reshape.flatten_json(df, explode=["a.items"]), strip_prefix="a."
    )
    assert flat_df.columns == ["items.n", "tags"] and collect_sorted_rows(flat_df) == [
        (None, None),
        (1, ["t"]),
        (2, ["t"]),
    ]


def test_filter_rows_requires_all_conditions(frame):
    df = frame(
        [("abc", 1, 1), (None, 1, 1), ("abc", 3, 1), ("abc", 2, None), ("x", 1, 1)],
        "s string, a int, b int",
    )
    assert collect_sorted_rows(
        reshape.filter_rows(df, not_null=["b"], contains={"s": "b"}, isin={"a": [1, 2]})
    ) == [("abc", 1, 1)]


def test_schema_drift_separates_new_columns_from_type_changes(frame):
    drift = reshape.detect_schema_drift(
        frame([], "A int, b string, c date").schema, frame([], "a int, b int").schema
    )
    assert [[field.name for field in fields] for fields in drift] == [["c"], ["b"]]
