from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakewright.operators.checks import DataCheckError
from lakewright.operators.history import (
    OPEN_END_DATE_KEY,
    VERSION_COLUMNS,
    MergeColumns,
    select_merge_candidates,
    classify_changes,
    build_scd2_history,
    scd2_merge,
)
from lakewright.sources.history_table import HistoryTable
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows

SCHEMA = "name string, size int, batch string"
FIRST_LOAD = [("a", 1, "x"), ("b", None, "x"), (None, 3, "x")]


@pytest.fixture
def table(spark, frame, tmp_path):
    table = HistoryTable(
        spark, str(tmp_path), MergeColumns(["name"], "key", housekeeping=["batch"])
    )
    table.merge(frame(FIRST_LOAD, SCHEMA), date(2023, 1, 1))
    return table


def versions(table, *columns):
    return collect_sorted_rows(table.read(), "name", *VERSION_COLUMNS, "size", *columns)


def test_tied_timestamps_produce_one_current_version(frame):
    noon = datetime(2024, 3, 1, 12)
    change_log_df = frame(
        [(1, datetime(2024, 1, 5), 3), (1, noon, 1), (1, noon, 2), (1, noon, 2)],
        "id int, at timestamp_ntz, rev int",
    )
    assert collect_sorted_rows(
        build_scd2_history(change_log_df, ["id"], "at", "rev"), "rev", *VERSION_COLUMNS
    ) == [
        (1, 20240301, 20240229, 0),
        (2, 20240301, OPEN_END_DATE_KEY, 1),
        (3, 20240105, 20240229, 0),
    ]


def test_classify_changes_distinguishes_all_null_row_from_missing_row(frame):
    current_df = frame([("a", None, None), ("b", 1, "x")], SCHEMA)
    changes_df = frame([("a", None, None), ("b", None, "X"), ("c", None, None)], SCHEMA)
    classified_df = classify_changes(
        current_df, changes_df, ["name"], ["size", "batch"]
    )
    assert collect_sorted_rows(
        classified_df, "name", "change_kind", "changed_columns"
    ) == [
        ("a", "unchanged", []),
        ("b", "update", ["size", "batch"]),
        ("c", "insert", []),
    ]


def test_merge_versions_changed_rows_and_is_idempotent(table, frame):
    second_load_df = frame(
        [("a", 1, "y"), ("b", 2, "y"), (None, None, "y"), ("c", 4, "y")], SCHEMA
    )
    table.merge(second_load_df, date(2023, 1, 2))
    assert versions(table) == [
        (None, 20230101, 20230102, 0, 3),
        (None, 20230102, OPEN_END_DATE_KEY, 1, None),
        ("a", 20230101, OPEN_END_DATE_KEY, 1, 1),
        ("b", 20230101, 20230102, 0, None),
        ("b", 20230102, OPEN_END_DATE_KEY, 1, 2),
        ("c", 20230102, OPEN_END_DATE_KEY, 1, 4),
    ]
    merged_rows = collect_sorted_rows(table.read())
    table.merge(second_load_df, date(2023, 1, 2))
    table.merge(frame(FIRST_LOAD, SCHEMA), date(2023, 1, 1))
    assert collect_sorted_rows(table.read()) == merged_rows


def test_new_source_columns_are_null_in_existing_rows(table, frame):
    table.merge(frame([("a", 2, "y")], SCHEMA), date(2023, 1, 2))
    table.merge(
        frame([("a", 2, "z", 0.5)], f"{SCHEMA}, `net.load` double"), date(2023, 1, 3)
    )
    assert [row[-1] for row in versions(table, "net.load")] == [
        None,
        None,
        None,
        0.5,
        None,
    ]
    assert len(table.superseded()) == 2
    assert not any(
        folder in path
        for folder in table.superseded()
        for path in table.read().inputFiles()
    )


def test_target_rows_not_matching_merge_predicate_are_unchanged(table, frame):
    changes_df = frame(
        [("a", 9, "y"), ("b", 9, "y"), (None, 9, "y"), ("c", 9, "y")], SCHEMA
    )
    table.merge(changes_df, date(2023, 1, 2), only_where=F.col("size") > 2)
    current_df = table.read().filter("current_version = 1")
    assert collect_sorted_rows(current_df, "name", "size") == [
        (None, 9),
        ("a", 1),
        ("b", None),
        ("c", 9),
    ]


@pytest.mark.parametrize(
    "rows, schema",
    [
        ([(None, 5, "y"), (None, 6, "y")], SCHEMA),
        ([("a", "large")], "name string, size string"),
    ],
)
def test_merge_rejects_duplicate_keys_and_type_changes(table, frame, rows, schema):
    original_versions = versions(table)
    with pytest.raises(DataCheckError):
        table.merge(frame(rows, schema), date(2023, 1, 2))
    assert versions(table) == original_versions


def test_merge_predicate_is_pushed_down_to_scan(table, frame):
    plan = get_query_plan(
        select_merge_candidates(
            table.read(),
            frame(FIRST_LOAD, SCHEMA),
            ["name"],
            date.max,
            F.col("size") > 2,
        )
    )
    assert (
        "GreaterThan(size,2)" in plan
        and "ReadSchema: struct<name:string,size:int>" in plan
    )


def test_single_key_merge_rewrites_one_bucket(spark, tmp_path):
    columns = MergeColumns(["id"], "key")
    table = HistoryTable(spark, str(tmp_path), columns, buckets=10)
    table.merge(spark.range(200).withColumn("size", F.lit(1)), date(2023, 1, 1))
    original_df = table.read()
    changes_df = spark.range(1).withColumn("size", F.lit(2))
    table.merge(changes_df, date(2023, 1, 2))
    replaced_files = set(original_df.inputFiles()) - set(table.read().inputFiles())
    assert (
        len({path.rpartition("/")[0] for path in replaced_files})
        == len(table.superseded())
        == 1
    )
    assert_same_rows(
        table.read(), scd2_merge(original_df, changes_df, columns, date(2023, 1, 2))
    )
