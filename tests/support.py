"""Test helpers for comparing results, inspecting query plans and measuring resource usage."""

import io
import math
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import redirect_stdout, suppress
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def query(data_dir: str, sql: str) -> pa.Table:
    return pa.table(database(data_dir).sql(sql))


def _sort_key(value: object) -> tuple:
    """Return a nulls-first sort key, rounding floats so that small numerical errors do not affect the order."""
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.5g}"))
    return (1, value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-6, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    mismatches = [
        pair
        for pair in zip(
            collect_sorted_rows(actual, *columns),
            collect_sorted_rows(expected, *columns),
        )
        if not _values_equal(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows of {columns} differ, for example {str(mismatches[0])[:1000]}"


def assert_proportions(
    samples: pd.Series, expected_proportions: Mapping[object, float]
) -> None:
    """Assert that sample frequencies approximately match the expected proportions."""
    assert set(samples) <= set(expected_proportions)
    for value, proportion in expected_proportions.items():
        assert abs(
            (samples == value).sum() - proportion * len(samples)
        ) <= 2 * math.sqrt(len(samples))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the number of shuffle bytes it writes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    baseline_bytes = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - baseline_bytes


def measure_peak_disk_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the peak observed disk usage of its shuffle files and intermediate tables, in bytes."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    root_dirs = [*local_dirs, spark.conf.get("spark.checkpoint.dir")]

    def list_files() -> set[str]:
        return {
            f"{dirpath}/{filename}"
            for root in root_dirs
            for dirpath, _, filenames in os.walk(root)
            for filename in filenames
        }

    def get_disk_usage() -> int:
        total_bytes = 0
        for path in list_files() - existing_files:
            with suppress(FileNotFoundError):
                total_bytes += os.path.getsize(path)
        return total_bytes

    existing_files, peak_bytes = list_files(), 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while wait([future], timeout=0.1).not_done:
            peak_bytes = max(peak_bytes, get_disk_usage())
        future.result()
    return max(peak_bytes, get_disk_usage())
