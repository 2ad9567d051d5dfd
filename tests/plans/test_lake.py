"""Check raw-file ingestion jobs against the standard library's CSV, JSON and ZIP readers."""

import csv
import gzip
import io
import json
import re
import zipfile
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakewright.plans.lake import (
    diagnostics,
    exports,
    extracts,
    inventory,
    monitoring,
    workitems,
)
from lakewright.plans.streams.jobs import RESULT_HEADERS, bronze_csv_stream
from lakewright.storage.published import read_table
from tests.support import sort_rows, query, collect_sorted_rows


def files(data_dir, pattern):
    lake_files = query(
        data_dir,
        f"FROM lake_files WHERE file_path LIKE '{pattern}' ORDER BY last_modified, file_path",
    )
    return {
        row["file_path"]: row["file_bytes"]
        for row in lake_files.to_pylist()
        if row["file_bytes"] is not None
    }


def load_archives(data_dir):
    return {
        path: (
            zipfile.ZipFile(io.BytesIO(content))
            if zipfile.is_zipfile(io.BytesIO(content))
            else None
        )
        for path, content in files(data_dir, "%.zip").items()
    }


def members(data_dir, name_substring):
    for path, archive in load_archives(data_dir).items():
        if matches := [
            entry
            for entry in (archive.infolist() if archive else [])
            if name_substring in entry.filename
        ]:
            yield path, archive.read(matches[0])


def records(content):
    return csv.DictReader(io.StringIO(content.decode()))


def test_loads_gzipped_csv_exports(spark, data_dir):
    expected = [
        (path, row["rack"] or None, int(row["watts"]) if row["watts"] else None)
        for path, content in files(data_dir, "raw/exports/%.csv.gz").items()
        for row in records(gzip.decompress(content))
    ]
    assert expected and collect_sorted_rows(
        exports.csv_export_load(spark, data_dir)
    ) == sort_rows(expected)


def test_archive_members(spark, data_dir):
    expected = []
    for path, archive in load_archives(data_dir).items():
        entries = [
            (path, index, name, "ok")
            for index, name in enumerate(archive.namelist() if archive else [], 1)
        ]
        expected += entries or [(path, 0, None, "empty" if archive else "unreadable")]
    assert collect_sorted_rows(
        diagnostics.archive_members(spark, data_dir)
    ) == sort_rows(expected)


def test_archive_server_info(spark, data_dir):
    expected = []
    for path, content in members(data_dir, "srv_info.csv"):
        for index, row in enumerate(records(content), 1):
            serial, component, slot, firmware = (
                row[name] or None
                for name in ("serial", "component", "slot", "firmware")
            )
            expected.append(
                (
                    path,
                    index,
                    serial,
                    component,
                    int(slot) if slot and slot.isdigit() else None,
                    firmware,
                )
            )
    assert collect_sorted_rows(
        diagnostics.archive_server_info(spark, data_dir)
    ) == sort_rows(expected)


def test_archive_error_reports(spark, data_dir):
    expected = []
    for path, content in members(data_dir, "diag/error_report.json"):
        try:
            report = json.loads(content)
        except ValueError:
            continue
        for index, error in enumerate(report["errors"], 1):
            location = error.get("location") or {}
            details = (
                error.get("code"),
                error.get("severity"),
                location.get("component"),
                location.get("slot"),
            )
            expected.append((path, index, report.get("serial"), *details))
    assert collect_sorted_rows(
        diagnostics.archive_error_reports(spark, data_dir)
    ) == sort_rows(expected)


def test_every_archive_is_parsed_or_reported_as_failed(spark, data_dir):
    failures_df = diagnostics.archive_failures(spark, data_dir).filter(
        F.col("member_name") == "srv_info.csv"
    )
    parsed_df = (
        diagnostics.archive_server_info(spark, data_dir).select("file_path").distinct()
    )
    assert collect_sorted_rows(parsed_df.union(failures_df.select("file_path"))) == [
        (path,) for path in sorted(load_archives(data_dir))
    ]


def test_bronze_table_contains_every_csv_row(spark, data_dir):
    expected = [
        (
            path,
            path.rpartition("/")[2].partition("_")[0],
            *[row.get(name) or None for name in RESULT_HEADERS],
        )
        for path, content in files(data_dir, "raw/drops/%.csv").items()
        for row in records(content)
    ]
    assert collect_sorted_rows(bronze_csv_stream(spark, data_dir)) == sort_rows(
        expected
    )


def test_schema_drift_report(spark, data_dir):
    csv_files = {
        path: content
        for path, content in files(data_dir, "raw/drops/%.csv").items()
        if content
    }
    column_paths = defaultdict(list)
    column_values = defaultdict(set)
    for path, content in csv_files.items():
        for name in records(content).fieldnames:
            column_paths[name].append(path)
            column_values[name] |= {row[name] for row in records(content)} - {
                None,
                "",
                "<missing>",
            }

    def infer_type(values):
        patterns = {"bigint": r"-?\d{1,18}", "double": r"-?\d{1,18}(\.\d+)?"}
        matches = [
            name
            for name, pattern in patterns.items()
            if all(re.fullmatch(pattern, value) for value in values)
        ]
        return matches[0] if values and matches else "string"

    oldest_path = next(iter(csv_files))
    expected = [
        (
            name,
            infer_type(column_values[name]),
            oldest_path not in paths,
            paths[0],
            len(paths),
        )
        for name, paths in column_paths.items()
    ]
    assert collect_sorted_rows(
        inventory.schema_drift_report(spark, data_dir)
    ) == sort_rows(expected)


def test_flatten_page_folder_handles_arbitrary_fields(spark, tmp_path):
    # All pages, including the truncated one, are synthetic test data.
    assignee = {"displayName": "A", "id": "u1", "_links": {"avatar": {"href": "x"}}}
    entries = [
        {
            "id": 2**40,
            "rev": 1,
            "fields": {
                "System.Title": "a < b > c",
                "System.Description": "<span>x</span>",
            },
        },
        {
            "id": 2**40,
            "rev": 2,
            "fields": {"System.AssignedTo": assignee, "Custom.Cost": {"hours": 1.5}},
        },
        {"rev": 3},
        7,
    ]
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    (pages_dir / "1_0_0.json").write_text(json.dumps({"value": entries}))
    (pages_dir / "2_0_0.json").write_text('{"value":[{"id":2,"rev":1},{"id"')
    (pages_dir / "3_0_0.json").write_text('{"value":"none"}')

    flat_df = workitems.flatten_page_folder(
        spark, str(pages_dir), str(tmp_path / "out"), drop=["System.State"]
    )
    assert flat_df.columns == [
        "id",
        "rev",
        "System.Title",
        "System.ChangedDate",
        "System.AssignedTo.displayName",
        "System.Description",
        "Custom.Cost.hours",
    ]
    assert collect_sorted_rows(flat_df) == [
        (2**40, 1, "a < b > c", None, None, " x ", None),
        (2**40, 2, None, None, "A", None, 1.5),
    ]
    unreadable_pages = collect_sorted_rows(
        read_table(spark, str(tmp_path / "out/unreadable_pages")), "file_path"
    )
    assert [path.rpartition("/")[2] for (path,) in unreadable_pages] == [
        "2_0_0.json",
        "3_0_0.json",
    ]


def test_pagination_resumes_after_latest_readable_fetch(frame):
    def make_page(name, day, entries):
        return (
            f"items/{name}.json",
            datetime(2023, 1, day),
            json.dumps({"value": entries}).encode(),
        )

    pages = [
        make_page("1_2_0", 1, [1]),
        make_page("1_10_0", 1, [1, 2]),
        make_page("1_10_1", 2, None),
        make_page("1_12_0", 2, None),
    ]
    pages += [
        make_page("2_0_0", 1, [1, 2]),
        make_page("2_0_1", 2, [1]),
        make_page("notes", 1, [1, 2]),
    ]
    pages_df = frame(
        pages, "file_path string, last_modified timestamp_ntz, file_bytes binary"
    )
    assert collect_sorted_rows(
        workitems.find_incomplete_items(pages_df, page_size=2)
    ) == [(1, 12, 2)]


def test_aggregate_metric_folder_keeps_metrics_without_data_points(spark, tmp_path):
    points = [
        {"timestamp": "2023-01-01T02:00:00+02:00", "total": 2},
        {"timestamp": "2022-01-01T00:00:00Z"},
    ]
    metrics = [
        {"name": "a", "timeseries": [{"data": points}, {}, {"data": points}]},
        {"name": "b"},
    ]
    (tmp_path / "pool.json").write_text(
        json.dumps({"resource": "r", "metrics": metrics})
    )
    totals_df = monitoring.aggregate_metric_folder(spark, str(tmp_path)).drop(
        "file_path"
    )
    assert collect_sorted_rows(totals_df) == [
        ("a", "r", 4, 4.0, datetime(2023, 1, 1)),
        ("b", "r", 0, 0.0, None),
    ]


def test_extract_partitions_by_year_and_limits_rows_per_file(
    spark, tiny_data, tmp_path
):
    table_path = f"{tiny_data}/node_states.parquet"
    df = extracts.extract_by_year(
        spark,
        table_path,
        "fault_code > 0",
        ["record_id"],
        "from_ts",
        str(tmp_path),
        100,
    )
    output_files = list(tmp_path.glob("*/*.parquet"))
    assert {path.parent.name for path in output_files} == {
        "year_number=2022",
        "year_number=2023",
    }
    assert max(pq.read_metadata(path).num_rows for path in output_files) == 100
    assert (
        df.count() == query(tiny_data, "FROM node_states WHERE fault_code > 0").num_rows
    )
