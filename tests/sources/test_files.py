"""Tests for file sources. All input files, including the corrupt ones, are synthetic."""

import gzip
import io
import os
import zipfile
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from lakewright.functions.text import file_name
from lakewright.plans.lake.diagnostics import extract_from_folder, list_archive_folder
from lakewright.plans.lake.exports import load_csv_folder
from lakewright.sources import archives
from lakewright.sources.csv_files import csv_field, csv_header, parse_csv_records
from lakewright.sources.listing import list_files
from tests.support import collect_sorted_rows


def rows_by_file_name(df, *columns):
    return collect_sorted_rows(df.select(file_name("file_path"), *columns))


def test_listing_finds_recent_files_recursively(spark, tmp_path):
    now = datetime(2023, 6, 1, tzinfo=UTC)
    ages = {
        "a/b/c/new.parquet": 1,
        "_empty.json": 23,
        "a/day_old.json": 24,
        "a/NOTES.JSON": 1,
        "dir.json/x.txt": 1,
    }
    for name, hours in ages.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("" if "empty" in name else "abc")
        os.utime(path, ((now - timedelta(hours=hours)).timestamp(),) * 2)
    recent_df = list_files(spark, str(tmp_path), hours=24, now=now)
    assert rows_by_file_name(recent_df, "size_bytes") == [
        ("_empty.json", 0),
        ("new.parquet", 3),
        ("x.txt", 3),
    ]


def test_csv_fields_are_resolved_by_header_name(frame):
    text = '\N{BYTE ORDER MARK}\r\nb,"a,x"\r\n"two\nlines","say ""hi"""\r\n\r\n5" disk,,extra\n 7" \n"",é'
    files_df = frame([(text.encode(),), (b"",), (b"b\n",)], "file_bytes binary")
    assert collect_sorted_rows(
        parse_csv_records(files_df).select(
            "line_number", csv_field("b"), csv_field("a,x"), csv_field("c")
        )
    ) == [
        (1, "two\nlines", 'say "hi"', None),
        (2, '5" disk', None, None),
        (3, ' 7" ', None, None),
        (4, None, "é", None),
    ]
    assert collect_sorted_rows(files_df.select(csv_header()))[-1] == (["b", "a,x"],)


@pytest.fixture
def archive_folder(tmp_path):
    def make_zip(members):
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED
        ) as archive:
            for name, content in members.items():
                archive.writestr(name, content)
        return buffer.getvalue()

    valid_zip = make_zip(
        {"z/info.csv": "n\n1\n", "a/info.csv": "n\n2\n", "r.json": '{"n": 3}'}
    )
    contents = {
        "good": valid_zip,
        "cut": valid_zip[:-30],
        "empty": make_zip({}),
        "poor": make_zip({"info.csv": "n\n", "r.json": "{"}),
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.zip").write_bytes(content)
    return str(tmp_path)


def test_every_archive_is_listed(spark, archive_folder):
    first_members_df = list_archive_folder(spark, archive_folder).filter(
        "member_number < 2"
    )
    assert rows_by_file_name(first_members_df, "member_name", "status") == [
        ("cut.zip", None, "unreadable"),
        ("empty.zip", None, "empty"),
        ("good.zip", "z/info.csv", "ok"),
        ("poor.zip", "info.csv", "ok"),
    ]


def test_extracts_csv_json_and_text_members(spark, archive_folder):
    archive_failures = [("cut.zip", "unreadable"), ("empty.zip", "no such member")]
    extracted_df, failures_df = extract_from_folder(
        spark, archive_folder, "info.csv", "csv"
    )
    assert rows_by_file_name(extracted_df, csv_field("n")) == [("good.zip", "1")]
    assert rows_by_file_name(failures_df, "reason") == [
        *archive_failures,
        ("poor.zip", "no data lines"),
    ]

    extracted_df, failures_df = extract_from_folder(
        spark, archive_folder, "r.json", "json", "n int"
    )
    assert rows_by_file_name(extracted_df, "document.n") == [("good.zip", 3)]
    assert rows_by_file_name(failures_df, "reason") == [
        *archive_failures,
        ("poor.zip", "invalid JSON"),
    ]

    extracted_df, failures_df = extract_from_folder(
        spark, archive_folder, "r.json", "text"
    )
    assert rows_by_file_name(extracted_df, "text") == [
        ("good.zip", '{"n": 3}'),
        ("poor.zip", "{"),
    ]


def test_streams_large_csv_member_and_rejects_oversized_document(frame, monkeypatch):
    text = (
        '\N{BYTE ORDER MARK}\n"n",note\r\n'
        + '1,"two\n\nlines, ""quoted"""\n\n \n2,5" disk\r3,é\n' * 20
    )
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.writestr("info.csv", text)
    files_df = frame(
        [("a.zip", buffer.getvalue())], "file_path string, file_bytes binary"
    )
    expected = collect_sorted_rows(
        archives.read_zip_member(files_df, "info", "csv").rows
    )
    streamed = archives.read_zip_member(files_df, "info", "csv", chunk_bytes=10)
    assert (
        len(expected) == 60
        and collect_sorted_rows(streamed.rows) == expected
        and streamed.failures.isEmpty()
    )
    assert (
        archives.extract_first_member(files_df, "info", csv_chunk_bytes=10).count() > 30
    )

    monkeypatch.setattr(archives, "MAX_MEMBER_BYTES", 100)
    with pytest.raises(PySparkException, match="too many for one document"):
        archives.read_zip_member(files_df, "info", "text").rows.collect()


def test_loads_plain_and_gzipped_csv_into_one_typed_table(spark, tmp_path):
    landing_dir = tmp_path / "drops" / "site"
    landing_dir.mkdir(parents=True)
    compressed = gzip.compress(
        b'watts,other,rack\n-5,x," A,1"\n-5,x," A,1"\n\n+5,x,b\n3000000000,x,\n7\n'
    )
    contents = {
        "a.csv.gz": compressed,
        "cut.csv.gz": compressed[:-4],
        "bare.csv.gz": gzip.compress(b"rack\n"),
    }
    for name, content in (contents | {"b.csv": b"rack\nc"}).items():
        (landing_dir / name).write_bytes(content)
    load_csv_folder(
        spark,
        str(landing_dir.parent),
        {"rack": "string", "watts": "int"},
        str(tmp_path / "table"),
    )
    rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "table")), "rack", "watts"
    )
    assert rows == [
        (None, None),
        (None, 7),
        (" A,1", -5),
        (" A,1", -5),
        ("b", None),
        ("c", None),
    ]
