"""Tests for WARC parsing and revisit resolution. All crawls are synthetic; some files are deliberately corrupted."""

import gzip
import io

import pytest
from pyspark.sql import functions as F

from lakewright.llm.warc.records import _read_files, parse_warc, read_warc
from lakewright.llm.warc.revisits import resolve_revisits
from lakewright.llm.warc.urls import canonical_url
from lakewright.session import session_settings
from tests.support import sort_rows, collect_sorted_rows

DATE = "Mon, 01 Jan 2024 00:00:00 GMT"


def make_warc_record(
    record_id: str,
    url: str,
    seconds: int | None,
    status: int,
    http_headers: str = "",
    body: bytes = b"",
    extra_warc_headers: str = "",
) -> bytes:
    block = (
        f"HTTP/1.1 {status} Reason\n{http_headers}\n".replace("\n", "\r\n").encode()
        + body
    )
    timestamp = (
        "never"
        if seconds is None
        else f"2024-03-10T10:{seconds // 60:02}:{seconds % 60:02}Z"
    )
    warc_headers = (
        f"WARC/1.1\nWARC-Type: {'revisit' if status == 304 else 'response'}\nWARC-Record-ID: {record_id}\n"
        f"WARC-Target-URI: {url}\nWARC-Date: {timestamp}\n{extra_warc_headers}Content-Length: {len(block)}\n\n"
    )
    return warc_headers.replace("\n", "\r\n").encode() + block + b"\r\n\r\n"


def parse_warc_contents(frame, *contents: bytes | None):
    return parse_warc(
        frame(
            [("crawl.warc", content) for content in contents],
            "path string, content binary",
        )
    )


def test_canonical_url_normalizes_variants(frame):
    cases = {
        "HTTP://user@WWW.Example.COM.:80/a/./b/../%7Ec//?z=1&utm_source=x&a=%2f#top": "example.com/a/~c?a=%2F&z=1",
        " https://example.com:443 ": "example.com/",
        "http://example.com:443/Case?": "example.com:443/Case",
        "http://m.example.com/../100%?gclid=1": "m.example.com/100%",
        "ftp://example.com/": None,
        "": None,
        None: None,
    }
    urls = frame([(url,) for url in cases], "url string")
    assert dict(collect_sorted_rows(urls.select("url", canonical_url("url")))) == cases


def test_reads_uncompressed_gzipped_and_truncated_files(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 50_000
    full_record = make_warc_record(
        "a", "<http://a.test/>", 1, 200, "X-Folded: one\n two\n", body
    )
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "members.warc.gz").write_bytes(
        gzip.compress(full_record) + gzip.compress(make_warc_record("b", "x", 2, 304))
    )
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("c", "x", None, 404) + full_record[:-100]
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(full_record)[:60])
    (tmp_path / "other.txt").write_bytes(full_record)
    records = read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(
        records, "record_id", "target_uri", "http_status", "http_headers", "payload"
    ) == [
        *[(None,) * 5] * 2,
        ("a", "http://a.test/", 200, [{"name": "X-Folded", "value": "one two"}], body),
        ("b", "x", 304, [], b""),
        ("c", "x", 404, [], b""),
    ]
    assert records.filter("error IS NOT NULL").count() == 2


def test_invalid_content_length_or_checksum_yields_error_row(frame):
    valid_record = make_warc_record("a", "x", 1, 200, "", b"body")
    bad_length_warc = (
        valid_record + b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort" % 10**18
    )
    records = parse_warc_contents(
        frame,
        bad_length_warc,
        gzip.compress(bad_length_warc),
        gzip.compress(valid_record)[:-8] + bytes(8),
    )
    assert (
        collect_sorted_rows(records.select("record_id", F.isnotnull("error")))
        == [(None, True)] * 3 + [("a", False)] * 3
    )


def test_streams_large_file_and_propagates_io_errors():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer) -> int:
            if self.tell() > 30 << 20:
                raise OSError("connection reset")
            return super().readinto(buffer)

    stream = FailingStream(make_warc_record("a", "x", 1, 200, "", bytes(1 << 20)) * 40)
    batches = _read_files([("large.warc", stream)])
    assert next(batches).num_rows and stream.tell() < 10 << 20
    with pytest.raises(OSError, match="connection reset"):
        list(batches)


def test_revisits_resolve_to_latest_prior_full_response_when_validators_match(frame):
    url = "http://a.test/page"
    etag_header = 'ETag: "2"\n'
    responses = [
        make_warc_record("old", url, 1, 200, 'ETag: "1"\n', b"one"),
        *[
            make_warc_record(
                "tie-b", url, 5, 200, f"{etag_header}Last-Modified: {DATE}\n", b"two"
            )
        ]
        * 2,
        make_warc_record("tie-a", url, 5, 200, etag_header, b"loses the tie"),
        make_warc_record("partial", url, 6, 206, etag_header, b"t"),
        make_warc_record(
            "cut", url, 7, 200, etag_header, b"tw", "WARC-Truncated: length\n"
        ),
        make_warc_record("undated", url, None, 200, etag_header, b"?"),
        make_warc_record("weak", "http://b.test", 1, 200, 'ETag: W/"2"\n', b"weak"),
        make_warc_record("plain", "http://c.test", 1, 200, "", b""),
        make_warc_record("nowhere", "no address", 1, 200, etag_header, b"?"),
    ]
    cases = {
        ("https://WWW.a.test/page/#x", 9, 'etag: "2"\n'): ("resolved", "tie-b", b"two"),
        (url, 9, 'ETag: W/"2"\n'): ("resolved", "tie-b", b"two"),
        (url, 9, f"Last-Modified: {DATE}\n"): ("resolved", "tie-b", b"two"),
        (url, 5, 'ETag: "1"\n'): ("resolved", "old", b"one"),
        ("http://c.test", 9, ""): ("resolved", "plain", b""),
        (url, 9, f'ETag: "1"\nLast-Modified: {DATE}\n'): (
            "validator_mismatch",
            "tie-b",
            None,
        ),
        ("http://b.test", 9, etag_header): ("validator_mismatch", "weak", None),
        (url, 9, ""): ("no_common_validator", "tie-b", None),
        (url, 1, etag_header): ("no_response", None, None),
        (url, None, etag_header): ("no_response", None, None),
        ("no address", 9, etag_header): ("no_response", None, None),
    }
    revisits = [
        make_warc_record(f"r{i}", uri, seconds, 304, headers)
        for i, (uri, seconds, headers) in enumerate(cases)
    ]
    records = parse_warc_contents(
        frame, b"".join(responses), *revisits, revisits[0], None, b""
    ).withColumn("key", F.lit("clash"))
    expected = [(f"r{i}", *outcome) for i, outcome in enumerate(cases.values())]
    actual = collect_sorted_rows(
        resolve_revisits(records),
        "record_id",
        "resolution",
        "source_record_id",
        "payload",
    )
    assert actual == sort_rows([*expected, expected[0]])
    assert resolve_revisits(parse_warc_contents(frame)).count() == 0


def test_only_permitted_headers_are_updated(frame):
    stored_headers = (
        "Content-Length: 3\nContent-Encoding: br\nLink: a\nLink: b\nServer: old\n"
    )
    revisit_headers = "Content-Length: 0\nContent-Encoding: gzip\nLINK: c\nConnection: X-Hop\nX-Hop: 1\nAge: 5\n"
    crawl = make_warc_record(
        "a", "http://a.test", 1, 200, stored_headers, b"abc"
    ), make_warc_record("b", "http://a.test", 2, 304, revisit_headers)
    [(merged_headers,)] = collect_sorted_rows(
        resolve_revisits(parse_warc_contents(frame, *crawl)), "http_headers"
    )
    lines = [f"{header['name']}: {header['value']}" for header in merged_headers]
    assert lines == [
        "Content-Length: 3",
        "Content-Encoding: br",
        "Server: old",
        "LINK: c",
        "Age: 5",
    ]


def test_hot_url_revisits_resolve_across_slices(spark, frame, tiny_slices):
    crawl = [
        make_warc_record(
            f"{i:03}", "http://hot.test", i, 304 if i % 150 else 200, "", b"%d" % i
        )
        for i in range(400)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            resolve_revisits(parse_warc_contents(frame, *crawl)), "record_id", "payload"
        )
    assert actual == [(f"{i:03}", b"%d" % (i - i % 150)) for i in range(400) if i % 150]
