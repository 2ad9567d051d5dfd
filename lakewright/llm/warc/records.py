"""Read WARC files (ISO 28500), plain or gzip-compressed, into one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.operators.partitioning import repartition_by_hash
from lakewright.sources.listing import walk_files

_HEADERS = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
_RECORDS = pa.schema(
    {
        "file": pa.string(),
        "warc_headers": _HEADERS,
        "http_status": pa.int32(),
        "http_headers": _HEADERS,
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b"
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b[^\n]*\n?")
_BYTES_PER_BATCH = 8 << 20


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read header fields in order up to the first blank line, joining folded lines."""
    fields = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip()))
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so that a corrupt length cannot trigger an oversized allocation."""
    block = io.BytesIO()
    while remaining := length - block.tell():
        if not block.write(stream.read(min(remaining, _BYTES_PER_BATCH))):
            raise EOFError("the file ends inside a record")
    return block.getvalue()


def _read_record(stream: BinaryIO) -> dict:
    fields = _read_headers(stream)
    header_map = {name.lower(): value for name, value in fields}
    if not (length := header_map.get("content-length", "")).isdecimal():
        raise ValueError("a record has no valid Content-Length")
    block = _read_block(stream, int(length))

    status = (
        _STATUS_LINE.match(block)
        if header_map.get("warc-type", "").lower() in ("response", "revisit")
        else None
    )
    if not status:
        return {"warc_headers": fields, "payload": block}
    message = io.BytesIO(block)
    message.seek(status.end())
    headers = _read_headers(message)
    return {
        "warc_headers": fields,
        "http_status": int(status[1]),
        "http_headers": headers,
        "payload": message.read(),
    }


def _read_file(reader: io.BufferedReader) -> Iterator[dict]:
    """Yield records, ending with an error row on corrupt content. Storage errors propagate so the task is retried."""
    stream = (
        gzip.GzipFile(fileobj=reader)
        if reader.peek().startswith(_GZIP_MAGIC)
        else reader
    )
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("a record does not begin with a WARC version")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}


def _read_files(files: Iterable[tuple[str, BinaryIO]]) -> Iterator[pa.RecordBatch]:
    records, batch_bytes = [], 0
    for file, stream in files:
        with io.BufferedReader(stream) as reader:
            for record in _read_file(reader):
                records.append({"file": file, **record})
                batch_bytes += len(record.get("payload", b"")) + 1024
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, _RECORDS)
                    records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORDS)


def header_values(headers: ColumnOrName, name: str) -> Column:
    """Return all values of a header, matching its name case-insensitively."""
    return F.filter(
        as_column(headers), lambda field: F.lower(field["name"]) == name.lower()
    )["value"]


def header(headers: ColumnOrName, name: str) -> Column:
    """Return the first value of a header, or null if it is absent."""
    return F.get(header_values(headers, name), 0)


def _with_named_fields(records: DataFrame) -> DataFrame:
    def get_warc_header(name: str) -> Column:
        return header("warc_headers", f"WARC-{name}")

    return records.select(
        "file",
        get_warc_header("Record-ID").alias("record_id"),
        F.lower(get_warc_header("Type")).alias("warc_type"),
        F.regexp_replace(get_warc_header("Target-URI"), "^<(.*)>$", "$1").alias(
            "target_uri"
        ),
        F.try_to_timestamp(get_warc_header("Date")).alias("warc_date"),
        get_warc_header("Profile").alias("profile"),
        get_warc_header("Truncated").isNotNull().alias("truncated"),
        *_RECORDS.names[1:],
    )


def parse_warc(
    files: DataFrame, content_column: str = "content", name_column: str = "path"
) -> DataFrame:
    """Parse binary WARC file contents into one row per record.

    Responses and revisits that contain an HTTP message get its ``http_status`` and ``http_headers``,
    with the raw body as ``payload``. For other records, ``payload`` is the whole block. A corrupt file yields
    the records before the corruption plus one row with an ``error``. Null or empty content yields no rows.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["content"])
        )
        return _read_files(
            (file, io.BytesIO(content.as_py() or b"")) for file, content in rows
        )

    input_df = files.select(
        as_column(name_column).cast("string"), as_column(content_column)
    ).toDF("file", "content")
    return _with_named_fields(
        input_df.mapInArrow(parse_partition, from_arrow_schema(_RECORDS))
    )


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a directory, with the same output as :func:`parse_warc`.

    Files can be any size: each task streams its files and buffers only a few megabytes of records,
    or one larger record. ``directory`` must be an absolute path or a URI that Arrow can open.
    For files that only Spark can access, use its ``binaryFile`` reader with :func:`parse_warc`.
    """
    filesystem, _ = fs.FileSystem.from_uri(directory)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["file_path"].to_pylist())
        options = {"compression": None, "buffer_size": _BYTES_PER_BATCH}
        return _read_files(
            (path, filesystem.open_input_stream(path, **options)) for path in paths
        )

    files = (
        walk_files(spark, directory)
        .select("file_path")
        .where(F.col("file_path").rlike(r"\.warc(\.gz)?$"))
    )
    return _with_named_fields(
        repartition_by_hash(files, ["file_path"]).mapInArrow(
            read, from_arrow_schema(_RECORDS)
        )
    )
