"""Read zip archives on the executors in Arrow batches. Corrupt archives are reported without failing the job."""

import io
import json
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.sources.csv_chunks import (
    CHUNK_BYTES,
    Chunk,
    iter_csv_chunks,
    unpack_files,
)
from lakewright.sources.csv_files import parse_csv_records, has_csv_records
from lakewright.sources.files import file_text
from lakewright.sources.json_files import parse_documents

# A single Spark value must be under 2 GB. CSV members are chunked; any other oversized member fails the job.
MAX_MEMBER_BYTES = 2**31 - 2**20


class ExtractionResult(NamedTuple):
    """The extracted rows, plus the ``file_path`` and failure ``reason`` of each file that produced none."""

    rows: DataFrame
    failures: DataFrame


def list_zip_entries(archives: DataFrame) -> DataFrame:
    """Return one row per entry, numbered from 1. An ``empty`` or ``unreadable`` archive yields one row numbered 0."""

    def read_names(content: bytes) -> Iterator[Chunk]:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            entry_names = [entry.orig_filename for entry in archive.infolist()]
        yield "ok" if entry_names else "empty", 0, json.dumps(entry_names).encode()

    entries = unpack_files(archives, read_names).select(
        "*", F.posexplode_outer(F.from_json(file_text(), "array<string>"))
    )
    position = F.coalesce(F.col("pos") + 1, F.lit(0))
    return entries.select(
        "file_path",
        position.alias("member_number"),
        F.col("col").alias("member_name"),
        "status",
    )


def extract_first_member(
    archives: DataFrame, name_part: str, csv_chunk_bytes: int | None = None
) -> DataFrame:
    """Extract each archive's first member whose name contains ``name_part``, as ``file_bytes`` with a ``status``.

    If ``csv_chunk_bytes`` is set, the member is streamed line by line and yields one row per chunk.
    """

    def read_member(content: bytes) -> Iterator[Chunk]:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            entry = next(
                (
                    entry
                    for entry in archive.infolist()
                    if name_part in entry.orig_filename
                ),
                None,
            )
            if entry is None:
                yield "no such member", 0, None
            elif csv_chunk_bytes:
                yield from iter_csv_chunks(lambda: archive.open(entry), csv_chunk_bytes)
            elif entry.file_size > MAX_MEMBER_BYTES:
                raise MemoryError(
                    f"{entry.orig_filename} has {entry.file_size} bytes, too many for one document"
                )
            else:
                yield "ok", 0, archive.read(entry)

    members = unpack_files(archives, read_member)
    return members if csv_chunk_bytes else members.drop("lines_before")


def read_zip_member(
    archives: DataFrame,
    name_part: str,
    member_format: str,
    schema: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> ExtractionResult:
    """Read the first matching member of every archive, tagging its rows with the archive's ``file_path``.

    ``csv`` yields one row per data line (see :func:`parse_csv_records`), regardless of member size. ``json``
    yields one ``document`` with the given ``schema`` per archive, and ``text`` yields one ``text`` value per archive.
    """
    members = extract_first_member(
        archives, name_part, chunk_bytes if member_format == "csv" else None
    )
    if member_format == "csv":
        rows = parse_csv_records(members)
        candidates = members
        is_valid = has_csv_records()
        error = "no data lines"
    elif member_format == "json":
        candidates = parse_documents(members, schema)
        is_valid = F.col("document").isNotNull()
        error = "invalid JSON"
        rows = candidates.filter(is_valid)
    elif member_format == "text":
        candidates = members.withColumn("text", file_text())
        is_valid = F.col("text") != ""
        error = "empty member"
        rows = candidates.filter(is_valid).drop("file_bytes")
    else:
        raise ValueError(
            f"unknown member format {member_format!r}; use csv, json or text"
        )
    reason = F.when(F.col("status") != "ok", F.col("status")).when(~is_valid, error)
    return ExtractionResult(
        rows.drop("status"),
        candidates.select("file_path", reason.alias("reason")).dropna(),
    )
