"""Split CSV text of any size into chunks that each repeat the header and fit in a single Spark value."""

import io
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lakewright.functions.text import ASCII_WHITE_SPACE

CHUNK_BYTES = 16 * 2**20

# (status, number of data lines before the chunk, chunk content)
Chunk = tuple[str, int, bytes | None]

_CHUNK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "status": pa.string(),
        "lines_before": pa.int32(),
        "file_bytes": pa.binary(),
    }
)
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = re.compile(
    rf'(?:(?:{_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PATTERN}'
)


def _iter_records(stream: BinaryIO) -> Iterator[str]:
    """Yield non-blank CSV records with their line endings. A newline inside a quoted field does not end a record."""
    parts = []
    for line in io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline=""):
        in_quotes = (
            _ENDS_INSIDE_QUOTES.fullmatch(f'"{line}' if parts else line)
            if '"' in line
            else bool(parts)
        )
        parts.append(line)
        if not in_quotes:
            record, parts = "".join(parts), []
            if record.strip(ASCII_WHITE_SPACE):
                yield record
    if parts:
        yield "".join(parts)


def iter_csv_chunks(
    open_stream: Callable[[], BinaryIO], chunk_size: int
) -> Iterator[Chunk]:
    """Yield CSV chunks of about ``chunk_size``. Reads the whole stream first to detect corruption before yielding."""
    with open_stream() as stream:
        first_block, is_single_chunk = stream.read(chunk_size), True
        while stream.read(chunk_size):
            is_single_chunk = False
    if is_single_chunk:
        yield "ok", 0, first_block
        return

    with open_stream() as stream:
        records = _iter_records(stream)
        header, lines, lines_before, buffered_chars = next(records, ""), [], 0, 0
        for record in records:
            if buffered_chars >= chunk_size:
                yield "ok", lines_before, "".join([header, *lines]).encode()
                lines, lines_before, buffered_chars = [], lines_before + len(lines), 0
            lines.append(record)
            buffered_chars += len(record)
        yield "ok", lines_before, "".join([header, *lines]).encode()


def unpack_files(
    files: DataFrame, unpack: Callable[[bytes], Iterator[Chunk]]
) -> DataFrame:
    """Return one row per chunk from ``unpack``, with its ``file_path``. Corrupt files are marked ``unreadable``."""

    def try_unpack(content: bytes) -> Iterator[Chunk]:
        try:
            yield from unpack(content)
        except MemoryError:
            raise
        except Exception:
            # Corrupt input raises many unrelated exception types, from the archive directory parser or any codec.
            yield "unreadable", 0, None

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                for chunk in try_unpack(content.as_py()):
                    rows.append(dict(zip(_CHUNK_SCHEMA.names, (path, *chunk))))
                    buffered_bytes += len(chunk[2] or b"") + len(path)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)

    return files.select("file_path", "file_bytes").mapInArrow(
        unpack_batches, from_arrow_schema(_CHUNK_SCHEMA)
    )
