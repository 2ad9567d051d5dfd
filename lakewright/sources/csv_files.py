"""Parse CSV files whose headers differ from file to file.

Spark's CSV reader applies one schema to all files by position. When files add, omit or
reorder columns, values must be resolved by name from each file's header instead.
"""

import gzip
import io
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import MISSING, fill_null
from lakewright.functions.text import matches, trim_white_space
from lakewright.operators.partitioning import spread
from lakewright.sources.csv_chunks import (
    CHUNK_BYTES,
    Chunk,
    iter_csv_chunks,
    unpack_files,
)
from lakewright.sources.files import file_text

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?[^,\r\n]*+'
_LINE_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Candidate column types, narrowest first, each with the pattern its values must match.
_VALUE_TYPES = {
    "bigint": r"\A-?\d{1,18}\z",
    "double": r"\A-?\d{1,18}\.\d+\z",
    "string": "",
}


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _non_blank_lines() -> Column:
    return F.filter(
        matches(file_text(), _LINE_PATTERN), lambda line: trim_white_space(line) != ""
    )


def has_csv_records() -> Column:
    """Return whether a file has at least one data line after its header."""
    return F.array_size(_non_blank_lines()) > 1


def csv_header() -> Column:
    """Return a file's header names without parsing the remaining lines."""
    return _split_fields(
        F.regexp_extract(file_text(), rf"\A(?:[^\S\r\n]*+[\r\n])*+({_LINE_PATTERN})", 1)
    )


def decompress_files(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Decompress ``.gz`` CSV files into chunks, dropping corrupt ones. Other files pass through."""

    def gunzip(content: bytes) -> Iterator[Chunk]:
        return iter_csv_chunks(
            lambda: gzip.GzipFile(fileobj=io.BytesIO(content)), chunk_bytes
        )

    is_gzipped = F.col("file_path").endswith(".gz")
    decompressed = (
        unpack_files(files.filter(is_gzipped), gunzip)
        .filter(F.col("status") == "ok")
        .drop("status")
    )
    return decompressed.union(
        files.filter(~is_gzipped).select("file_path", F.lit(0), "file_bytes")
    )


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Return one row per non-blank data line, with a 1-based ``line_number``. Read values with :func:`csv_field`.

    For chunked input, line numbers are offset by the chunk's ``lines_before``.
    """
    line_offset = F.col("lines_before") if "lines_before" in files.columns else 0
    return (
        files.withColumn("_lines", _non_blank_lines())
        .withColumn("header", _split_fields(F.get("_lines", 0)))
        .select("*", F.posexplode_outer("_lines").alias("line_number", "_line"))
        .filter(F.col("line_number") > 0)
        .withColumns(
            {
                "line_number": F.col("line_number") + line_offset,
                "fields": _split_fields(F.col("_line")),
            }
        )
        .drop("file_bytes", "lines_before", "_lines", "_line")
    )


def csv_field(name: str | Column) -> Column:
    """Look up a field by header name. Return null if it is empty, or missing from the file or the line."""
    position = F.array_position("header", F.lit(name)).cast("int")
    return F.nullif(F.get("fields", position - 1), F.lit(""))


def typed_field(name: str, data_type: str) -> Column:
    """Cast a :func:`csv_field` to a Spark type, or null on failure. Integers must be ASCII digits, minus optional."""
    text = csv_field(name)
    is_integer_type = data_type in ("tinyint", "smallint", "int", "bigint")
    return (
        F.when(text.rlike(r"\A-?\d+\z"), text) if is_integer_type else text
    ).try_cast(data_type)


def _infer_type_index(values: Column) -> Column:
    """Return the ``_VALUE_TYPES`` index of the narrowest type for all non-missing values, or null if there are none."""

    def match_type(value: Column) -> Column:
        return F.coalesce(
            *[
                F.when(value.rlike(pattern), index)
                for index, pattern in enumerate(_VALUE_TYPES.values())
            ]
        )

    return F.array_max(
        F.transform(F.array_except(values, F.lit(["", MISSING])), match_type)
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report each column's inferred type, the first file it appears in, and whether the oldest file lacks it.

    Each file is first reduced to one row per column, so only those rows are shuffled.
    """
    files = files.filter(F.col("size_bytes") > 0).withColumn(
        "arrival", F.struct("last_modified", "file_path")
    )
    header = F.get("_table", 0)

    def profile_column(name: Column) -> Column:
        column_index = F.array_position(header, name).cast("int") - 1
        values = F.transform(
            "_table",
            lambda fields, line_index: F.when(
                line_index > 0, F.get(fields, column_index)
            ),
        )
        return F.struct(
            name.alias("column_name"), _infer_type_index(values).alias("type")
        )

    parsed_files = spread(files).withColumn(
        "_table", F.transform(_non_blank_lines(), _split_fields)
    )
    file_profiles = parsed_files.select(
        "arrival", F.inline(F.transform(F.array_distinct(header), profile_column))
    )
    column_stats = file_profiles.groupBy("column_name").agg(
        F.max("type").alias("type"),
        F.min("arrival").alias("first"),
        F.count("*").alias("file_count"),
    )
    return column_stats.select(
        "column_name",
        fill_null(F.get(F.lit(list(_VALUE_TYPES)), "type"), "string").alias(
            "column_type"
        ),
        (F.col("first") != files.agg(F.min("arrival")).scalar()).alias("is_new"),
        F.col("first.file_path").alias("first_file"),
        "file_count",
    )
