"""Stream CSV files into an append-only bronze table with schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.text import file_name
from lakewright.operators.checks import require
from lakewright.sources.csv_files import csv_field, csv_header, parse_csv_records
from lakewright.streaming.sinks import BatchLog, stream_batches

# Exceeding this many distinct header names indicates that some files have no header row.
MAX_COLUMNS = 2_000

_METADATA_COLUMNS = ("source_file", "partition_name", "_batch")


def _extend_column_mapping(
    mapping: dict[str, str], headers: list[str]
) -> dict[str, str]:
    """Map each new header to a column name, appending underscores on collision. Spark names are case-insensitive."""
    mapping = dict(mapping)
    used_names = {name.lower() for name in (*_METADATA_COLUMNS, *mapping.values(), "")}
    for header in headers:
        if header not in mapping:
            name = header
            while name.lower() in used_names:
                name += "_"
            mapping[header] = name
            used_names.add(name.lower())
    return mapping


def stream_bronze(
    files_df: DataFrame,
    table_path: str,
    declared_columns: tuple[str, ...] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Parse a stream of raw CSV files using each file's header, and append the records as string columns.

    The schema starts with ``declared_columns`` and gains a column for each new header name. Rows also
    include ``source_file`` and ``partition_name``, which is the file name up to its first underscore.
    """
    batch_log = BatchLog(files_df.sparkSession, table_path)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_mapping = {
            field.metadata["header"]: field.name
            for field in batch_log.schema() or []
            if "header" in field.metadata
        }
        headers_df = (
            batch_df.select(F.explode(csv_header()).alias("name"))
            .filter(F.col("name") != "")
            .distinct()
        )
        mapping = _extend_column_mapping(
            existing_mapping,
            [
                *declared_columns,
                *sorted(row.name for row in headers_df.take(MAX_COLUMNS + 1)),
            ],
        )
        require(
            len(mapping) <= MAX_COLUMNS,
            f"the files name more than {MAX_COLUMNS} columns",
        )
        records_df = parse_csv_records(batch_df).select(
            F.col("file_path").alias("source_file"),
            F.substring_index(file_name("file_path"), "_", 1).alias("partition_name"),
            *[
                csv_field(header).alias(name, metadata={"header": header})
                for header, name in mapping.items()
            ],
        )
        batch_log.append(records_df, batch_id)

    return stream_batches(files_df, ingest_batch, table_path, every)


def read_bronze(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all records that :func:`stream_bronze` has appended to the table."""
    return BatchLog(spark, table_path).read().drop("_batch")
