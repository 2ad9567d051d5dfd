"""Compact the small files in a Parquet table's fragmented partitions, in place."""

from itertools import accumulate, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakewright.functions.columns import as_columns
from lakewright.operators.checks import require
from lakewright.session import session_settings
from lakewright.sources.scans import create_local_dataframe
from lakewright.storage.published import PublishedTable
from lakewright.storage.scratch import stage
from lakewright.storage.sinks import write_parquet
from lakewright.storage.tables import read_folder

TARGET_FILE_BYTES = 128 * 2**20
# Maximum partition folders per write. Bounds the list that is held on the driver and broadcast.
FOLDERS_PER_WRITE = 10_000

# Without this, Spark sorts each task's rows by partition before writing, even though they all belong to the same one.
_STREAMED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class CompactionResult(NamedTuple):
    """``report`` has the file counts per partition folder. ``superseded`` lists the paths awaiting cleanup."""

    report: DataFrame
    superseded: list[str]


def _parent_path(path: Column | str) -> Column:
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)


def _summarise_folders(files: DataFrame, root: str) -> DataFrame:
    """Return each ``folder`` under the root with its ``location`` as reported by scans, file count and total bytes."""
    folder = _parent_path(F.substr("path", F.lit(len(root) + 2))).alias("folder")
    file_sizes = files.select(
        folder, _parent_path("_metadata.file_path").alias("location"), "length"
    )
    return file_sizes.groupBy("folder", "location").agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _rewrite_partitions(
    table: PublishedTable,
    folders: list[Row],
    data_schema: StructType,
    partition_by: list[str],
) -> None:
    """Rewrite each partition to its target file count (``wanted``), and swap the files in if the row counts match.

    Each output file is written by its own task, which streams the rows into it.
    """
    spark = table.spark
    names = [row.folder for row in folders]
    # Read partition values as strings to preserve their original formatting.
    schema = StructType(
        [*data_schema, *(StructField(name, StringType()) for name in partition_by)]
    )
    rows = (
        spark.read.schema(schema)
        .option("basePath", table.path)
        .parquet(*(f"{table.path}/{name}" for name in names))
    )
    *task_offsets, num_files = accumulate((row.wanted for row in folders), initial=0)
    task_ranges = [
        (row.location, offset, row.wanted) for row, offset in zip(folders, task_offsets)
    ]
    task_ranges_df = create_local_dataframe(
        spark, task_ranges, "_location string, _first long, _wanted long"
    )

    # Keep blocks of adjacent rows together to preserve the compression ratio.
    block_hash = F.xxhash64(
        "_metadata.file_path", F.shiftright("_metadata.row_index", 8)
    )
    keyed_rows = rows.withColumns(
        {"_location": _parent_path("_metadata.file_path"), "_run": block_hash}
    )
    keyed_rows = keyed_rows.join(F.broadcast(task_ranges_df), "_location")
    task_id = (F.col("_first") + F.pmod("_run", "_wanted")).cast("int")
    with table.replacing(names if partition_by else None) as staging, session_settings(
        spark, _STREAMED_WRITES
    ):
        write_parquet(
            keyed_rows.repartitionById(num_files, task_id).select(
                *as_columns(schema.names)
            ),
            staging,
            partition_by,
        )
        require(
            spark.read.schema(schema).parquet(staging).count() == rows.count(),
            f"{table.path} would lose rows",
        )


def compact_files(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact each partition folder to ``ceil(bytes / target_bytes)`` files.

    Partitions that are already compact are skipped. New files replace the old ones only after a row
    count check, and an interrupted run is safe to retry. Replaced files are moved out of the table. They
    are deleted if this run had published them, and otherwise retained in the ``superseded`` folders.
    """
    table = PublishedTable(spark, folder)
    table.recover()
    files = spark.read.load(table.path, "binaryFile")
    partition_by = files.drop("path", "modificationTime", "length", "content").columns
    data_schema = (
        read_folder(spark, table.path, merge_schemas=True).drop(*partition_by).schema
    )
    stats_before = stage(
        _summarise_folders(files, table.path).withColumn(
            "wanted", F.ceil(F.col("bytes") / target_bytes)
        ),
        "folders",
    )

    fragmented = stats_before.filter(F.col("files") > F.col("wanted")).toLocalIterator()
    while folders := list(islice(fragmented, FOLDERS_PER_WRITE)):
        _rewrite_partitions(table, folders, data_schema, partition_by)

    stats_after = _summarise_folders(
        spark.read.load(table.path, "binaryFile"), table.path
    ).select("folder", "files")
    report = stats_before.select("folder", "bytes", "files").join(stats_after, "folder")
    return CompactionResult(
        stage(report.toDF("folder", "bytes_before", "files_before", "files_after")),
        table.superseded(),
    )
