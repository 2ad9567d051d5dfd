"""Streaming file sources with size-limited micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewright.sources.files import normalise_binary_scan

MAX_BATCH_BYTES = 5 * 2**30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    max_bytes: int = MAX_BATCH_BYTES,
    **options: object,
) -> DataFrame:
    """Stream rows from incoming files, reading about ``max_bytes`` and at least one file per micro-batch.

    Files are read regardless of modification time. Pass ``maxFileAge`` to stop tracking old files instead.
    """
    options = {"maxBytesPerTrigger": max_bytes, "maxFileAge": "36500d", **options}
    return spark.readStream.load(path, file_format, schema, **options)


def stream_table(
    spark: SparkSession, path: str, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet file or folder using its current schema."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # The file source requires a directory or a glob; a single-name glob also matches an individual file.
    return stream_files(
        spark,
        f"{parent or '.'}/{{{name}}}",
        "parquet",
        spark.read.parquet(path).schema,
        max_bytes,
    )


def stream_raw_files(
    spark: SparkSession, folder: str, glob: str = "*", max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream binary files from a folder recursively, one row per file."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": glob}
    return normalise_binary_scan(
        stream_files(
            spark, folder, "binaryFile", _BINARY_FILE_SCHEMA, max_bytes, **options
        )
    )
