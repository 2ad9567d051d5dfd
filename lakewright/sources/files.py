"""Raw files as rows of ``file_path``, ``last_modified``, ``size_bytes`` and ``file_bytes``.

Every raw file parser accepts this schema. The rows can come from a directory tree or from an
object table, in which folders are rows with null ``file_bytes``.
"""

from codecs import BOM_UTF8
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, any_of, as_column
from lakewright.functions.times import instant_to_utc, utc_time

DATA_EXTENSIONS = (".parquet", ".json", ".csv.gz")


def normalise_binary_scan(binary_scan: DataFrame) -> DataFrame:
    """Convert a batch or streaming ``binaryFile`` scan to the raw file schema."""
    return binary_scan.select(
        F.col("path").alias("file_path"),
        instant_to_utc("modificationTime").alias("last_modified"),
        F.col("length").alias("size_bytes"),
        F.col("content").alias("file_bytes"),
    )


def read_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Recursively scan a folder for non-empty files. File contents are read only if a job uses them."""
    return normalise_binary_scan(
        spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=glob
        )
    )


def filter_stored_files(
    objects: DataFrame, folder: str = "", suffix: str = ""
) -> DataFrame:
    """Filter an object table to the files under ``folder`` whose path ends with ``suffix``."""
    path = F.col("file_path")
    files = objects.filter(
        path.startswith(folder)
        & path.endswith(suffix)
        & F.col("file_bytes").isNotNull()
    )
    return files.withColumn("size_bytes", F.octet_length("file_bytes").cast("long"))


def file_text(content: ColumnOrName = "file_bytes") -> Column:
    """Decode UTF-8 bytes, stripping any byte order mark. Invalid sequences are replaced with U+FFFD."""
    content = as_column(content)
    start = F.when(F.startswith(content, F.lit(BOM_UTF8)), len(BOM_UTF8) + 1).otherwise(
        1
    )
    return F.make_valid_utf8(F.substr(content, start).cast("string"))


def filter_recent_files(
    files: DataFrame,
    hours: float,
    now: datetime | Column,
    extensions: Sequence[str] = DATA_EXTENSIONS,
) -> DataFrame:
    """Return the files modified less than ``hours`` before ``now`` whose path contains one of ``extensions``."""
    is_recent = F.col("last_modified") > utc_time(now) - F.lit(timedelta(hours=hours))
    matches_extension = any_of(
        F.col("file_path").contains(extension) for extension in extensions
    )
    return files.filter(is_recent & matches_extension).select(
        "file_path", "last_modified", "size_bytes"
    )
