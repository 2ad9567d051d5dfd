"""List a directory tree breadth-first on the executors.

Spark's file index keeps every entry on the driver and skips empty files and names that start
with an underscore. A file inventory must include those, and may have billions of entries.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.session import get_parallelism
from lakewright.sources.files import DATA_EXTENSIONS, filter_recent_files
from lakewright.sources.scans import create_local_dataframe
from lakewright.storage.scratch import materialize

_ENTRY_SCHEMA = (
    "file_path string, last_modified timestamp_ntz, size_bytes long, is_folder boolean"
)


def walk_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list all files under ``root``, an absolute path or a URI that Arrow supports."""
    arrow_fs, root_path = fs.FileSystem.from_uri(root)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["file_path"].to_pylist():
                entries = arrow_fs.get_file_info(
                    fs.FileSelector(folder, allow_not_found=folder != root_path)
                )
                yield pa.record_batch(
                    {
                        "file_path": pa.array(
                            [entry.path for entry in entries], pa.string()
                        ),
                        "last_modified": pa.array(
                            [entry.mtime for entry in entries], pa.timestamp("us")
                        ),
                        "size_bytes": pa.array(
                            [entry.size for entry in entries], pa.int64()
                        ),
                        "is_folder": pa.array(
                            [entry.type == fs.FileType.Directory for entry in entries],
                            pa.bool_(),
                        ),
                    }
                )

    level_dfs = []
    folders_df = create_local_dataframe(spark, [(root_path,)], "file_path string")
    while not folders_df.isEmpty():
        level_dfs.append(
            materialize(
                folders_df.repartition(get_parallelism(spark), "file_path").mapInArrow(
                    list_children, _ENTRY_SCHEMA
                )
            )
        )
        folders_df = level_dfs[-1].filter("is_folder").select("file_path")
    return (
        reduce(DataFrame.unionByName, level_dfs)
        .filter(~F.col("is_folder"))
        .drop("is_folder")
    )


def list_files(
    spark: SparkSession,
    root: str,
    hours: float = 24,
    extensions: Sequence[str] = DATA_EXTENSIONS,
    now: datetime | None = None,
) -> DataFrame:
    """List the data files under ``root`` that were modified in the ``hours`` before ``now``."""
    return filter_recent_files(
        walk_files(spark, root), hours, now or datetime.now(timezone.utc), extensions
    )
