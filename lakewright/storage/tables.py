"""Parquet directories with a saved schema, and versioned directories for models, state and logs.

Each version is a numbered subdirectory, committed by writing a marker file next to it. Readers use
the latest marker, so all files in a version become visible atomically and earlier versions stay
readable. Concurrent writers are not supported. For tables read by external tools, see ``published``.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewright.storage import filesystem
from lakewright.storage.sinks import write_parquet

_COMMIT_MARKER_PATTERN = re.compile(r"(v(\d+)-\w+)\.done")
_SCHEMA_FILE = "_schema.json"


def save_schema(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Save a table's schema to preserve partition column types and keep empty tables readable."""
    filesystem.save_json(spark, f"{folder}/{_SCHEMA_FILE}", schema.jsonValue())


def write_folder(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), rows_per_file: int = 0
) -> DataFrame:
    """Write Parquet files and their schema to a new directory, and return a DataFrame over the output."""
    write_parquet(df, folder, partition_by, rows_per_file)
    save_schema(df.sparkSession, folder, df.schema)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_folder(
    spark: SparkSession, folder: str, merge_schemas: bool = False
) -> DataFrame:
    """Read Parquet using the saved schema, or else infer it from one file (all files if ``merge_schemas``)."""
    schema_file = f"{folder}/{_SCHEMA_FILE}"
    if not filesystem.exists(spark, schema_file):
        return spark.read.parquet(folder, mergeSchema=merge_schemas)
    return spark.read.schema(
        StructType.fromJson(filesystem.load_json(spark, schema_file))
    ).parquet(folder)


class VersionedFolder:
    """Versioned storage for a model, export or state. Reads use the latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> dict[int, str]:
        """Return a mapping of committed version numbers to their directories, oldest first."""
        markers = filter(
            None,
            map(
                _COMMIT_MARKER_PATTERN.fullmatch,
                filesystem.list_child_names(self.spark, self.path),
            ),
        )
        return dict(
            sorted((int(marker[2]), f"{self.path}/{marker[1]}") for marker in markers)
        )

    def latest(self) -> str:
        """Return the latest version's directory, falling back to the base path for unversioned external data."""
        return next(reversed(self.versions().values()), self.path)

    def read(self) -> DataFrame:
        return read_folder(self.spark, self.latest())

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield the directory for a new version, and commit it if the block succeeds."""
        version = max(self.versions(), default=0) + 1 if version is None else version
        folder = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        yield folder
        filesystem.write_bytes(self.spark, f"{folder}.done", b"")

    def publish(
        self, df: DataFrame, partition_by: Sequence[str] = (), rows_per_file: int = 0
    ) -> DataFrame:
        """Write ``df`` and its schema as a new version, and return a DataFrame over the output."""
        with self.new_version() as folder:
            return write_folder(df, folder, partition_by, rows_per_file)

    def superseded(self) -> list[str]:
        """Return the directories of older versions, which a retention policy may delete."""
        return list(self.versions().values())[:-1]


def latest_folder(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest version of a saved model or export."""
    return VersionedFolder(spark, path).latest()
