"""Small-file I/O and directory operations on any Hadoop-compatible filesystem."""

import io
import json
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names of direct children starting with ``prefix``, or ``[]`` if there is no such directory."""
    fs, hadoop_path = resolve_filesystem(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def count_files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes of a file or directory tree."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    fs, source_path = resolve_filesystem(spark, source)
    target_path = resolve_filesystem(spark, target)[1]
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not rename {source} to {target}")


def delete_path(spark: SparkSession, made: str) -> None:
    """Recursively delete a file or directory. Callers must only pass paths they created in the current run."""
    fs, hadoop_path = resolve_filesystem(spark, made)
    fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file, failing if it already exists."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def save_json(spark: SparkSession, path: str, value: object) -> None:
    """Save a small object, such as fitted parameters or a report, as JSON."""
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def load_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray]
) -> None:
    """Save named NumPy arrays, such as model weights, in ``.npz`` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    write_bytes(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(read_bytes(spark, path))))
