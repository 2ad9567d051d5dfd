"""Plain Parquet tables with recoverable overwrites, readable by any tool.

Spark's overwrite mode deletes the target directory before writing, so a failed job leaves no data.
This module stages new files in a hidden subdirectory, then records a manifest and commits it by
renaming files. If a run fails mid-commit, the next run completes the remaining renames, so no rows
are lost or duplicated. Concurrent writes to a table are not supported.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakewright.storage import filesystem
from lakewright.storage.tables import read_folder, write_folder

_SWAP_PREFIX = "_swap-"
_TABLE_PART_PATTERN = re.compile(r"part-.*|.*\.parquet|[^=]+=.*")

# File count and size at commit time for each path this run published. Other runs' data is never deleted.
_PUBLISHED_STATS: dict[str, tuple[int, int]] = {}


class PublishedTable:
    """A Parquet table, optionally partitioned, that is overwritten in place."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)

    def _swaps_with(self, manifest_name: str) -> list[str]:
        swap_dirs = [
            f"{self.path}/{name}"
            for name in filesystem.list_child_names(
                self.spark, self.path, prefix=_SWAP_PREFIX
            )
        ]
        return [
            swap_dir
            for swap_dir in swap_dirs
            if filesystem.exists(self.spark, f"{swap_dir}/{manifest_name}")
        ]

    def _carry_out(self, swap_dir: str) -> None:
        """Apply the remaining renames in a pending manifest and mark it as done."""
        manifest = filesystem.load_json(self.spark, f"{swap_dir}/pending.json")
        for entry in manifest["leaving"]:
            if not filesystem.exists(self.spark, f"{swap_dir}/old/{entry}"):
                filesystem.rename(
                    self.spark, f"{self.path}/{entry}", f"{swap_dir}/old/{entry}"
                )
        for entry in manifest["entering"]:
            if filesystem.exists(self.spark, f"{swap_dir}/new/{entry}"):
                filesystem.rename(
                    self.spark, f"{swap_dir}/new/{entry}", f"{self.path}/{entry}"
                )
        filesystem.rename(
            self.spark, f"{swap_dir}/pending.json", f"{swap_dir}/done.json"
        )

    def recover(self) -> None:
        """Complete any overwrite that was interrupted mid-commit."""
        for swap_dir in self._swaps_with("pending.json"):
            self._carry_out(swap_dir)

    @contextmanager
    def replacing(self, partitions: Sequence[str] | None = None) -> Iterator[str]:
        """Yield a staging directory whose contents replace the table's if the block succeeds.

        If ``partitions`` is given, only those relative paths are overwritten. Replaced files are deleted
        if this run published them. Otherwise they are retained in a hidden directory; see :meth:`superseded`.
        """
        spark = self.spark
        swap_dir = f"{self.path}/{_SWAP_PREFIX}{uuid.uuid4().hex[:12]}"
        self.recover()
        try:
            yield f"{swap_dir}/new"
        except Exception:
            filesystem.delete_path(spark, swap_dir)
            raise

        new_entries = old_entries = partitions
        if partitions is None:
            new_entries = filesystem.list_child_names(spark, f"{swap_dir}/new")
            existing = filesystem.list_child_names(spark, self.path)
            old_entries = sorted(
                {*filter(_TABLE_PART_PATTERN.fullmatch, existing)}
                | ({*existing} & {*new_entries})
            )
        owned_entries = [entry for entry in old_entries if self._is_as_placed(entry)]
        filesystem.save_json(
            spark,
            f"{swap_dir}/draft.json",
            {"leaving": list(old_entries), "entering": list(new_entries)},
        )
        filesystem.rename(spark, f"{swap_dir}/draft.json", f"{swap_dir}/pending.json")
        self._carry_out(swap_dir)

        for path in (
            [swap_dir]
            if len(owned_entries) == len(old_entries)
            else [f"{swap_dir}/old/{entry}" for entry in owned_entries]
        ):
            filesystem.delete_path(spark, path)
        for entry in new_entries:
            _PUBLISHED_STATS[f"{self.path}/{entry}"] = filesystem.count_files_and_bytes(
                spark, f"{self.path}/{entry}"
            )

    def _is_as_placed(self, entry: str) -> bool:
        stats = _PUBLISHED_STATS.pop(f"{self.path}/{entry}", None)
        return stats is not None and stats == filesystem.count_files_and_bytes(
            self.spark, f"{self.path}/{entry}"
        )

    def publish(
        self, df: DataFrame, partition_by: Sequence[str] = (), rows_per_file: int = 0
    ) -> DataFrame:
        """Overwrite the table's data and schema with ``df``, and return a DataFrame over the output."""
        with self.replacing() as folder:
            write_folder(df, folder, partition_by, rows_per_file)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def read(self) -> DataFrame:
        self.recover()
        return read_folder(self.spark, self.path)

    def superseded(self) -> list[str]:
        """Return the hidden directories of replaced files from other runs, which a retention policy may delete."""
        return self._swaps_with("done.json")


def publish(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rows_per_file: int = 0
) -> DataFrame:
    """Overwrite the table at ``path``, and return a DataFrame over the output."""
    return PublishedTable(df.sparkSession, path).publish(
        df, partition_by, rows_per_file
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, using its published schema if available."""
    return PublishedTable(spark, path).read()
