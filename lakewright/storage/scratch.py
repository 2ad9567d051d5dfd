"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakewright.session import is_single_process, session_settings
from lakewright.storage import filesystem

Stager = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-process session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lakewright-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def _materialise(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize a DataFrame as an intermediate Parquet table.

    Unlike a checkpoint, the table has accurate size statistics. Spark therefore broadcasts it when
    it is small, without first shuffling the other side, and uses a shuffle join otherwise.
    """
    return _materialise(df, scratch_folder(df.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Stager]:
    """Yield a function like :func:`stage` whose tables are deleted when the block exits.

    Inside the block, Spark also cleans up shuffle files after each write, so a multi-step job
    only needs enough shuffle disk space for its largest step. Results needed after the
    block must be written with :func:`stage` itself.
    """
    folder = scratch_folder(spark, label)
    try:
        with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield lambda df: _materialise(df, f"{folder}/{uuid.uuid4().hex[:12]}")
    finally:
        filesystem.delete_path(spark, folder)


@contextmanager
def checkpoints(spark: SparkSession) -> Iterator[Stager]:
    """Like :func:`workspace`, but use :func:`materialize`, which preserves partitioning and row order."""
    checkpoint_dirs = []

    def checkpoint_and_track(df: DataFrame) -> DataFrame:
        checkpointed_df = materialize(df)
        checkpoint_dirs.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df

    try:
        with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield checkpoint_and_track
    finally:
        for checkpoint_dir in checkpoint_dirs:
            filesystem.delete_path(spark, checkpoint_dir)
