"""File sinks that never overwrite or delete existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.json_text import dump_json
from lakewright.storage import filesystem


def write_parquet(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = 0,
    append: bool = False,
) -> None:
    """Write Parquet partitioned by ``partition_by``, with at most ``rows_per_file`` rows per file (0 for no limit)."""
    writer = df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        *partition_by
    )
    writer.parquet(folder, mode="append" if append else "errorifexists")


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance before writing: coalesce small partitions and split skewed ones using runtime statistics."""
    return df.hint("rebalance", *partition_by)


def write_jsonl(df: DataFrame, folder: str) -> None:
    """Write each row as a JSON object, including null fields, with one ``.jsonl`` file per partition."""
    spark = df.sparkSession
    df.select(dump_json(F.struct("*"))).write.text(folder)
    part_files = [
        name
        for name in filesystem.list_child_names(spark, folder)
        if name.startswith("part-")
    ]
    for index, name in enumerate(part_files):
        filesystem.rename(spark, f"{folder}/{name}", f"{folder}/part-{index:05d}.jsonl")
