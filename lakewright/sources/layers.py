"""Ingest a source into bronze, silver and gold tables across multiple environments."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakewright.operators.checks import require
from lakewright.operators.history import VERSION_COLUMNS, build_scd2_history
from lakewright.operators.numbering import assign_surrogate_keys
from lakewright.session import map_concurrently
from lakewright.sources.scans import READERS_BY_FORMAT, with_source_file
from lakewright.storage.published import PublishedTable, publish
from lakewright.storage.tables import write_folder

AUDIT_COLUMNS = ("created_date", "updated_date")
ENVIRONMENTS = ("dev", "test", "prod")


@dataclass(frozen=True)
class Source:
    """Source files to ingest and the columns used to build their SCD Type 2 history.

    ``origin`` is the source system name. Rows with the same ``row_id`` are duplicates.
    Versions of each ``natural_key`` are ordered by ``changed_at``, then ``row_id``.
    """

    path: str
    origin: str
    table: str
    natural_key: Sequence[str]
    changed_at: str
    row_id: str
    file_format: str = "parquet"

    def layer_path(self, lake_root: str, environment: str, layer: str) -> str:
        return f"{lake_root}/{environment}/{layer}/{self.origin}/{self.table}"


def clone_table(df: DataFrame, target_paths: Sequence[str]) -> None:
    """Copy a stored table to each target path, validating the schema and row count before committing."""
    spark = df.sparkSession
    row_count = df.count() if target_paths else 0

    def copy_to(target_path: str) -> None:
        with PublishedTable(spark, target_path).replacing() as folder:
            write_folder(df, folder)
            copy_df = spark.read.parquet(folder)
            require(
                copy_df.dtypes == df.dtypes and copy_df.count() == row_count,
                f"the copy in {target_path} differs",
            )

    map_concurrently(spark, copy_to, target_paths)


def land_layers(
    spark: SparkSession,
    source: Source,
    lake_root: str,
    surrogate_key: str,
    gold_only: bool = False,
    keep_audit_columns: bool = False,
    environments: Sequence[str] = ENVIRONMENTS,
) -> DataFrame:
    """Write the layers in the first environment, clone them to the others, and return the gold table.

    Bronze contains every source row with its ``source_file``. Silver and gold are deduplicated
    and share the same surrogate keys and SCD Type 2 columns. A rerun overwrites the tables.
    """
    source_df = READERS_BY_FORMAT[source.file_format](spark, source.path)
    reserved_columns = {
        name.lower() for name in ("source_file", surrogate_key, *VERSION_COLUMNS)
    }
    if conflicting_columns := [
        name for name in source_df.columns if name.lower() in reserved_columns
    ]:
        raise ValueError(
            f"the source already has the housekeeping columns {conflicting_columns}"
        )
    bronze_df = with_source_file(source_df)
    bronze_df = bronze_df if keep_audit_columns else bronze_df.drop(*AUDIT_COLUMNS)
    history_df = build_scd2_history(
        bronze_df, source.natural_key, source.changed_at, source.row_id
    )
    gold_df = assign_surrogate_keys(
        history_df,
        [*source.natural_key, source.changed_at, source.row_id],
        surrogate_key,
    )

    def publish_layers(job: tuple[DataFrame, Sequence[str]]) -> DataFrame:
        df, layers = job
        primary_path, *clone_paths = [
            source.layer_path(lake_root, environment, layer)
            for environment in environments
            for layer in layers
        ]
        published_df = publish(df, primary_path)
        clone_table(published_df, clone_paths)
        return published_df

    jobs = (
        [(gold_df, ["gold"])]
        if gold_only
        else [(gold_df, ["gold", "silver"]), (bronze_df, ["bronze"])]
    )
    return map_concurrently(spark, publish_layers, jobs)[0]
