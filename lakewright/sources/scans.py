"""Batch file readers with predicate pushdown and column pruning."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewright.functions.columns import as_columns


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_parquet(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read Parquet with an optional row filter and column projection."""
    df = spark.read.parquet(path)
    df = df if where is None else df.where(where)
    return df if columns is None else df.select(*as_columns(columns))


def scan_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read JSON Lines, or one document per file. Without a schema, Spark makes an extra pass to infer one."""
    return spark.read.json(path, schema=schema, multiLine=multi_line)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share the same header. Without a schema, all columns are strings.

    ``multi_line`` allows newlines inside quoted fields, but prevents splitting a file across tasks.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        escape='"',
        enforceSchema=False,
        multiLine=multi_line,
    )


READERS_BY_FORMAT = {"parquet": scan_parquet, "json": scan_json, "csv": scan_csv}


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``source_file``, the name of the file that each row was read from."""
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which avoids starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
