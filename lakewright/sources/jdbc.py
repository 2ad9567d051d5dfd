"""Read and write SQL warehouse tables over parallel JDBC connections."""

from collections.abc import Collection, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import as_column, quote_identifier
from lakewright.operators.checks import DataCheckError, require
from lakewright.operators.profiling import (
    MAX_SIZED_WIDTH,
    TEXT_LIMIT,
    WIDTH_MARGIN,
    text_columns,
    truncate_long_strings,
)
from lakewright.session import map_concurrently, is_single_process
from lakewright.storage.published import read_table

# Spark config key for the default JDBC URL that jobs publish to.
WAREHOUSE_URL_SETTING = "spark.lakewright.warehouse.url"
_EMBEDDED_URL = "jdbc:derby:memory:lakewright;create=true"


@dataclass(frozen=True)
class Warehouse:
    """JDBC connection settings: URL, extra options such as credentials, and maximum connections per table."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Warehouse":
        """Return the warehouse configured for the session.

        A single-process session falls back to the in-memory Derby database bundled with Spark.
        Other processes cannot access it, so a cluster must configure an external warehouse.
        """
        url = spark.conf.get(WAREHOUSE_URL_SETTING, None)
        if url:
            return cls(url)
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {WAREHOUSE_URL_SETTING} to a database that all executors can reach"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(_EMBEDDED_URL)

    @property
    def takes_null_in_sized_text(self) -> bool:
        """Whether nulls can be written to VARCHAR columns. Spark sends null strings as CLOBs, which Derby rejects."""
        return not self.url.startswith("jdbc:derby:")

    def jdbc_options(self, table: str) -> dict[str, object]:
        return {
            **self.options,
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
        }


def jdbc_read(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
) -> DataFrame:
    """Read a table or query, range-partitioned on ``partition_column`` if given."""
    if (table is None) == (query is None):
        raise ValueError("give either a table or a query")
    source = table or f"({query}) chosen"

    def read_relation(relation: str, **partitioning: object) -> DataFrame:
        options = warehouse.jdbc_options(relation)
        return spark.read.load(
            format="jdbc",
            preferTimestampNTZ=True,
            fetchsize=10_000,
            **options,
            **partitioning,
        )

    if partition_column is None:
        return read_relation(source)
    bounds_query = f'SELECT MIN("{partition_column}") AS lowest, MAX("{partition_column}") AS highest FROM {source}'
    min_value, max_value = read_relation(f"({bounds_query}) extremes").first()
    if min_value is None:
        return read_relation(source)
    return read_relation(
        source,
        partitionColumn=partition_column,
        lowerBound=str(min_value),
        upperBound=str(max_value),
    )


def jdbc_write(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    mode: str = "append",
    **options: object,
) -> None:
    """Write to a table. ``mode="overwrite"`` recreates it, or truncates it if ``truncate=True``."""
    df.write.save(
        format="jdbc",
        mode=mode,
        batchsize=10_000,
        **warehouse.jdbc_options(table),
        **options,
    )


def _swap_staging_table(
    spark: SparkSession, warehouse: Warehouse, staged: str, table: str
) -> None:
    """Replace the target table with the staging table, atomically if the database supports transactional DDL."""
    jvm = spark._jvm
    jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
    settings = {
        name: str(value) for name, value in warehouse.jdbc_options(table).items()
    }
    options = jdbc.JdbcOptionsInWrite(jvm.PythonUtils.toScalaMap(settings))
    dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(warehouse.url)

    def to_identifier(name: str, db_metadata: Any) -> Any:
        """Build an identifier in the case the database uses for unquoted names, since the dialect will quote it."""
        name = name.upper() if db_metadata.storesUpperCaseIdentifiers() else name
        *schema_parts, table_name = (
            name.lower() if db_metadata.storesLowerCaseIdentifiers() else name
        ).split(".")
        namespace = spark.sparkContext._gateway.new_array(jvm.String, len(schema_parts))
        namespace[:] = schema_parts
        return jvm.org.apache.spark.sql.connector.catalog.Identifier.of(
            namespace, table_name
        )

    with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
        queries = (
            [dialect.dropTable(table)]
            if jdbc.JdbcUtils.tableExists(connection, options)
            else []
        )
        queries.append(
            dialect.renameTable(
                *(
                    to_identifier(name, connection.getMetaData())
                    for name in (staged, table)
                )
            )
        )
        connection.setAutoCommit(False)
        with closing(connection.createStatement()) as statement:
            for query in queries:
                statement.executeUpdate(query)
        connection.commit()


def replace_table(df: DataFrame, warehouse: Warehouse, table: str) -> int:
    """Recreate a table with string columns sized to fit the data, and return its row count.

    Lengths are measured in bytes, which is safe whether the database counts bytes or characters.
    Rows are loaded into a staging table and counted there, because a task retried after its commit
    inserts duplicates. The target table is left unchanged until the row count is validated.
    """
    df = truncate_long_strings(df, TEXT_LIMIT)
    string_columns = text_columns(df)
    agg_exprs = [
        F.struct(F.max(F.octet_length(as_column(name))), F.count(as_column(name)))
        for name in string_columns
    ]
    row_count, *column_stats = df.agg(F.count("*"), *agg_exprs).first()
    column_types = [
        f"{quote_identifier(name)} VARCHAR({(max_bytes or 0) + WIDTH_MARGIN})"
        for name, (max_bytes, non_null_count) in zip(string_columns, column_stats)
        if (max_bytes or 0) + WIDTH_MARGIN < MAX_SIZED_WIDTH
        and (non_null_count == row_count or warehouse.takes_null_in_sized_text)
    ]
    options = (
        {"createTableColumnTypes": ", ".join(column_types)} if column_types else {}
    )
    staging_table = f"{table}_staging"
    jdbc_write(df, warehouse, staging_table, "overwrite", **options)
    count_df = jdbc_read(
        df.sparkSession,
        warehouse,
        query=f"SELECT SUM(CAST(1 AS BIGINT)) AS loaded FROM {staging_table}",
    )
    require(
        (count_df.first()[0] or 0) == row_count,
        f"{staging_table} does not hold the {row_count} rows that were sent",
    )
    _swap_staging_table(df.sparkSession, warehouse, staging_table, table)
    return row_count


class LoadResult(NamedTuple):
    """Result of a table load: the row count on success, or the error from the last attempt."""

    table: str
    attempts: int
    rows: int | None = None
    error: str | None = None


def publish_tables(
    spark: SparkSession,
    folders: Mapping[str, str],
    facts: Collection[str],
    warehouse: Warehouse,
    attempts: int = 2,
) -> list[LoadResult]:
    """Load each folder into the ``fact`` or ``dim`` schema, replacing any existing table.

    Tables load concurrently. A failed load is retried and then reported, without stopping
    the others. Both schemas must exist, unless the database creates them automatically.
    """

    def load_with_retry(name: str) -> LoadResult:
        table = f"{'fact' if name in facts else 'dim'}.{name}"
        for attempt in range(1, attempts + 1):
            try:
                return LoadResult(
                    table,
                    attempt,
                    replace_table(read_table(spark, folders[name]), warehouse, table),
                )
            except (PySparkException, Py4JJavaError, DataCheckError) as error:
                failure = LoadResult(table, attempt, error=str(error))
        return failure

    return map_concurrently(spark, load_with_retry, folders, threads=3)
