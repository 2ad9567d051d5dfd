"""Ingest and export CSV files exchanged with external systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.checks import require
from lakewright.sources.csv_files import (
    parse_csv_records,
    decompress_files,
    typed_field,
)
from lakewright.sources.files import read_files, filter_stored_files
from lakewright.sources.scans import load_table, scan_csv
from lakewright.storage.published import publish
from lakewright.storage.scratch import scratch_folder
from lakewright.storage.tables import VersionedFolder

POWER_COLUMNS = {"rack": "string", "watts": "int"}


def load_csv_files(
    files: DataFrame, column_types: Mapping[str, str], output: str
) -> DataFrame:
    """Publish the records of plain or gzip-compressed CSV files as one table with the given ``column_types``.

    Columns are resolved by name from each file's header. Empty, missing or uncastable values become
    null and the row is retained. A file that cannot be fully decompressed produces no rows.
    """
    columns = [
        typed_field(name, data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    return publish(
        parse_csv_records(decompress_files(files)).select(
            F.col("file_path").alias("source_file"), *columns
        ),
        output,
    )


def load_csv_folder(
    spark: SparkSession, folder: str, column_types: Mapping[str, str], output: str
) -> DataFrame:
    """Run :func:`load_csv_files` on the ``.csv`` and ``.csv.gz`` files under ``folder``, recursively."""
    return load_csv_files(
        read_files(spark, folder, "*.{csv,csv.gz}"), column_types, output
    )


def csv_export_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the compressed rack power exports from all sites into one typed table."""
    exports = filter_stored_files(
        load_table(spark, data_dir, "lake_files"), "raw/exports/", ".csv.gz"
    )
    return load_csv_files(
        exports, POWER_COLUMNS, output or scratch_folder(spark, "rack-power")
    )


def usage_csv_handover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each feature's daily peak and user count as compressed CSV for its vendor, and read the result back.

    The export is committed only if reading it with the report schema gives the same row count and checksum.
    """

    def compute_checksum(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first())

    daily_usage = load_table(spark, data_dir, "license_usage").groupBy(
        "feature_name", "usage_date"
    )
    report = daily_usage.agg(
        F.max("feature_peak").alias("peak"), F.count_distinct("user_id").alias("users")
    )
    with VersionedFolder(
        spark, output or scratch_folder(spark, "usage-export")
    ).new_version() as folder:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        report.write.csv(
            folder, header=True, escape='"', compression="gzip", **whitespace_options
        )
        exported = scan_csv(spark, folder, report.schema, multi_line=True)
        require(
            compute_checksum(exported) == compute_checksum(report),
            f"the files in {folder} do not read back as written",
        )
    return exported
