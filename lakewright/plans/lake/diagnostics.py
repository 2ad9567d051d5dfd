"""Parse diagnostic zip archives uploaded by machines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.reshape import union_all
from lakewright.sources.archives import (
    ExtractionResult,
    read_zip_member,
    list_zip_entries,
)
from lakewright.sources.csv_files import csv_field, typed_field
from lakewright.sources.files import read_files, filter_stored_files
from lakewright.sources.scans import load_table

SERVER_INFO = "srv_info.csv"
ERROR_REPORT = "diag/error_report.json"

_ERROR_REPORT_SCHEMA = """
    serial string,
    errors array<struct<code: int, severity: string, location: struct<component: string, slot: int>>>
"""


def list_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the entries of every archive under ``folder``, recursively."""
    return list_zip_entries(read_files(spark, folder, "*.zip"))


def extract_from_folder(
    spark: SparkSession,
    folder: str,
    member: str,
    member_format: str,
    schema: str | None = None,
) -> ExtractionResult:
    """Extract one ``csv``, ``json`` or ``text`` member from every archive under ``folder``, recursively."""
    return read_zip_member(
        read_files(spark, folder, "*.zip"), member, member_format, schema
    )


def extract_server_info(archives: DataFrame) -> ExtractionResult:
    """Extract the parts list from each archive, with one row per CSV line."""
    records, failures = read_zip_member(archives, SERVER_INFO, "csv")
    server_info = records.select(
        "file_path",
        "line_number",
        csv_field("serial").alias("serial_number"),
        csv_field("component").alias("component"),
        typed_field("slot", "int").alias("slot"),
        csv_field("firmware").alias("firmware"),
    )
    return ExtractionResult(server_info, failures)


def extract_error_reports(archives: DataFrame) -> ExtractionResult:
    """Extract the error report from each archive, with one row per error."""
    reports, failures = read_zip_member(
        archives, ERROR_REPORT, "json", _ERROR_REPORT_SCHEMA
    )
    errors = reports.select(
        "file_path",
        F.col("document.serial").alias("serial_number"),
        F.posexplode_outer("document.errors"),
    )
    flattened = errors.filter(F.col("pos").isNotNull()).select(
        "file_path",
        (F.col("pos") + 1).alias("error_number"),
        "serial_number",
        "col.code",
        "col.severity",
        "col.location.*",
    )
    return ExtractionResult(flattened, failures)


def _load_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_stored_files(load_table(spark, data_dir, "lake_files"), suffix=".zip")


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every stored archive. Corrupt and empty archives are flagged by their status."""
    return list_zip_entries(_load_archives(spark, data_dir))


def archive_server_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the parts lists of all diagnostic archives into one table that includes the source archive path.

    :func:`archive_failures` lists the archives that produced no rows.
    """
    return extract_server_info(_load_archives(spark, data_dir)).rows


def archive_error_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened error records from all diagnostic archives.

    :func:`archive_failures` lists the archives whose report could not be read.
    """
    return extract_error_reports(_load_archives(spark, data_dir)).rows


def archive_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archives with an unreadable parts list or error report, and the reason, so they can be requested again."""
    archives = _load_archives(spark, data_dir)
    results = {
        SERVER_INFO: extract_server_info(archives),
        ERROR_REPORT: extract_error_reports(archives),
    }
    return union_all(
        result.failures.withColumn("member_name", F.lit(member))
        for member, result in results.items()
    )
