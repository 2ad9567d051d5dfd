"""Process downloaded JSON pages of work item revisions, named ``<item>_<skip>_<fetch>.json``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, as_column
from lakewright.functions.text import file_name
from lakewright.functions.times import parse_iso
from lakewright.operators.aggregates import latest_per_key
from lakewright.operators.partitioning import spread
from lakewright.operators.reshape import flatten_json, strip_html, tidy_columns
from lakewright.session import run_concurrently
from lakewright.sources.files import read_files, filter_stored_files
from lakewright.sources.json_files import discover_json_schema, parse_documents
from lakewright.sources.scans import load_table
from lakewright.storage.published import publish
from lakewright.storage.scratch import materialize, scratch_folder

PAGE_SIZE = 200

# Nested metadata fields used only by the work item tracker.
TECHNICAL_COLUMNS = r"\.(id|url|href|imageUrl|descriptor)$"

_KNOWN_FIELDS_SCHEMA = """
    id long,
    rev int,
    fields struct<
        `System.Title`: string,
        `System.State`: string,
        `System.ChangedDate`: string,
        `System.AssignedTo`: struct<displayName: string>,
        `System.Description`: string>
"""
_PAGE_NAME_PATTERN = r"\A(\d+)_(\d+)_\d+\.json\z"


def _parse_pages(files: DataFrame) -> DataFrame:
    """Parse each page's ``entries`` as an array of JSON strings; null if the page is invalid or has no array."""
    documents = parse_documents(files, "value array<string>")
    return documents.select(
        "file_path", "last_modified", F.col("document.value").alias("entries")
    )


def flatten_pages(
    files: DataFrame,
    output: str,
    keep: Collection[str] | None = None,
    drop: Collection[str] = (),
) -> DataFrame:
    """Write and return flattened ``revisions`` with HTML stripped, deduplicated on (id, rev) by latest page.

    Every field found in any page becomes a column with a dotted name; ``keep`` and ``drop``
    filter these columns. Pages that cannot be parsed are listed in ``unreadable_pages``.
    """
    pages = materialize(_parse_pages(spread(files)))
    entries = pages.select(
        "file_path", "last_modified", F.explode("entries").alias("entry")
    )
    schema, _ = run_concurrently(
        files.sparkSession,
        lambda: discover_json_schema(entries, "entry", _KNOWN_FIELDS_SCHEMA),
        lambda: publish(
            pages.filter(F.col("entries").isNull()).drop("entries"),
            f"{output}/unreadable_pages",
        ),
    )
    parsed = entries.withColumn("entry", F.from_json("entry", schema)).select(
        "*", "entry.id", "entry.rev"
    )
    latest = latest_per_key(
        parsed.filter(all_not_null("id", "rev")),
        ["id", "rev"],
        ["last_modified", "file_path"],
    )
    flattened = tidy_columns(
        flatten_json(latest.select("entry.*")), "fields.", TECHNICAL_COLUMNS, keep, drop
    )
    return publish(strip_html(materialize(flattened)), f"{output}/revisions")


def flatten_page_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    keep: Collection[str] | None = None,
    drop: Collection[str] = (),
) -> DataFrame:
    """Run :func:`flatten_pages` on the JSON files under ``folder``, recursively."""
    return flatten_pages(read_files(spark, folder, "*.json"), output, keep, drop)


def find_incomplete_items(files: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return items whose highest-offset page is full, with the next offset and the number of pages downloaded."""
    item_id, skip = (
        F.regexp_extract(file_name("file_path"), _PAGE_NAME_PATTERN, group).try_cast(
            "long"
        )
        for group in (1, 2)
    )
    pages = _parse_pages(files).withColumns(
        {"item_id": item_id, "skip": skip, "size": F.array_size("entries")}
    )
    latest_pages = (
        pages.filter(all_not_null("item_id", "skip"))
        .groupBy("item_id", "skip")
        .agg(
            F.max_by(
                "size",
                F.when(all_not_null("size"), F.struct("last_modified", "file_path")),
            ).alias("size")
        )
    )
    items = (
        latest_pages.dropna()
        .groupBy("item_id")
        .agg(
            F.max_by("size", "skip").alias("size"),
            F.max("skip").alias("skip"),
            F.count("*").alias("pages_held"),
        )
    )
    next_offset = (F.col("skip") + page_size).cast("int").alias("next_skip")
    return items.filter(F.col("size") == page_size).select(
        "item_id", next_offset, "pages_held"
    )


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_stored_files(
        load_table(spark, data_dir, "lake_files"), "raw/workitems/", ".json"
    )


def workitem_revisions_flatten(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one flattened row per work item revision, so reports do not have to parse the raw pages."""
    revisions = flatten_pages(
        _load_pages(spark, data_dir), output or scratch_folder(spark, "workitems")
    )
    return revisions.select(
        F.col("id").alias("item_id"),
        "rev",
        as_column("System.Title").alias("title"),
        as_column("System.State").alias("item_state"),
        parse_iso("System.ChangedDate").alias("changed_at"),
        as_column("System.AssignedTo.displayName").alias("assigned_to"),
        as_column("System.Description").alias("description"),
    )


def workitem_next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work items whose download stopped at a full page, with the offset for resuming pagination."""
    return find_incomplete_items(_load_pages(spark, data_dir))
