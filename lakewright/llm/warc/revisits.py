"""Resolve "not modified" revisit records to their original responses.

A 304 response has no body. The payload comes from the latest earlier full response for the same
URL, provided the cache validators match, and that response's headers are updated with those of
the 304 (RFC 9111, sections 3.2 and 4.3.4).

The as-of join runs on headers only and splits skewed URLs across partitions. Payloads are shuffled
once and joined only to resolved revisits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, fill_null
from lakewright.llm.warc.records import header, header_values
from lakewright.llm.warc.urls import canonical_url
from lakewright.operators.ordered import last_non_null, ordered_scan
from lakewright.operators.salting import salted_join
from lakewright.storage.scratch import stage, workspace

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
FIXED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-range",
)


def validators_match(stored: Column, received: Column) -> Column:
    """Return whether a 304's validators match the stored response, or null if they have none in common.

    ETag takes precedence when both have one: a strong tag must be equal, and a weak one may also
    match its strong form. Otherwise Last-Modified is compared. If neither has any validator, they match.
    """
    old_etag = header(stored, "etag")
    new_etag = header(received, "etag")
    old_date = header(stored, "last-modified")
    new_date = header(received, "last-modified")
    etag_matches = (new_etag == old_etag) | (
        new_etag == F.concat(F.lit("W/"), old_etag)
    )
    no_validators = F.coalesce(old_etag, new_etag, old_date, new_date).isNull()
    return F.coalesce(etag_matches, new_date == old_date, F.when(no_validators, True))


def merge_headers(stored: Column, received: Column) -> Column:
    """Return the stored headers that a 304 does not override, followed by the 304's permitted updates."""
    stored, received = F.coalesce(stored, F.array()), F.coalesce(received, F.array())
    hop_by_hop_names = F.split(
        F.lower(F.array_join(header_values(received, "connection"), ",")), r"\s*,\s*"
    )
    received_names = F.transform(received, lambda field: F.lower(field["name"]))
    updated_names = F.array_except(
        received_names, F.concat(F.lit(list(FIXED_HEADERS)), hop_by_hop_names)
    )

    def merge(names: Column) -> Column:
        def is_updated(field: Column) -> Column:
            return fill_null(F.array_contains(names, F.lower(field["name"])), False)

        return F.concat(
            F.filter(stored, lambda field: ~is_updated(field)),
            F.filter(received, is_updated),
        )

    # Bind the names to a lambda argument so they are evaluated once per row rather than once per header.
    return F.transform(F.array(updated_names), merge)[0]


def _with_source_responses(captures: DataFrame) -> DataFrame:
    """Match each revisit to the latest earlier full response and compare their validators."""
    has_url_and_date = all_not_null("canonical_url", "warc_date")
    response = F.when(
        F.col("is_response") & has_url_and_date,
        F.struct("key", "record_id", "warc_date", "http_headers"),
    )
    # Sort revisits first on timestamp ties, so they only match strictly earlier responses.
    order_by = ["warc_date", "is_response", "record_id", "key"]
    revisits = ordered_scan(
        captures, ["canonical_url"], order_by, {"source": last_non_null(response)}
    )

    stored = F.col("source.http_headers")
    received = F.col("http_headers")
    resolution = (
        F.when(F.col("source").isNull(), "no_response")
        .when(F.col("agree"), "resolved")
        .when(~F.col("agree"), "validator_mismatch")
        .otherwise("no_common_validator")
    )
    revisits = revisits.filter(~F.col("is_response")).withColumn(
        "agree", validators_match(stored, received)
    )
    return revisits.select(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        resolution.alias("resolution"),
        F.col("source.record_id").alias("source_record_id"),
        F.col("source.warc_date").alias("source_date"),
        F.when(resolution == "resolved", merge_headers(stored, received)).alias(
            "http_headers"
        ),
        F.when(resolution == "resolved", F.col("source.key")).alias("key"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the ``parse_warc`` schema.

    The output has the revisit's ``record_id``, ``target_uri``, ``canonical_url`` and ``warc_date``; the
    ``resolution``; ``source_record_id`` and ``source_date`` of the latest strictly earlier full
    response (status 200, not truncated); and, when the resolution is ``resolved``, the merged
    ``http_headers`` and the ``payload``. The other resolutions are ``no_response``,
    ``validator_mismatch`` and ``no_common_validator``. There is no fallback to an older response.

    Timestamp ties between responses are broken by the greatest record id. Records without a valid
    URL or date never match. Null headers are treated as empty, and null payloads are preserved.
    Duplicate revisits produce duplicate rows, while responses are deduplicated. Other columns and
    record types are ignored, and empty input returns no rows.
    """
    is_response = (
        (F.col("warc_type") == "response")
        & (F.col("http_status") == 200)
        & ~fill_null("truncated", False)
    )
    not_modified = F.col("profile").endswith("/server-not-modified") | (
        F.col("http_status") == 304
    )
    is_revisit = (F.col("warc_type") == "revisit") & not_modified
    join_key = F.struct(
        F.xxhash64("record_id", "target_uri", "warc_date").alias("capture"),
        F.xxhash64("payload").alias("content"),
    ).alias("key")

    with workspace(records.sparkSession, "revisits") as stage_temp:
        captures = records.filter(is_response | is_revisit).select(
            join_key,
            "record_id",
            "target_uri",
            canonical_url("target_uri").alias("canonical_url"),
            "warc_date",
            (F.col("warc_type") == "response").alias("is_response"),
            "http_headers",
        )
        captures = stage_temp(captures)
        num_responses, num_keys = (
            captures.filter("is_response")
            .agg(F.count("*"), F.count_distinct("key"))
            .first()
        )
        revisits = stage(_with_source_responses(captures), "revisits")

    payloads = records.filter(is_response).select(join_key, "payload")
    payloads = (
        payloads if num_responses == num_keys else payloads.dropDuplicates(["key"])
    )
    return salted_join(
        revisits, payloads, ["key"], "left", scatter_by=["record_id", "warc_date"]
    ).drop("key")
