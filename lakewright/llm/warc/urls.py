"""Canonicalise URLs so that different URLs for the same page compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column

# Query parameters that identify the traffic source and do not affect page content.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z_]+|gclid|fbclid|msclkid)(=|$)"
# Captures the scheme, host (with port), path and query of a URL.
_URL_PATTERN = (
    r"(?is)^\s*(https?)://(?:[^/?#]*@)?([^/?#\s]+)([^?#]*?)(?:\?([^#]*?))?\s*(?:#.*)?$"
)
# Hex codes of the unreserved characters (letters, digits, "-", ".", "_" and "~"), which are safe to decode.
_UNRESERVED = r"^(4[1-9A-F]|5[0-9AF]|6[1-9A-F]|7[0-9AE]|3[0-9]|2[DE])$"


def _normalise_percent_escapes(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalise_escape(part: Column, index: Column) -> Column:
        code = F.upper(F.left(part, F.lit(2)))
        rest = F.substr(part, F.lit(3))
        return (
            F.when(index == 0, part)
            .when(code.rlike(_UNRESERVED), F.concat(F.unhex(code).cast("string"), rest))
            .otherwise(
                F.concat(
                    F.lit("%"),
                    F.when(code.rlike("^[0-9A-F]{2}$"), F.concat(code, rest)).otherwise(
                        part
                    ),
                )
            )
        )

    return F.array_join(F.transform(F.split(text, "%"), normalise_escape), "")


def _normalise_path(path: Column) -> Column:
    """Remove empty and ``.`` path segments and resolve ``..`` segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment.isin("", "."), acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    return F.array_join(
        F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), apply_segment),
        "/",
    )


def canonical_url(url: ColumnOrName) -> Column:
    """Return the canonical ``host/path?query`` form of an HTTP or HTTPS URL, or null for anything else.

    Strips the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking parameters.
    Lowercases the host, resolves dot segments, decodes unreserved characters and sorts query parameters.
    """
    scheme, host, path, query = (
        F.regexp_extract(as_column(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    strip_pattern = F.when(F.lower(scheme) == "https", r"^www\.|\.?(:443)?$").otherwise(
        r"^www\.|\.?(:80)?$"
    )
    netloc = F.nullif(
        F.regexp_replace(F.lower(host), strip_pattern, F.lit("")), F.lit("")
    )
    pairs = F.split(_normalise_percent_escapes(query), "&")
    parameters = F.filter(
        pairs, lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER)
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(
        netloc,
        F.lit("/"),
        F.concat_ws(
            "?", _normalise_path(_normalise_percent_escapes(path)), sorted_query
        ),
    )
