"""Clean, truncate and tokenise free text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column, fill_null

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
HTML_TAG = "<[^<]+?>"

# Matches a whole word of two or more ASCII word characters containing a digit. The pattern never
# backtracks, so it runs in linear time on very long notes.
_SERIAL_NUMBER = r"(?<!\w)(?=[A-Za-z_]*+\d)\w{2,}+"


def redact_serials(text: ColumnOrName) -> Column:
    """Remove serial numbers and similar identifiers, preserving standalone digits and whitespace."""
    return F.regexp_replace(as_column(text), _SERIAL_NUMBER, "")


def clean_notes(text: ColumnOrName) -> Column:
    """Remove serial numbers and normalise whitespace to produce a single line. Null becomes an empty string."""
    text = F.replace(redact_serials(fill_null(text, "")), F.lit("\N{NO-BREAK SPACE}"))
    text = F.regexp_replace(text, r"[\n\t]|&nbsp", " ")
    return F.trim(F.regexp_replace(text, r"\s{2,}", " "))


def strip_tags(text: ColumnOrName) -> Column:
    """Replace each HTML tag with a space."""
    return F.regexp_replace(as_column(text), HTML_TAG, " ")


def trim_white_space(text: ColumnOrName) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(as_column(text), F.lit(ASCII_WHITE_SPACE))


def truncate_text(text: ColumnOrName, max_length: int) -> Column:
    """Truncate to ``max_length`` code points. Shorter text is unchanged."""
    return F.substring(as_column(text), 1, max_length)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Extract all matches of ``pattern`` in order. Null text returns an empty array."""
    return F.regexp_extract_all(fill_null(text, ""), F.lit(pattern), 0)


def split_tokens(text: ColumnOrName) -> Column:
    """Tokenise on ASCII whitespace, preserving case and punctuation."""
    return matches(text, r"\S+")


def ascii_words(text: ColumnOrName) -> Column:
    """Extract ASCII alphanumeric tokens and lowercase them."""
    return split_tokens(
        F.lower(F.regexp_replace(as_column(text), "[^A-Za-z0-9]+", " "))
    )


def extract_code(
    text: ColumnOrName, pattern: str, known: ColumnOrName | None = None
) -> Column:
    """Return the ``known`` code if it is non-null, otherwise the first match of ``pattern`` in the text."""
    extracted_code = F.regexp_substr(as_column(text), F.lit(pattern))
    return (
        extracted_code
        if known is None
        else F.coalesce(as_column(known), extracted_code)
    )


def contains_any_flag(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return 1 if the text contains any keyword (case-sensitive), otherwise 0."""
    return fill_null(
        as_column(text).rlike("|".join(map(re.escape, keywords))), False
    ).cast("int")


def bool_text_to_int(text: ColumnOrName) -> Column:
    """Return 1 if the text is exactly ``true``, otherwise 0."""
    return as_column(text).eqNullSafe("true").cast("int")


def array_to_text(values: ColumnOrName, separator: str = ",") -> Column:
    """Join the non-null elements with ``separator``, returning null if the result is empty."""
    return F.nullif(
        F.concat_ws(separator, as_column(values).cast("array<string>")), F.lit("")
    )


def file_name(path: ColumnOrName) -> Column:
    return F.substring_index(as_column(path), "/", -1)
