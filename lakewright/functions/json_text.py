"""Validate, parse and format JSON string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakewright.functions.columns import ColumnOrName, as_column, fill_null

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OR_SPACE = r'("(?:[^"\\]++|\\.)*+")|\s++'
_OUTER_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def is_json(text: ColumnOrName) -> Column:
    """Check whether the entire string is valid JSON.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the string is
    embedded before a sentinel field, which the parser reaches only if there is no trailing content. It is
    parsed both as a field value and as an array element, because no trailing content is valid in both.
    """

    def reaches_sentinel(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"text":{prefix}'),
            as_column(text),
            F.lit(f'{suffix},"reached":true}}'),
        )
        return fill_null(
            F.from_json(wrapped, "reached boolean", _STRICT_JSON_OPTIONS)["reached"],
            False,
        )

    return reaches_sentinel("", "") & reaches_sentinel("[", "]")


def is_json_array(text: ColumnOrName) -> Column:
    return fill_null(as_column(text).rlike(r"\A\s*\["), False) & is_json(text)


def is_json_object(text: ColumnOrName) -> Column:
    return fill_null(as_column(text).rlike(r"\A\s*\{"), False) & is_json(text)


def parse_json_array(text: ColumnOrName, element_type: str) -> Column:
    """Parse a JSON array, returning null for any other input."""
    return F.when(
        is_json_array(text),
        F.from_json(as_column(text), f"array<{element_type}>", _STRICT_JSON_OPTIONS),
    )


def parse_json_object(text: ColumnOrName, schema: DataType | str) -> Column:
    """Parse a JSON object, returning null for any other input, including truncated objects."""
    return F.when(
        is_json_object(text), F.from_json(as_column(text), schema, _STRICT_JSON_OPTIONS)
    )


def dump_json(value: ColumnOrName) -> Column:
    """Serialise to compact JSON, preserving null fields."""
    return F.to_json(as_column(value), {"ignoreNullFields": "false"})


def compact_json(text: ColumnOrName) -> Column:
    """Minify valid JSON by removing whitespace outside string literals."""
    return F.regexp_replace(as_column(text), _STRING_OR_SPACE, "$1")


def concat_json_arrays(json_arrays: ColumnOrName) -> Column:
    """Concatenate a list of valid JSON arrays into one compact array, regardless of element type."""
    contents = F.transform(
        as_column(json_arrays),
        lambda text: F.regexp_replace(compact_json(text), r"\A\[|\]\z", ""),
    )
    return F.concat(
        F.lit("["), F.array_join(F.array_remove(contents, ""), ","), F.lit("]")
    )


def _object_as_pairs(item: Column) -> Column:
    fields = F.map_entries(parse_json_object(item, "map<string,string>"))
    pairs = F.transform(
        fields,
        lambda field: F.concat(
            field["key"], F.lit(": "), fill_null(field["value"], "null")
        ),
    )
    return F.coalesce(F.array_join(pairs, " "), item)


def json_items_to_text(items: ColumnOrName, filler: str) -> Column:
    """Flatten an array of plain-text lines and JSON objects into one string of ``key: value`` pairs.

    Null and ``filler`` elements are skipped. Returns ``filler`` if no elements remain.
    """
    items = as_column(items)
    text = F.array_join(
        F.transform(F.filter(items, lambda item: item != filler), _object_as_pairs), " "
    )
    has_content = F.exists(items, lambda item: item != filler)
    return F.when(has_content, F.regexp_replace(text, _OUTER_SPACE, "")).when(
        items.isNotNull(), filler
    )
