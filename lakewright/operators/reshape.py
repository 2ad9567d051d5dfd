"""DataFrame reshaping: flattening, column cleanup, filtering, schema evolution and unions."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from lakewright.functions.columns import all_of, all_not_null, as_column
from lakewright.functions.text import strip_tags
from lakewright.operators.checks import require
from lakewright.operators.profiling import text_columns


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, missing columns are filled with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=allow_missing), dfs
    )


def filter_rows(
    df: DataFrame,
    not_null: Sequence[str] = (),
    contains: Mapping[str, str] | None = None,
    equals: Mapping[str, object] | None = None,
    isin: Mapping[str, Collection[object]] | None = None,
) -> DataFrame:
    """Return the rows that meet all the given conditions, each keyed by column name."""
    conditions = [
        as_column(name).contains(substring)
        for name, substring in (contains or {}).items()
    ]
    conditions += [as_column(name) == value for name, value in (equals or {}).items()]
    conditions += [
        as_column(name).isin(list(values)) for name, values in (isin or {}).items()
    ]
    return df.filter(all_not_null(*not_null) & all_of(conditions))


def flatten_json(
    df: DataFrame, explode: Collection[str] = (), separator: str = "."
) -> DataFrame:
    """Flatten nested structs into columns with dotted names. Arrays named in ``explode`` are exploded into rows."""
    while True:
        columns, is_flat = [], True
        for field in df.schema:
            column = as_column(field.name)
            if isinstance(field.dataType, StructType):
                columns += [
                    column[name].alias(field.name + separator + name)
                    for name in field.dataType.names
                ]
                is_flat = False
            elif isinstance(field.dataType, ArrayType) and field.name in explode:
                columns.append(F.explode_outer(column).alias(field.name))
                is_flat = False
            else:
                columns.append(column)
        if is_flat:
            return df
        df = df.select(*columns)


def tidy_columns(
    df: DataFrame,
    strip_prefix: str = "",
    drop_pattern: str | None = None,
    keep: Collection[str] | None = None,
    drop: Collection[str] = (),
) -> DataFrame:
    """Remove a prefix from the column names, then select columns by their new names."""

    def should_keep(name: str) -> bool:
        matches_drop_pattern = drop_pattern is not None and re.search(
            drop_pattern, name
        )
        return (
            not matches_drop_pattern
            and name not in drop
            and (keep is None or name in keep)
        )

    rename_map = {name: name.removeprefix(strip_prefix) for name in df.columns}
    return df.select(
        *[
            as_column(old).alias(new)
            for old, new in rename_map.items()
            if should_keep(new)
        ]
    )


def strip_html(df: DataFrame, html_marker: str = "<span") -> DataFrame:
    """Strip HTML tags from string columns in which any row contains ``html_marker``.

    The marker check protects plain-text columns, where "a < b > c" would be mistaken for a tag.
    """
    string_cols = text_columns(df)
    if not string_cols:
        return df
    markup_flags = df.agg(
        *[F.bool_or(as_column(name).contains(html_marker)) for name in string_cols]
    ).first()
    return df.withColumns(
        {
            name: strip_tags(name)
            for name, has_markup in zip(string_cols, markup_flags)
            if has_markup
        }
    )


class SchemaDrift(NamedTuple):
    """Source fields that are missing from the target schema or have a different type there."""

    added: list[StructField]
    retyped: list[StructField]


def detect_schema_drift(
    source_schema: StructType, target_schema: StructType
) -> SchemaDrift:
    """Compare two schemas by column name, ignoring case as Spark does."""
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in target_schema
    }
    common_fields = [
        field for field in source_schema if field.name.lower() in target_types
    ]
    return SchemaDrift(
        added=[
            field for field in source_schema if field.name.lower() not in target_types
        ],
        retyped=[
            field
            for field in common_fields
            if target_types[field.name.lower()] != field.dataType.simpleString()
        ],
    )


def evolve_schema(target_df: DataFrame, source_schema: StructType) -> DataFrame:
    """Add new source columns as typed nulls. Type changes raise an error instead of being cast silently."""
    drift = detect_schema_drift(source_schema, target_df.schema)
    require(
        not drift.retyped,
        f"columns changed their type: {[field.simpleString() for field in drift.retyped]}",
    )
    return target_df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in drift.added}
    )
