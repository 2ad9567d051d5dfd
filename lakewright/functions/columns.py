"""General-purpose helpers for column name quoting, null handling, safe arithmetic and labels."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Sentinel string that source systems use for null.
MISSING = "<missing>"


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, slashes and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Resolve a string as an exact top-level column name, or return a Column unchanged."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value


def as_columns(values: Iterable[ColumnOrName]) -> list[Column]:
    return [as_column(value) for value in values]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Derive a temporary column name from ``base_name`` that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def all_not_null(*values: ColumnOrName) -> Column:
    """Check whether all values are non-null."""
    return all_of(column.isNotNull() for column in as_columns(values))


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace null with ``default``, which may be a literal or an expression."""
    return F.coalesce(as_column(value), F.lit(default))


def number(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None).cast("double"))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return fill_null(F.abs(as_column(value).cast("double")) < float("inf"), False)


def fill_non_finite(value: ColumnOrName, default: object) -> Column:
    """Cast to double and replace null, NaN and infinite values with ``default``."""
    return F.when(is_finite(value), as_column(value).cast("double")).otherwise(default)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 for null inputs or division by zero."""
    return fill_null(F.try_divide(as_column(numerator), as_column(denominator)), 0.0)


def map_values(value: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up values in a small mapping. Unmapped values become null."""
    cases = [F.when(as_column(value) == key, result) for key, result in mapping.items()]
    return F.coalesce(*cases, F.lit(None))


def bucket_label(
    value: ColumnOrName,
    thresholds: Sequence[tuple[float, str]],
    default: str | None = None,
) -> Column:
    """Return the label of the first threshold that the value meets or exceeds, or ``default`` if there is none."""
    cases = [
        F.when(as_column(value) >= threshold, label) for threshold, label in thresholds
    ]
    return F.coalesce(*cases, F.lit(default).cast("string"))


def log1p_label(value: ColumnOrName) -> Column:
    """Apply ln(1 + value) to a long-tailed label, treating null and negative values as 0."""
    return F.log1p(F.greatest(as_column(value), F.lit(0)))


def expm1_label(label: ColumnOrName) -> Column:
    """Invert :func:`log1p_label` to restore the original scale."""
    return F.expm1(as_column(label))
