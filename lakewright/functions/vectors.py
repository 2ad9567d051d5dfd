"""Double-precision vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column, is_finite, fill_null


def is_vector(values: ColumnOrName, size: int | None = None) -> Column:
    """Return whether the array has ``size`` elements (at least one if ``size`` is omitted), all finite."""
    values = as_column(values)
    has_valid_size = (
        F.array_size(values) > 0 if size is None else F.array_size(values) == size
    )
    return fill_null(has_valid_size & F.forall(values, is_finite), False)


def vector_or_null(values: ColumnOrName, size: int | None = None) -> Column:
    """Return the array if it passes :func:`is_vector`, otherwise null."""
    return F.when(is_vector(values, size), as_column(values))


def is_nonzero(vector: ColumnOrName) -> Column:
    """Return whether any element is nonzero."""
    vector = as_column(vector)
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def array_sum(values: ColumnOrName) -> Column:
    return F.aggregate(as_column(values), F.lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return array_sum(
        F.zip_with(as_column(left), as_column(right), lambda a, b: a.cast("double") * b)
    )


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the cosine similarity of two vectors: 0 if either is all zeros, null if either is null."""
    left, right = as_column(left), as_column(right)
    similarity = fill_null(
        F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right))), 0.0
    )
    return F.when(
        left.isNotNull() & right.isNotNull(),
        F.greatest(F.least(similarity, F.lit(1.0)), F.lit(-1.0)),
    )


def l2_normalise(vector: ColumnOrName) -> Column:
    """Scale the vector to unit L2 norm. A zero vector is unchanged."""
    vector = as_column(vector).cast("array<double>")
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda squared_norm: F.transform(
            vector, lambda x: fill_null(F.try_divide(x, F.sqrt(squared_norm)), 0.0)
        ),
    )


def mean_pool(vectors: ColumnOrName, mask: ColumnOrName | None = None) -> Column:
    """Return the element-wise mean of an array of vectors, optionally limited to positions where ``mask`` is set."""
    vectors = as_column(vectors).cast("array<array<double>>")
    if mask is not None:
        vectors = F.filter(
            vectors, lambda _, index: F.get(as_column(mask), index).cast("boolean")
        )
    return F.aggregate(
        vectors,
        F.lit(None).cast("array<double>"),
        lambda acc, vector: F.coalesce(
            F.zip_with(acc, vector, lambda a, b: a + b), vector
        ),
        lambda acc: F.transform(acc, lambda x: x / F.array_size(vectors)),
    )


def truncate_vector(vector: ColumnOrName, size: int) -> Column:
    """Return the first ``size`` elements without renormalising."""
    return F.slice(as_column(vector), 1, size)


def argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the maximum element, or the lowest such index on ties."""
    values = as_column(values)
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
