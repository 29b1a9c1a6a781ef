"""Vector arithmetic on numeric array columns."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    forall,
    lit,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

# Spark disables whole-stage codegen for aggregates with more than 100 fields.
MAX_UNROLLED_DIMENSIONS = 96


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str, p: int = 2) -> Column:
    """Compute the L1 norm (``p = 1``) or the L2 norm (``p = 2``)."""
    if p == 1:
        return aggregate(vector, lit(0.0), lambda acc, x: acc + F.abs(x))
    if p == 2:
        return aggregate(
            vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x, sqrt
        )
    raise ValueError(f"p must be 1 or 2, not {p!r}")


def normalise(vector: Column | str, p: int = 2) -> Column:
    """Divide the vector by its p-norm. A zero vector stays zero."""

    def divide_by_norm(vector_norm: Column) -> Column:
        return transform(
            vector, lambda x: when(vector_norm > 0, x / vector_norm).otherwise(0.0)
        )

    # Wrap the norm in a single-element array so it is computed once per row instead of once per component.
    return transform(array(norm(vector, p)), divide_by_norm)[0]


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance."""
    return norm(zip_with(left, right, lambda a, b: a - b))


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether the array is non-empty and contains only finite numbers."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce((size(vector) > 0) & all_finite, lit(False))


def vector_mean(column: str, dimensions: int) -> Column:
    """Return an aggregate expression for the element-wise mean of non-null vectors.

    Short vectors use one sum per component and a shared count. An ``avg`` per component would double the
    aggregation buffer.
    """
    if dimensions > MAX_UNROLLED_DIMENSIONS:
        return vector_to_array(
            Summarizer.mean(array_to_vector(col(f"`{column}`").cast("array<double>")))
        )
    mean_exprs = (
        f"try_divide(sum(get(`{column}`, {i})), count(*))" for i in range(dimensions)
    )
    return expr(f"array({', '.join(mean_exprs)})")
