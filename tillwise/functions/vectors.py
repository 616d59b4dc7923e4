"""Vector arithmetic on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    expr,
    lit,
    sqrt,
    try_divide,
    zip_with,
)


def array_sum(numbers: Column | str) -> Column:
    """Sum the array elements, returning 0 for an empty array."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def dot(left: str, right: str, dimensions: int) -> Column:
    """Compute the dot product, unrolled because Spark generates code for arithmetic but interprets ``aggregate``."""
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(dimensions)))


def l2_normalize(vector: str, dimensions: int) -> Column:
    """Scale a vector to unit length. The zero vector has no direction, so it maps to the uniform unit vector."""
    norms = array_repeat(sqrt(dot(vector, vector, dimensions)), dimensions)
    return zip_with(
        vector,
        norms,
        lambda x, norm: coalesce(try_divide(x, norm), lit(dimensions**-0.5)),
    )
