"""Column helpers for null handling, validation and value transforms. Null and NaN both count as missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    log,
    nanvl,
    raise_error,
    struct,
)
from pyspark.sql.types import DoubleType, FloatType


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(column) if isinstance(column, str) else column


def known(number: Column | str) -> Column:
    """Cast to double and replace NaN with null so that aggregates and comparisons skip it."""
    return nanvl(as_column(number).cast("double"), lit(None).cast("double"))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Cast every floating-point column to double and replace NaN with null."""
    return df.withColumns(
        {name: known(name) for name in df.columns if _is_floating(df, name)}
    )


def is_missing(df: DataFrame, column: str) -> Column:
    """Check whether a column of any type is null or NaN."""
    return (known(column) if _is_floating(df, column) else col(column)).isNull()


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def fail_if_null(parsed: Column, original: Column | str, label: str) -> Column:
    """Return ``parsed``, or fail the job with the original value in the error message if it is null."""
    display_value = coalesce(as_column(original).cast("string"), lit("null"))
    return coalesce(
        parsed, raise_error(concat(lit(f"Unreadable {label}: "), display_value))
    )


def log_price(price: Column | str) -> Column:
    """Return the natural log of the price to reduce right skew, or null unless the price is positive."""
    return log(known(price))


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(number), lit(0))


def named_struct(**fields: Column | str | float | None) -> Column:
    """Build a struct from named columns and literals. Strings are treated as literals, not column names."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
