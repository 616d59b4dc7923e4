"""Table-level and per-group profiling statistics."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    lit,
    posexplode,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from tillwise.functions.values import is_missing, known, nan_to_null, named_struct
from tillwise.operators.quantiles import cumulative_counts, quantile
from tillwise.operators.reshaping import aggregate_to_rows

QUARTILE_PERCENTS = (25, 50, 75)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, including IDs and codes."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _compute_column_stats(df: DataFrame) -> DataFrame:
    column_stats = (
        named_struct(
            column_name=name,
            data_type=data_type,
            n_rows=count("*"),
            n_cols=len(df.columns),
            n_missing=count_if(is_missing(df, name)),
        )
        for name, data_type in df.dtypes
    )
    return aggregate_to_rows(df, column_stats)


def table_shape(df: DataFrame) -> DataFrame:
    """Return each column's data type and the table's row and column counts, without reading column data."""
    shape_structs = (
        named_struct(
            column_name=name,
            data_type=data_type,
            n_rows=count("*"),
            n_cols=len(df.columns),
        )
        for name, data_type in df.dtypes
    )
    return aggregate_to_rows(df, shape_structs)


def count_nulls(df: DataFrame) -> DataFrame:
    """Count the missing values in each column."""
    return _compute_column_stats(df).select("column_name", "n_missing")


def describe_numeric(
    df: DataFrame, percents: Sequence[float] = QUARTILE_PERCENTS
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quantiles per non-empty numeric column.

    Quantile columns are named like ``q25`` and ``q99_9``, and the median is always included. All statistics derive
    from value counts computed in a single scan. Only one row per column is broadcast.
    """
    columns = numeric_columns(df)
    values = df.select(
        posexplode(array(*map(known, columns)).cast("array<double>")).alias(
            "place", "number"
        )
    )
    counts = cumulative_counts(values, col("number"), ["place"])
    value, n = col("value"), col("n")
    means = counts.groupBy("place").agg((F.sum(value * n) / F.sum(n)).alias("mean"))
    squared_deviations = F.sum(n * (value - col("mean")) ** 2)
    sum_of_squares = when(F.min(value) < F.max(value), squared_deviations).otherwise(
        0.0
    )
    summary = (
        counts.join(broadcast(means), "place")
        .groupBy("place")
        .agg(
            F.sum(n).alias("n"),
            F.max("mean").alias("mean"),
            sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *(
                quantile(percent / 100).alias(f"q{percent:g}".replace(".", "_"))
                for percent in sorted({*percents, 50})
            ),
            F.max(value).alias("max_value"),
        )
    )
    column_name = lit(columns).cast("array<string>")[col("place")]
    return summary.select(column_name.alias("column_name"), *summary.columns[1:])


def profile_table(
    df: DataFrame, percents: Sequence[float] = QUARTILE_PERCENTS
) -> DataFrame:
    """Return one row per column with the table shape, data type, missing count and any numeric statistics."""
    return _compute_column_stats(df).join(
        describe_numeric(df, percents).drop("n"), "column_name", "left"
    )


def date_range_aggs(column: str) -> list[Column]:
    """Return aggregate expressions for ``first_day``, ``last_day`` and the number of distinct days."""
    return [
        F.min(column).alias("first_day"),
        F.max(column).alias("last_day"),
        count_distinct(column).alias("n_days"),
    ]


def date_coverage(df: DataFrame, column: str) -> DataFrame:
    """Summarize a date column in a single row using ``date_range_aggs``."""
    return df.agg(*date_range_aggs(column))


def skewness(value: Column) -> Column:
    """Return an aggregate for bias-corrected skewness: null for fewer than three values, 0 if all are equal."""
    n = count(value).cast("double")
    adjusted = F.skewness(value) * sqrt(n * (n - 1)) / (n - 2)
    return when(n >= 3, when(F.min(value) == F.max(value), 0.0).otherwise(adjusted))


def sample_skewness(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the count ``n`` of non-missing values and their ``skewness``."""
    return df.agg(
        count(known(column)).alias("n"), skewness(known(column)).alias("skewness")
    )


def group_non_null_counts(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Group by non-null key and return every other column's non-missing count as ``n_NAME``, plus ``extra_aggs``."""
    counts = [count(name).alias(f"n_{name}") for name in df.columns if name != key]
    return (
        nan_to_null(df)
        .filter(col(key).isNotNull())
        .groupBy(key)
        .agg(*counts, *extra_aggs)
    )


def compute_group_means(df: DataFrame, key: str) -> DataFrame:
    """Compute row count ``n`` and numeric means ``mean_NAME`` per key (including null), ignoring missing values."""
    means = [
        avg(name).alias(f"mean_{name}") for name in numeric_columns(df) if name != key
    ]
    return nan_to_null(df).groupBy(key).agg(count("*").alias("n"), *means)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson correlation per column pair over its ``n`` complete rows; null if either column is constant."""
    pair_stats = []
    for col_a, col_b in combinations(columns, 2):
        both_present = known(col_a).isNotNull() & known(col_b).isNotNull()
        x = when(both_present, known(col_a))
        y = when(both_present, known(col_b))
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        corr = when(
            has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )
        pair_stats.append(
            named_struct(
                variable_a=col_a,
                variable_b=col_b,
                n=count_if(both_present),
                correlation=corr,
            )
        )
    return aggregate_to_rows(df, pair_stats)
