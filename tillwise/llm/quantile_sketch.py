"""Mergeable quantile sketches of non-negative values, stored as counts in logarithmic buckets.

This is DDSketch (Masson, Rim and Lee, 2019) represented as rows: ``(keys, bucket, n)``. Merging sums the bucket counts,
so a sketch is independent of input partitioning, and stored sketches can be updated incrementally. Values from 1e-9 to
1e9 need about 2,000 buckets regardless of row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Low enough that the bucket's representative value underflows to exactly zero.
_ZERO_BUCKET = -(2**20)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of ``value_col`` per group, ignoring nulls."""
    value = col(value_col)
    bucket = when(
        value > 0, ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total count ``n`` and one quantile column per entry in ``probabilities``.

    Each quantile estimates the smallest value with at least the given fraction of values at or below it.
    """
    sketch_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("n").over(sketch_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(sketch_window)
    bucket_value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (1 + _BUCKET_GROWTH_FACTOR)
    )
    quantile_cols = (
        F.min(when(col("covered") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    )
    return (
        sketches.withColumn("covered", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *quantile_cols)
    )
