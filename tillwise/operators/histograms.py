"""Equal-width histograms. Each bin includes its lower edge, and the last bin also includes its upper edge."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    sequence,
    size,
    try_divide,
    when,
)

from tillwise.operators.quantiles import Distribution


def histogram_fixed(distribution: Distribution, bins: int = 50) -> DataFrame:
    """Return ``bin``, ``lo``, ``hi`` and ``n`` for every bin, including empty bins. Empty input returns no rows.

    The bins span the range of the values. If all values are equal, the range is widened by 0.5 on each side.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    spark = distribution.counts.sparkSession
    start, end = distribution.quantiles([0, 1])
    if start is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    if start == end:
        start, end = start - 0.5, end + 0.5
    width = (end - start) / bins

    def bin_edge(index: Column) -> Column:
        return when(index == bins, end).otherwise(start + index * width)

    # Floating-point division can put a value near an edge in the wrong bin. For those few, fall back to counting edges.
    value = col("value")
    estimate = least(floor(try_divide(value - start, lit(width))), lit(bins - 1))
    edge_count = size(
        F.filter(
            sequence(lit(0), lit(bins - 1)), lambda index: bin_edge(index) <= value
        )
    )
    bin_index = when(
        (bin_edge(estimate) <= value) & (value < bin_edge(estimate + 1)), estimate
    ).otherwise(edge_count - 1)

    binned = distribution.counts.select(bin_index.cast("int").alias("bin"), "n")
    zero_counts = spark.range(bins).select(
        col("id").cast("int").alias("bin"), lit(0).alias("n")
    )
    bin_counts = (
        binned.unionByName(zero_counts).groupBy("bin").agg(F.sum("n").alias("n"))
    )
    return bin_counts.select(
        "bin",
        bin_edge(col("bin")).alias("lo"),
        bin_edge(col("bin") + 1).alias("hi"),
        "n",
    )


def histogram_auto(distribution: Distribution) -> DataFrame:
    """Compute ``histogram_fixed`` with a bin width estimated from the data.

    Uses the Freedman-Diaconis width, bounded below by half the square-root rule's width and above by Sturges' width.
    """
    min_value, q1, q3, max_value = distribution.quantiles([0, 0.25, 0.75, 1])
    if min_value == max_value:
        return histogram_fixed(distribution, 1)
    n, span = distribution.n, max_value - min_value
    width = min(
        max(2 * (q3 - q1) / n ** (1 / 3), span / (2 * math.sqrt(n))),
        span / (math.log2(n) + 1),
    )
    return histogram_fixed(distribution, math.ceil(span / width))
