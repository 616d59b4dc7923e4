"""Scalable exact quantiles.

Spark's ``percentile`` collects every distinct value in one task. This module pre-aggregates values into counts to
reduce shuffle size, then computes cumulative counts over sorted ranges. A quantile is then an ordinary aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, try_divide

from tillwise.functions.values import known, named_struct, total
from tillwise.operators.joins import join_lookup
from tillwise.operators.ordering import with_running_totals
from tillwise.operators.reshaping import aggregate_to_rows


def cumulative_counts(
    df: DataFrame, value: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return count ``n``, inclusive running count ``upto`` and total ``total_upto`` per group and non-null value."""
    counts = (
        df.groupBy(*by, value.alias("value"))
        .agg(count("*").alias("n"))
        .filter(col("value").isNotNull())
    )
    return with_running_totals(counts, by, ["value"], {"upto": "n"})


def nth_smallest(position_sql: str) -> Column:
    """Return an aggregate over ``cumulative_counts`` for the value at a zero-based position given in SQL."""
    return expr(f"min(if(upto > {position_sql}, value, NULL))")


def quantile(prob: float) -> Column:
    """Return an aggregate over ``cumulative_counts`` that interpolates the value at position ``prob * (n - 1)``."""
    if not 0 <= prob <= 1:
        raise ValueError(f"A probability lies between 0 and 1, unlike {prob}")
    position_sql = f"(total_upto - 1) * {float(prob)!r}D"
    lower = nth_smallest(f"floor({position_sql})")
    upper = nth_smallest(f"ceil({position_sql})")
    return lower + (upper - lower) * expr(f"max({position_sql} % 1)")


class Distribution:
    """The empirical distribution of a numeric column, excluding missing values.

    Construction scans the table once. Quantiles, outlier counts, box plots and histograms then read only ``counts``.
    The quantiles in ``prefetch`` are computed with the first request to avoid extra passes later.
    """

    def __init__(self, df: DataFrame, column: str, prefetch: Sequence[float] = ()):
        self.table = df
        self.column = column
        self.counts = cumulative_counts(df, known(column))
        self._prefetch = prefetch
        self._n: int | None = None
        self._quantiles: dict[float, float | None] = {}

    def quantiles(self, probs: Sequence[float]) -> list[float | None]:
        """Return exact quantiles (None if there are no values), computing and caching any new ones in one pass."""
        uncached_probs = sorted({*probs, *self._prefetch} - self._quantiles.keys())
        if uncached_probs:
            row = self.counts.agg(total("n"), *map(quantile, uncached_probs)).first()
            self._n = row[0]
            self._quantiles.update(zip(uncached_probs, row[1:]))
        return [self._quantiles[prob] for prob in probs]

    @property
    def n(self) -> int:
        """The number of non-missing values."""
        if self._n is None:
            self.quantiles([0.5])
        return self._n


def exact_quantiles(df: DataFrame, column: str, percents: Sequence[int]) -> DataFrame:
    """Return one row per ``percent`` with its exact ``quantile`` and the count ``n`` of non-missing values."""
    rows = (
        named_struct(percent=percent, quantile=quantile(percent / 100), n=total("n"))
        for percent in percents
    )
    return aggregate_to_rows(cumulative_counts(df, known(column)), rows)


def compute_ks_distances(
    reference: Distribution, df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` from ``reference`` for each group that has values.

    A group's empirical CDF is constant between its values, and the reference CDF is non-decreasing. The maximum
    difference therefore lies at or just below one of the group's values, so no cross join with the reference is needed.
    """

    def build_cdf(name: str) -> Column:
        cum_n = col("upto")
        total_n = col("total_upto")
        return named_struct(
            at=try_divide(cum_n, total_n), below=try_divide(cum_n - col("n"), total_n)
        ).alias(name)

    group_cdf = cumulative_counts(df, known(reference.column), by).select(
        *by, "value", build_cdf("own")
    )
    points = reference.counts.select("value", "n").unionByName(
        group_cdf.select("value"), allowMissingColumns=True
    )
    ref_counts = with_running_totals(
        points.groupBy("value").agg(total("n").alias("n")), [], ["value"], {"upto": "n"}
    )
    diff = greatest(
        *(F.abs(col("own")[side] - col("usual")[side]) for side in ("at", "below"))
    )
    return (
        join_lookup(group_cdf, ref_counts.select("value", build_cdf("usual")), "value")
        .groupBy(*by)
        .agg(F.max(diff).alias("distance"))
    )
