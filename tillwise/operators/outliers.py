"""Outlier detection and box plot statistics. Outliers lie strictly outside the fences derived from two quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnan, least, lit, when

from tillwise.functions.values import known, total
from tillwise.operators.joins import join_lookup
from tillwise.operators.ordering import top_k
from tillwise.operators.quantiles import Distribution, cumulative_counts, quantile

QuantileRange = tuple[float, float]

QUARTILES: QuantileRange = (0.25, 0.75)
WIDE_QUANTILES: QuantileRange = (0.01, 0.99)

# Distance from each box edge to its fence, as a multiple of the interquantile range.
IQR_MULTIPLIER = 1.5

# A preview shows every outlier if there are at most PREVIEW_ALL, and otherwise only the first PREVIEW_SOME.
PREVIEW_ALL, PREVIEW_SOME = 10, 5


def _fences_from_quantiles(box_lo: Column, box_hi: Column) -> tuple[Column, Column]:
    margin = IQR_MULTIPLIER * (box_hi - box_lo)
    return box_lo - margin, box_hi + margin


def _double_literals(values: Sequence[float | None]) -> list[Column]:
    return [lit(value).cast("double") for value in values]


def _count_where(condition: Column) -> Column:
    return total(when(condition, col("n")))


def compute_fences(
    distribution: Distribution, box: QuantileRange = QUARTILES
) -> tuple[Column, Column]:
    """Return the lower and upper fences as constants to allow data skipping. Both are null if there are no values."""
    return _fences_from_quantiles(*_double_literals(distribution.quantiles(box)))


def is_outlier(
    distribution: Distribution,
    box: QuantileRange = QUARTILES,
    value: Column | None = None,
) -> Column:
    """Return a predicate for whether ``value``, by default the distribution's column, is outside the fences.

    Missing values are never outliers.
    """
    value = col(distribution.column) if value is None else value
    low, high = compute_fences(distribution, box)
    return ((value < low) | (value > high)) & ~isnan(value)


def count_outliers(
    distribution: Distribution, box: QuantileRange = QUARTILES
) -> Column:
    """Return the number of outliers as a scalar subquery."""
    return distribution.counts.agg(
        _count_where(is_outlier(distribution, box, col("value")))
    ).scalar()


def outlier_fences(
    distribution: Distribution, box: QuantileRange = QUARTILES
) -> DataFrame:
    """Return one row with the fences, the outlier count on each side and a ``has_outliers`` flag."""
    low, high = compute_fences(distribution, box)
    value = col("value")
    return distribution.counts.agg(
        low.alias("low"),
        high.alias("high"),
        _count_where(value < low).alias("n_below"),
        _count_where(value > high).alias("n_above"),
    ).withColumn("has_outliers", col("n_below") + col("n_above") > 0)


def has_outliers(
    distribution: Distribution, box: QuantileRange = QUARTILES
) -> DataFrame:
    """Return one row with only the ``has_outliers`` flag."""
    return outlier_fences(distribution, box).select("has_outliers")


def outlier_rows(
    distribution: Distribution, box: QuantileRange = QUARTILES
) -> DataFrame:
    """Return all rows of the distribution's table whose value is an outlier."""
    return distribution.table.filter(is_outlier(distribution, box))


def preview_outliers(
    distribution: Distribution, box: QuantileRange = QUARTILES, order: str = "seq"
) -> DataFrame:
    """Return the first few outlier rows, each with the total outlier count ``n_outliers``."""
    preview_df = top_k(outlier_rows(distribution, box), [], [order], PREVIEW_ALL)
    preview_df = preview_df.withColumn("n_outliers", count_outliers(distribution, box))
    return preview_df.filter(
        (col("n_outliers") <= PREVIEW_ALL) | (col("rank") <= PREVIEW_SOME)
    ).drop("rank")


def box_stats(distribution: Distribution, box: QuantileRange = QUARTILES) -> DataFrame:
    """Compute box plot statistics. ``box`` affects only the box edges.

    Whiskers end at the most extreme values within the quartile fences, but never inside the quartiles.
    """
    q1, q3, median, box_lo, box_hi = _double_literals(
        distribution.quantiles([*QUARTILES, 0.5, *box])
    )
    low, high = compute_fences(distribution)
    value = col("value")
    return distribution.counts.agg(
        box_lo.alias("box_lo"),
        median.alias("median"),
        box_hi.alias("box_hi"),
        least(F.min(when(value >= low, value)), q1).alias("whisker_lo"),
        greatest(F.max(when(value <= high, value)), q3).alias("whisker_hi"),
        (F.sum(value * col("n")) / F.sum("n")).alias("mean"),
        _count_where((value < low) | (value > high)).alias("n_fliers"),
    )


def count_outliers_by_group(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute exact quartiles and outlier counts per group. Rows with a null in any ``by`` column are excluded."""
    counts_df = cumulative_counts(df.na.drop(subset=list(by)), known(column), by)
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = counts_df.groupBy(*by).agg(
        *(quantile(prob).alias(name) for name, prob in quartiles.items())
    )
    low, high = _fences_from_quantiles(col("q1"), col("q3"))
    return (
        join_lookup(counts_df, quartiles_df, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            *(F.max(name).alias(name) for name in quartiles),
            _count_where(col("value") < low).alias("n_below"),
            _count_where(col("value") > high).alias("n_above"),
        )
    )
