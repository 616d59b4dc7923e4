"""Approximate aggregations using mergeable sketches, which shuffle fixed-size state per group instead of all values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    unix_date,
)

from tillwise.functions.dates import week_start
from tillwise.functions.values import known, named_struct
from tillwise.operators.catalogue import join_article_attribute

# The relative rank error of a quantile is at most about 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# 2 ** 14 HyperLogLog buckets give a standard error below 1%.
_HLL_BUCKET_BITS = 14


def estimate_monthly_quantiles(
    purchases: DataFrame, column: str, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles per ``period``: each calendar month, plus an 'all' rollup."""
    values = purchases.select(
        trunc("t_dat", "month").alias("month"), known(column).alias("value")
    ).na.drop()
    estimates = values.rollup("month").agg(
        count("*").alias("n"),
        percentile_approx(
            "value", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
        ).alias("quantile"),
    )
    exploded = estimates.withColumn("percent", lit(list(percents))).select(
        coalesce(date_format("month", "yyyy-MM"), lit("all")).alias("period"),
        "n",
        inline(arrays_zip("percent", "quantile")),
    )
    return exploded.select("period", "percent", "n", "quantile")


def estimate_weekly_buyers(
    purchases: DataFrame, articles: DataFrame, attribute: str, weeks: int = 4
) -> DataFrame:
    """Estimate distinct buyers per attribute value and week, and over a trailing window of ``weeks`` calendar weeks."""
    weekly = join_article_attribute(purchases, articles, attribute).groupBy(
        attribute, week_start("t_dat").alias("week_start")
    )
    weekly = weekly.agg(
        count("*").alias("units"),
        hll_sketch_agg("customer_id", _HLL_BUCKET_BITS).alias("sketch"),
    )
    window = (
        Window.partitionBy(attribute)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    return weekly.select(
        attribute,
        "week_start",
        "units",
        hll_sketch_estimate("sketch").alias("buyers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
            f"buyers_{weeks}_weeks"
        ),
    )


def find_heavy_hitters(purchases: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the customers and articles that account for at least ``min_share`` of all rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per key column, with no false negatives.
    A second scan counts only these candidates, so neither pass shuffles the long tail.
    """
    key_columns = {"customer": "customer_id", "article": "article_id"}
    candidates = purchases.stat.freqItems(list(key_columns.values()), min_share / 2)
    candidates = candidates.select(
        inline(
            array(
                *(
                    named_struct(
                        kind=kind, keys=col(f"{column}_freqItems").cast("array<string>")
                    )
                    for kind, column in key_columns.items()
                )
            )
        )
    ).select("kind", explode("keys").alias("key_value"))
    keys = purchases.select(
        inline(
            array(
                *(
                    named_struct(kind=kind, key_value=col(column).cast("string"))
                    for kind, column in key_columns.items()
                )
            )
        )
    )
    counts = keys.join(
        broadcast(candidates), ["kind", "key_value"], "left_semi"
    ).groupBy("kind", "key_value")
    counts = counts.agg(count("*").alias("units")).withColumn(
        "total_units", purchases.agg(count("*")).scalar()
    )
    return counts.filter(col("units") / col("total_units") >= min_share)
