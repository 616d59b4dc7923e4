"""Validate incoming purchase records against the stored history before merging them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    lit,
    lower,
    when,
)

from tillwise.functions.dates import days_between
from tillwise.operators.joins import join_lookup
from tillwise.operators.outliers import WIDE_QUANTILES, is_outlier
from tillwise.operators.quantiles import Distribution, compute_ks_distances

# Maps each flag reason to its count column in the per-file quality report.
REASON_COUNT_COLUMNS = {
    "rejected": "n_rejected",
    "ahead": "n_ahead",
    "unknown_article": "n_unknown_articles",
    "unknown_customer": "n_unknown_customers",
    "outlier": "n_outliers",
}


def with_quality_flags(
    records: DataFrame,
    prices: Distribution,
    customers: DataFrame,
    articles: DataFrame,
    max_days_ahead: int,
) -> DataFrame:
    """Add a ``reasons`` array of the applicable ``REASON_COUNT_COLUMNS`` keys to parsed purchase records.

    ``prices`` is the price distribution of the stored purchases. A record is flagged ``ahead`` if dated more than
    ``max_days_ahead`` after the latest stored purchase, and ``outlier`` if priced outside the wide outlier fences.
    Neither flag applies when the history is empty. Rejected records get no other flags.
    """
    article_lookup = articles.select(
        "article_id", lit(True).alias("_listed")
    ).distinct()
    customer_lookup = customers.select(
        col("customer_id").alias("_buyer"), lit(True).alias("_registered")
    ).distinct()
    joined = join_lookup(
        records.withColumn("_buyer", lower("customer_id")),
        customer_lookup,
        "_buyer",
        "left",
    )
    joined = join_lookup(joined, article_lookup, "article_id", "left")
    is_valid = col("problem").isNull()
    conditions = {
        "rejected": ~is_valid,
        "ahead": days_between("t_dat", prices.table.agg(F.max("t_dat")).scalar())
        > max_days_ahead,
        "unknown_article": is_valid & col("_listed").isNull(),
        "unknown_customer": is_valid & col("_registered").isNull(),
        "outlier": is_outlier(prices, WIDE_QUANTILES),
    }
    reasons = array_compact(
        array(*(when(conditions[reason], reason) for reason in REASON_COUNT_COLUMNS))
    )
    return joined.select(*records.columns, reasons.alias("reasons"))


def summarize_file_quality(screened: DataFrame, prices: Distribution) -> DataFrame:
    """Summarize ``with_quality_flags`` output per file: record count, count per reason and price drift."""

    def count_flagged(reason: str) -> Column:
        return count_if(array_contains("reasons", reason)).alias(
            REASON_COUNT_COLUMNS[reason]
        )

    counts = screened.groupBy("file_name").agg(
        count("*").alias("n_records"), *map(count_flagged, REASON_COUNT_COLUMNS)
    )
    price_drift = compute_ks_distances(
        prices, screened, ["file_name"]
    ).withColumnRenamed("distance", "price_distance")
    return counts.join(price_drift, "file_name", "left")
