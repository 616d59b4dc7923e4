"""Streaming jobs. Each processes the files that have arrived since its last run in ``work_dir`` and returns the result.

To run a job continuously instead, call ``follow`` on its view with a trigger interval.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillwise.plans.companions import SavedPairs
from tillwise.session import resolve_work_dir
from tillwise.sources.outputs import load_pairs
from tillwise.sources.store import Table
from tillwise.sources.tables import read_table
from tillwise.streaming import alerts, views
from tillwise.streaming.running import read_stream


def stream_feed_intake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest purchase records exactly once and summarize each source file."""
    view = views.DeduplicatedFeed(
        spark, f"{resolve_work_dir(spark, work_dir)}/landed_records"
    )
    return (
        view.catch_up(read_stream(spark, data_dir, "purchase_feed"))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_records"),
            count_if(col("csv_text").isNull() | (col("csv_text") == "")).alias(
                "n_empty"
            ),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
        )
    )


def stream_daily_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update daily units and revenue per channel, correcting past days for late-arriving rows."""
    view = views.DailySales(spark, f"{resolve_work_dir(spark, work_dir)}/daily_sales")
    return view.catch_up(read_stream(spark, data_dir, "purchases"))


def stream_best_sellers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the best sellers for each rolling seven-day window."""
    view = views.RollingBestSellers(
        spark, f"{resolve_work_dir(spark, work_dir)}/rolling_best_sellers"
    )
    return view.catch_up(read_stream(spark, data_dir, "purchases"))


def stream_history_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each customer's repurchase list."""
    view = views.RepurchaseLists(
        spark, f"{resolve_work_dir(spark, work_dir)}/history_lists"
    )
    return view.catch_up(read_stream(spark, data_dir, "purchases"))


def stream_shopping_spells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group each customer's purchases into sessions that end after a week of inactivity."""
    view = views.ShoppingSessions(
        spark, f"{resolve_work_dir(spark, work_dir)}/shopping_spells"
    )
    return view.catch_up(read_stream(spark, data_dir, "purchases"))


def stream_companion_offers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pairs_path: str | None = None,
) -> DataFrame:
    """Offer the saved companion article for each new purchase, deduplicated by customer, day and offered article.

    Companion pairs are snapshotted on the first run, from ``pairs_path`` if given or else from the purchases so far.
    """
    base_dir = f"{resolve_work_dir(spark, work_dir)}/companion_offers"

    def get_initial_pairs(purchases: DataFrame) -> DataFrame:
        if pairs_path:
            return load_pairs(spark, pairs_path)
        return SavedPairs(spark, data_dir, work_dir).load_or_mine(purchases)

    view = views.CompanionOffers(
        spark,
        base_dir,
        _get_or_create_snapshot(
            Table(spark, f"{base_dir}/pairs"), data_dir, get_initial_pairs
        ),
    )
    return view.catch_up(read_stream(spark, data_dir, "purchases"))


def stream_price_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag incoming prices that are missing, non-positive or outliers relative to the first run's prices.

    The limits are fixed on the first run, so a bad delivery cannot skew the limits it is checked against.
    """
    base_dir = f"{resolve_work_dir(spark, work_dir)}/price_alerts"
    limits = _get_or_create_snapshot(
        Table(spark, f"{base_dir}/limits"), data_dir, alerts.price_limits
    )
    flagged = alerts.price_alerts(read_stream(spark, data_dir, "purchases"), limits)
    alerts.append_alerts(flagged, base_dir).awaitTermination()
    return spark.read.schema(flagged.schema).parquet(f"{base_dir}/result")


def _get_or_create_snapshot(
    table: Table, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return a snapshot of ``transform(purchases)``, persisted by the first run that finds any purchases."""
    if not table.exists():
        purchases = read_table(table.spark, data_dir, "purchases")
        if purchases.isEmpty():
            return transform(purchases)
        table.replace(transform(purchases))
    return table.read()
