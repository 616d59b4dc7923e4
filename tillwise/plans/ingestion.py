"""Validate incoming CSV records and load them into typed tables.

Each ingestion job returns all stored records, with any validation error in the ``problem`` column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillwise.operators import screening
from tillwise.operators.quantiles import Distribution
from tillwise.session import materialize, resolve_work_dir
from tillwise.sources import feeds
from tillwise.sources.store import Table
from tillwise.sources.tables import read_table


def _ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None, feed: str
) -> DataFrame:
    output_dir = f"{resolve_work_dir(spark, work_dir)}/{feed}"
    return feeds.ingest(
        read_table(spark, data_dir, feed), feeds.FORMATS[feed], output_dir
    )


def ingest_purchase_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate and store purchase records. Identical records with different record IDs count as separate units."""
    return _ingest(spark, data_dir, work_dir, "purchase_feed")


def ingest_customer_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate and store customer records, distinguishing null markers from the valid value 'None'."""
    return _ingest(spark, data_dir, work_dir, "customer_feed")


def ingest_article_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate and store article records, whose descriptions may contain commas, quotes and line breaks."""
    return _ingest(spark, data_dir, work_dir, "article_feed")


def screen_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, days_ahead: int = 7
) -> DataFrame:
    """Check each incoming purchase file against history for rejects, out-of-range dates, unknown IDs and price drift.

    Each flagged record is written once to ``flagged_records`` with its source file, raw text and reasons.
    """
    feed, purchases, customers, articles = (
        read_table(spark, data_dir, name)
        for name in ("purchase_feed", "purchases", "customers", "articles")
    )
    prices = Distribution(purchases, "price")
    records = feeds.parse_records(feed.distinct(), feeds.PURCHASE_RECORD)
    records_with_flags = materialize(
        screening.with_quality_flags(records, prices, customers, articles, days_ahead)
    )
    Table(spark, f"{resolve_work_dir(spark, work_dir)}/flagged_records").replace(
        records_with_flags.filter(size("reasons") > 0)
    )
    return screening.summarize_file_quality(records_with_flags, prices)
