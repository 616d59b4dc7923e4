"""Streaming price alerts. The query is stateless, so Spark's built-in file sink provides exactly-once output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.values import known
from tillwise.operators.outliers import WIDE_QUANTILES, outlier_fences
from tillwise.operators.quantiles import Distribution
from tillwise.streaming.running import start


def price_limits(purchases: DataFrame) -> DataFrame:
    """Return one row with the wide price outlier fences, ``low`` and ``high``, or nulls if there are no prices."""
    return outlier_fences(Distribution(purchases, "price"), WIDE_QUANTILES).select(
        "low", "high"
    )


def price_alerts(purchases: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the batch or streaming purchases whose price is missing, non-positive or outside the ``price_limits``."""
    low, high = limits.first()
    price = known("price")
    reason = when(price.isNull(), "missing").when(price <= 0, "not_positive")
    reason = reason.when((price < lit(low)) | (price > lit(high)), "outlier")
    flagged = purchases.select(
        "seq", "t_dat", "article_id", price.alias("price"), reason.alias("reason")
    )
    return flagged.filter(col("reason").isNotNull())


def append_alerts(
    alerts: DataFrame, base_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that appends alerts to ``result`` under ``base_dir``."""
    return start(
        alerts.writeStream.format("parquet").option("path", f"{base_dir}/result"),
        base_dir,
        interval,
    )
