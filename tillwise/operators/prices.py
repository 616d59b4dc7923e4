"""Price trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from tillwise.functions.dates import WEEK, days_between, week_start
from tillwise.functions.values import known
from tillwise.operators.quantiles import cumulative_counts, quantile


def compute_weekly_prices(purchases: DataFrame) -> DataFrame:
    """Compute each article's weekly units and exact median price, with its running peak price and prior-week values.

    Only positive prices are included. After a week without sales, the previous price is null and the previous units
    are 0. Each article's window holds one row per week, regardless of its sales volume.
    """
    keys = ["article_id", "week_start"]
    priced_df = purchases.filter(col("price") > 0).withColumn(
        "week_start", week_start("t_dat")
    )
    weekly_df = (
        cumulative_counts(priced_df, known("price"), keys)
        .groupBy(keys)
        .agg(F.sum("n").alias("units"), quantile(0.5).alias("median_price"))
    )
    article_window = Window.partitionBy("article_id").orderBy("week_start")
    is_consecutive_week = (
        days_between("week_start", lag("week_start").over(article_window)) == WEEK.days
    )
    peak_price = F.max("median_price").over(article_window)
    return weekly_df.withColumns(
        {
            "peak_price": peak_price,
            "price_ratio": col("median_price") / peak_price,
            "previous_price": when(
                is_consecutive_week, lag("median_price").over(article_window)
            ),
            "previous_units": when(
                is_consecutive_week, lag("units").over(article_window)
            ).otherwise(0),
        }
    )
