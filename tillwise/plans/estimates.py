"""Approximate analytics for tables where exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets, companions, sketches
from tillwise.sources.tables import read_table


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall price quartiles and tail quantiles, with rank error well below 0.5%."""
    return sketches.estimate_monthly_quantiles(
        read_table(spark, data_dir, "purchases"), "price", (1, 25, 50, 75, 99)
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product group for each week and its trailing four-week window."""
    purchases = read_table(spark, data_dir, "purchases")
    articles = read_table(spark, data_dir, "articles")
    return sketches.estimate_weekly_buyers(purchases, articles, "product_group_name")


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter customers and articles that can dominate best-seller and companion rankings."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "purchases"), share)


def approx_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top companion using the exact algorithm, which already avoids counting all pairs."""
    return companions.companion_pairs(read_table(spark, data_dir, "purchases")).drop(
        "score"
    )


def approx_similar_articles(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.25
) -> DataFrame:
    """Find article pairs whose buyer sets have a Jaccard similarity of at least ``min_jaccard``."""
    return baskets.similar_articles(
        read_table(spark, data_dir, "purchases"), min_jaccard
    )
