"""Sales analysis jobs for the product assortment."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import catalogue, popularity, prices
from tillwise.sources.tables import read_table


def article_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by units sold, with distinct buyers and cumulative share for long-tail analysis."""
    return popularity.rank_articles_by_units(read_table(spark, data_dir, "purchases"))


def trending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's time-decayed popularity score and latest week-over-week unit growth."""
    return popularity.score_trending_articles(read_table(spark, data_dir, "purchases"))


def article_life_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each article's sales started, peaked and ended, to keep inactive articles out of recommendations."""
    return popularity.compute_life_cycles(read_table(spark, data_dir, "purchases"))


def article_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly price and units per article to show markdown depth and the sales response."""
    return prices.compute_weekly_prices(read_table(spark, data_dir, "purchases"))


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, revenue and distinct buyers at every level of the catalogue hierarchy."""
    return catalogue.rollup_sales(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "articles"),
    )


def lookalike_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each never-sold article to the most similar sold one, as a cold-start proxy for buyers and companions."""
    return catalogue.find_lookalike_articles(
        read_table(spark, data_dir, "articles"),
        read_table(spark, data_dir, "purchases"),
    )
