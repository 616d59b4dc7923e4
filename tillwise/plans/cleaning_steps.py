"""Standalone jobs for inspecting the output of each cleaning step in isolation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillwise.defaults import LAST_WEEK_START
from tillwise.functions import ids, values
from tillwise.operators import cleaning, ordering
from tillwise.sources.tables import read_table


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the purchase columns used by the recommender."""
    purchases = read_table(spark, data_dir, "purchases")
    return cleaning.project_columns(
        purchases, rename={"t_dat": "day"}, drop=["price", "sales_channel_id"]
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customers with any missing values."""
    return cleaning.drop_incomplete_rows(read_table(spark, data_dir, "customers"))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing customer flags and labels with their default values."""
    customers = read_table(spark, data_dir, "customers").select(
        "customer_id", *cleaning.CUSTOMER_DEFAULTS
    )
    return cleaning.fill_defaults(customers, cleaning.CUSTOMER_DEFAULTS)


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the newsletter frequency label 'None' to 'NONE'."""
    customers = read_table(spark, data_dir, "customers").select(
        "customer_id", "fashion_news_frequency"
    )
    return cleaning.normalize_labels(
        customers, "fashion_news_frequency", cleaning.NEWS_FREQUENCY_MAPPING
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing customer ages with the median."""
    return cleaning.impute_median(
        read_table(spark, data_dir, "customers").select("customer_id", "age"), "age"
    )


def filter_since(
    spark: SparkSession, data_dir: str, since: date = LAST_WEEK_START
) -> DataFrame:
    """Return purchases on or after ``since``, by default those used for last week's best sellers."""
    return values.nan_to_null(
        cleaning.filter_since(read_table(spark, data_dir, "purchases"), since)
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out purchases with a missing price."""
    return cleaning.filter_not_null(read_table(spark, data_dir, "purchases"), "price")


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchases by customer and article, keeping the first row of the latest day."""
    purchases = read_table(spark, data_dir, "purchases").select(
        "seq", "t_dat", "customer_id", "article_id"
    )
    return ordering.keep_first(
        purchases, ["article_id", "customer_id"], [desc("t_dat"), "seq"]
    )


def log_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the natural logarithm of each purchase price."""
    return read_table(spark, data_dir, "purchases").select(
        "seq", values.log_price("price").alias("log_price")
    )


def hex_suffix_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table for mapping compact customer keys back to customer IDs."""
    customers = read_table(spark, data_dir, "customers")
    return customers.select(
        "customer_id", ids.hex_suffix_key("customer_id").alias("customer_key")
    )


def narrow_article_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast each purchase's article ID for consumers that need a 32-bit integer. Fails on overflow."""
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.select(
        "seq", ids.narrow_article_id("article_id").alias("article_id")
    )


def article_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each article ID as the zero-padded token used in submissions."""
    return read_table(spark, data_dir, "articles").select(
        "article_id", ids.article_token("article_id").alias("token")
    )
