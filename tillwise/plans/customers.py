"""Customer analytics based on purchase history."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import customers
from tillwise.sources.tables import read_table


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_table(spark, data_dir, "purchases"))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between repeat purchases, which motivates recommending recent purchases."""
    return customers.compute_repurchase_intervals(
        read_table(spark, data_dir, "purchases")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(read_table(spark, data_dir, "purchases"))


def impute_age_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages from other buyers of the same articles, falling back to the median."""
    customers_df = read_table(spark, data_dir, "customers")
    purchases_df = read_table(spark, data_dir, "purchases")
    return customers.impute_ages(customers_df, purchases_df)
