"""Data quality checks to run before using the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import audits
from tillwise.sources.tables import read_table


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across the purchases, customers, articles and audience tables."""
    table_names = ("purchases", "customers", "articles", "audience")
    return audits.check_referential_integrity(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def customer_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct customers whose compact keys collide and who therefore get the same recommendations."""
    table_names = ("purchases", "customers", "audience")
    return audits.find_key_collisions(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def weekly_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile purchases by week: volume, duplicates, late-arriving rows, missing prices and median price."""
    return audits.profile_weekly_purchases(read_table(spark, data_dir, "purchases"))
