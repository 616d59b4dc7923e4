"""Clean the articles, customers and purchases tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillwise.operators import cleaning
from tillwise.operators.reshaping import union_with_source
from tillwise.session import resolve_work_dir
from tillwise.sources.dated import DatePartitionedTable
from tillwise.sources.store import Table
from tillwise.sources.tables import read_table


def prepare_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that have no null in any column."""
    return cleaning.clean_articles(read_table(spark, data_dir, "articles"))


def prepare_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing customer flags and labels with defaults, and impute missing ages with the median."""
    return cleaning.clean_customers(read_table(spark, data_dir, "customers"))


def prepare_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases with compact customer keys and log prices."""
    return cleaning.clean_purchases(read_table(spark, data_dir, "purchases"))


def prepare_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean all three tables, write each under its own name, and return their row counts."""
    output_dir = resolve_work_dir(spark, work_dir)
    jobs = {
        "articles": prepare_articles,
        "customers": prepare_customers,
        "purchases": prepare_purchases,
    }
    row_counts = {}
    for name, prepare in jobs.items():
        table = Table(spark, f"{output_dir}/{name}")
        table.replace(prepare(spark, data_dir))
        row_counts[name] = table.read().agg(count("*").alias("n_rows"))
    return union_with_source(row_counts, "table_name")


def build_sales_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join purchases with cleaned customers and articles into the date-partitioned ``sales`` table for analysis."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("purchases", "customers", "articles")
    )
    sales = DatePartitionedTable(spark, f"{resolve_work_dir(spark, work_dir)}/sales")
    sales.replace(cleaning.enrich_purchases(*inputs))
    return sales.read()
