"""Exploratory analysis of the raw tables: profiling, frequencies and missing values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    when,
)

from tillwise.functions.values import known, log_price, named_struct
from tillwise.operators import frequencies, missing, ordering, profiling
from tillwise.operators.cleaning import FLAG_DEFAULTS, fill_defaults
from tillwise.operators.customers import with_units
from tillwise.operators.outliers import QUARTILES, WIDE_QUANTILES, count_outliers
from tillwise.operators.quantiles import Distribution
from tillwise.operators.reshaping import union_all
from tillwise.session import run_concurrently, resolve_work_dir
from tillwise.sources.store import Table
from tillwise.sources.tables import read_table

# Grouping columns for each catalogue report: a primary column and an optional breakdown column.
CATALOGUE_REPORTS = (
    ("product_group_name", None),
    ("garment_group_name", None),
    ("index_group_name", None),
    ("product_type_name", None),
    ("product_group_name", "index_group_name"),
    ("garment_group_name", "index_group_name"),
    ("index_group_name", "index_name"),
)


def profile_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Profile the three raw tables: shape, column types, missing value counts and summary statistics.

    Each table's first and last rows are written to ``NAME_head_tail``.
    """
    output_dir = resolve_work_dir(spark, work_dir)

    def profile_raw_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        Table(spark, f"{output_dir}/{table_name}_head_tail").replace(
            ordering.head_tail(df)
        )
        return profiling.profile_table(df.drop("seq")).select(
            lit(table_name).alias("table_name"), "*"
        )

    return union_all(
        run_concurrently(
            spark,
            [
                partial(profile_raw_table, name)
                for name in ("articles", "customers", "purchases")
            ],
        )
    )


def explore_articles(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Summarize the catalogue: category shares, two-level breakdowns and the most frequent product types."""
    reports = {
        "/".join(filter(None, columns)): columns for columns in CATALOGUE_REPORTS
    }
    counts = frequencies.build_frequency_tables(
        read_table(spark, data_dir, "articles"), reports
    )
    is_top = (col("report") == "product_type_name") & (col("rank") <= top)
    report_names = array_compact(array("report", when(is_top, "top_product_types")))
    return counts.withColumn("report", explode(report_names))


def explore_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchases: row and customer counts, date range, price and log-price skewness, and price outliers."""
    purchases = read_table(spark, data_dir, "purchases")
    prices = Distribution(purchases, "price", prefetch=[*QUARTILES, *WIDE_QUANTILES])
    summary = purchases.agg(
        count("*").alias("n_rows"),
        *profiling.date_range_aggs("t_dat"),
        profiling.skewness(known("price")).alias("price_skewness"),
        profiling.skewness(log_price("price")).alias("log_price_skewness"),
    )
    return summary.select(
        "n_rows",
        purchases.agg(count_distinct("customer_id")).scalar().alias("n_customers"),
        *summary.columns[1:],
        count_outliers(prices, QUARTILES).alias("n_outliers"),
        count_outliers(prices, WIDE_QUANTILES).alias("n_extreme"),
    )


def explore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers: flag and label frequencies (including nulls) and missing-value patterns."""
    customers = read_table(spark, data_dir, "customers")
    null_label = lit(None).cast("string")
    null_flag = lit(None).cast("double")
    structs = [
        named_struct(report=name, label=null_label, flag_value=known(name))
        for name in ("fn", "active")
    ]
    structs += [
        named_struct(report=name, label=col(name), flag_value=null_flag)
        for name in ("club_member_status", "fashion_news_frequency")
    ]
    unpivoted = customers.select(inline(array(structs)))
    counts = unpivoted.groupBy(unpivoted.columns).agg(count("*").alias("n"))
    pattern_counts = missing.count_missing_patterns(
        customers, missing.CUSTOMER_PATTERNS
    )
    return union_all([counts, pattern_counts.withColumnRenamed("pattern", "report")])


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five purchases in file order."""
    return ordering.head_tail(read_table(spark, data_dir, "purchases"))


def channel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sales channel's units sold and percentage of all purchases."""
    purchases = read_table(spark, data_dir, "purchases")
    counts = frequencies.value_counts(purchases, "sales_channel_id")
    return counts.select(
        "sales_channel_id",
        "n",
        frequencies.percent_of_rows(purchases).alias("ratio"),
        "rank",
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's non-null count per purchase column and latest purchase date."""
    purchases = read_table(spark, data_dir, "purchases").drop("seq")
    return profiling.group_non_null_counts(
        purchases, "customer_id", F.max("t_dat").alias("last_day")
    )


def missing_pattern_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers matching each missing-value pattern."""
    return missing.explode_missing_patterns(
        read_table(spark, data_dir, "customers").drop("seq"), missing.CUSTOMER_PATTERNS
    )


def status_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean flags and age per club status to show which group customers with a null status resemble."""
    customers = read_table(spark, data_dir, "customers").select(
        "club_member_status", "fn", "active", "age"
    )
    means = profiling.compute_group_means(
        fill_defaults(customers, FLAG_DEFAULTS), "club_member_status"
    )
    return means.withColumnRenamed("n", "n_customers")


def flag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the newsletter flags, age and units purchased."""
    customers = fill_defaults(read_table(spark, data_dir, "customers"), FLAG_DEFAULTS)
    customers = with_units(customers, read_table(spark, data_dir, "purchases"))
    return profiling.compute_correlations(customers, ["active", "age", "fn", "units"])
