"""Standalone profiling jobs, one per statistic, with default tables and columns that can be overridden."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.values import nan_to_null
from tillwise.operators import frequencies, histograms, missing, outliers, profiling
from tillwise.operators.quantiles import Distribution
from tillwise.sources.tables import read_table

AGE_PERCENTS = (10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 99)
CATALOGUE_GROUPS = ("product_group_name", "garment_group_name", "index_group_name")


def _read_without_seq(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).drop("seq")


def table_shape(
    spark: SparkSession, data_dir: str, table: str = "purchases"
) -> DataFrame:
    """Return a table's row count, column count and column types."""
    return profiling.table_shape(_read_without_seq(spark, data_dir, table))


def null_counts(
    spark: SparkSession, data_dir: str, table: str = "customers"
) -> DataFrame:
    """Count the missing values in each column."""
    return profiling.count_nulls(_read_without_seq(spark, data_dir, table))


def describe_numeric(
    spark: SparkSession,
    data_dir: str,
    table: str = "customers",
    percents: Sequence[float] = AGE_PERCENTS,
) -> DataFrame:
    """Compute summary statistics for numeric columns, by default with deciles and the 95th and 99th percentiles."""
    return profiling.describe_numeric(
        _read_without_seq(spark, data_dir, table), percents
    )


def profile_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "purchases",
    percents: Sequence[float] = profiling.QUARTILE_PERCENTS,
) -> DataFrame:
    """Profile the columns of one table."""
    return profiling.profile_table(_read_without_seq(spark, data_dir, table), percents)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last purchase dates and the number of days with purchases."""
    return profiling.date_coverage(read_table(spark, data_dir, "purchases"), "t_dat")


def sample_skewness(
    spark: SparkSession, data_dir: str, table: str = "purchases", column: str = "price"
) -> DataFrame:
    """Compute the sample skewness of a column."""
    return profiling.sample_skewness(read_table(spark, data_dir, table), column)


def value_counts(
    spark: SparkSession,
    data_dir: str,
    table: str = "customers",
    column: str = "fashion_news_frequency",
) -> DataFrame:
    """Count the occurrences of each value, including null."""
    return frequencies.value_counts(
        read_table(spark, data_dir, table), column, dropna=False
    )


def category_shares(
    spark: SparkSession,
    data_dir: str,
    table: str = "articles",
    columns: Sequence[str] = CATALOGUE_GROUPS,
) -> DataFrame:
    """Compute each category's share of rows, by default for the articles' product, garment and index groups."""
    return frequencies.category_shares(read_table(spark, data_dir, table), columns)


def subgroup_counts(
    spark: SparkSession,
    data_dir: str,
    column: str = "index_group_name",
    sub_group: str = "index_name",
) -> DataFrame:
    """Count the articles for each combination of two attributes."""
    return frequencies.subgroup_counts(
        read_table(spark, data_dir, "articles"), column, sub_group
    )


def top_categories(
    spark: SparkSession, data_dir: str, column: str = "product_type_name", n: int = 20
) -> DataFrame:
    """Return the top ``n`` categories of a column by article count."""
    return frequencies.top_categories(
        read_table(spark, data_dir, "articles"), column, "article_id", n
    )


def group_non_null_counts(
    spark: SparkSession,
    data_dir: str,
    table: str = "purchases",
    key: str = "customer_id",
) -> DataFrame:
    """Count the non-null values of each column per group."""
    return profiling.group_non_null_counts(
        _read_without_seq(spark, data_dir, table), key
    )


def group_means(
    spark: SparkSession,
    data_dir: str,
    table: str = "customers",
    key: str = "fashion_news_frequency",
) -> DataFrame:
    """Compute the mean of each numeric column per group, without imputing missing values."""
    return profiling.compute_group_means(_read_without_seq(spark, data_dir, table), key)


def filter_missing_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "no_status_no_news"
) -> DataFrame:
    """Return the customers that match the named missing-value pattern."""
    return missing.filter_missing_pattern(
        _read_without_seq(spark, data_dir, "customers"),
        missing.CUSTOMER_PATTERNS[pattern],
    )


def histogram_fixed(
    spark: SparkSession,
    data_dir: str,
    table: str = "purchases",
    column: str = "price",
    bins: int = 50,
) -> DataFrame:
    """Compute a column's histogram with a fixed number of bins."""
    return histograms.histogram_fixed(
        Distribution(read_table(spark, data_dir, table), column), bins
    )


def histogram_auto(
    spark: SparkSession, data_dir: str, table: str = "customers", column: str = "age"
) -> DataFrame:
    """Compute a column's histogram with a bin width derived from the data."""
    return histograms.histogram_auto(
        Distribution(read_table(spark, data_dir, table), column)
    )


def has_outliers(
    spark: SparkSession,
    data_dir: str,
    table: str = "purchases",
    column: str = "price",
    lower: float = 0.25,
    upper: float = 0.75,
) -> DataFrame:
    """Check whether any value is outside the outlier fences derived from the ``lower`` and ``upper`` quantiles."""
    return outliers.has_outliers(
        Distribution(read_table(spark, data_dir, table), column), (lower, upper)
    )


def outlier_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "customers",
    column: str = "age",
    lower: float = 0.25,
    upper: float = 0.75,
) -> DataFrame:
    """Return all rows outside the outlier fences derived from the ``lower`` and ``upper`` quantiles."""
    return nan_to_null(
        outliers.outlier_rows(
            Distribution(read_table(spark, data_dir, table), column), (lower, upper)
        )
    )


def box_stats_custom(
    spark: SparkSession,
    data_dir: str,
    table: str = "purchases",
    column: str = "price",
    lower: float = 0.01,
    upper: float = 0.99,
) -> DataFrame:
    """Compute box plot statistics with the ``lower`` and ``upper`` quantiles as the box edges."""
    return outliers.box_stats(
        Distribution(read_table(spark, data_dir, table), column), (lower, upper)
    )
