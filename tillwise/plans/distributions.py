"""Price and age distributions: quantiles, histograms, outliers and box plot statistics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwise.operators import histograms, outliers, quantiles
from tillwise.operators.catalogue import join_article_attribute
from tillwise.operators.outliers import QUARTILES, WIDE_QUANTILES, QuantileRange
from tillwise.operators.quantiles import Distribution
from tillwise.operators.reshaping import union_with_source
from tillwise.sources.tables import read_table

REPORTED_PERCENTS = (0, 1, 10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90, 95, 99, 100)

_BOX_PROBS = (*QUARTILES, *WIDE_QUANTILES, 0.5)


def _load_price_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    return Distribution(
        read_table(spark, data_dir, "purchases"), "price", prefetch=_BOX_PROBS
    )


def _load_age_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    return Distribution(
        read_table(spark, data_dir, "customers"), "age", prefetch=_BOX_PROBS
    )


def _report_per_setting(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[Distribution, QuantileRange], DataFrame],
) -> DataFrame:
    """Union the reports for each setting. Prices are highly skewed, so they also use the 1st-99th percentile range."""
    prices = _load_price_distribution(spark, data_dir)
    ages = _load_age_distribution(spark, data_dir)
    settings = {
        "price_25_75": (prices, QUARTILES),
        "price_1_99": (prices, WIDE_QUANTILES),
        "age_25_75": (ages, QUARTILES),
    }
    return union_with_source(
        {name: report(*setting) for name, setting in settings.items()}, "setting"
    )


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact deciles, quartiles and tail quantiles of price and age."""
    reports = {
        column: quantiles.exact_quantiles(
            read_table(spark, data_dir, table), column, REPORTED_PERCENTS
        )
        for column, table in (("price", "purchases"), ("age", "customers"))
    }
    return union_with_source(reports, "column_name")


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute a histogram of customer ages with equal-width bins."""
    return histograms.histogram_fixed(_load_age_distribution(spark, data_dir), bins)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of prices with automatic bin width selection."""
    return histograms.histogram_auto(_load_price_distribution(spark, data_dir))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences for price and age, and count the values outside them."""
    return _report_per_setting(spark, data_dir, outliers.outlier_fences)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price and age, including whiskers and flier counts."""
    return _report_per_setting(spark, data_dir, outliers.box_stats)


def outlier_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price and age outlier counts with the first few outliers in file order."""

    def build_preview(
        distribution: Distribution, quantile_range: QuantileRange
    ) -> DataFrame:
        observed = col(distribution.column).alias("observed")
        return outliers.preview_outliers(distribution, quantile_range).select(
            "seq", "customer_id", observed, "n_outliers"
        )

    return _report_per_setting(spark, data_dir, build_preview)


def price_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with outlier prices, flagging those outside the wide fences as extreme."""
    prices = _load_price_distribution(spark, data_dir)
    lower_fence, _ = outliers.compute_fences(prices)
    return outliers.outlier_rows(prices).withColumns(
        {
            "side": when(col("price") < lower_fence, "low").otherwise("high"),
            "is_extreme": outliers.is_outlier(prices, WIDE_QUANTILES),
        }
    )


def price_outliers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quartiles and outlier counts per product type, since price ranges differ between types."""
    purchases = read_table(spark, data_dir, "purchases")
    articles = read_table(spark, data_dir, "articles")
    purchases_with_type = join_article_attribute(
        purchases, articles, "product_type_name"
    )
    return outliers.count_outliers_by_group(
        purchases_with_type, "price", ["product_type_name"]
    )
