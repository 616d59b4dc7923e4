"""Row filters, imputation helpers and cleaning rules for the three main tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillwise.functions.ids import hex_suffix_key
from tillwise.functions.values import is_missing, known, log_price
from tillwise.operators.joins import join_lookup
from tillwise.operators.quantiles import Distribution

# A missing flag means false, and a missing status or frequency means none.
FLAG_DEFAULTS = {"fn": 0.0, "active": 0.0}
CUSTOMER_DEFAULTS = {
    **FLAG_DEFAULTS,
    "club_member_status": "NONE",
    "fashion_news_frequency": "NONE",
}

# Maps variant spellings of a newsletter frequency to the canonical value.
NEWS_FREQUENCY_MAPPING = {"None": "NONE"}

# Customer and article attributes included in the enriched sales table.
BUYER_COLUMNS = ("fn", "active", "club_member_status", "fashion_news_frequency", "age")
ARTICLE_COLUMNS = (
    "product_code",
    "product_type_name",
    "product_group_name",
    "garment_group_name",
    "section_name",
    "index_name",
    "index_group_name",
)


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Select, drop and rename columns, all by their original names."""
    return (
        df.select(*(keep or df.columns))
        .drop(*drop)
        .withColumnsRenamed(dict(rename or {}))
    )


def filter_since(purchases: DataFrame, start_date: date | Column) -> DataFrame:
    """Return purchases on or after ``start_date``."""
    return purchases.filter(col("t_dat") >= start_date)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows with a missing value in ``column``."""
    return df.filter(~is_missing(df, column))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column. Blank strings do not count as missing."""
    return df.na.drop("any")


def fill_defaults(df: DataFrame, defaults: Mapping[str, float | str]) -> DataFrame:
    """Fill missing values with a constant per column."""
    return df.na.fill(dict(defaults))


def normalize_labels(
    df: DataFrame, column: str, replacements: Mapping[str, str]
) -> DataFrame:
    """Replace labels that match exactly, including case and whitespace."""
    return df.replace(dict(replacements), subset=[column])


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Fill missing values with the exact median. The column becomes a double, since the median may be fractional."""
    (median,) = Distribution(df, column).quantiles([0.5])
    return df.withColumn(column, coalesce(known(column), lit(median)))


def clean_articles(articles: DataFrame) -> DataFrame:
    """Drop articles that are missing a description or any other attribute."""
    return drop_incomplete_rows(articles)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Fill missing flags, labels and ages, and normalize the newsletter frequency."""
    normalized = normalize_labels(
        customers, "fashion_news_frequency", NEWS_FREQUENCY_MAPPING
    )
    return impute_median(fill_defaults(normalized, CUSTOMER_DEFAULTS), "age")


def validate_purchases(purchases: DataFrame) -> DataFrame:
    """Return purchases unchanged, raising ``ValueError`` if any date or article id is null.

    Parquet statistics usually make a full scan unnecessary.
    """
    for row in purchases.filter(
        col("t_dat").isNull() | col("article_id").isNull()
    ).take(1):
        raise ValueError(f"Unreadable date or article id in {row}")
    return purchases


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Prepare purchases for modelling, with compact customer keys and log prices."""
    return validate_purchases(purchases).select(
        "seq",
        "t_dat",
        hex_suffix_key("customer_id").alias("customer_key"),
        "article_id",
        log_price("price").alias("log_price"),
        "sales_channel_id",
    )


def enrich_purchases(
    purchases: DataFrame, customers: DataFrame, articles: DataFrame
) -> DataFrame:
    """Left join cleaned customer and article attributes, which are null for unmatched ids and incomplete articles."""
    customer_dim = clean_customers(customers).select(
        "customer_id", lit(True).alias("has_customer"), *BUYER_COLUMNS
    )
    article_dim = clean_articles(articles).select(
        "article_id", lit(True).alias("has_article"), *ARTICLE_COLUMNS
    )
    joined = join_lookup(
        join_lookup(purchases, customer_dim, "customer_id", "left"),
        article_dim,
        "article_id",
        "left",
    )
    return joined.na.fill(False, ["has_customer", "has_article"]).select(
        "seq",
        "t_dat",
        "customer_id",
        "article_id",
        "sales_channel_id",
        known("price").alias("price"),
        log_price("price").alias("log_price"),
        *customer_dim.columns[1:],
        *article_dim.columns[1:],
    )
