"""Best sellers and other article popularity metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    date_sub,
    desc,
    floor,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tillwise.defaults import LIST_LENGTH
from tillwise.functions.dates import days_between, decay_weight, week_start
from tillwise.operators.cleaning import filter_since, impute_median
from tillwise.operators.history import count_repeat_purchases, with_customer_key
from tillwise.operators.joins import join_lookup
from tillwise.operators.ordering import collect_by_rank, with_running_totals, top_k


def latest_date_subquery(purchases: DataFrame) -> Column:
    """Return the latest purchase date as a scalar subquery."""
    return purchases.agg(F.max("t_dat")).scalar()


def sales_order() -> list[Column]:
    """Return the best-seller sort order: units descending, with ties broken by the smallest article id."""
    return [desc("units"), asc("article_id")]


def count_units_sold(purchases: DataFrame) -> DataFrame:
    """Count the ``units`` sold per article."""
    return purchases.groupBy("article_id").agg(count("*").alias("units"))


def get_all_time_best_seller(purchases: DataFrame) -> int | None:
    """Return the id of the article with the most units sold, or None if there are no purchases."""
    best_seller = count_units_sold(purchases).orderBy(sales_order()).first()
    return best_seller and best_seller.article_id


def popular_articles(
    purchases: DataFrame, since: date | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` best sellers from ``since`` on (default: the table's last seven days), with units and rank."""
    start_date = since or date_sub(latest_date_subquery(purchases), 6)
    return top_k(
        count_units_sold(filter_since(purchases, start_date)), [], sales_order(), k
    )


def popular_articles_subquery(
    purchases: DataFrame, since: date | None = None, k: int = LIST_LENGTH
) -> Column:
    """Return ``popular_articles`` as a scalar subquery that yields an array of at most ``k`` ids."""
    return (
        popular_articles(purchases, since, k)
        .agg(collect_by_rank("article_id"))
        .scalar()
    )


def best_sellers_by_age_band(
    purchases: DataFrame,
    customers: DataFrame,
    since: date,
    k: int = LIST_LENGTH,
    band_years: int = 10,
) -> DataFrame:
    """Return the ``k`` best sellers from ``since`` on for each age band of ``band_years`` years.

    Missing ages are imputed with the median.
    """
    ages_df = impute_median(customers.select("customer_id", "age"), "age").filter(
        col("age").isNotNull()
    )
    age_bands_df = ages_df.select(
        "customer_id",
        (band_years * floor(col("age") / band_years)).cast("int").alias("age_band"),
    )
    grouped_sales = join_lookup(
        filter_since(purchases, since), age_bands_df, "customer_id"
    ).groupBy("age_band", "article_id")
    best_sellers_df = top_k(
        grouped_sales.agg(count("*").alias("units")), ["age_band"], sales_order(), k
    )
    return best_sellers_df.select("age_band", "rank", "article_id", "units")


def rank_articles_by_units(purchases: DataFrame) -> DataFrame:
    """Rank all sold articles by units, with their distinct buyer count and cumulative share of total units."""
    sales_df = count_repeat_purchases(with_customer_key(purchases)).groupBy(
        "article_id"
    )
    sales_df = sales_df.agg(
        F.sum("product_count").alias("units"), count("*").alias("n_buyers")
    )
    ranked_df = with_running_totals(
        sales_df, [], sales_order(), {"rank": lit(1), "sold": "units"}
    )
    return ranked_df.select(
        *sales_df.columns,
        "rank",
        (col("sold") / col("total_sold")).alias("cumulative_share")
    )


def score_trending_articles(
    purchases: DataFrame, half_life_days: float = 7
) -> DataFrame:
    """Compute each article's time-decayed sales ``score`` and latest week-over-week ``growth`` ratio."""
    recency_df = purchases.select(
        "article_id",
        days_between(latest_date_subquery(purchases), "t_dat").alias("age"),
    )
    age_days = col("age")
    trends_df = recency_df.groupBy("article_id").agg(
        F.sum(decay_weight(age_days, half_life_days)).alias("score"),
        count_if(age_days < 7).alias("units_last_week"),
        count_if(age_days.between(7, 13)).alias("units_week_before"),
    )
    return trends_df.withColumn(
        "growth", try_divide("units_last_week", "units_week_before")
    )


def compute_life_cycles(purchases: DataFrame) -> DataFrame:
    """Compute when each article first sold, reached half its total units, peaked and last sold."""
    daily_df = purchases.groupBy("article_id", "t_dat").agg(count("*").alias("units"))
    # These windows hold one row per day, regardless of the article's sales volume.
    article_window = Window.partitionBy("article_id")
    daily_df = (
        daily_df.withColumn("week", week_start("t_dat"))
        .withColumns(
            {
                "so_far": F.sum("units").over(article_window.orderBy("t_dat")),
                "ever": F.sum("units").over(article_window),
            }
        )
        .withColumn(
            "in_week", F.sum("units").over(Window.partitionBy("article_id", "week"))
        )
    )
    life_cycles_df = daily_df.groupBy("article_id").agg(
        F.sum("units").alias("units"),
        F.min("t_dat").alias("first_day"),
        F.max("t_dat").alias("last_day"),
        F.min(when(2 * col("so_far") >= col("ever"), col("t_dat"))).alias("half_day"),
        min_by("week", struct(-col("in_week"), "week")).alias("peak_week"),
        F.max("in_week").alias("peak_units"),
    )
    return life_cycles_df.withColumn(
        "idle_days", days_between(latest_date_subquery(purchases), "last_day")
    )
