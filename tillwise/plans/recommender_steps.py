"""Standalone jobs for each recommender stage, for tracing how a customer's recommendations are built."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillwise.defaults import LAST_WEEK_START, LIST_LENGTH
from tillwise.functions import dates, ids
from tillwise.operators import companions, history, popularity
from tillwise.operators import recommend as rules
from tillwise.plans.companions import SavedPairs, companion_pairs
from tillwise.plans.recommendations import recommend_submission
from tillwise.session import resolve_work_dir
from tillwise.sources.outputs import read_submission
from tillwise.sources.tables import read_table


def _read_keyed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = history.with_customer_key(read_table(spark, data_dir, "purchases"))
    return purchases.select("seq", "customer_key", "article_id", "t_dat")


def last_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase date, which marks the end of their last active week."""
    return history.get_last_purchase_dates(_read_keyed_purchases(spark, data_dir))


def attach_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with its customer's last purchase date and the number of days between the two."""
    return history.attach_last_purchase(_read_keyed_purchases(spark, data_dir))


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's age in days, relative to the latest date in the table."""
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.select(
        "seq",
        dates.days_between(popularity.latest_date_subquery(purchases), "t_dat").alias(
            "age_days"
        ),
    )


def repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units per customer and article within the customer's last active week."""
    return history.count_repeat_purchases(
        history.filter_recent_purchases(_read_keyed_purchases(spark, data_dir))
    )


def attach_repeat_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with its customer's all-time unit count for that article."""
    return history.attach_repeat_count(_read_keyed_purchases(spark, data_dir))


def distinct_buyers(
    spark: SparkSession, data_dir: str, article: int | None = None
) -> DataFrame:
    """Return the distinct buyers of one article, by default the all-time best seller."""
    purchases = read_table(spark, data_dir, "purchases")
    return companions.distinct_buyers(
        purchases, article or popularity.get_all_time_best_seller(purchases)
    )


def top_companion(
    spark: SparkSession, data_dir: str, article: int | None = None
) -> DataFrame:
    """Find the top companion of one article, by default the all-time best seller, without mining all pairs."""
    purchases = read_table(spark, data_dir, "purchases")
    return companions.find_top_companion(
        purchases, article or popularity.get_all_time_best_seller(purchases)
    )


def save_pairs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mine and save the companion pairs, and count the articles that map to each companion."""
    return (
        companion_pairs(spark, data_dir, work_dir)
        .groupBy("companion_id")
        .agg(count("*").alias("n_articles"))
    )


def load_pairs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the companion pairs used for scoring, mining them first if none are saved for this input."""
    return SavedPairs(spark, data_dir, work_dir).load_or_mine(
        read_table(spark, data_dir, "purchases")
    )


def lookup_companions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Left-join the articles from each customer's last active week to their saved companions."""
    return rules.lookup_companions(
        repeat_counts(spark, data_dir), load_pairs(spark, data_dir, work_dir)
    )


def union_candidates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count each customer's history candidates and additional companion candidates."""
    candidates = rules.personal_candidates(
        _read_keyed_purchases(spark, data_dir),
        SavedPairs(spark, data_dir, work_dir).load_or_mine,
    )
    return candidates.groupBy("customer_key").agg(
        count_if(col("tier") == 1).alias("n_history"),
        count_if(col("tier") == 2).alias("n_companions"),
    )


def concat_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Concatenate each buyer's untruncated candidates into one string."""
    get_pairs = SavedPairs(spark, data_dir, work_dir).load_or_mine
    return rules.concat_predictions(
        rules.personal_candidates(_read_keyed_purchases(spark, data_dir), get_pairs)
    )


def join_audience(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each audience row's personal list before best-seller padding; empty for customers with no purchases."""
    saved_pairs = SavedPairs(spark, data_dir, work_dir)
    personal_lists = rules.build_personal_lists(
        _read_keyed_purchases(spark, data_dir),
        saved_pairs.load_or_mine,
        will_mine=not saved_pairs.exists(),
    )
    prediction = coalesce(ids.format_article_ids("article_ids"), lit("")).alias(
        "prediction"
    )
    return rules.join_audience(
        read_table(spark, data_dir, "audience"), personal_lists
    ).select("seq", "customer_id", prediction)


def pad_and_truncate(
    spark: SparkSession, data_dir: str, since: date = LAST_WEEK_START
) -> DataFrame:
    """Pad each buyer's history with best sellers, producing recommendations without companions."""
    purchases = _read_keyed_purchases(spark, data_dir)
    history_lists = history.history_lists(
        history.aggregate_history(history.filter_recent_purchases(purchases)),
        LIST_LENGTH,
    )
    padded_lists = rules.fill_with_best_sellers(history_lists, purchases, since)
    return padded_lists.select(
        "customer_key", ids.format_article_ids("article_ids").alias("prediction")
    )


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the submission without writing anything, using best sellers from the table's last seven days."""
    recommendations = rules.recommend(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "audience"),
    )
    return recommendations.select("seq", "customer_id", "prediction")


def write_submission(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the submission, then read its rows back from the CSV files as a consumer would."""
    output_dir = resolve_work_dir(spark, work_dir)
    recommend_submission(spark, data_dir, output_dir)
    return read_submission(spark, f"{output_dir}/submission").withColumnRenamed(
        "seq", "line"
    )
