"""Recommendation jobs, from the best-seller fallback to the full submission."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import HISTORY_DAYS, LAST_WEEK_START, LIST_LENGTH
from tillwise.functions.ids import article_token
from tillwise.operators import history, popularity, recommend
from tillwise.operators.cleaning import validate_purchases
from tillwise.plans.companions import SavedPairs
from tillwise.session import get_dataset_work_dir, materialize, resolve_work_dir
from tillwise.sources.outputs import write_submission
from tillwise.sources.store import Table
from tillwise.sources.tables import read_table


def recommend_submission(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: date = LAST_WEEK_START,
    k: int = LIST_LENGTH,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Generate recommendations for every audience row, and publish them as CSV to ``submission``.

    Companions saved for this input are reused, so a restart skips the mining. Without ``work_dir`` the submission is
    written to ``get_dataset_work_dir(spark, data_dir)``, so a rerun overwrites it there too.
    """
    purchases = read_table(spark, data_dir, "purchases")
    audience = read_table(spark, data_dir, "audience")
    get_pairs = SavedPairs(spark, data_dir, work_dir).load_or_mine
    recommendations = recommend.recommend(
        validate_purchases(purchases), audience, get_pairs, k, days, since
    )
    predictions = materialize(
        recommendations.select("seq", "customer_id", "prediction")
    )
    write_submission(
        predictions, f"{work_dir or get_dataset_work_dir(spark, data_dir)}/submission"
    )
    return predictions


def personal_candidates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each buyer's untruncated candidates: recent purchases, followed by their saved companions.

    The candidates are also written to ``candidate_texts`` as one string per customer.
    """
    purchases = read_table(spark, data_dir, "purchases")
    candidates = recommend.personal_candidates(
        purchases, SavedPairs(spark, data_dir, work_dir).load_or_mine
    )
    Table(spark, f"{resolve_work_dir(spark, work_dir)}/candidate_texts").replace(
        recommend.concat_predictions(candidates)
    )
    return candidates


def recommend_distinct(
    spark: SparkSession, data_dir: str, since: date = LAST_WEEK_START
) -> DataFrame:
    """Return deduplicated recommendations per audience customer for serving, as ranked rows with their source."""
    customers = recommend.deduplicate_audience(read_table(spark, data_dir, "audience"))
    purchases = read_table(spark, data_dir, "purchases")
    return recommend.explain_lists(
        recommend.recommend(purchases, customers, since=since, distinct=True)
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, since: date = LAST_WEEK_START
) -> DataFrame:
    """Count the submission lists in which each article appears, ranks first, or is duplicated."""
    purchases = read_table(spark, data_dir, "purchases")
    audience = read_table(spark, data_dir, "audience")
    return recommend.compute_exposure(
        recommend.recommend(purchases, audience, since=since), audience
    )


def popular_articles(
    spark: SparkSession, data_dir: str, since: date = LAST_WEEK_START
) -> DataFrame:
    """Return last week's best sellers, the fallback for every customer."""
    best_sellers = popularity.popular_articles(
        read_table(spark, data_dir, "purchases"), since
    )
    return best_sellers.withColumn("token", article_token("article_id"))


def best_sellers_by_age_band(
    spark: SparkSession, data_dir: str, since: date = LAST_WEEK_START
) -> DataFrame:
    """Return last week's best sellers per ten-year age band, a more targeted fallback for cold-start customers."""
    purchases = read_table(spark, data_dir, "purchases")
    customers = read_table(spark, data_dir, "customers")
    return popularity.best_sellers_by_age_band(purchases, customers, since)


def recent_purchases(
    spark: SparkSession, data_dir: str, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return the purchases in each customer's last active week, with the last purchase date and repeat counts."""
    purchases = history.with_customer_key(read_table(spark, data_dir, "purchases"))
    recent = history.filter_recent_purchases(
        purchases.select("seq", "customer_key", "article_id", "t_dat"), days
    )
    return history.attach_repeat_count(materialize(recent))


def rank_history(
    spark: SparkSession, data_dir: str, days: int = HISTORY_DAYS
) -> DataFrame:
    """Build a buy-again list from each customer's last active week, ranked by purchase count and then recency."""
    return history.rank_history(
        history.with_customer_key(read_table(spark, data_dir, "purchases")), days
    )
