"""Model training and inference jobs. Data on or after a job's cutoff is withheld from its model to prevent leakage."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import LAST_WEEK_START
from tillwise.models import ages, demand, propensity, ranking, segments, tastes
from tillwise.sources.tables import read_table

LAST_FOUR_WEEKS_START = LAST_WEEK_START - timedelta(weeks=3)


def learned_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK_START
) -> DataFrame:
    """Recommend articles to audience customers with a purchase history, using collaborative filtering on purchases."""
    purchases = read_table(spark, data_dir, "purchases")
    audience = read_table(spark, data_dir, "audience")
    return tastes.taste_recommendations(purchases, audience, cutoff)


def learned_candidate_ranking(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK_START
) -> DataFrame:
    """Rank history, companion and best-seller candidates by predicted purchase probability for the next week."""
    return ranking.rank_candidates(read_table(spark, data_dir, "purchases"), cutoff)


def learned_article_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn embeddings in which articles with similar buyers are close. The section is joined only for display."""
    embeddings = tastes.article_vectors(read_table(spark, data_dir, "purchases"))
    enriched = embeddings.join(
        read_table(spark, data_dir, "articles"), "article_id", "left"
    )
    return enriched.select("article_id", "n_buyers", "section_no", "embedding")


def learned_age_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict customer ages from their purchases, to improve on median imputation of missing ages."""
    return ages.predict_ages(
        *(
            read_table(spark, data_dir, name)
            for name in ("customers", "purchases", "articles")
        )
    )


def learned_customer_segments(
    spark: SparkSession, data_dir: str, k: int = 8
) -> DataFrame:
    """Cluster buyers into segments by the shop sections they buy from."""
    purchases = read_table(spark, data_dir, "purchases")
    articles = read_table(spark, data_dir, "articles")
    return segments.customer_segments(purchases, articles, k)


def learned_return_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_FOUR_WEEKS_START,
    training_periods: int = 3,
) -> DataFrame:
    """Predict each past buyer's probability of buying within four weeks, to decide who receives recommendations.

    The model is trained on the outcomes of the last ``training_periods`` four-week periods before the cutoff.
    """
    purchases = read_table(spark, data_dir, "purchases")
    customers = read_table(spark, data_dir, "customers")
    return propensity.return_propensity(
        purchases, customers, cutoff, training_periods=training_periods
    )


def learned_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK_START
) -> DataFrame:
    """Forecast next week's unit sales per article, so the fallback can show the predicted best sellers."""
    return demand.demand_forecast(read_table(spark, data_dir, "purchases"), cutoff)
