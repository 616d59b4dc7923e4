"""Customer and article embeddings, learned from purchases by matrix factorization."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p

from tillwise.defaults import LIST_LENGTH
from tillwise.functions.dates import days_between, decay_weight
from tillwise.functions.vectors import l2_normalize
from tillwise.models.factorization import Factorization
from tillwise.models.nearest import top_k_articles
from tillwise.operators.ordering import colocate_groups

# Demand for most articles declines after launch, so purchase weights decay with this half-life.
_HALF_LIFE_DAYS = 28

# Lower bound for decayed weights, since a weight of 0 would mean the purchase never happened.
_MIN_WEIGHT = 1e-6


def article_vectors(
    purchases: DataFrame, dimensions: int = 32, min_buyers: int = 5
) -> DataFrame:
    """Return an L2-normalized ``embedding`` for each article with at least ``min_buyers`` buyers."""
    interactions = colocate_groups(
        purchases.select("customer_id", "article_id"),
        ["customer_id"],
        lambda df: df.distinct(),
    )
    interactions = interactions.withColumn("strength", lit(1.0))
    vectors = Factorization(interactions, dimensions, confidence=1.0).traits.filter(
        col("n_buyers") >= min_buyers
    )
    return vectors.select(
        "article_id", "n_buyers", l2_normalize("vector", dimensions).alias("embedding")
    )


def taste_recommendations(
    purchases: DataFrame,
    audience: DataFrame,
    cutoff: date,
    k: int = LIST_LENGTH,
    dimensions: int = 16,
) -> DataFrame:
    """Recommend ``k`` articles, with ``rank`` and ``score``, to each audience customer who bought before ``cutoff``."""
    history = purchases.filter(col("t_dat") < cutoff).select(
        "customer_id", "article_id", "t_dat"
    )
    strength = log1p(
        F.sum(decay_weight(days_between(lit(cutoff), "t_dat"), _HALF_LIFE_DAYS))
    )
    strength = greatest(strength, lit(_MIN_WEIGHT)).alias("strength")
    interactions = colocate_groups(
        history,
        ["customer_id"],
        lambda df: df.groupBy("customer_id", "article_id").agg(strength),
    )
    model = Factorization(interactions, dimensions, confidence=20.0)
    audience_factors = model.tastes.join(
        audience.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    return top_k_articles(audience_factors, model.traits, dimensions, k)
