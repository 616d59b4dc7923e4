"""Item-to-item co-purchase mining. An article's companions are the other articles its buyers bought most.

``score(a, b)`` is the number of units of ``b``, on any date, bought by customers who ever bought ``a``. Repeat
purchases of ``b`` count while those of ``a`` do not, so scores are asymmetric. Ties go to the smallest id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, desc

from tillwise.operators.circles import find_top_partners
from tillwise.operators.history import (
    CUSTOMER_KEY_COLUMNS,
    distinct_customers,
    filter_by_customers,
    with_customer_key,
)
from tillwise.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from tillwise.operators.ordering import colocate_groups, keep_first
from tillwise.operators.pairing import GroupStats, Routing
from tillwise.session import materialize


def build_interaction_counts(
    purchases: DataFrame, item: str = "article_id"
) -> DataFrame:
    """Count ``units`` per ``owner`` (customer key) and ``item``."""
    return _count_units(_select_interactions(purchases, item))


def _select_interactions(purchases: DataFrame, item: str) -> DataFrame:
    return (
        with_customer_key(purchases)
        .select(*CUSTOMER_KEY_COLUMNS, item)
        .toDF("owner", "item")
    )


def _count_units(units: DataFrame) -> DataFrame:
    return units.groupBy("owner", "item").agg(count("*").alias("units"))


def distinct_buyers(purchases: DataFrame, article: int | Column) -> DataFrame:
    """Return the distinct keys of the customers who bought the article."""
    return distinct_customers(purchases.filter(col("article_id") == article))


def get_co_buyer_purchases(purchases: DataFrame, article: int | Column) -> DataFrame:
    """Return all purchases of other articles by the article's buyers, including repeat purchases."""
    other_purchases = purchases.filter(col("article_id") != article)
    return filter_by_customers(
        other_purchases, distinct_buyers(purchases, article)
    ).select(purchases.columns)


def find_top_companion(purchases: DataFrame, article: int | Column) -> DataFrame:
    """Return one article's top ``companion_id`` and ``score``, or no rows if its buyers bought nothing else."""
    scores = get_co_buyer_purchases(purchases, article).groupBy(
        col("article_id").alias("companion_id")
    )
    return (
        scores.agg(count("*").alias("score"))
        .orderBy(desc("score"), "companion_id")
        .limit(1)
    )


def companion_pairs(
    purchases: DataFrame,
    item: str = "article_id",
    only: DataFrame | None = None,
    routing: Routing = Routing(),
) -> DataFrame:
    """Return each article's top ``companion_id`` and ``score``, omitting articles whose buyers bought nothing else.

    ``item`` selects another granularity, such as products. ``only`` restricts the result to the given distinct items.
    To avoid a shuffle, ``purchases`` may be the materialized output of ``get_top_history`` called with ``with_rest``.
    """
    top_partners = _mine_top_companions(
        _materialize_interaction_counts(purchases, item), 1, only, routing
    )
    return top_partners.select("item", "partner", "score").toDF(
        item, "companion_id", "score"
    )


def top_companions(
    purchases: DataFrame, k: int, routing: Routing = Routing()
) -> DataFrame:
    """Return each article's top ``k`` companions, with ``score``, ``n_shared`` buyers and ``rank``."""
    top_partners = _mine_top_companions(
        _materialize_interaction_counts(purchases, "article_id"), k, None, routing
    )
    return top_partners.toDF("article_id", "companion_id", "score", "n_shared", "rank")


def product_companions(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Return each product's top companion product, represented by its best-selling article.

    Mining at product level excludes colour variants of the same product.
    """
    products = articles.select("article_id", "product_code").filter(
        col("product_code").isNotNull()
    )
    interactions = with_customer_key(
        join_lookup(purchases, products, "article_id")
    ).select(*CUSTOMER_KEY_COLUMNS, "product_code")
    pairs = companion_pairs(materialize(interactions), item="product_code")
    article_sales = purchases.groupBy("article_id").count().join(products, "article_id")
    best_sellers = keep_first(
        article_sales, ["product_code"], [desc("count"), "article_id"]
    ).select(
        col("product_code").alias("companion_id"),
        col("article_id").alias("show_article_id"),
    )
    return join_lookup(pairs, best_sellers, "companion_id").select(
        "product_code",
        col("companion_id").alias("companion_code"),
        "score",
        "show_article_id",
    )


def _materialize_interaction_counts(purchases: DataFrame, item: str) -> DataFrame:
    if {"units_ever", "is_whole"} <= set(purchases.columns):
        return purchases.select(
            *CUSTOMER_KEY_COLUMNS, item, "units_ever", "is_whole"
        ).toDF("owner", "item", "units", "is_whole")
    return materialize(
        colocate_groups(_select_interactions(purchases, item), ["owner"], _count_units)
    )


def _mine_top_companions(
    interactions: DataFrame, k: int, only: DataFrame | None, routing: Routing
) -> DataFrame:
    members = interactions.withColumnRenamed("item", "partner")
    groups = GroupStats(interactions, ["owner"], routing)
    target_items = None if only is None else materialize(only.toDF("item").distinct())
    if target_items is not None and target_items.count() <= MAX_BROADCAST_ROWS:
        queries = broadcast(target_items.withColumn("partner", col("item")))
        return find_top_partners(
            None, join_lookup(members, queries, "partner", "left"), groups, k
        )
    # Above the broadcast limit, tagging target items shuffles all interactions twice; mining every item is cheaper.
    top_partners = find_top_partners(
        None, members.withColumn("item", col("partner")), groups, k
    )
    return (
        top_partners
        if target_items is None
        else top_partners.join(target_items, "item", "left_semi")
    )
