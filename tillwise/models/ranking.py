"""Rank rule-based candidates by their predicted probability of purchase in the coming week."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lit,
    log1p,
    sort_array,
    when,
)

from tillwise.defaults import HISTORY_DAYS, LIST_LENGTH
from tillwise.functions.dates import WEEK, days_between, decay_weight
from tillwise.models.linear import LinearModel, fit_logistic
from tillwise.models.propensity import activity_features
from tillwise.operators.companions import companion_pairs
from tillwise.operators.evaluation import (
    CANDIDATE_SOURCES,
    generate_candidates,
    source_count_aggs,
    split_train_test,
)
from tillwise.operators.history import (
    CUSTOMER_KEY_COLUMNS,
    filter_by_customers,
    with_customer_key,
)
from tillwise.operators.joins import join_lookup
from tillwise.operators.ordering import (
    ROWS_PER_TASK,
    colocate_groups,
    collect_by_rank,
    rank_all,
    top_k,
)
from tillwise.operators.popularity import popular_articles_subquery
from tillwise.operators.reshaping import union_all
from tillwise.session import materialize, run_concurrently, choose_num_partitions

_CANDIDATE_KEYS = [*CUSTOMER_KEY_COLUMNS, "article_id"]
_CUSTOMER_SECTION_KEYS = [*CUSTOMER_KEY_COLUMNS, "section_no"]

# Half-lives, in days, for the time-decayed order counts.
_HALF_LIVES = (7, 60)


class Profiles(NamedTuple):
    """Cleaned customer and article dimension tables that provide additional ranking features."""

    customers: DataFrame
    articles: DataFrame


def _half_life_column_names(prefix: str) -> list[str]:
    return [f"{prefix}_{days}d" for days in _HALF_LIVES]


def _decayed_order_counts(prefix: str) -> list[Column]:
    return [
        F.sum(decay_weight(col("days_ago"), days)).alias(name)
        for name, days in zip(_half_life_column_names(prefix), _HALF_LIVES)
    ]


def _section_orders() -> dict[str, Column]:
    return dict(
        zip(
            _half_life_column_names("section_orders"),
            map(F.sum, _half_life_column_names("own_orders")),
        )
    )


def candidate_features(
    purchases: DataFrame,
    cutoff: date,
    pairs: DataFrame | None = None,
    customers: DataFrame | None = None,
    profiles: Profiles | None = None,
    bought: DataFrame | None = None,
) -> DataFrame:
    """Build each existing buyer's candidates for the week from ``cutoff``. All columns but the two keys are features.

    Only purchases before the cutoff are used; precomputed ``pairs`` must be mined from these too. ``customers``
    restricts the result to the given customers. ``profiles`` adds the customer's newsletter flag, membership and order
    counts in the article's section. ``bought`` adds a label of that name, true for the candidates it contains.

    Feature rows are wide, so they are built after co-partitioning orders and candidates to avoid shuffling them.
    """
    history = with_customer_key(purchases.filter(col("t_dat") < cutoff))
    units = history.select(
        *_CANDIDATE_KEYS, days_between(lit(cutoff), "t_dat").alias("days_ago")
    )
    all_orders, pairs = run_concurrently(
        purchases.sparkSession,
        [
            lambda: materialize(
                colocate_groups(
                    units, CUSTOMER_KEY_COLUMNS, _orders_via_window, _orders_via_join
                )
            ),
            lambda: materialize(companion_pairs(history)) if pairs is None else pairs,
        ],
    )
    orders = (
        all_orders
        if customers is None
        else materialize(filter_by_customers(all_orders, customers))
    )
    demand = all_orders.groupBy("article_id").agg(*_decayed_order_counts("all_orders"))
    buyers, articles = run_concurrently(
        purchases.sparkSession,
        [
            partial(materialize, _buyer_features(orders, profiles)),
            partial(materialize, _with_section(demand, profiles)),
        ],
    )
    popular_ids = popular_articles_subquery(history, cutoff - WEEK)

    def build_features(is_colocated: bool) -> DataFrame:
        order_subset, buyer_subset = (
            df.filter(col("is_whole") == is_colocated).drop("is_whole")
            for df in (orders, buyers)
        )
        recent = (
            order_subset.filter(col("days_ago") - col("last_visit") < HISTORY_DAYS)
            .select(_CANDIDATE_KEYS)
            .distinct()
        )
        raw_candidates = _with_article_features(
            generate_candidates(recent, pairs, buyer_subset, popular_ids),
            articles,
            popular_ids,
        )
        interactions = order_subset.drop("last_visit")
        if bought is not None:
            interactions = union_all(
                [
                    interactions,
                    join_lookup(
                        bought, buyer_subset, CUSTOMER_KEY_COLUMNS, "left_semi"
                    ).withColumn("bought", lit(True)),
                ]
            )
        combined = union_all([_with_section(interactions, profiles), raw_candidates])
        if not is_colocated:
            return _features_via_join(
                _aggregate_by_customer_article(combined), buyer_subset
            )
        n_partitions = choose_num_partitions(
            combined,
            (order_subset.count() + 2 * LIST_LENGTH * buyer_subset.count())
            / ROWS_PER_TASK,
        )
        return _features_via_window(
            _aggregate_by_customer_article(
                combined.repartition(n_partitions, *CUSTOMER_KEY_COLUMNS)
            ),
            buyer_subset,
        )

    candidates = union_all(
        map(
            build_features,
            [True, False] if buyers.filter("NOT is_whole").count() else [True],
        )
    )
    count_columns = [
        *CANDIDATE_SOURCES,
        *_half_life_column_names("own_orders"),
        *_half_life_column_names("all_orders"),
    ]
    count_columns += _half_life_column_names("section_orders") if profiles else []
    candidates = (
        candidates.drop("section_no")
        .na.fill(0.0)
        .withColumns({name: log1p(name) for name in count_columns})
    )
    # Add interaction terms, since a source's predictive value depends on the customer's recency.
    return candidates.withColumns(
        {
            f"{source}_recency": col(source) * col("recency")
            for source in CANDIDATE_SOURCES
        }
    )


def _orders_via_window(units: DataFrame) -> DataFrame:
    return units.distinct().withColumn(
        "last_visit", F.min("days_ago").over(Window.partitionBy(*CUSTOMER_KEY_COLUMNS))
    )


def _orders_via_join(units: DataFrame) -> DataFrame:
    return join_lookup(
        units.distinct(),
        units.groupBy(*CUSTOMER_KEY_COLUMNS).agg(F.min("days_ago").alias("last_visit")),
        CUSTOMER_KEY_COLUMNS,
    )


def _buyer_features(orders: DataFrame, profiles: Profiles | None) -> DataFrame:
    """Build per-customer features. Visits are shuffled as one array, bounded by the number of calendar days."""
    group_keys = [*CUSTOMER_KEY_COLUMNS, "is_whole"]
    visit_days = orders.groupBy(group_keys).agg(
        sort_array(collect_set("days_ago")).alias("days")
    )
    activity = (
        feature.alias(name)
        for name, feature in activity_features(col("days_ago")).items()
    )
    buyers = (
        visit_days.select(*group_keys, explode("days").alias("days_ago"))
        .groupBy(group_keys)
        .agg(*activity)
    )
    if not profiles:
        return buyers
    customer_flags = (
        with_customer_key(profiles.customers)
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(
            F.max("fn").alias("gets_news"),
            F.max((col("club_member_status") == "ACTIVE").cast("double")).alias(
                "member"
            ),
        )
    )
    return join_lookup(buyers, customer_flags, CUSTOMER_KEY_COLUMNS, "left")


def _with_section(df: DataFrame, profiles: Profiles | None) -> DataFrame:
    if not profiles:
        return df
    return join_lookup(
        df, profiles.articles.select("article_id", "section_no"), "article_id", "left"
    )


def _with_article_features(
    candidates: DataFrame, articles: DataFrame, popular_ids: Column
) -> DataFrame:
    """Join article features. The few best sellers cover most candidates, so their features are always broadcast."""
    is_popular = col("source") == "best_seller"
    best_sellers = broadcast(
        articles.filter(array_contains(popular_ids, col("article_id")))
    )
    return union_all(
        [
            join_lookup(candidates.filter(is_popular), best_sellers, "article_id"),
            join_lookup(candidates.filter(~is_popular), articles, "article_id"),
        ]
    )


def _aggregate_by_customer_article(df: DataFrame) -> DataFrame:
    """Aggregate order and source counts per customer and article, including articles that are not candidates."""
    label_aggs = (
        [(count("bought") > 0).alias("bought")] if "bought" in df.columns else []
    )
    return df.groupBy(
        [name for name in (*_CUSTOMER_SECTION_KEYS, "article_id") if name in df.columns]
    ).agg(
        *source_count_aggs(),
        *_decayed_order_counts("own_orders"),
        *(F.max(name).alias(name) for name in _half_life_column_names("all_orders")),
        *label_aggs,
    )


def _filter_candidates(aggregated: DataFrame) -> DataFrame:
    return aggregated.filter(greatest(*CANDIDATE_SOURCES) > 0)


def _features_via_window(aggregated: DataFrame, buyers: DataFrame) -> DataFrame:
    if "section_no" in aggregated.columns:
        has_section = col("section_no").isNotNull()
        window = Window.partitionBy(_CUSTOMER_SECTION_KEYS)
        section_totals = {
            name: when(has_section, orders.over(window))
            for name, orders in _section_orders().items()
        }
        aggregated = aggregated.withColumns(section_totals)
    return _filter_candidates(aggregated).join(buyers, list(CUSTOMER_KEY_COLUMNS))


def _features_via_join(aggregated: DataFrame, buyers: DataFrame) -> DataFrame:
    """Join-based equivalent of ``_features_via_window``, for customers whose orders may not fit in one task."""
    if "section_no" not in aggregated.columns:
        return join_lookup(_filter_candidates(aggregated), buyers, CUSTOMER_KEY_COLUMNS)
    aggregated = materialize(aggregated)
    section_totals = aggregated.groupBy(_CUSTOMER_SECTION_KEYS).agg(
        *(orders.alias(name) for name, orders in _section_orders().items())
    )
    return join_lookup(
        join_lookup(
            _filter_candidates(aggregated),
            section_totals,
            _CUSTOMER_SECTION_KEYS,
            "left",
        ),
        buyers,
        CUSTOMER_KEY_COLUMNS,
    )


def train_ranker(
    purchases: DataFrame, cutoff: date, profiles: Profiles | None = None
) -> LinearModel:
    """Train a ranker on candidates generated one week before ``cutoff``, labelled with that week's purchases."""
    history, bought = split_train_test(
        purchases.filter(col("t_dat") < cutoff), cutoff - WEEK
    )
    examples = candidate_features(
        history, cutoff - WEEK, profiles=profiles, bought=bought
    )
    features = [
        name for name in examples.columns if name not in (*_CANDIDATE_KEYS, "bought")
    ]
    return fit_logistic(examples, features, "bought")


def rank_candidates(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Train a ranker and return the ``chance`` and ``rank`` of every candidate for the week from ``cutoff``."""
    model, candidates = run_concurrently(
        purchases.sparkSession,
        [
            partial(train_ranker, purchases, cutoff),
            lambda: materialize(candidate_features(purchases, cutoff)),
        ],
    )
    scored = candidates.select(*_CANDIDATE_KEYS, model.chance().alias("chance"))
    return rank_all(scored, CUSTOMER_KEY_COLUMNS, [desc("chance"), "article_id"])


def ranked_lists(
    candidates: DataFrame, model: LinearModel, k: int = LIST_LENGTH
) -> DataFrame:
    """Score ``candidate_features`` rows and return each customer's top ``k`` as the array ``article_ids``."""
    scored = candidates.select(*_CANDIDATE_KEYS, model.chance().alias("chance"))
    top_candidates = top_k(
        scored, CUSTOMER_KEY_COLUMNS, [desc("chance"), "article_id"], k
    )
    return top_candidates.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        collect_by_rank("article_id").alias("article_ids")
    )
