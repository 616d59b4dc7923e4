"""Correctness and shuffle volume tests for the candidate ranker's features."""

import math
import random
from datetime import date, timedelta

import pytest

from tests.shop import make_df
from tests.traffic import measure_shuffle_bytes
from tillwise.models.ranking import Profiles, candidate_features, train_ranker
from tillwise.operators import ordering

CUTOFF = date(2020, 9, 16)


def make_profiles(spark, n_customers: int, n_articles: int) -> Profiles:
    """Build customer and article profiles, omitting customer 0 and article 0."""
    customer_columns = (
        "id AS customer_key",
        "double(id % 2) AS fn",
        "if(id % 3 = 0, 'ACTIVE', 'LAPSED') AS club_member_status",
    )
    articles = spark.range(1, n_articles).selectExpr(
        "id AS article_id", "int(id % 4) AS section_no"
    )
    return Profiles(spark.range(1, n_customers).selectExpr(*customer_columns), articles)


@pytest.mark.parametrize("group_rows", [60, ordering.MAX_GROUP_ROWS])
def test_features_match_reference_with_and_without_skew_handling(
    spark, monkeypatch, group_rows
):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", group_rows)
    rng = random.Random(1)
    purchases = [
        (min(rng.randrange(12), 6), rng.randrange(20), rng.randint(8, 40))
        for _ in range(240)
    ]
    purchases += [(6, 0, 2), (6, 5, 1), (6, 5, 1)]
    orders = set(purchases)
    positives = [(1, 5), (6, 0), (6, 77), (99, 5)]
    rows = [
        (customer, article, CUTOFF - timedelta(days_ago))
        for customer, article, days_ago in purchases
    ]
    actual = candidate_features(
        make_df(spark, rows, "customer_key long, article_id long, t_dat date"),
        CUTOFF,
        spark.range(20).selectExpr("id AS article_id", "id div 2 AS companion_id"),
        profiles=make_profiles(spark, 7, 20),
        bought=make_df(spark, positives, "customer_key long, article_id long"),
    ).collect()

    visits = {
        customer: {days_ago for buyer, _, days_ago in orders if buyer == customer}
        for customer in range(7)
    }
    history = {
        (customer, article)
        for customer, article, days_ago in orders
        if days_ago - min(visits[customer]) < 7
    }
    companions = [(customer, article // 2) for customer, article in history]
    popular = {(customer, article) for customer in visits for article in (0, 5)}
    assert sorted((row.customer_key, row.article_id) for row in actual) == sorted(
        {*history, *companions, *popular}
    )
    for row in actual:
        customer, article = key = row.customer_key, row.article_id
        section_articles = {
            other for other in range(1, 20) if article and other % 4 == article % 4
        }
        counts = {
            "history": key in history,
            "companion": companions.count(key),
            "best_seller": key in popular,
        }
        scopes = {
            "own": ({customer}, {article}),
            "all": (visits, {article}),
            "section": ({customer}, section_articles),
        }
        for name, (customers, articles) in scopes.items():
            order_ages = [
                days_ago
                for buyer, item, days_ago in orders
                if buyer in customers and item in articles
            ]
            counts |= {
                f"{name}_orders_{half_life}d": sum(
                    0.5 ** (days_ago / half_life) for days_ago in order_ages
                )
                for half_life in (7, 60)
            }
        expected = {name: math.log1p(count) for name, count in counts.items()} | {
            "recency": math.log(min(visits[customer])),
            "visits": math.log(len(visits[customer])),
            "gets_news": customer % 2,
            "member": float(customer in (3, 6)),
        }
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row.bought == (key in positives)


def test_training_does_not_shuffle_feature_rows(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n = 40_000
    purchases = spark.range(0, n, 1, 4).selectExpr(
        "id div 10 AS customer_key",
        "pmod(xxhash64(id), 500) AS article_id",
        f"DATE'{CUTOFF}' - int(1 + pmod(xxhash64(id div 3), 100)) AS t_dat",
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: train_ranker(purchases, CUTOFF, make_profiles(spark, n // 10, 500)),
        )
        < 130 * n
    )
