"""Pair mining shuffles each customer's purchases once and returns the same companions for every routing strategy."""

import pytest

from tests.shop import collect_sorted_rows
from tests.traffic import measure_shuffle_bytes
from tillwise.operators import companions, ordering
from tillwise.operators.companions import companion_pairs
from tillwise.operators.pairing import Routing


@pytest.fixture
def purchases(spark):
    """Skewed purchases: one customer has a third of the rows."""
    columns = (
        "if(id % 3 = 0, 0, id % 200) AS customer_key",
        "pmod(xxhash64(id), 60) AS article_id",
    )
    return spark.range(0, 1500, 1, 4).selectExpr(*columns)


def self_join_baseline(purchases) -> list:
    customer_items = purchases.distinct().toDF("customer_key", "item")
    scores = (
        customer_items.join(purchases, "customer_key")
        .filter("item != article_id")
        .groupBy("item", "article_id")
        .count()
    )
    ascending_scores = sorted(
        collect_sorted_rows(scores), key=lambda row: (row[2], -row[1])
    )
    return sorted({row[0]: row for row in ascending_scores}.values())


def test_purchase_rows_are_shuffled_once(spark):
    n = 100_000
    columns = (
        "xxhash64(id div 25) AS customer_key",
        "pmod(xxhash64(id), 300) AS article_id",
    )
    purchases_df = spark.range(0, n, 1, 4).selectExpr(*columns)
    assert (
        measure_shuffle_bytes(spark, lambda: companion_pairs(purchases_df).collect())
        < 28 * n
    )


@pytest.mark.parametrize(
    "routing", [Routing(piece_size=4), Routing(partners_per_row=7)]
)
def test_skewed_customer_is_fully_counted(purchases, monkeypatch, routing):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 100)
    assert collect_sorted_rows(
        companion_pairs(purchases, routing=routing)
    ) == self_join_baseline(purchases)


def test_article_filter_exceeding_broadcast_limit(spark, purchases, monkeypatch):
    monkeypatch.setattr(companions, "MAX_BROADCAST_ROWS", 10)
    assert (
        collect_sorted_rows(companion_pairs(purchases, only=spark.range(30)))
        == self_join_baseline(purchases)[:30]
    )
