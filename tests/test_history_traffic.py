"""Shuffle volume tests for customer purchase lookups and purchase histories."""

import pytest

from tests.traffic import measure_shuffle_bytes
from tillwise.operators import history

N = 60_000


@pytest.fixture
def purchases(spark, settings):
    """Skewed purchases: one customer has 10% of the rows, and every other customer's rows span partitions."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return spark.range(0, N, 1, 4).selectExpr(
        "id AS seq",
        f"if(id % 10 = 0, 0, xxhash64(id % {N // 4})) AS customer_key",
        "pmod(xxhash64(id), 200) AS article_id",
        "date_from_unix_date(int(id % 7)) AS t_dat",
    )


def test_filtering_by_a_few_customers_does_not_shuffle_purchases(spark, purchases):
    delivery = purchases.filter("seq BETWEEN 1 AND 9")
    actual = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: actual.extend(
                history.filter_by_customers(purchases, delivery).collect()
            ),
        )
        < N / 10
    )
    assert sorted(row.seq for row in actual) == [
        seq for seq in range(N) if 1 <= seq % (N // 4) <= 9
    ]


def shuffle_ratio(transform, purchases) -> float:
    """Return the transform's shuffle bytes relative to repartitioning the purchases by customer once."""
    spark = purchases.sparkSession
    baseline_bytes = measure_shuffle_bytes(
        spark, purchases.repartition("customer_key").toArrow
    )
    return (
        measure_shuffle_bytes(spark, lambda: transform(purchases).toArrow())
        / baseline_bytes
    )


def test_skew_detection_adds_minimal_shuffle(purchases, monkeypatch):
    monkeypatch.setattr("tillwise.operators.ordering.MAX_GROUP_ROWS", N - 1)
    assert shuffle_ratio(history.recent_articles, purchases) < 1.1


def test_skewed_customer_does_not_reshuffle_other_histories(purchases, monkeypatch):
    expected = sorted(history.get_top_history(purchases, 12).collect())
    monkeypatch.setattr("tillwise.operators.ordering.MAX_GROUP_ROWS", N // 10 - 1)
    assert shuffle_ratio(lambda df: history.get_top_history(df, 12), purchases) < 1.5
    assert sorted(history.get_top_history(purchases, 12).collect()) == expected
