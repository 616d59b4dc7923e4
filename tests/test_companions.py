"""Test that companion mining matches a brute-force pair count under every routing configuration."""

import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.comparing import assert_all_routings_match
from tests.shop import LAST_DAY, bought, make_df, collect_sorted_rows
from tests.traffic import measure_shuffle_bytes
from tillwise.operators import circles, pairing
from tillwise.operators.companions import companion_pairs, top_companions
from tillwise.operators.pairing import Routing
from tillwise.session import materialize

ROUTINGS = {
    "whole baskets": Routing(),
    "baskets in pieces": Routing(piece_size=3),
    "a few wide customers": Routing(piece_size=12, partners_per_row=6),
    "all customers wide": Routing(piece_size=2, partners_per_row=0),
    "crowded articles": Routing(crowd=100),
    "wide and crowded": Routing(piece_size=4, partners_per_row=4, crowd=20),
}


def random_purchase_lines(seed: int) -> list[tuple]:
    """Generate purchases for regular customers, one bulk buyer and two customers who buy most articles once.

    One article has no co-purchases.
    """
    rng = random.Random(seed)
    lines = [
        (key, int(1 + 45 * rng.random() ** 2))
        for key in range(50)
        for _ in range(rng.randint(1, 9))
    ]
    lines += [(100, rng.randint(1, 60)) for _ in range(140)]
    lines += [
        (key, article) for key in (101, 102) for article in rng.sample(range(1, 71), 50)
    ]
    return [(LAST_DAY, key, article) for key, article in [*lines, (103, 99), (103, 99)]]


def count_all_pairs(lines, k: int) -> list[tuple]:
    histories = defaultdict(Counter)
    for _, key, article in lines:
        histories[key][article] += 1
    rows = []
    for article in sorted({article for _, _, article in lines}):
        buyer_histories = [
            history for history in histories.values() if article in history
        ]
        scores = sum(buyer_histories, Counter())
        top_k = sorted(
            scores.keys() - {article},
            key=lambda companion: (-scores[companion], companion),
        )[:k]
        rows += [
            (
                article,
                companion,
                scores[companion],
                sum(companion in history for history in buyer_histories),
                rank,
            )
            for rank, companion in enumerate(top_k, start=1)
        ]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_top_companions(spark, settings, seed):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    lines = random_purchase_lines(seed)
    mine_companions = partial(
        top_companions, make_df(spark, bought(lines), "purchases"), 4
    )
    assert_all_routings_match(
        spark, ROUTINGS, mine_companions, count_all_pairs(lines, 4)
    )


def test_companion_pairs_for_selected_articles(spark):
    lines = random_purchase_lines(3)
    selected_ids = [*range(2, 71, 2), 99, 1234]
    selected_df = make_df(
        spark, [(article,) for article in selected_ids], "article_id long"
    )
    mine_companions = partial(
        companion_pairs, make_df(spark, bought(lines), "purchases"), only=selected_df
    )
    assert_all_routings_match(
        spark,
        ROUTINGS,
        mine_companions,
        [row[:3] for row in count_all_pairs(lines, 1) if row[0] in selected_ids],
    )


def test_full_catalog_accounts_do_not_cause_pair_explosion(spark):
    """Three accounts with 200,000 articles each would produce 120 billion pairs if fully expanded."""
    n = 200_000
    wholesale_df = spark.range(3 * n).select(
        (col("id") % 3).alias("customer_key"), expr("id div 3 + 1 AS article_id")
    )
    retail_df = make_df(
        spark, [(9, 150_000), (9, 170_000)], "customer_key long, article_id long"
    )
    actual_df = (
        companion_pairs(wholesale_df.unionByName(retail_df))
        .groupBy("companion_id", "score")
        .count()
    )
    assert collect_sorted_rows(actual_df) == [
        (1, 3, n - 3),
        (2, 3, 1),
        (150_000, 4, 1),
        (170_000, 4, 1),
    ]


def test_pairs_are_not_materialized_for_distinct_half_catalog_accounts(
    spark, monkeypatch
):
    """Nearly every article has a distinct set of wide accounts, so the aggregated scores cover 16 million pairs."""
    materialized_counts = []

    def materialize_and_count(df):
        materialized_counts.append((df := materialize(df)).count())
        return df

    for module in (circles, pairing):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    purchase_matrix = np.random.default_rng(1).random((16, 4000)) < 0.5
    purchases_df = make_df(
        spark,
        np.argwhere(purchase_matrix).tolist(),
        "customer_key long, article_id long",
    )
    scores = purchase_matrix.T.astype(np.float32) @ purchase_matrix
    np.fill_diagonal(scores, 0)
    expected = [
        (article, row.argmax(), row.max())
        for article, row in enumerate(scores)
        if row.any()
    ]
    assert collect_sorted_rows(companion_pairs(purchases_df)) == expected
    assert sum(materialized_counts) <= 2 * purchase_matrix.sum()


def test_shuffle_bytes_per_purchase_do_not_grow_with_basket_size(spark):
    def measure_shuffle(basket_size: int) -> int:
        columns = (
            f"id div {basket_size} AS customer_key",
            "pmod(xxhash64(id), 1000000) AS article_id",
        )
        mine_companions = partial(
            companion_pairs, spark.range(20_000).selectExpr(*columns)
        )
        return measure_shuffle_bytes(
            spark,
            lambda: mine_companions(routing=Routing(partners_per_row=10_000)).collect(),
        )

    assert measure_shuffle(5000) < 1.5 * measure_shuffle(100)
