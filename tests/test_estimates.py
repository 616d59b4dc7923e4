"""Test that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from itertools import product

import pytest

from tests.comparing import connect
from tillwise.plans import estimates
from tillwise.plans.shared_sql import (
    KEYED_PURCHASES_CTE,
    PURCHASES,
    WEEK_START,
    ranked_pairs_sql,
)


@pytest.fixture(params=["medium_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_approx_quantiles_are_observed_prices_within_rank_error(spark, shop):
    prices = dict(
        run_reference_query(
            shop,
            f"""
        SELECT coalesce(strftime(t_dat, '%Y-%m'), 'all'), list(price ORDER BY price) FROM {PURCHASES}
        WHERE price IS NOT NULL GROUP BY ROLLUP (strftime(t_dat, '%Y-%m')) HAVING count(*) > 0
    """,
        )
    )
    rows = estimates.approx_price_quantiles(spark, shop).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(prices, (1, 25, 50, 75, 99))
    )
    for period, percentile, n, quantile in rows:
        assert n == len(prices[period]) and quantile in prices[period]
        assert bisect_left(prices[period], quantile) <= (percentile / 100 + 0.005) * n
        assert bisect_right(prices[period], quantile) >= (percentile / 100 - 0.005) * n


def test_approx_distinct_buyers_are_within_five_percent(spark, shop):
    expected = run_reference_query(
        shop,
        f"""
        WITH sold AS (
            SELECT product_group_name AS name, {WEEK_START} AS week, customer_id
            FROM purchases JOIN articles USING (article_id)
        )
        SELECT name, w.week, count(*) FILTER (s.week = w.week), count(DISTINCT customer_id) FILTER (s.week = w.week),
               count(DISTINCT customer_id)
        FROM (SELECT DISTINCT name, week FROM sold) w JOIN sold s USING (name)
        WHERE w.week - s.week BETWEEN 0 AND 21 GROUP BY name, w.week
    """,
    )
    actual = estimates.approx_distinct_buyers(spark, shop).collect()
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05)


def test_ninety_percent_of_approx_companions_are_near_top_score(spark, shop):
    query = f"WITH {KEYED_PURCHASES_CTE} SELECT *, score / max(score) OVER (PARTITION BY article_id) FROM {ranked_pairs_sql()}"
    relative_scores = {row[:2]: row[-1] for row in run_reference_query(shop, query)}
    actual = estimates.approx_companions(spark, shop).collect()
    assert sorted(row.article_id for row in actual) == sorted(
        {article for article, _ in relative_scores}
    )
    assert sum(relative_scores[tuple(row)] >= 0.8 for row in actual) >= 0.9 * len(
        actual
    )
