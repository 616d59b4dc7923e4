"""DuckDB SQL queries for evaluation metrics on held-out weeks."""

from tillwise.plans.shared_sql import (
    KEYED_PURCHASES_CTE,
    LAST_WEEK,
    candidates_sql,
    padded_recommendations_sql,
    history,
    pairs,
    popular,
    union_all,
)


def _train_test_ctes(cutoff: str, test_predicate: str) -> str:
    return f"""{KEYED_PURCHASES_CTE},
    training AS (SELECT * FROM keyed WHERE t_dat < {cutoff}),
    truth AS (SELECT DISTINCT customer_key, article_id FROM keyed WHERE {test_predicate})"""


def _ranking_metrics_sql(
    cutoff: str, test_predicate: str, candidates_query: str
) -> str:
    return f"""
    WITH {_train_test_ctes(cutoff, test_predicate)},
    hits AS (
        SELECT customer_key, row_number() OVER (PARTITION BY customer_key ORDER BY min(rank)) / min(rank) AS precise
        FROM {padded_recommendations_sql("truth", candidates_query, popular("training", f"{cutoff} - 7"))}
        JOIN truth USING (customer_key, article_id) GROUP BY customer_key, article_id
    )
    SELECT count(*) AS n_customers, avg(coalesce(precisions, 0) / least(m, 12)) AS map12,
           avg(coalesce(n_hits, 0) / m) AS recall, avg((n_hits IS NOT NULL)::INT) AS hit_rate
    FROM (SELECT customer_key, count(*) AS m FROM truth GROUP BY 1)
    LEFT JOIN (SELECT customer_key, count(*) AS n_hits, sum(precise) AS precisions FROM hits GROUP BY 1)
    USING (customer_key)
    """


def _backtest_sql(cutoff: str, days: int) -> str:
    metrics_query = _ranking_metrics_sql(
        cutoff, f"t_dat - {cutoff} BETWEEN 0 AND 6", history("training", days)
    )
    return f"SELECT {cutoff} AS cutoff, {days} AS window_days, n_customers, map12 FROM ({metrics_query})"


EVALUATE_RECOMMENDATIONS = _ranking_metrics_sql(
    LAST_WEEK, f"t_dat >= {LAST_WEEK}", candidates_sql("training")
)

BACKTEST_HISTORY_WINDOWS = union_all(
    _backtest_sql(f"DATE '{cutoff}'", days)
    for cutoff in ("2020-08-26", "2020-09-02", "2020-09-09", "2020-09-16")
    for days in (0, 3, 7, 14, 28)
)

CANDIDATE_SOURCE_HITS = f"""
WITH {_train_test_ctes(LAST_WEEK, f"t_dat >= {LAST_WEEK}")},
own AS (SELECT customer_key, article_id FROM {history("training")} SEMI JOIN truth USING (customer_key)),
proposed AS (
    SELECT 'history' AS source, * FROM own
    UNION SELECT 'companion', customer_key, companion_id FROM own JOIN {pairs("training")} USING (article_id)
    UNION SELECT 'best_seller', customer_key, best.article_id FROM truth, {popular("training", f"{LAST_WEEK} - 7")} best
)
SELECT source, count(customer_key) AS n_candidates, count(bought) AS n_hits,
       n_hits / nullif(n_candidates, 0) AS hit_share, n_hits / (SELECT nullif(count(*), 0) FROM truth) AS recall
FROM (SELECT unnest(['history', 'companion', 'best_seller', 'any']) AS source)
LEFT JOIN (SELECT * FROM proposed UNION SELECT 'any', customer_key, article_id FROM proposed) USING (source)
LEFT JOIN (SELECT *, true AS bought FROM truth) USING (customer_key, article_id)
GROUP BY source
"""
