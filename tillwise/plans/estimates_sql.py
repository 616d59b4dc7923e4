"""DuckDB SQL queries for the approximate jobs that produce exact results."""

from tillwise.plans.shared_sql import KEYED_PURCHASES_CTE, pairs, union_all

APPROX_COMPANIONS = (
    f"WITH {KEYED_PURCHASES_CTE} SELECT article_id, companion_id FROM {pairs()}"
)

APPROX_HEAVY_KEYS = union_all(
    f"""
    SELECT '{kind}' AS kind, {column}::VARCHAR AS key_value, count(*) AS units, total_units
    FROM (SELECT *, count(*) OVER () AS total_units FROM purchases) GROUP BY ALL HAVING 1000 * units >= total_units"""
    for kind, column in (("customer", "customer_id"), ("article", "article_id"))
)

APPROX_SIMILAR_ARTICLES = f"""
WITH {KEYED_PURCHASES_CTE},
buyers AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS n
    FROM (SELECT DISTINCT customer_key, article_id FROM keyed) QUALIFY n >= 5
)
SELECT a.article_id, b.article_id AS other_id, count(*) AS n_shared, n_shared / (a.n + b.n - n_shared) AS jaccard
FROM buyers a JOIN buyers b USING (customer_key)
WHERE a.article_id < b.article_id GROUP BY a.article_id, b.article_id, a.n, b.n HAVING jaccard >= 0.25
"""
