"""DuckDB SQL queries for market basket analysis."""

_BASKET_LINES_CTE = "lines AS MATERIALIZED (SELECT DISTINCT customer_id, t_dat, article_id FROM purchases)"

BASKET_PAIR_RULES = f"""
WITH {_BASKET_LINES_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY article_id) AS n FROM lines),
baskets AS (SELECT count(DISTINCT (customer_id, t_dat)) AS n_all FROM lines)
SELECT a.article_id, b.article_id AS other_id, count(*) AS n_baskets, n_baskets / n_all AS support,
       n_baskets / a.n AS confidence, n_baskets * n_all / (a.n * b.n) AS lift
FROM counted a JOIN counted b USING (customer_id, t_dat), baskets
WHERE a.article_id <> b.article_id GROUP BY a.article_id, b.article_id, a.n, b.n, n_all HAVING n_baskets >= 5
"""

FREQUENT_OUTFITS = f"""
WITH RECURSIVE {_BASKET_LINES_CTE},
bought AS (
    SELECT customer_id, t_dat, [article_id] AS outfit FROM lines
    UNION ALL
    SELECT customer_id, t_dat, list_append(outfit, article_id)
    FROM bought JOIN lines USING (customer_id, t_dat) WHERE article_id > outfit[-1]
    QUALIFY count(DISTINCT customer_id) OVER (PARTITION BY outfit, article_id) >= 10
)
SELECT array_to_string(outfit, ' ') AS article_ids, len(outfit)::INT AS set_size,
       count(DISTINCT customer_id) AS n_customers
FROM bought WHERE len(outfit) > 1 GROUP BY outfit
"""

NEXT_VISIT_ARTICLES = f"""
WITH {_BASKET_LINES_CTE},
visits AS (SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY t_dat) AS visit FROM lines)
SELECT a.article_id, b.article_id AS next_id, count(DISTINCT a.customer_id) AS n_customers,
       row_number() OVER (PARTITION BY a.article_id ORDER BY n_customers DESC, b.article_id)::INT AS rank
FROM visits a JOIN visits b ON a.customer_id = b.customer_id AND a.visit + 1 = b.visit
WHERE a.article_id <> b.article_id GROUP BY a.article_id, b.article_id QUALIFY rank <= 3
"""
