"""DuckDB SQL equivalents of the recommendation jobs."""

from tillwise.plans.shared_sql import (
    CUSTOMERS,
    CUSTOMER_KEY,
    KEYED_PURCHASES_CTE,
    LAST_WEEK,
    PREDICTION,
    candidates_sql,
    padded_recommendations_sql,
    history,
    popular,
    recent,
)

AUDIENCE_CTE = f"asked AS (SELECT *, {CUSTOMER_KEY} AS customer_key FROM audience)"


def submission(since: str) -> str:
    """Build the query for every audience row's prediction, with best sellers counted from ``since`` onward."""
    return f"""
    WITH {KEYED_PURCHASES_CTE}, {AUDIENCE_CTE}
    SELECT seq, customer_id, {PREDICTION} AS prediction
    FROM asked LEFT JOIN {padded_recommendations_sql("asked", candidates_sql(), popular(since=since))} USING (customer_key)
    GROUP BY seq, customer_id
    """


RECOMMEND_SUBMISSION = submission(LAST_WEEK)

PERSONAL_CANDIDATES = f"WITH {KEYED_PURCHASES_CTE} SELECT * FROM {candidates_sql()}"

RECOMMEND_DISTINCT = f"""
WITH {KEYED_PURCHASES_CTE}, {AUDIENCE_CTE},
lined_up AS (
    SELECT customer_id, article_id, tier, rank AS place FROM asked JOIN {candidates_sql()} USING (customer_key)
    UNION ALL
    SELECT customer_id, article_id, 3, rank FROM asked, {popular()}
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY tier, place)::INT AS rank, article_id,
       ['history', 'companion', 'best_seller'][tier] AS source
FROM (SELECT DISTINCT ON (customer_id, article_id) * FROM lined_up ORDER BY tier, place)
QUALIFY rank <= 12
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {KEYED_PURCHASES_CTE}, {AUDIENCE_CTE},
shown AS (
    SELECT seq, article_id, count(*) AS times, min(rank) AS first_rank
    FROM asked JOIN {padded_recommendations_sql("asked", candidates_sql(), popular())} USING (customer_key) GROUP BY ALL
)
SELECT article_id, count(*) AS n_lists, count(*) FILTER (first_rank = 1) AS n_first,
       count(*) FILTER (times = 2) AS n_twice, n_lists / (SELECT count(*) FROM audience) AS reach
FROM shown GROUP BY article_id
"""

POPULAR_ARTICLES = f"SELECT *, printf('%010d', article_id) AS token FROM {popular()}"

BEST_SELLERS_BY_AGE_BAND = f"""
WITH bands AS (
    SELECT customer_id, (10 * floor(coalesce(age, (SELECT median(age) FROM {CUSTOMERS})) / 10))::INT AS age_band
    FROM {CUSTOMERS}
)
SELECT age_band, row_number() OVER (PARTITION BY age_band ORDER BY count(*) DESC, article_id)::INT AS rank,
       article_id, count(*) AS units
FROM purchases JOIN bands USING (customer_id)
WHERE t_dat >= {LAST_WEEK} AND age_band IS NOT NULL GROUP BY age_band, article_id QUALIFY rank <= 12
"""

RECENT_PURCHASES = f"""
WITH {KEYED_PURCHASES_CTE}
SELECT seq, customer_key, article_id, t_dat, max_dat, (max_dat - t_dat)::INT AS diff_dat,
       count(*) OVER (PARTITION BY customer_key, article_id) AS product_count
FROM {recent()}
"""

RANK_HISTORY = f"WITH {KEYED_PURCHASES_CTE} SELECT * FROM {history()}"
