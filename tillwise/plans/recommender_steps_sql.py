"""DuckDB SQL equivalents of the individual recommender stages."""

from tillwise.plans.companions_sql import COMPANION_PAIRS
from tillwise.plans.recommendations_sql import (
    AUDIENCE_CTE,
    RECOMMEND_SUBMISSION,
    submission,
)
from tillwise.plans.shared_sql import (
    BEST_SELLER,
    KEYED_PURCHASES_CTE,
    PREDICTION,
    candidates_sql,
    padded_recommendations_sql,
    history,
    pairs,
    popular,
)

LAST_PURCHASE_DATES = f"WITH {KEYED_PURCHASES_CTE} SELECT customer_key, max(t_dat) AS max_dat FROM keyed GROUP BY customer_key"

ATTACH_LAST_PURCHASE = f"""
WITH {KEYED_PURCHASES_CTE}
SELECT seq, customer_key, article_id, t_dat, max(t_dat) OVER (PARTITION BY customer_key) AS max_dat,
       (max_dat - t_dat)::INT AS diff_dat
FROM keyed
"""

DAYS_BETWEEN = (
    "SELECT seq, (max(t_dat) OVER () - t_dat)::INT AS age_days FROM purchases"
)

REPEAT_COUNTS = f"WITH {KEYED_PURCHASES_CTE} SELECT customer_key, article_id, product_count FROM {history()}"

ATTACH_REPEAT_COUNT = f"""
WITH {KEYED_PURCHASES_CTE}
SELECT seq, customer_key, article_id, t_dat, count(*) OVER (PARTITION BY customer_key, article_id) AS product_count
FROM keyed
"""

DISTINCT_BUYERS = f"WITH {KEYED_PURCHASES_CTE} SELECT DISTINCT customer_key FROM keyed WHERE article_id = {BEST_SELLER}"

TOP_COMPANION = f"SELECT companion_id, score FROM ({COMPANION_PAIRS}) WHERE article_id = {BEST_SELLER}"

SAVE_PAIRS = f"SELECT companion_id, count(*) AS n_articles FROM ({COMPANION_PAIRS}) GROUP BY companion_id"

LOAD_PAIRS = COMPANION_PAIRS

LOOKUP_COMPANIONS = f"""
WITH {KEYED_PURCHASES_CTE}
SELECT customer_key, article_id, product_count, companion_id FROM {history()} LEFT JOIN {pairs()} USING (article_id)
"""

UNION_CANDIDATES = f"""
WITH {KEYED_PURCHASES_CTE}
SELECT customer_key, count(*) FILTER (tier = 1) AS n_history, count(*) FILTER (tier = 2) AS n_companions
FROM {candidates_sql()} GROUP BY customer_key
"""

CONCAT_PREDICTIONS = f"WITH {KEYED_PURCHASES_CTE} SELECT customer_key, {PREDICTION} AS prediction FROM {candidates_sql()} GROUP BY 1"

JOIN_AUDIENCE = f"""
WITH {KEYED_PURCHASES_CTE}, {AUDIENCE_CTE}
SELECT seq, customer_id, {PREDICTION} AS prediction
FROM asked LEFT JOIN (SELECT * FROM {candidates_sql()} WHERE rank <= 12) USING (customer_key) GROUP BY seq, customer_id
"""

PAD_AND_TRUNCATE = f"""
WITH {KEYED_PURCHASES_CTE}
SELECT customer_key, {PREDICTION} AS prediction FROM {padded_recommendations_sql("keyed", history(), popular())} GROUP BY 1
"""

RECOMMEND = submission("(SELECT max(t_dat) - 6 FROM purchases)")

WRITE_SUBMISSION = f"""
SELECT row_number() OVER (ORDER BY seq) - 1 AS line, customer_id, prediction FROM ({RECOMMEND_SUBMISSION})
"""
