"""DuckDB reference queries for the results of the streaming jobs once all rows have arrived."""

from tillwise.plans.shared_sql import (
    KEYED_PURCHASES_CTE,
    PURCHASES,
    outlier_fences_sql,
    history,
    pairs,
)

STREAM_FEED_INTAKE = """
SELECT file_name, count(*) AS n_records, count(*) FILTER (coalesce(csv_text, '') = '') AS n_empty,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM (SELECT DISTINCT * FROM purchase_feed) GROUP BY file_name
"""

STREAM_DAILY_SALES = f"""
SELECT t_dat, sales_channel_id, count(*) AS units, count(price) AS n_priced, coalesce(sum(price), 0) AS revenue
FROM {PURCHASES} GROUP BY ALL
"""

STREAM_BEST_SELLERS = """
SELECT end_day, row_number() OVER (PARTITION BY end_day ORDER BY count(*) DESC, article_id)::INT AS rank, article_id,
       count(*) AS units
FROM (SELECT article_id, t_dat + unnest(range(7))::INT AS end_day FROM purchases)
WHERE end_day <= (SELECT max(t_dat) FROM purchases) GROUP BY end_day, article_id QUALIFY rank <= 12
"""

STREAM_HISTORY_LISTS = f"""
WITH {KEYED_PURCHASES_CTE}
SELECT customer_key, max(t_dat) AS last_day, sum(product_count)::BIGINT AS recent_units,
       list(article_id ORDER BY rank)[:12] AS article_ids
FROM {history()} GROUP BY customer_key
"""

STREAM_SHOPPING_SPELLS = """
WITH days AS (
    SELECT customer_id, t_dat, count(*) AS units,
           t_dat - lag(t_dat) OVER (PARTITION BY customer_id ORDER BY t_dat) AS pause
    FROM purchases GROUP BY customer_id, t_dat
)
SELECT customer_id, min(t_dat) AS first_day, max(t_dat) AS last_day, sum(units)::BIGINT AS units
FROM (SELECT *, count(*) FILTER (pause >= 7) OVER (PARTITION BY customer_id ORDER BY t_dat) AS spell FROM days)
GROUP BY customer_id, spell
"""

STREAM_COMPANION_OFFERS = f"""
WITH {KEYED_PURCHASES_CTE} SELECT DISTINCT customer_id, t_dat, companion_id FROM purchases JOIN {pairs()} USING (article_id)
"""

STREAM_PRICE_ALERTS = f"""
SELECT seq, t_dat, article_id, price,
       CASE WHEN price IS NULL THEN 'missing' WHEN price <= 0 THEN 'not_positive'
            WHEN price NOT BETWEEN low AND high THEN 'outlier' END AS reason
FROM {PURCHASES}, {outlier_fences_sql(PURCHASES, "price", 0.01, 0.99)} WHERE reason IS NOT NULL
"""
