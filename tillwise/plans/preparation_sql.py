"""DuckDB SQL equivalents of the data cleaning jobs."""

from tillwise.plans.shared_sql import CUSTOMERS, CUSTOMER_KEY, PURCHASES

PREPARE_ARTICLES = "SELECT * FROM articles WHERE COLUMNS(*) IS NOT NULL"

PREPARE_CUSTOMERS = f"""
SELECT customer_id, coalesce(fn, 0) AS fn, coalesce(active, 0) AS active,
       coalesce(club_member_status, 'NONE') AS club_member_status,
       coalesce(nullif(fashion_news_frequency, 'None'), 'NONE') AS fashion_news_frequency,
       coalesce(age, (SELECT median(age) FROM {CUSTOMERS})) AS age, postal_code, seq
FROM {CUSTOMERS}
"""

PREPARE_PURCHASES = f"""
SELECT seq, t_dat, {CUSTOMER_KEY} AS customer_key, article_id, CASE WHEN price > 0 THEN ln(price) END AS log_price,
       sales_channel_id
FROM {PURCHASES}
"""

PREPARE_TABLES = f"""
SELECT 'articles' AS table_name, count(*) AS n_rows FROM ({PREPARE_ARTICLES})
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'purchases', count(*) FROM purchases
"""

BUILD_SALES_TABLE = f"""
SELECT p.seq, t_dat, customer_id, article_id, sales_channel_id, price,
       CASE WHEN price > 0 THEN ln(price) END AS log_price,
       c.seq IS NOT NULL AS has_customer, fn, active, club_member_status, fashion_news_frequency, age,
       a.seq IS NOT NULL AS has_article, product_code, product_type_name, product_group_name, garment_group_name,
       section_name, index_name, index_group_name
FROM {PURCHASES} p
LEFT JOIN ({PREPARE_CUSTOMERS}) c USING (customer_id) LEFT JOIN ({PREPARE_ARTICLES}) a USING (article_id)
"""
