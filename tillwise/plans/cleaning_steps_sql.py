"""DuckDB SQL queries for the individual cleaning steps."""

from tillwise.plans.preparation_sql import PREPARE_CUSTOMERS, PREPARE_PURCHASES
from tillwise.plans.shared_sql import CUSTOMERS, CUSTOMER_KEY, LAST_WEEK, PURCHASES

PROJECT_COLUMNS = 'SELECT seq, t_dat AS "day", customer_id, article_id FROM purchases'

DROP_INCOMPLETE_ROWS = f"SELECT * FROM {CUSTOMERS} WHERE COLUMNS(*) IS NOT NULL"

FILL_DEFAULTS = f"""
SELECT customer_id, coalesce(fn, 0) AS fn, coalesce(active, 0) AS active,
       coalesce(club_member_status, 'NONE') AS club_member_status,
       coalesce(fashion_news_frequency, 'NONE') AS fashion_news_frequency
FROM {CUSTOMERS}
"""

NORMALIZE_LABELS = """
SELECT customer_id, if(fashion_news_frequency = 'None', 'NONE', fashion_news_frequency) AS fashion_news_frequency
FROM customers
"""

IMPUTE_MEDIAN = f"SELECT customer_id, age FROM ({PREPARE_CUSTOMERS})"

FILTER_SINCE = f"SELECT * FROM {PURCHASES} WHERE t_dat >= {LAST_WEEK}"

FILTER_NOT_NULL = f"SELECT * FROM {PURCHASES} WHERE price IS NOT NULL"

KEEP_FIRST = """
SELECT DISTINCT ON (customer_id, article_id) seq, t_dat, customer_id, article_id FROM purchases ORDER BY t_dat DESC, seq
"""

LOG_PRICE = f"SELECT seq, log_price FROM ({PREPARE_PURCHASES})"

HEX_SUFFIX_KEY = f"SELECT customer_id, {CUSTOMER_KEY} AS customer_key FROM customers"

NARROW_ARTICLE_ID = "SELECT seq, article_id::INT AS article_id FROM purchases"

ARTICLE_TOKEN = "SELECT article_id, printf('%010d', article_id) AS token FROM articles"
