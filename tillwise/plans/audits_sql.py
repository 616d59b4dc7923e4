"""DuckDB SQL reference queries for the data quality checks."""

from tillwise.plans.shared_sql import CUSTOMER_KEY, PURCHASES, WEEK_START, union_all


def _audit_check_sql(check_name: str, table: str, column: str, predicate: str) -> str:
    return f"""SELECT '{check_name}' AS check_name, count(*) AS n_rows, count(DISTINCT {column}) AS n_ids
    FROM {table} WHERE {column} {predicate}"""


def _missing_reference_sql(table: str, ref_table: str, column: str) -> str:
    return _audit_check_sql(
        f"{table}_not_in_{ref_table}",
        table,
        column,
        f"NOT IN (SELECT {column} FROM {ref_table})",
    )


REFERENCE_AUDIT = union_all(
    [
        _missing_reference_sql("purchases", "articles", "article_id"),
        _missing_reference_sql("articles", "purchases", "article_id"),
        _missing_reference_sql("purchases", "customers", "customer_id"),
        _missing_reference_sql("purchases", "audience", "customer_id"),
        _missing_reference_sql("audience", "customers", "customer_id"),
        _missing_reference_sql("audience", "purchases", "customer_id"),
        _audit_check_sql(
            "purchases_of_incomplete_articles",
            "purchases",
            "article_id",
            "IN (SELECT article_id FROM articles EXCEPT SELECT article_id FROM articles WHERE COLUMNS(*) IS NOT NULL)",
        ),
        _audit_check_sql(
            "audience_repeated",
            "audience",
            "customer_id",
            "IN (SELECT customer_id FROM audience GROUP BY 1 HAVING count(*) > 1)",
        ),
    ]
)

CUSTOMER_KEY_COLLISIONS = f"""
WITH ids AS (
    SELECT customer_id FROM purchases UNION SELECT customer_id FROM customers UNION SELECT customer_id FROM audience
)
SELECT customer_id, {CUSTOMER_KEY} AS customer_key, count(*) OVER (PARTITION BY right(customer_id, 16)) AS n_ids,
       count(seq) AS units
FROM ids LEFT JOIN purchases USING (customer_id) GROUP BY customer_id QUALIFY n_ids > 1
"""

WEEKLY_PURCHASE_PROFILE = f"""
SELECT {WEEK_START} AS week_start, count(*) AS n_rows, count(DISTINCT t_dat)::INT AS n_days,
       count(DISTINCT customer_id) AS n_customers,
       n_rows - count(DISTINCT (t_dat, customer_id, article_id, price, sales_channel_id)) AS n_repeats,
       count(*) FILTER (t_dat < latest_so_far) AS n_late, n_rows - count(price) AS n_no_price,
       median(price) AS median_price
FROM (SELECT *, max(t_dat) OVER (ORDER BY seq) AS latest_so_far FROM {PURCHASES}) GROUP BY week_start
"""
