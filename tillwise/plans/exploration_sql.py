"""DuckDB SQL queries for exploratory analysis of the raw tables."""

from pyspark.sql.types import NumericType

from tillwise.plans.shared_sql import CUSTOMERS, PURCHASES, outliers_sql, union_all
from tillwise.sources.schemas import SCHEMAS

MISSING_PATTERN_PREDICATES = {
    "no_active_no_fn": "active IS NULL AND fn IS NULL",
    "no_active_with_fn": "active IS NULL AND fn IS NOT NULL",
    "no_status_no_fn": "club_member_status IS NULL AND fn IS NULL",
    "no_status_no_news": "club_member_status IS NULL AND coalesce(fashion_news_frequency, 'NONE') = 'NONE'",
    "no_status_no_active": "club_member_status IS NULL AND active IS NULL",
}

_TABLES = {"articles": "articles", "customers": CUSTOMERS, "purchases": PURCHASES}


def profile(table_name: str) -> str:
    """Build a query that profiles a table, returning one row per column."""
    fields = [field for field in SCHEMAS[table_name] if field.name != "seq"]
    return union_all(f"""
        SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
               {len(fields)} AS n_cols, count(*) - count({field.name}) AS n_missing, avg(x) AS mean,
               stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
               quantile_cont(x, 0.75) AS q75, max(x) AS max_value
        FROM (
            SELECT *, {field.name if isinstance(field.dataType, NumericType) else "NULL"}::DOUBLE AS x
            FROM {_TABLES[table_name]}
        )""" for field in fields)


def shares(report_name: str, label_expr: str, sub_label_expr: str = "''") -> str:
    """Build the frequency table query for one catalogue report."""
    return f"""
    SELECT '{report_name}' AS report, label, sub_label, count(*) AS n, 100 * n / (SELECT count(*) FROM articles) AS ratio,
           row_number() OVER (ORDER BY n DESC, label, sub_label)::INT AS rank
    FROM (SELECT {label_expr} AS label, {sub_label_expr} AS sub_label FROM articles)
    WHERE label IS NOT NULL AND sub_label IS NOT NULL GROUP BY label, sub_label"""


def skewness(expr: str) -> str:
    """Build an expression for adjusted skewness: null for fewer than three values, 0 for constant input."""
    return f"CASE WHEN count({expr}) < 3 THEN NULL WHEN min({expr}) = max({expr}) THEN 0 ELSE skewness({expr}) END"


PROFILE_TABLES = union_all(
    f"SELECT '{name}' AS table_name, * FROM ({profile(name)})" for name in _TABLES
)

EXPLORE_ARTICLES = union_all(
    [
        shares("product_group_name", "product_group_name"),
        shares("garment_group_name", "garment_group_name"),
        shares("index_group_name", "index_group_name"),
        shares("product_type_name", "product_type_name"),
        shares(
            "product_group_name/index_group_name",
            "product_group_name",
            "index_group_name",
        ),
        shares(
            "garment_group_name/index_group_name",
            "garment_group_name",
            "index_group_name",
        ),
        shares("index_group_name/index_name", "index_group_name", "index_name"),
        shares("top_product_types", "product_type_name") + " QUALIFY rank <= 20",
    ]
)

EXPLORE_PURCHASES = f"""
SELECT count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers, min(t_dat) AS first_day, max(t_dat) AS last_day,
       count(DISTINCT t_dat) AS n_days, {skewness("price")} AS price_skewness,
       {skewness("log_price")} AS log_price_skewness,
       (SELECT count(*) FROM {outliers_sql(PURCHASES, "price")}) AS n_outliers,
       (SELECT count(*) FROM {outliers_sql(PURCHASES, "price", 0.01, 0.99)}) AS n_extreme
FROM (SELECT *, CASE WHEN price > 0 THEN ln(price) END AS log_price FROM {PURCHASES})
"""

EXPLORE_CUSTOMERS = union_all(
    [
        f"SELECT 'fn' AS report, NULL::VARCHAR AS label, fn AS flag_value, count(*) AS n FROM {CUSTOMERS} GROUP BY fn",
        f"SELECT 'active', NULL, active, count(*) FROM {CUSTOMERS} GROUP BY active",
        "SELECT 'club_member_status', club_member_status, NULL, count(*) FROM customers GROUP BY 2",
        "SELECT 'fashion_news_frequency', fashion_news_frequency, NULL, count(*) FROM customers GROUP BY 2",
        *(
            f"SELECT '{name}', NULL, NULL, count(*) FROM {CUSTOMERS} WHERE {predicate}"
            for name, predicate in MISSING_PATTERN_PREDICATES.items()
        ),
    ]
)

HEAD_TAIL = union_all(
    f"""SELECT '{side}' AS side, row_number() OVER (ORDER BY seq)::INT AS place, *
    FROM (SELECT * FROM {PURCHASES} ORDER BY seq {direction} LIMIT 5)"""
    for side, direction in (("head", "ASC"), ("tail", "DESC"))
)

CHANNEL_SHARES = """
SELECT sales_channel_id, count(*) AS n, 100 * n / (SELECT count(*) FROM purchases) AS ratio,
       row_number() OVER (ORDER BY n DESC, sales_channel_id)::INT AS rank
FROM purchases WHERE sales_channel_id IS NOT NULL GROUP BY sales_channel_id
"""

CUSTOMER_ACTIVITY = f"""
SELECT customer_id, count(t_dat) AS n_t_dat, count(article_id) AS n_article_id, count(price) AS n_price,
       count(sales_channel_id) AS n_sales_channel_id, max(t_dat) AS last_day
FROM {PURCHASES} GROUP BY customer_id
"""

MISSING_PATTERN_ROWS = union_all(
    f"SELECT '{name}' AS pattern, * EXCLUDE (seq) FROM {CUSTOMERS} WHERE {predicate}"
    for name, predicate in MISSING_PATTERN_PREDICATES.items()
)

STATUS_GROUP_MEANS = f"""
SELECT club_member_status, count(*) AS n_customers, avg(coalesce(fn, 0)) AS mean_fn,
       avg(coalesce(active, 0)) AS mean_active, avg(age) AS mean_age
FROM {CUSTOMERS} GROUP BY club_member_status
"""

FLAG_CORRELATION = f"""
WITH measured AS (
    SELECT unnest(['active', 'age', 'fn', 'units']) AS variable, customer_id,
           unnest([coalesce(active, 0), age, coalesce(fn, 0), coalesce(units, 0)]) AS x
    FROM {CUSTOMERS} LEFT JOIN (SELECT customer_id, count(*) AS units FROM purchases GROUP BY 1) USING (customer_id)
),
variables AS (SELECT unnest(['active', 'age', 'fn', 'units']) AS variable),
paired AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, a.x, b.x AS y
    FROM measured a JOIN measured b USING (customer_id) WHERE a.x IS NOT NULL AND b.x IS NOT NULL
)
SELECT variable_a, variable_b, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT a.variable AS variable_a, b.variable AS variable_b FROM variables a, variables b)
LEFT JOIN paired USING (variable_a, variable_b)
WHERE variable_a < variable_b GROUP BY variable_a, variable_b
"""
