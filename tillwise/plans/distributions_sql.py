"""DuckDB SQL queries for quantiles, histograms and outliers."""

from tillwise.plans.shared_sql import (
    CUSTOMERS,
    PURCHASES,
    outlier_fences_sql,
    outliers_sql,
    union_all,
)

_OUTLIER_SETTINGS = {
    "price_25_75": (PURCHASES, "price", 0.25, 0.75),
    "price_1_99": (PURCHASES, "price", 0.01, 0.99),
    "age_25_75": (CUSTOMERS, "age", 0.25, 0.75),
}

AUTOMATIC_BINS = """if(
    span = 0, 1,
    ceil(span / least(greatest(2 * iqr / pow(size, 1 / 3), span / (2 * sqrt(size))), span / (log2(size) + 1)))
)"""


def histogram_sql(table: str, column: str, num_bins_expr: str) -> str:
    """Build a query that returns the edges and count of each histogram bin."""
    return f"""
    WITH numbers AS (SELECT {column} AS x, count(*) AS times FROM {table} WHERE x IS NOT NULL GROUP BY x),
    summary AS (
        SELECT min({column}) AS smallest, max({column}) AS largest, largest - smallest AS span, count({column}) AS size,
               quantile_cont({column}, 0.75) - quantile_cont({column}, 0.25) AS iqr
        FROM {table} HAVING size > 0
    ),
    layout AS (
        SELECT ({num_bins_expr})::INT AS k, smallest - if(span = 0, 0.5, 0) AS first, largest + if(span = 0, 0.5, 0) AS last
        FROM summary
    ),
    bins AS (
        SELECT bin, k, first + bin * ((last - first) / k) AS lo,
               if(bin = k - 1, last, first + (bin + 1) * ((last - first) / k)) AS hi
        FROM (SELECT *, unnest(range(k))::INT AS bin FROM layout)
    )
    SELECT bin, lo, hi, coalesce(sum(times), 0)::BIGINT AS n
    FROM bins LEFT JOIN numbers ON x >= lo AND x < if(bin = k - 1, 'Infinity'::DOUBLE, hi) GROUP BY ALL
    """


def box_stats_sql(table: str, column: str, lower: float, upper: float) -> str:
    """Build a query that returns a single row of box plot statistics."""
    return f"""
    WITH whiskers AS (
        SELECT median({column}) AS median, least(min({column}) FILTER ({column} >= low), min(box_lo)) AS whisker_lo,
               greatest(max({column}) FILTER ({column} <= high), min(box_hi)) AS whisker_hi, avg({column}) AS mean
        FROM {table}, {outlier_fences_sql(table, column)}
    )
    SELECT box_lo, median, box_hi, whisker_lo, whisker_hi, mean,
           (SELECT count(*) FROM {table} WHERE {column} NOT BETWEEN whisker_lo AND whisker_hi) AS n_fliers
    FROM whiskers, {outlier_fences_sql(table, column, lower, upper)}
    """


EXACT_QUANTILES = union_all(
    f"""SELECT '{column}' AS column_name, {percent} AS "percent", quantile_cont({column}, {percent} / 100) AS quantile,
    count({column}) AS n FROM {table}"""
    for table, column in ((PURCHASES, "price"), (CUSTOMERS, "age"))
    for percent in (0, 1, 10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90, 95, 99, 100)
)

AGE_HISTOGRAM = histogram_sql(CUSTOMERS, "age", "50")

PRICE_HISTOGRAM = histogram_sql(PURCHASES, "price", AUTOMATIC_BINS)

OUTLIER_FENCES = union_all(f"""
    SELECT '{setting}' AS setting, *, n_below + n_above > 0 AS has_outliers
    FROM (
        SELECT low, high, (SELECT count(*) FROM {table} WHERE {column} < low) AS n_below,
               (SELECT count(*) FROM {table} WHERE {column} > high) AS n_above
        FROM {outlier_fences_sql(table, column, lower, upper)}
    )""" for setting, (table, column, lower, upper) in _OUTLIER_SETTINGS.items())

BOX_STATS = union_all(
    f"SELECT '{name}' AS setting, * FROM ({box_stats_sql(*setting)})"
    for name, setting in _OUTLIER_SETTINGS.items()
)

OUTLIER_PREVIEW = union_all(
    f"""
    SELECT '{setting}' AS setting, seq, customer_id, {column} AS observed, count(*) OVER () AS n_outliers
    FROM {outliers_sql(table, column, lower, upper)}
    QUALIFY n_outliers <= 10 OR row_number() OVER (ORDER BY seq) <= 5"""
    for setting, (table, column, lower, upper) in _OUTLIER_SETTINGS.items()
)

PRICE_OUTLIER_ROWS = f"""
SELECT p.*, if(price < usual.low, 'low', 'high') AS side, price NOT BETWEEN wide.low AND wide.high AS is_extreme
FROM {PURCHASES} p, {outlier_fences_sql(PURCHASES, "price")} usual, {outlier_fences_sql(PURCHASES, "price", 0.01, 0.99)} wide
WHERE price NOT BETWEEN usual.low AND usual.high
"""

PRICE_OUTLIERS_BY_TYPE = f"""
WITH typed AS (
    SELECT product_type_name, price FROM {PURCHASES} JOIN articles USING (article_id) WHERE price IS NOT NULL
),
boxes AS (
    SELECT product_type_name, quantile_cont(price, 0.25) AS q1, median(price) AS median,
           quantile_cont(price, 0.75) AS q3
    FROM typed GROUP BY 1
)
SELECT product_type_name, count(*) AS n, q1, median, q3, count(*) FILTER (price < q1 - 1.5 * (q3 - q1)) AS n_below,
       count(*) FILTER (price > q3 + 1.5 * (q3 - q1)) AS n_above
FROM typed JOIN boxes USING (product_type_name) GROUP BY ALL
"""
