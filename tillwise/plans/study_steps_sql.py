"""DuckDB reference queries for the standalone profiling jobs."""

from tillwise.plans.distributions_sql import (
    AUTOMATIC_BINS,
    box_stats_sql,
    histogram_sql,
)
from tillwise.plans.exploration_sql import (
    CUSTOMER_ACTIVITY,
    MISSING_PATTERN_PREDICATES,
    profile,
    shares,
    skewness,
)
from tillwise.plans.shared_sql import CUSTOMERS, PURCHASES, outliers_sql, union_all

TABLE_SHAPE = (
    f"SELECT column_name, data_type, n_rows, n_cols FROM ({profile('purchases')})"
)

NULL_COUNTS = f"SELECT column_name, n_missing FROM ({profile('customers')})"

_DECILES = ", ".join(
    f"quantile_cont(x, {percent} / 100) AS q{percent}"
    for percent in (*range(10, 100, 10), 95, 99)
)

DESCRIBE_NUMERIC = f"""
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, {_DECILES},
       max(x) AS max_value
FROM (SELECT unnest(['fn', 'active', 'age']) AS column_name, unnest([fn, active, age]) AS x FROM {CUSTOMERS})
WHERE x IS NOT NULL GROUP BY column_name
"""

PROFILE_TABLE = profile("purchases")

DATE_COVERAGE = "SELECT min(t_dat) AS first_day, max(t_dat) AS last_day, count(DISTINCT t_dat) AS n_days FROM purchases"

SAMPLE_SKEWNESS = (
    f"SELECT count(price) AS n, {skewness('price')} AS skewness FROM {PURCHASES}"
)

VALUE_COUNTS = """
SELECT fashion_news_frequency, count(*) AS n,
       row_number() OVER (ORDER BY n DESC, fashion_news_frequency NULLS LAST)::INT AS rank
FROM customers GROUP BY fashion_news_frequency
"""

CATEGORY_SHARES = union_all(
    f"SELECT report AS column_name, label, n, ratio, rank FROM ({shares(column, column)})"
    for column in ("product_group_name", "garment_group_name", "index_group_name")
)

SUBGROUP_COUNTS = """
SELECT index_group_name, index_name, count(*) AS n
FROM articles WHERE index_group_name IS NOT NULL AND index_name IS NOT NULL GROUP BY ALL
"""

TOP_CATEGORIES = f"""
SELECT label AS product_type_name, n, rank, ratio FROM ({shares("top", "product_type_name")}) WHERE rank <= 20
"""

GROUP_NON_NULL_COUNTS = f"SELECT * EXCLUDE (last_day) FROM ({CUSTOMER_ACTIVITY})"

GROUP_MEANS = f"""
SELECT fashion_news_frequency, count(*) AS n, avg(fn) AS mean_fn, avg(active) AS mean_active, avg(age) AS mean_age
FROM {CUSTOMERS} GROUP BY fashion_news_frequency
"""

FILTER_MISSING_PATTERN = f"SELECT * EXCLUDE (seq) FROM {CUSTOMERS} WHERE {MISSING_PATTERN_PREDICATES['no_status_no_news']}"

HISTOGRAM_FIXED = histogram_sql(PURCHASES, "price", "50")

HISTOGRAM_AUTO = histogram_sql(CUSTOMERS, "age", AUTOMATIC_BINS)

HAS_OUTLIERS = (
    f"SELECT count(*) > 0 AS has_outliers FROM {outliers_sql(PURCHASES, 'price')}"
)

OUTLIER_ROWS = f"SELECT * FROM {outliers_sql(CUSTOMERS, 'age')}"

BOX_STATS_CUSTOM = box_stats_sql(PURCHASES, "price", 0.01, 0.99)
