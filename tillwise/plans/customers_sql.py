"""DuckDB SQL queries for customer analytics."""

from tillwise.plans.shared_sql import CUSTOMERS, PURCHASES

CUSTOMER_VALUE_SCORES = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_visits) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id, ((SELECT max(t_dat) FROM purchases) - max(t_dat))::INT AS recency_days,
           count(DISTINCT t_dat) AS n_visits, coalesce(sum(round(100 * price)::BIGINT), 0)::BIGINT AS spend_cents
    FROM {PURCHASES} GROUP BY customer_id
)
"""

REPURCHASE_INTERVALS = """
WITH gaps AS (
    SELECT customer_id, (t_dat - lag(t_dat) OVER (PARTITION BY customer_id, article_id ORDER BY t_dat))::INT AS gap_days
    FROM purchases
)
SELECT gap_days, count(*) AS n_repurchases, count(DISTINCT customer_id) AS n_customers,
       sum(count(*)) OVER (ORDER BY gap_days) / sum(count(*)) OVER () AS cumulative_share
FROM gaps WHERE gap_days > 0 GROUP BY gap_days
"""

COHORT_RETENTION = """
WITH dated AS (
    SELECT customer_id, date_trunc('month', min(t_dat) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, t_dat) AS months_since, max(t_dat) OVER () AS last_day
    FROM purchases
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(range(date_diff('month', cohort_month, last_day) + 1))::INT AS months_since
    FROM dated GROUP BY cohort_month, last_day
)
SELECT cohort_month, grid.months_since, cohort_size, count(DISTINCT customer_id) AS n_active,
       n_active / cohort_size AS retention
FROM grid LEFT JOIN dated USING (cohort_month, months_since) GROUP BY cohort_month, grid.months_since, cohort_size
"""

IMPUTE_AGE_FROM_PURCHASES = f"""
WITH people AS {CUSTOMERS},
bought AS (
    SELECT customer_id, avg(age) OVER (PARTITION BY article_id) AS typical
    FROM (SELECT DISTINCT customer_id, article_id FROM purchases) JOIN people USING (customer_id)
)
SELECT customer_id, coalesce(age, inferred, (SELECT median(age) FROM people)) AS age,
       CASE WHEN age IS NOT NULL THEN 'given' WHEN inferred IS NOT NULL THEN 'purchases' ELSE 'median' END AS source
FROM people LEFT JOIN (SELECT customer_id, avg(typical) AS inferred FROM bought GROUP BY 1) USING (customer_id)
"""
