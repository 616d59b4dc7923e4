"""DuckDB SQL reference queries for the assortment jobs."""

from tillwise.plans.shared_sql import PURCHASES, WEEK_START

ARTICLE_UNIT_COUNTS = """
SELECT article_id, count(*) AS units, count(DISTINCT right(customer_id, 16)) AS n_buyers,
       row_number() OVER best_first AS rank,
       sum(count(*)) OVER best_first / (SELECT count(*) FROM purchases) AS cumulative_share
FROM purchases GROUP BY article_id WINDOW best_first AS (ORDER BY count(*) DESC, article_id)
"""

TRENDING_ARTICLES = """
SELECT article_id, sum(pow(0.5, age / 7)) AS score, count(*) FILTER (age < 7) AS units_last_week,
       count(*) FILTER (age BETWEEN 7 AND 13) AS units_week_before,
       units_last_week / nullif(units_week_before, 0) AS growth
FROM (SELECT article_id, max(t_dat) OVER () - t_dat AS age FROM purchases) GROUP BY article_id
"""

ARTICLE_LIFE_CYCLE = f"""
WITH numbered AS (
    SELECT article_id, t_dat, {WEEK_START} AS week, count(*) OVER (PARTITION BY article_id, week) AS in_week,
           2 * row_number() OVER (PARTITION BY article_id ORDER BY t_dat) >= count(*) OVER (PARTITION BY article_id)
           AS half_sold
    FROM purchases
)
SELECT article_id, count(*) AS units, min(t_dat) AS first_day, max(t_dat) AS last_day,
       min(t_dat) FILTER (half_sold) AS half_day, first(week ORDER BY in_week DESC, week) AS peak_week,
       max(in_week) AS peak_units, ((SELECT max(t_dat) FROM purchases) - last_day)::INT AS idle_days
FROM numbered GROUP BY article_id
"""

CATEGORY_SALES_ROLLUP = f"""
SELECT (3 - bit_count(grouping(index_group_name, index_name, product_group_name)))::INT AS depth,
       index_group_name, index_name, product_group_name, count(*) AS units, coalesce(sum(price), 0) AS revenue,
       count(DISTINCT customer_id) AS n_buyers, 100 * units / (SELECT count(*) FROM purchases) AS ratio
FROM {PURCHASES} LEFT JOIN articles USING (article_id)
GROUP BY ROLLUP (index_group_name, index_name, product_group_name) HAVING units > 0
"""

LOOKALIKE_ARTICLES = """
WITH listed AS (
    SELECT * FROM articles
    LEFT JOIN (SELECT article_id, count(*) AS units FROM purchases GROUP BY 1) USING (article_id)
),
compared AS (
    SELECT a.article_id, b.article_id AS lookalike_id, b.units AS lookalike_units,
           list_sum([
               a.product_code = b.product_code, a.product_type_no = b.product_type_no, a.section_no = b.section_no,
               a.garment_group_no = b.garment_group_no, a.colour_group_code = b.colour_group_code,
               a.graphical_appearance_no = b.graphical_appearance_no
           ]::INT[]) AS agreeing
    FROM listed a, listed b WHERE a.units IS NULL AND b.units IS NOT NULL AND agreeing > 0
)
SELECT DISTINCT ON (article_id) article_id, lookalike_id, coalesce(agreeing, 0)::INT AS n_agree, lookalike_units
FROM listed LEFT JOIN compared USING (article_id) WHERE units IS NULL
ORDER BY agreeing DESC, lookalike_units DESC, lookalike_id
"""

ARTICLE_PRICE_HISTORY = f"""
WITH weeks AS (
    SELECT article_id, {WEEK_START} AS week_start, count(*) AS units, median(price) AS median_price
    FROM {PURCHASES} WHERE price > 0 GROUP BY ALL
)
SELECT this.*, max(this.median_price) OVER (PARTITION BY this.article_id ORDER BY this.week_start) AS peak_price,
       this.median_price / peak_price AS price_ratio, earlier.median_price AS previous_price,
       coalesce(earlier.units, 0) AS previous_units
FROM weeks this
LEFT JOIN weeks earlier ON earlier.article_id = this.article_id AND earlier.week_start = this.week_start - 7
"""
