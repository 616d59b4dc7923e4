"""DuckDB SQL queries for companion mining and co-purchase graph analysis."""

from tillwise.plans.shared_sql import (
    BEST_SELLER,
    KEYED_PURCHASES_CTE,
    pairs,
    ranked_pairs_sql,
)

COMPANION_PAIRS = f"WITH {KEYED_PURCHASES_CTE} SELECT * FROM {pairs()}"

TOP_COMPANIONS = (
    f"WITH {KEYED_PURCHASES_CTE} SELECT * FROM {ranked_pairs_sql()} WHERE rank <= 12"
)

PRODUCT_COMPANIONS = f"""
WITH {KEYED_PURCHASES_CTE},
coded AS (
    SELECT customer_key, article_id, product_code
    FROM keyed JOIN articles USING (article_id) WHERE product_code IS NOT NULL
),
faces AS (
    SELECT product_code AS companion_id, first(article_id ORDER BY units DESC, article_id) AS show_article_id
    FROM (SELECT product_code, article_id, count(*) AS units FROM coded GROUP BY ALL) GROUP BY product_code
)
SELECT article_id AS product_code, companion_id AS companion_code, score, show_article_id
FROM {pairs("coded", "product_code")} JOIN faces USING (companion_id)
"""

CO_BUYER_PURCHASES = f"""
WITH {KEYED_PURCHASES_CTE}
SELECT seq, t_dat, customer_id, article_id, {BEST_SELLER} AS anchor_id
FROM keyed
WHERE article_id <> {BEST_SELLER} AND customer_key IN (SELECT customer_key FROM keyed WHERE article_id = {BEST_SELLER})
"""

COMPANION_CHAINS = f"""
WITH RECURSIVE {KEYED_PURCHASES_CTE},
links AS MATERIALIZED {pairs()},
walks AS (
    SELECT article_id, 1 AS hop, companion_id AS reached_id, [article_id, companion_id] AS visited FROM links
    UNION ALL
    SELECT walks.article_id, hop + 1, companion_id, list_append(visited, companion_id)
    FROM walks JOIN links ON links.article_id = reached_id WHERE NOT list_contains(visited, companion_id)
)
SELECT article_id, hop, reached_id FROM walks
"""

COMPANION_GROUPS = f"""
WITH RECURSIVE {KEYED_PURCHASES_CTE},
links AS MATERIALIZED (
    SELECT unnest([article_id, companion_id]) AS here, unnest([companion_id, article_id]) AS there FROM {pairs()}
),
sold AS (SELECT article_id, count(*) AS units FROM purchases GROUP BY 1),
reached AS (
    SELECT article_id AS origin, article_id FROM sold
    UNION
    SELECT origin, there FROM reached JOIN links ON here = article_id WHERE there > origin
)
SELECT article_id, group_id, count(*) OVER same AS group_size, (sum(units) OVER same)::BIGINT AS group_units
FROM (SELECT article_id, min(origin) AS group_id FROM reached GROUP BY 1) JOIN sold USING (article_id)
WINDOW same AS (PARTITION BY group_id)
"""

_PAGERANK_CTES = ",".join(f"""
    values_{iteration + 1} AS MATERIALIZED (
        SELECT article_id, 0.15 / n + 0.85 * (coalesce(received, 0) + unlinked / n) AS centrality
        FROM nodes LEFT JOIN (
            SELECT companion_id AS article_id, sum(centrality * weight) AS received
            FROM values_{iteration} JOIN links USING (article_id) GROUP BY companion_id
        ) USING (article_id),
        (SELECT coalesce(sum(centrality), 0) AS unlinked FROM values_{iteration} ANTI JOIN links USING (article_id))
    )""" for iteration in range(20))

ARTICLE_CENTRALITY = f"""
WITH {KEYED_PURCHASES_CTE},
links AS MATERIALIZED (
    SELECT article_id, companion_id, score / sum(score) OVER (PARTITION BY article_id) AS weight
    FROM {ranked_pairs_sql()} WHERE rank <= 12
),
nodes AS MATERIALIZED (SELECT article_id, count(*) OVER () AS n FROM purchases GROUP BY article_id),
values_0 AS (SELECT article_id, 1 / n AS centrality FROM nodes),
{_PAGERANK_CTES}
SELECT * FROM values_20
"""
