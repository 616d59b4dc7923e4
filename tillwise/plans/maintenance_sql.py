"""DuckDB SQL equivalents of the incremental maintenance jobs, written as full recomputations."""

from tillwise.plans.shared_sql import (
    CUSTOMERS,
    KEYED_PURCHASES_CTE,
    NAN_TO_NULL_ATTRIBUTES,
    LAST_WEEK,
    candidates_sql,
    pairs,
)

_IS_NEW = f"(seq >= (SELECT min(seq) FROM purchases WHERE t_dat >= {LAST_WEEK}))"

_EARLIER_CTE = f"earlier AS (SELECT * FROM keyed WHERE {_IS_NEW} IS NOT TRUE)"

LOAD_DELIVERY = f"""
SELECT t_dat, count(*) AS n_rows, count(*) FILTER {_IS_NEW} AS n_added, min(seq) AS first_seq, max(seq) AS last_seq
FROM purchases GROUP BY t_dat
"""

UPSERT_CUSTOMERS = f"""
WITH deciding AS (
    SELECT DISTINCT ON (customer_id) {NAN_TO_NULL_ATTRIBUTES} FROM customer_updates ORDER BY changed_at DESC, update_id DESC
)
SELECT * EXCLUDE (seq), 'kept' AS outcome, NULL::BIGINT AS update_id
FROM {CUSTOMERS} ANTI JOIN deciding USING (customer_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, is_deleted),
       if(customer_id IN (SELECT customer_id FROM customers), 'updated', 'inserted'), update_id
FROM deciding WHERE NOT is_deleted
"""

REFRESH_COMPANIONS = f"""
WITH {KEYED_PURCHASES_CTE}, {_EARLIER_CTE}
SELECT article_id, fresh.companion_id, fresh.score, stale.companion_id AS old_companion_id, stale.score AS old_score,
       CASE WHEN stale.companion_id IS NULL THEN 'inserted'
            WHEN stale.companion_id <> fresh.companion_id THEN 'changed' ELSE 'kept' END AS outcome
FROM {pairs()} fresh LEFT JOIN {pairs("earlier")} stale USING (article_id)
"""


def _personal_lists_sql(source_table: str) -> str:
    return f"""(
        SELECT customer_key, list(article_id ORDER BY rank) AS article_ids
        FROM {candidates_sql(source_table, mined_from="earlier")} WHERE rank <= 12 GROUP BY customer_key
    )"""


REFRESH_PERSONAL_LISTS = f"""
WITH {KEYED_PURCHASES_CTE}, {_EARLIER_CTE}
SELECT customer_key, fresh.article_ids,
       CASE WHEN stale.article_ids IS NULL THEN 'inserted'
            WHEN stale.article_ids <> fresh.article_ids THEN 'changed' ELSE 'kept' END AS outcome
FROM {_personal_lists_sql("keyed")} fresh LEFT JOIN {_personal_lists_sql("earlier")} stale USING (customer_key)
"""

ERASE_CUSTOMERS = f"""
WITH {KEYED_PURCHASES_CTE},
deciding AS (SELECT DISTINCT ON (customer_id) * FROM customer_updates ORDER BY changed_at DESC, update_id DESC),
marked AS (SELECT *, customer_id IN (SELECT customer_id FROM deciding WHERE is_deleted) AS is_erased FROM keyed),
remaining AS (FROM marked WHERE NOT is_erased),
counts AS (
    SELECT article_id, count(*) FILTER (is_erased) AS units_erased, count(*) FILTER (NOT is_erased) AS units_left
    FROM marked GROUP BY article_id
)
SELECT counts.*, fresh.companion_id, fresh.score, fresh.companion_id IS DISTINCT FROM stale.companion_id AS changed
FROM counts LEFT JOIN {pairs("remaining")} fresh USING (article_id) LEFT JOIN {pairs()} stale USING (article_id)
"""
