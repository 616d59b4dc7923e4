"""Shared DuckDB SQL fragments for the jobs' reference queries. They favour readability over performance."""

# The last 16 hex digits of customer_id as a signed 64-bit integer.
CUSTOMER_KEY = """(
    (('0x' || right(customer_id, 16))::UBIGINT + (1::HUGEINT << 63)) % (1::HUGEINT << 64) - (1::HUGEINT << 63)
)::BIGINT"""

LAST_WEEK = "DATE '2020-09-16'"

# The Wednesday on or before t_dat.
WEEK_START = "(t_dat - ((isodow(t_dat) + 4) % 7)::INT)"

KEYED_PURCHASES_CTE = (
    f"keyed AS (SELECT *, {CUSTOMER_KEY} AS customer_key FROM purchases)"
)

# Source tables with NaN converted to null.
NAN_TO_NULL_ATTRIBUTES = """* REPLACE (
    if(isnan(fn), NULL, fn) AS fn, if(isnan(active), NULL, active) AS active, if(isnan(age), NULL, age) AS age
)"""
CUSTOMERS = f"(SELECT {NAN_TO_NULL_ATTRIBUTES} FROM customers)"
PURCHASES = "(SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM purchases)"

BEST_SELLER = (
    "(SELECT article_id FROM purchases GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
)

PREDICTION = "coalesce(string_agg(printf('%010d', article_id), ' ' ORDER BY rank), '')"


def ranked_pairs_sql(table: str = "keyed", item_column: str = "article_id") -> str:
    """Build SQL for all co-purchase pairs with a positive score, ranked per article."""
    return f"""(
        SELECT a.{item_column} AS article_id, b.{item_column} AS companion_id, sum(units)::BIGINT AS score, count(*) AS n_shared,
               row_number() OVER (PARTITION BY a.{item_column} ORDER BY sum(units) DESC, b.{item_column})::INT AS rank
        FROM (SELECT DISTINCT customer_key, {item_column} FROM {table}) a
        JOIN (SELECT customer_key, {item_column}, count(*) AS units FROM {table} GROUP BY ALL) b USING (customer_key)
        WHERE a.{item_column} <> b.{item_column}
        GROUP BY a.{item_column}, b.{item_column}
    )"""


def pairs(table: str = "keyed", item_column: str = "article_id") -> str:
    """Build SQL for each article's companion, its top-ranked co-purchased article."""
    return f"(SELECT article_id, companion_id, score FROM {ranked_pairs_sql(table, item_column)} WHERE rank = 1)"


def recent(table: str = "keyed", days: int = 7) -> str:
    """Build SQL for the rows in a ``days``-day window ending on each customer's latest purchase date."""
    return f"""(
        SELECT *, max(t_dat) OVER (PARTITION BY customer_key) AS max_dat FROM {table} QUALIFY max_dat - t_dat < {days}
    )"""


def history(table: str = "keyed", days: int = 7) -> str:
    """Build SQL that ranks each customer's recent articles by purchase count, then recency."""
    return f"""(
        SELECT *,
               row_number() OVER (PARTITION BY customer_key ORDER BY product_count DESC, t_dat DESC, seq)::INT AS rank
        FROM (
            SELECT customer_key, article_id, count(*) AS product_count, max(t_dat) AS t_dat,
                   first(seq ORDER BY t_dat DESC, seq) AS seq
            FROM {recent(table, days)} GROUP BY ALL
        )
    )"""


def candidates_sql(table: str = "keyed", mined_from: str | None = None) -> str:
    """Build SQL for each customer's deduplicated candidates: recent articles first, then their companions."""
    return f"""(
        WITH history AS {history(table)},
        proposed AS (
            SELECT customer_key, article_id, 1 AS tier, rank AS place FROM history
            UNION ALL
            SELECT customer_key, companion_id, 2, rank FROM history JOIN {pairs(mined_from or table)} USING (article_id)
        )
        SELECT customer_key, article_id, tier,
               row_number() OVER (PARTITION BY customer_key ORDER BY tier, place)::INT AS rank
        FROM (SELECT DISTINCT ON (customer_key, article_id) * FROM proposed ORDER BY tier, place)
    )"""


def popular(table: str = "purchases", since: str = LAST_WEEK) -> str:
    """Build SQL for the top 12 articles by units sold on or after ``since``."""
    return f"""(
        SELECT article_id, count(*) AS units, row_number() OVER (ORDER BY count(*) DESC, article_id)::INT AS rank
        FROM {table} WHERE t_dat >= {since} GROUP BY article_id QUALIFY rank <= 12
    )"""


def padded_recommendations_sql(
    customers: str, candidates: str, best_sellers: str
) -> str:
    """Build SQL for each customer's top 12 ranked recommendations: their candidates, padded with best sellers."""
    return f"""(
        WITH wanted AS (SELECT DISTINCT customer_key FROM {customers})
        SELECT customer_key, article_id, row_number() OVER (PARTITION BY customer_key ORDER BY part, place) AS rank
        FROM (
            SELECT customer_key, article_id, 1 AS part, rank AS place FROM wanted JOIN {candidates} USING (customer_key)
            UNION ALL
            SELECT customer_key, article_id, 2, rank FROM wanted, {best_sellers}
        )
        QUALIFY rank <= 12
    )"""


def outlier_fences_sql(
    table: str, column: str, lower: float = 0.25, upper: float = 0.75
) -> str:
    """Build SQL for a single row with the lower and upper quantiles and their outlier fences."""
    return f"""(
        SELECT quantile_cont({column}, {lower}::DOUBLE) AS box_lo, quantile_cont({column}, {upper}::DOUBLE) AS box_hi,
               box_lo - 1.5 * (box_hi - box_lo) AS low, box_hi + 1.5 * (box_hi - box_lo) AS high
        FROM {table}
    )"""


def outliers_sql(
    table: str, column: str, lower: float = 0.25, upper: float = 0.75
) -> str:
    """Build SQL for the rows outside the outlier fences."""
    return f"(SELECT t.* FROM {table} t, {outlier_fences_sql(table, column, lower, upper)} WHERE {column} NOT BETWEEN low AND high)"


def union_all(statements) -> str:
    """Combine the statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)
