"""DuckDB SQL equivalents of the feed parsing and validation jobs."""

from collections.abc import Mapping

from pyspark.sql.types import IntegralType

from tillwise.functions.parsing import NULL_TOKENS
from tillwise.plans.shared_sql import PURCHASES, outlier_fences_sql
from tillwise.sources.schemas import ARTICLES

_CSV_FIELD_REGEX = r'("(?:[^"]|"")*"|[^",\r\n]*)'

# SQL templates that parse a field into a typed value; {0} is the placeholder for the raw text.
_PARSE_TEXT = "{0}"
_PARSE_CUSTOMER_ID = (
    "if(regexp_full_match(right({0}, 16), '[0-9a-fA-F]{{16}}'), {0}, NULL)"
)
_PARSE_ARTICLE_ID = (
    "if(regexp_full_match({0}, '[0-9]+'), try_cast({0} AS INT), NULL)::BIGINT"
)
_PARSE_CHANNEL_ID = (
    "if(regexp_full_match({0}, '[0-9]{{1,9}}'), try_cast({0} AS INT), NULL)"
)
_PARSE_DATE = r"if(regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d') AND {0} > '0001', try_cast({0} AS DATE), NULL)"
_PARSE_NUMBER = r"""if(
    regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast({0} AS DOUBLE)),
    try_cast({0} AS DOUBLE), NULL
)"""

_REQUIRED_FIELD_KINDS = ("date", "customer", "article")


def _parse_feed_sql(feed: str, fields: Mapping[str, tuple[str, str | None]]) -> str:
    """Build a query that parses and validates a CSV feed.

    ``fields`` maps each field name, in CSV order, to its parse template and the error code for an invalid value.
    """
    raw_values = {
        name: f"texts[{position}]" for position, name in enumerate(fields, start=1)
    }
    parsed_columns = ", ".join(
        f"{template.format(raw_values[name])} AS {name}"
        for name, (template, _) in fields.items()
    )
    error_cases = " ".join(
        f"WHEN {name} IS NULL AND ({error_code in _REQUIRED_FIELD_KINDS} OR {raw_values[name]} IS NOT NULL) THEN '{error_code}'"
        for name, (_, error_code) in fields.items()
        if error_code
    )
    return f"""
    WITH split AS (
        SELECT record_id, regexp_full_match(csv_text || ',', '({_CSV_FIELD_REGEX},){{{len(fields)}}}') AS in_shape, [
            if(list_contains({list(NULL_TOKENS)}, text), NULL, text) FOR text IN [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(csv_text || ',', '{_CSV_FIELD_REGEX},', 1)
            ]
        ] AS texts
        FROM (SELECT DISTINCT * FROM {feed})
    )
    SELECT record_id, CASE WHEN in_shape IS NOT TRUE THEN 'shape' {error_cases} END AS problem,
           {", ".join(f"if(problem IS NULL, {name}, NULL) AS {name}" for name in fields)}
    FROM (SELECT *, {parsed_columns} FROM split)
    """


def _article_field_spec(field) -> tuple[str, str | None]:
    if field.name == "article_id":
        return _PARSE_ARTICLE_ID, "article"
    if isinstance(field.dataType, IntegralType):
        sql_type = field.dataType.simpleString()
        return (
            f"if(regexp_full_match({{0}}, '-?[0-9]+'), try_cast({{0}} AS {sql_type}), NULL)",
            "number",
        )
    return _PARSE_TEXT, None


INGEST_PURCHASE_CSV = _parse_feed_sql(
    "purchase_feed",
    {
        "t_dat": (_PARSE_DATE, "date"),
        "customer_id": (_PARSE_CUSTOMER_ID, "customer"),
        "article_id": (_PARSE_ARTICLE_ID, "article"),
        "price": (_PARSE_NUMBER, "price"),
        "sales_channel_id": (_PARSE_CHANNEL_ID, "channel"),
    },
)

INGEST_CUSTOMER_CSV = _parse_feed_sql(
    "customer_feed",
    {
        "customer_id": (_PARSE_CUSTOMER_ID, "customer"),
        "fn": (_PARSE_NUMBER, "number"),
        "active": (_PARSE_NUMBER, "number"),
        "club_member_status": (_PARSE_TEXT, None),
        "fashion_news_frequency": (_PARSE_TEXT, None),
        "age": (_PARSE_NUMBER, "number"),
        "postal_code": (_PARSE_TEXT, None),
    },
)

INGEST_ARTICLE_CSV = _parse_feed_sql(
    "article_feed",
    {
        field.name: _article_field_spec(field)
        for field in ARTICLES
        if field.name != "seq"
    },
)

SCREEN_DELIVERIES = f"""
WITH records AS (
    FROM ({INGEST_PURCHASE_CSV}) JOIN (SELECT DISTINCT record_id, file_name FROM purchase_feed) USING (record_id)
),
usual AS (SELECT price, count(*) AS n FROM {PURCHASES} WHERE price IS NOT NULL GROUP BY price),
steps AS (
    SELECT file_name, price, 1 AS own, 0 AS usual FROM records WHERE price IS NOT NULL
    UNION ALL
    SELECT file_name, price, 0, n FROM (SELECT DISTINCT file_name FROM records), usual
),
gaps AS (
    SELECT file_name, abs(
        sum(own) OVER upto / nullif(sum(own) OVER whole, 0) - sum(usual) OVER upto / nullif(sum(usual) OVER whole, 0)
    ) AS gap
    FROM steps WINDOW whole AS (PARTITION BY file_name), upto AS (PARTITION BY file_name ORDER BY price)
)
SELECT file_name, count(*) AS n_records, count(problem) AS n_rejected,
       count(*) FILTER (t_dat - (SELECT max(t_dat) FROM purchases) > 7) AS n_ahead,
       count(article_id) FILTER (article_id NOT IN (SELECT article_id FROM articles)) AS n_unknown_articles,
       count(customer_id) FILTER (lower(customer_id) NOT IN (SELECT customer_id FROM customers)) AS n_unknown_customers,
       count(*) FILTER (price NOT BETWEEN low AND high) AS n_outliers,
       (SELECT max(gap) FROM gaps WHERE gaps.file_name = records.file_name) AS price_distance
FROM records, {outlier_fences_sql(PURCHASES, "price", 0.01, 0.99)} GROUP BY file_name
"""
