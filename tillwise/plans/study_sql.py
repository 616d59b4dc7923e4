"""DuckDB reference query for ``study_chosen_columns`` with its default arguments."""

from tillwise.plans.shared_sql import (
    CUSTOMERS,
    PURCHASES,
    outlier_fences_sql,
    union_all,
)


def _numeric_stats_sql(table_name: str, table: str, column: str) -> list[str]:
    id_columns = f"'{table_name}' AS table_name, '{column}' AS column_name"
    return (
        [
            f"""SELECT {id_columns}, 'percentile' AS measure, '{percent}' AS label,
                   quantile_cont({column}, {percent}::DOUBLE / 100) AS figure, count({column}) AS n FROM {table}"""
            for percent in ("0.1", "2.5", "50", "97.5", "99.9")
        ]
        + [
            f"""SELECT {id_columns}, 'fence', '{fence}', {fence}, (SELECT count(*) FROM {table} WHERE {column} {operator} {fence})
            FROM {outlier_fences_sql(table, column, 0.05, 0.95)}"""
            for fence, operator in (("low", "<"), ("high", ">"))
        ]
    )


def _category_shares_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}', '{column}', 'share', {column}::VARCHAR, 100 * count(*) / (SELECT count(*) FROM {table}), count(*)
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
    """


STUDY_CHOSEN_COLUMNS = union_all(
    [
        *_numeric_stats_sql("purchases", PURCHASES, "price"),
        *_numeric_stats_sql("customers", CUSTOMERS, "age"),
        _category_shares_sql("articles", "section_name"),
        _category_shares_sql("articles", "colour_group_code"),
        _category_shares_sql("customers", "club_member_status"),
    ]
)
