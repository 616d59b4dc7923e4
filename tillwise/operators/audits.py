"""Data quality checks across tables and over time."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    when,
)

from tillwise.functions.dates import week_start
from tillwise.functions.values import known, nan_to_null, named_struct, total
from tillwise.operators.history import with_customer_key
from tillwise.operators.joins import join_lookup
from tillwise.operators.quantiles import cumulative_counts, quantile
from tillwise.operators.reshaping import aggregate_to_rows, union_with_source
from tillwise.session import materialize


def _count_rows_per_table(id_column: str, **tables: DataFrame) -> DataFrame:
    """Return one row per id, with a row count column for each table."""
    ids = union_with_source(
        {name: table.select(id_column) for name, table in tables.items()}, "table"
    )
    return ids.groupBy(id_column).agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )


def _build_check(name: str, table: str, condition: Column) -> Column:
    row_count = when(condition & (col(table) > 0), col(table))
    return named_struct(
        check_name=name, n_rows=total(row_count), n_ids=count(row_count)
    )


def _missing_id_check(table: str, reference_table: str) -> Column:
    return _build_check(
        f"{table}_not_in_{reference_table}", table, col(reference_table) == 0
    )


def check_referential_integrity(
    purchases: DataFrame, customers: DataFrame, articles: DataFrame, audience: DataFrame
) -> DataFrame:
    """Count rows and ids missing from another table, orphaned by article cleaning, or duplicated in the audience.

    Per-table row counts for each id cover all checks with two aggregations and no join.
    """
    incomplete = articles.filter(
        reduce(operator.or_, (col(name).isNull() for name in articles.columns))
    )
    article_checks = aggregate_to_rows(
        _count_rows_per_table(
            "article_id", purchases=purchases, articles=articles, incomplete=incomplete
        ),
        [
            _missing_id_check("purchases", "articles"),
            _missing_id_check("articles", "purchases"),
            _build_check(
                "purchases_of_incomplete_articles", "purchases", col("incomplete") > 0
            ),
        ],
    )
    customer_checks = aggregate_to_rows(
        _count_rows_per_table(
            "customer_id", purchases=purchases, customers=customers, audience=audience
        ),
        [
            _missing_id_check("purchases", "customers"),
            _missing_id_check("purchases", "audience"),
            _missing_id_check("audience", "customers"),
            _missing_id_check("audience", "purchases"),
            _build_check("audience_repeated", "audience", col("audience") > 1),
        ],
    )
    return article_checks.unionByName(customer_checks)


def find_key_collisions(
    purchases: DataFrame, customers: DataFrame, audience: DataFrame
) -> DataFrame:
    """Return customer ids whose compact keys collide, with the number of ids per key and the units per id."""
    ids = _count_rows_per_table(
        "customer_id", units=purchases, customers=customers, audience=audience
    )
    ids = materialize(with_customer_key(ids.select("customer_id", "units")))
    colliding_keys = (
        ids.groupBy("customer_key")
        .agg(count("*").alias("n_ids"))
        .filter(col("n_ids") > 1)
    )
    return join_lookup(ids, colliding_keys, "customer_key").select(
        "customer_id", "customer_key", "n_ids", "units"
    )


def profile_weekly_purchases(purchases: DataFrame) -> DataFrame:
    """Compute weekly volume, duplicate rows (extra units), late rows, missing prices and the exact median price."""
    df = nan_to_null(purchases).withColumn("week_start", week_start("t_dat"))

    # A row is late if it arrived after a later-dated row. With one row per day, the unpartitioned window stays small.
    later_days = Window.orderBy(desc("t_dat")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = df.groupBy("week_start", "t_dat").agg(F.min("seq").alias("seq"))
    deadlines = days.select("t_dat", F.min("seq").over(later_days).alias("deadline"))

    line_items = df.join(broadcast(deadlines), "t_dat").groupBy(
        [name for name in df.columns if name != "seq"]
    )
    line_items = line_items.agg(
        count("*").alias("n"), count_if(col("seq") > col("deadline")).alias("n_late")
    )
    volumes = line_items.groupBy("week_start").agg(
        F.sum("n").alias("n_rows"),
        count_distinct("customer_id").alias("n_customers"),
        F.sum(col("n") - 1).alias("n_repeats"),
        F.sum("n_late").alias("n_late"),
        total(when(col("price").isNull(), col("n"))).alias("n_no_price"),
    )
    day_counts = days.groupBy("week_start").agg(count("*").cast("int").alias("n_days"))
    medians = cumulative_counts(df, known("price"), ["week_start"]).groupBy(
        "week_start"
    )
    medians = medians.agg(quantile(0.5).alias("median_price"))
    return (
        volumes.join(day_counts, "week_start")
        .join(medians, "week_start", "left")
        .select(
            "week_start",
            "n_rows",
            "n_days",
            "n_customers",
            "n_repeats",
            "n_late",
            "n_no_price",
            "median_price",
        )
    )
