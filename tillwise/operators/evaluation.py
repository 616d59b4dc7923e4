"""Evaluate recommendations against held-out purchases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    nullif,
    size,
    sort_array,
    transform,
    try_divide,
)

from tillwise.defaults import HISTORY_DAYS, LIST_LENGTH
from tillwise.functions.dates import WEEK, days_between
from tillwise.functions.ids import pad_and_truncate
from tillwise.functions.values import named_struct, total
from tillwise.functions.vectors import array_sum
from tillwise.operators.companions import companion_pairs
from tillwise.operators.history import (
    CUSTOMER_KEY_COLUMNS,
    aggregate_daily_units,
    distinct_customers,
    aggregate_history,
    history_lists,
    filter_recent_purchases,
    filter_by_customers,
    get_top_history,
    with_customer_key,
)
from tillwise.operators.joins import join_lookup
from tillwise.operators.ordering import collect_by_rank, top_k
from tillwise.operators.popularity import popular_articles_subquery, sales_order
from tillwise.operators.recommend import (
    append_companions,
    fill_with_best_sellers,
    join_audience,
)
from tillwise.operators.reshaping import aggregate_to_rows, union_with_source
from tillwise.session import materialize

CANDIDATE_SOURCES = ("history", "companion", "best_seller")


def split_train_test(purchases: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into purchases before the cutoff and distinct (``customer_key``, ``article_id``) pairs on or after it."""
    holdout = with_customer_key(purchases.filter(col("t_dat") >= cutoff))
    return purchases.filter(col("t_dat") < cutoff), materialize(
        holdout.select(*CUSTOMER_KEY_COLUMNS, "article_id").distinct()
    )


def compute_ranking_metrics(
    predictions: DataFrame,
    actuals: DataFrame,
    k: int = LIST_LENGTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute mean average precision, recall and hit rate at ``k`` over all customers in ``actuals``, per ``by`` group.

    ``predictions`` has one ``article_ids`` array per customer, and ``actuals`` has their distinct purchased articles.
    Only the first occurrence of an article in a list can be a hit, but a duplicate still takes up a position.
    """
    keys = [*by, *CUSTOMER_KEY_COLUMNS]
    hit_position = array_position(F.slice("article_ids", 1, k), col("article_id"))
    joined = join_lookup(
        actuals, predictions.select(*keys, "article_ids"), keys, "left"
    )
    customer_hits = joined.groupBy(keys).agg(
        count("*").alias("n_bought"),
        sort_array(collect_list(nullif(hit_position, lit(0)))).alias("hits"),
    )
    precisions = transform(
        "hits", lambda position, hit_index: (hit_index + 1) / position
    )
    scored = customer_hits.withColumns(
        {"n_hits": size("hits"), "precisions": array_sum(precisions)}
    )
    return scored.groupBy(*by).agg(
        count("*").alias("n_customers"),
        avg(col("precisions") / least("n_bought", lit(k))).alias(f"map{k}"),
        avg(col("n_hits") / col("n_bought")).alias("recall"),
        avg((col("n_hits") > 0).cast("double")).alias("hit_rate"),
    )


def _mine_history_companions(history: DataFrame, purchases: DataFrame) -> DataFrame:
    """Mine companions only for articles in ``history``, since one week's buyers cover only part of the catalogue."""
    return companion_pairs(purchases, only=history.select("article_id").distinct())


def evaluate(
    purchases: DataFrame, cutoff: date, k: int = LIST_LENGTH, days: int = HISTORY_DAYS
) -> DataFrame:
    """Build rule-based recommendations from purchases before ``cutoff`` and score them on the remaining purchases."""
    training, actuals = split_train_test(purchases, cutoff)
    history = materialize(
        get_top_history(filter_by_customers(training, actuals), k, days)
    )
    predictions = join_audience(
        distinct_customers(actuals),
        append_companions(history, _mine_history_companions(history, training), k),
    )
    return compute_ranking_metrics(
        fill_with_best_sellers(predictions, training, cutoff - WEEK, k), actuals, k
    )


def generate_candidates(
    history: DataFrame, pairs: DataFrame, customers: DataFrame, popular: Column
) -> DataFrame:
    """Generate candidate articles per customer, tagged with their ``source``. Duplicates are kept."""
    by_source = {
        "history": history.select(*CUSTOMER_KEY_COLUMNS, "article_id"),
        "companion": join_lookup(history, pairs, "article_id").select(
            *CUSTOMER_KEY_COLUMNS, col("companion_id").alias("article_id")
        ),
        "best_seller": customers.withColumn("ids", popular).select(
            *CUSTOMER_KEY_COLUMNS, explode("ids").alias("article_id")
        ),
    }
    return union_with_source(by_source, "source")


def source_count_aggs() -> list[Column]:
    """Return aggregates that count the ``generate_candidates`` rows from each of the ``CANDIDATE_SOURCES``."""
    return [
        count_if(col("source") == source).alias(source) for source in CANDIDATE_SOURCES
    ]


def count_candidate_sources(
    history: DataFrame, pairs: DataFrame, customers: DataFrame, popular: Column
) -> DataFrame:
    """Return one row per customer and candidate article, with a count for each of the ``CANDIDATE_SOURCES``."""
    return (
        generate_candidates(history, pairs, customers, popular)
        .groupBy(*CUSTOMER_KEY_COLUMNS, "article_id")
        .agg(*source_count_aggs())
    )


def count_hits_by_source(
    purchases: DataFrame, cutoff: date, days: int = HISTORY_DAYS, k: int = LIST_LENGTH
) -> DataFrame:
    """Count untruncated candidates and hits for the holdout customers, per source and for ``any`` source."""
    training, actuals = split_train_test(purchases, cutoff)
    history = materialize(
        filter_recent_purchases(filter_by_customers(training, actuals), days)
        .select(*CUSTOMER_KEY_COLUMNS, "article_id")
        .distinct()
    )
    pairs = _mine_history_companions(history, training)
    popular = popular_articles_subquery(training, cutoff - WEEK, k)
    candidates = count_candidate_sources(
        history, pairs, distinct_customers(actuals), popular
    )
    candidates = candidates.join(
        actuals.withColumn("bought", lit(True)),
        [*CUSTOMER_KEY_COLUMNS, "article_id"],
        "left",
    )

    source_conditions = {source: col(source) > 0 for source in CANDIDATE_SOURCES} | {
        "any": lit(True)
    }
    count_aggs = [
        named_struct(
            source=source,
            n_candidates=count_if(condition),
            n_hits=count_if(condition & col("bought")),
        )
        for source, condition in source_conditions.items()
    ]
    return aggregate_to_rows(candidates, count_aggs).withColumns(
        {
            "hit_share": try_divide("n_hits", "n_candidates"),
            "recall": try_divide("n_hits", actuals.agg(count("*")).scalar()),
        }
    )


def backtest_windows(
    purchases: DataFrame,
    cutoffs: Sequence[date],
    windows: Sequence[int],
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Backtest each history length in ``windows``, padded with best sellers, on the week starting at each cutoff.

    All combinations share one query plan. Each cutoff uses only the history of customers who bought in its test week.
    """
    cutoff_col = explode(lit(list(cutoffs))).alias("cutoff")
    window_col = explode(lit(list(windows))).alias("window_days")
    grid_keys = ["cutoff", "window_days"]
    keyed = with_customer_key(purchases)

    in_range = keyed.filter(
        col("t_dat").between(min(cutoffs) - WEEK, max(cutoffs) + WEEK)
    ).select("*", cutoff_col)
    offset = days_between("t_dat", "cutoff")
    actuals = materialize(
        in_range.filter(offset.between(0, 6))
        .select("cutoff", *CUSTOMER_KEY_COLUMNS, "article_id")
        .distinct()
    )
    units_sold = (
        in_range.filter(offset.between(-7, -1))
        .groupBy("cutoff", "article_id")
        .agg(count("*").alias("units"))
    )
    popular = top_k(units_sold, ["cutoff"], sales_order(), k).groupBy("cutoff")
    popular = popular.agg(collect_by_rank("article_id").alias("popular"))

    buyers = actuals.select("cutoff", *CUSTOMER_KEY_COLUMNS).distinct()
    daily_units = aggregate_daily_units(filter_by_customers(keyed, actuals))
    training = materialize(
        join_lookup(daily_units, buyers, CUSTOMER_KEY_COLUMNS).filter(
            col("t_dat") < col("cutoff")
        )
    )
    recent = filter_recent_purchases(
        training, max(windows), by=["cutoff", *CUSTOMER_KEY_COLUMNS]
    ).select("*", window_col)
    recent = recent.filter(col("diff_dat") < col("window_days"))
    history = aggregate_history(
        recent, by=[*grid_keys, *CUSTOMER_KEY_COLUMNS], units="units"
    )
    # The best sellers are small enough to broadcast: one list per cutoff.
    predictions = (
        buyers.select("*", window_col)
        .join(
            history_lists(history, k, by=[*grid_keys, *CUSTOMER_KEY_COLUMNS]),
            [*grid_keys, *CUSTOMER_KEY_COLUMNS],
            "left",
        )
        .join(broadcast(popular), "cutoff", "left")
        .withColumn(
            "article_ids",
            pad_and_truncate("article_ids", coalesce("popular", array()), k),
        )
    )
    scores = compute_ranking_metrics(
        predictions, actuals.select("*", window_col), k, by=grid_keys
    )
    grid = (
        purchases.sparkSession.range(1).select(cutoff_col).select("cutoff", window_col)
    )
    return (
        grid.unionByName(scores, allowMissingColumns=True)
        .groupBy(grid_keys)
        .agg(
            total("n_customers").alias("n_customers"), F.max(f"map{k}").alias(f"map{k}")
        )
    )
