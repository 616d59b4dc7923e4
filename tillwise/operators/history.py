"""Purchase history for the week ending on each customer's last purchase, however old that purchase is.

The functions here take purchases with a ``customer_key``; see ``with_customer_key``.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    min_by,
    struct,
    unix_date,
    when,
)

from tillwise.defaults import HISTORY_DAYS
from tillwise.functions.dates import days_between
from tillwise.functions.ids import hex_suffix_key
from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.operators.ordering import (
    Transform,
    transform_by_group_size,
    colocate_groups,
    collect_by_rank,
    rank_all,
    top_k,
    with_rank,
)
from tillwise.session import materialize

CUSTOMER_KEY_COLUMNS = ("customer_key",)


def with_customer_key(df: DataFrame) -> DataFrame:
    """Add the compact ``customer_key`` if it is missing. Ids that share their last 16 digits map to the same key."""
    return (
        df
        if "customer_key" in df.columns
        else df.withColumn("customer_key", hex_suffix_key("customer_id"))
    )


def distinct_customers(df: DataFrame) -> DataFrame:
    """Return the distinct customer keys from any DataFrame with customer ids or keys."""
    return with_customer_key(df).select(*CUSTOMER_KEY_COLUMNS).distinct()


def filter_by_customers(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all purchases made by ``customers``, with their ``customer_key``.

    The keys are counted first, since Spark would otherwise shuffle every purchase before finding it can broadcast them.
    """
    keys = broadcast_if_small(materialize(distinct_customers(customers)))
    return join_lookup(
        with_customer_key(purchases), keys, CUSTOMER_KEY_COLUMNS, "left_semi"
    )


def get_last_purchase_dates(
    purchases: DataFrame, by: Sequence[str] = CUSTOMER_KEY_COLUMNS
) -> DataFrame:
    """Return each customer's last purchase date as ``max_dat``."""
    return purchases.groupBy(*by).agg(F.max("t_dat").alias("max_dat"))


def attach_last_purchase(
    purchases: DataFrame,
    by: Sequence[str] = CUSTOMER_KEY_COLUMNS,
    likely_few: bool = False,
) -> DataFrame:
    """Add the last purchase date, ``max_dat``, and the days from each row to that date, ``diff_dat``.

    Uses an aggregate and a join, because a window would send all rows of a skewed key (a trade account) to one task.
    With ``likely_few``, the customers are counted first and broadcast if few enough, to avoid shuffling the purchases.
    """
    last_dates = get_last_purchase_dates(purchases, by)
    joined = join_lookup(
        purchases,
        broadcast_if_small(materialize(last_dates)) if likely_few else last_dates,
        by,
    )
    return joined.select(
        *purchases.columns,
        "max_dat",
        days_between("max_dat", "t_dat").alias("diff_dat")
    )


def filter_recent_purchases(
    purchases: DataFrame,
    days: int = HISTORY_DAYS,
    by: Sequence[str] = CUSTOMER_KEY_COLUMNS,
) -> DataFrame:
    """Keep rows fewer than ``days`` days before the customer's last purchase, adding ``max_dat`` and ``diff_dat``."""
    return attach_last_purchase(purchases, by).filter(col("diff_dat") < days)


def count_repeat_purchases(purchases: DataFrame) -> DataFrame:
    """Count units per customer and article as ``product_count``."""
    return purchases.groupBy(*CUSTOMER_KEY_COLUMNS, "article_id").agg(
        count("*").alias("product_count")
    )


def attach_repeat_count(purchases: DataFrame) -> DataFrame:
    """Add ``product_count`` to every row."""
    joined = join_lookup(
        purchases,
        count_repeat_purchases(purchases),
        [*CUSTOMER_KEY_COLUMNS, "article_id"],
    )
    return joined.select(*purchases.columns, "product_count")


def aggregate_daily_units(purchases: DataFrame) -> DataFrame:
    """Aggregate ``units`` and the first ``seq`` per customer, article and day, which is enough to build a history."""
    grouped = purchases.groupBy(*CUSTOMER_KEY_COLUMNS, "article_id", "t_dat")
    return grouped.agg(count("*").alias("units"), F.min("seq").alias("seq"))


def aggregate_history(
    purchases: DataFrame,
    by: Sequence[str] = CUSTOMER_KEY_COLUMNS,
    units: str | None = None,
) -> DataFrame:
    """Aggregate ``product_count``, the latest ``t_dat`` and that day's first ``seq`` per customer and article.

    Each input row counts as one unit unless ``units`` names a quantity column, as from ``aggregate_daily_units``.
    """
    return purchases.groupBy(*by, "article_id").agg(
        (F.sum(units) if units else count("*")).alias("product_count"),
        F.max("t_dat").alias("t_dat"),
        min_by("seq", _recency_sort_key()).alias("seq"),
    )


def _recency_sort_key() -> Column:
    return struct(-unix_date("t_dat"), "seq")


def history_order() -> list[Column]:
    """Return the history sort order: most purchased, then most recent, then source file order."""
    return [desc("product_count"), desc("t_dat"), asc("seq")]


def recent_articles(purchases: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Apply ``aggregate_history`` to each customer's recent purchases, as defined by ``filter_recent_purchases``."""
    windowed_fn = partial(_recent_history_windowed, days=days)
    skewed_fn = partial(_recent_history_skewed, days=days)
    return colocate_groups(
        purchases, CUSTOMER_KEY_COLUMNS, windowed_fn, skewed_fn
    ).drop("is_whole")


def _with_max_date_windowed(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn(
        "max_dat", F.max("t_dat").over(Window.partitionBy(*CUSTOMER_KEY_COLUMNS))
    )


def _recent_history_windowed(purchases: DataFrame, days: int) -> DataFrame:
    """Aggregate recent history with one shuffle by customer, reused by the window, aggregate and any later ranking."""
    return aggregate_history(
        _with_max_date_windowed(purchases).filter(
            days_between("max_dat", "t_dat") < days
        )
    )


def _recent_history_skewed(purchases: DataFrame, days: int) -> DataFrame:
    return aggregate_history(filter_recent_purchases(purchases, days))


def rank_history(purchases: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Return each customer's full buy-again list as rows with a ``rank``."""
    return transform_by_group_size(
        purchases,
        CUSTOMER_KEY_COLUMNS,
        lambda df: with_rank(
            _recent_history_windowed(df, days), CUSTOMER_KEY_COLUMNS, history_order()
        ),
        lambda df: rank_all(
            _recent_history_skewed(df, days), CUSTOMER_KEY_COLUMNS, history_order()
        ),
    )


def get_top_history(
    purchases: DataFrame, k: int, days: int = HISTORY_DAYS, with_rest: bool = False
) -> DataFrame:
    """Return the ``article_id`` and ``rank`` of the top ``k`` articles on each customer's buy-again list.

    ``with_rest`` adds every other article the customer ever bought, with a null rank. All rows then include
    ``units_ever`` and the ``is_whole`` flag from ``colocate_groups``, so companions can be mined without repartitioning.
    """
    if with_rest:
        windowed_fn, skewed_fn = (
            partial(rank_fn, k=k, days=days)
            for rank_fn in (_rank_full_history_windowed, _rank_full_history_skewed)
        )
        full_history = colocate_groups(
            purchases, CUSTOMER_KEY_COLUMNS, windowed_fn, skewed_fn
        )
        return full_history.select(
            *CUSTOMER_KEY_COLUMNS, "article_id", "rank", "units_ever", "is_whole"
        )

    def make_top_k_transform(
        history_fn: Callable[[DataFrame, int], DataFrame],
    ) -> Transform:
        return lambda df: top_k(
            history_fn(df, days), CUSTOMER_KEY_COLUMNS, history_order(), k
        )

    # Rank within each branch, since ranking after the union would shuffle every history again.
    ranked = colocate_groups(
        purchases,
        CUSTOMER_KEY_COLUMNS,
        make_top_k_transform(_recent_history_windowed),
        make_top_k_transform(_recent_history_skewed),
    )
    return ranked.select(*CUSTOMER_KEY_COLUMNS, "article_id", "rank")


def _aggregate_full_history(purchases: DataFrame, days: int) -> DataFrame:
    """Aggregate like ``aggregate_history``, adding ``units_ever``. ``product_count`` is 0 for non-recent articles."""
    is_recent = days_between("max_dat", "t_dat") < days
    return purchases.groupBy(*CUSTOMER_KEY_COLUMNS, "article_id").agg(
        count("*").alias("units_ever"),
        count_if(is_recent).alias("product_count"),
        F.max("t_dat").alias("t_dat"),
        min_by("seq", when(is_recent, _recency_sort_key())).alias("seq"),
    )


def _rank_full_history_windowed(purchases: DataFrame, k: int, days: int) -> DataFrame:
    # Sort once for both the window and the aggregate.
    with_max_date = _with_max_date_windowed(
        purchases.sortWithinPartitions(*CUSTOMER_KEY_COLUMNS, "article_id")
    )
    ranked = with_rank(
        _aggregate_full_history(with_max_date, days),
        CUSTOMER_KEY_COLUMNS,
        history_order(),
    )
    return ranked.withColumn(
        "rank", when((col("product_count") > 0) & (col("rank") <= k), col("rank"))
    )


def _rank_full_history_skewed(purchases: DataFrame, k: int, days: int) -> DataFrame:
    full_history = materialize(
        _aggregate_full_history(attach_last_purchase(purchases, likely_few=True), days)
    )
    top_articles = top_k(
        full_history.filter(col("product_count") > 0),
        CUSTOMER_KEY_COLUMNS,
        history_order(),
        k,
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(*CUSTOMER_KEY_COLUMNS, "article_id").alias("_line")
    return (
        full_history.select("*", join_key)
        .join(top_articles.select(join_key, "rank"), "_line", "left")
        .drop("_line")
    )


def history_lists(
    history: DataFrame, k: int, by: Sequence[str] = CUSTOMER_KEY_COLUMNS
) -> DataFrame:
    """Collect each customer's top ``k`` articles from ``aggregate_history`` into the ``article_ids`` array."""
    return (
        top_k(history, by, history_order(), k)
        .groupBy(*by)
        .agg(collect_by_rank("article_id").alias("article_ids"))
    )
