"""Rule-based recommender that ranks recent purchases first, then their companions, then best sellers."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    array_size,
    array_union,
    asc,
    col,
    count,
    count_if,
    floor,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tillwise.defaults import HISTORY_DAYS, LIST_LENGTH
from tillwise.functions.ids import article_token, format_article_ids, pad_and_truncate
from tillwise.operators.cleaning import filter_not_null
from tillwise.operators.companions import companion_pairs
from tillwise.operators.history import (
    CUSTOMER_KEY_COLUMNS,
    history_order,
    recent_articles,
    get_top_history,
    with_customer_key,
)
from tillwise.operators.joins import join_lookup
from tillwise.operators.ordering import (
    Transform,
    colocate_groups,
    collect_by_rank,
    keep_first,
    rank_all,
    with_rank,
)
from tillwise.operators.popularity import popular_articles_subquery
from tillwise.session import materialize, run_concurrently

# A DataFrame of companion pairs, or a function that mines or loads them for the given purchases.
PairsSource = DataFrame | Callable[[DataFrame], DataFrame]

_TOKENS_PER_CHUNK = 10_000


def lookup_companions(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``companion_id`` to each row, or null if the article has no companion."""
    joined = join_lookup(
        history, pairs.select("article_id", "companion_id"), "article_id", "left"
    )
    return joined.select(*history.columns, "companion_id")


def union_candidates(history: DataFrame, companions: DataFrame) -> DataFrame:
    """Rank history (``tier`` 1) before companions (tier 2), deduplicating each customer's articles by best rank.

    Both inputs have the schema of ``aggregate_history``; a companion inherits its source article's values. The inputs
    are read several times, so they should be materialized.
    """
    candidates = history.withColumn("tier", lit(1)).unionByName(
        companions.withColumn("tier", lit(2))
    )
    order = [asc("tier"), *history_order()]

    def deduplicate_and_rank(rank_fn: Callable[..., DataFrame]) -> Transform:
        return lambda df: rank_fn(
            keep_first(df, [*CUSTOMER_KEY_COLUMNS, "article_id"], order),
            CUSTOMER_KEY_COLUMNS,
            order,
        )

    ranked = colocate_groups(
        candidates,
        CUSTOMER_KEY_COLUMNS,
        deduplicate_and_rank(with_rank),
        deduplicate_and_rank(rank_all),
    )
    return ranked.select(*CUSTOMER_KEY_COLUMNS, "article_id", "tier", "rank")


def _compute_history_and_pairs(
    history: DataFrame, pairs: PairsSource, purchases: DataFrame
) -> list[DataFrame]:
    """Materialize the history and resolve the companion pairs concurrently, since they are independent."""
    get_pairs = partial(pairs, purchases) if callable(pairs) else lambda: pairs
    return run_concurrently(
        history.sparkSession, [partial(materialize, history), get_pairs]
    )


def personal_candidates(
    purchases: DataFrame, pairs: PairsSource = companion_pairs, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return each buyer's untruncated candidates with their ``tier`` and ``rank``."""
    history, pairs = _compute_history_and_pairs(
        recent_articles(with_customer_key(purchases), days), pairs, purchases
    )
    matched = filter_not_null(lookup_companions(history, pairs), "companion_id")
    companions = materialize(
        matched.drop("article_id").withColumnRenamed("companion_id", "article_id")
    )
    return union_candidates(history, companions)


def concat_predictions(candidates: DataFrame) -> DataFrame:
    """Concatenate each customer's candidates into a ``prediction`` string in rank order.

    Long lists are concatenated in chunks first. For a skewed key such as a trade account, a single task handles the
    final string but never all of its rows.
    """
    chunks = candidates.groupBy(
        *CUSTOMER_KEY_COLUMNS, floor(col("rank") / _TOKENS_PER_CHUNK).alias("chunk")
    )
    chunks = chunks.agg(
        array_join(collect_by_rank(article_token("article_id")), " ").alias("text")
    )
    by_customer = chunks.withColumnRenamed("chunk", "rank").groupBy(
        *CUSTOMER_KEY_COLUMNS
    )
    return by_customer.agg(array_join(collect_by_rank("text"), " ").alias("prediction"))


def append_companions(
    history: DataFrame, pairs: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Append companions to the output of ``get_top_history`` and keep each buyer's top ``k`` ``article_ids``.

    The first ``n_history`` IDs come from the buyer's history. Truncating the history to ``k`` beforehand is safe,
    since a longer one leaves no room for companions.
    """
    lists = (
        lookup_companions(history, pairs)
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(collect_by_rank(struct("article_id", "companion_id")).alias("history"))
    )
    candidates = array_union(
        "history.article_id", array_compact("history.companion_id")
    )
    return lists.select(
        *CUSTOMER_KEY_COLUMNS,
        F.slice(candidates, 1, k).alias("article_ids"),
        size("history").alias("n_history"),
    )


def build_personal_lists(
    purchases: DataFrame,
    pairs: PairsSource = companion_pairs,
    k: int = LIST_LENGTH,
    days: int = HISTORY_DAYS,
    will_mine: bool = False,
) -> DataFrame:
    """Build a personalized list for every buyer in ``purchases`` using ``append_companions``.

    Set ``will_mine`` if ``pairs`` is a function that only forwards its input to ``companion_pairs``. It then receives
    the rows already shuffled for the history, so both steps share one shuffle of the purchases.
    """
    share_shuffle = will_mine or pairs is companion_pairs
    history = get_top_history(
        with_customer_key(purchases), k, days, with_rest=share_shuffle
    )
    if share_shuffle:
        materialized = materialize(history)
        history = filter_not_null(materialized, "rank").select(
            *CUSTOMER_KEY_COLUMNS, "article_id", "rank"
        )
        pairs = pairs(materialized)
    elif callable(pairs):
        history, pairs = _compute_history_and_pairs(history, pairs, purchases)
    return append_companions(history, pairs, k)


def deduplicate_audience(audience: DataFrame) -> DataFrame:
    """Return each distinct ``customer_id`` and its key, partitioned by key to avoid a shuffle in ``join_audience``."""
    keyed = with_customer_key(audience.select("customer_id"))
    return colocate_groups(keyed, CUSTOMER_KEY_COLUMNS, lambda df: df.distinct()).drop(
        "is_whole"
    )


def join_audience(audience: DataFrame, lists: DataFrame) -> DataFrame:
    """Add the customer key and list to every audience row. Customers with no purchases get a null list."""
    return join_lookup(with_customer_key(audience), lists, CUSTOMER_KEY_COLUMNS, "left")


def fill_with_best_sellers(
    lists: DataFrame,
    purchases: DataFrame,
    since: date | None,
    k: int = LIST_LENGTH,
    distinct: bool = False,
) -> DataFrame:
    """Pad the nullable ``article_ids`` to length ``k`` with the best sellers from ``since`` onward."""
    with_popular = lists.withColumn(
        "popular", popular_articles_subquery(purchases, since, k)
    )
    return with_popular.withColumn(
        "article_ids", pad_and_truncate("article_ids", "popular", k, distinct)
    ).drop("popular")


def recommend(
    purchases: DataFrame,
    audience: DataFrame,
    pairs: PairsSource = companion_pairs,
    k: int = LIST_LENGTH,
    days: int = HISTORY_DAYS,
    since: date | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add recommended ``article_ids`` and the formatted ``prediction`` string to every audience row.

    The first ``n_history`` IDs come from the customer's history, followed by companions up to position ``n_personal``.
    The rest are best sellers from ``since`` onward (default: the last seven days), which may duplicate earlier IDs
    unless ``distinct`` is set.
    """
    lists = join_audience(audience, build_personal_lists(purchases, pairs, k, days))
    lists = lists.withColumn("n_personal", array_size("article_ids")).na.fill(
        0, ["n_history", "n_personal"]
    )
    padded = fill_with_best_sellers(lists, purchases, since, k, distinct)
    return padded.withColumn("prediction", format_article_ids("article_ids"))


def explain_lists(lists: DataFrame) -> DataFrame:
    """Explode the output of ``recommend`` into ranked rows labelled with each article's ``source``."""
    exploded = lists.select("*", posexplode("article_ids").alias("place", "article_id"))
    position = col("place")
    source = when(position < col("n_history"), "history").when(
        position < col("n_personal"), "companion"
    )
    return exploded.select(
        "customer_id",
        (position + 1).alias("rank"),
        "article_id",
        source.otherwise("best_seller").alias("source"),
    )


def compute_exposure(lists: DataFrame, audience: DataFrame) -> DataFrame:
    """Count the lists that contain, start with or repeat each article, and compute its audience ``reach``."""
    exploded = lists.select(
        "article_ids", posexplode("article_ids").alias("place", "article_id")
    )
    is_duplicate = array_position("article_ids", col("article_id")) <= col("place")
    exposure = exploded.groupBy("article_id").agg(
        count_if(~is_duplicate).alias("n_lists"),
        count_if(col("place") == 0).alias("n_first"),
        count_if(is_duplicate).alias("n_twice"),
    )
    return exposure.withColumn(
        "reach", col("n_lists") / audience.agg(count("*")).scalar()
    )
