"""Exact top-k co-occurring partners per item, robust to skew from trade accounts that buy much of the catalogue.

Regular owners are aggregated by ``pairing.count_cooccurrences``. Wide owners, those with many items, are handled
separately. Items with the same wide owners form a cluster (the ``circle`` column), so these owners are aggregated once
per cluster and each task emits only the top partners. A partner with no co-occurrence among regular owners can only
reach the top k from this shortlist, so the shortlist is merged into the counts of every item in the cluster. Wide-owner
contributions are then looked up for the few other candidates that can still qualify. Storage scales with the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_overlap,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwise.functions.ids import DIGEST_FIELDS, digest
from tillwise.functions.values import total
from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.operators.ordering import top_k
from tillwise.operators.pairing import (
    GroupStats,
    select_query_items,
    count_links,
    pack_partners,
    count_cooccurrences,
)
from tillwise.session import materialize, run_concurrently

# Multiplier on the minimum length of a cluster's shortlist. A longer shortlist leaves fewer pairs to look up.
_TOP_FACTOR = 4


def find_top_partners(
    queries: DataFrame | None, members: DataFrame, groups: GroupStats, k: int
) -> DataFrame:
    """Return each item's top ``k`` partners as ``item``, ``partner``, ``score``, owner count ``n`` and ``rank``.

    Ties go to the smallest partner. Arguments are as for ``count_cooccurrences``. ``members`` must have ``units``,
    all 1 when grouping by day, and no owner may have more query rows than member rows.
    """
    return _top_k_by_score(
        (
            count_cooccurrences(queries, members, groups, k)
            if groups.wide is None
            else _score_partners(queries, members, groups, k)
        ),
        k,
    )


def _top_k_by_score(scores: DataFrame, k: int) -> DataFrame:
    return top_k(scores, ["item"], [desc("score"), "partner"], k)


def _score_partners(
    queries: DataFrame | None, members: DataFrame, groups: GroupStats, k: int
) -> DataFrame:
    wide_owners = groups.wide_owners()
    join_sides = (
        select_query_items(members, groups) if queries is None else queries
    ), members.drop("item")
    wide_queries, wide_members = (
        join_lookup(df, wide_owners, groups.owner, "left_semi") for df in join_sides
    )
    members = join_lookup(members, wide_owners, groups.owner, "left_anti")
    if queries is not None:
        queries = join_lookup(queries, wide_owners, groups.owner, "left_anti")
    clusters, n_wide = run_concurrently(
        members.sparkSession,
        [lambda: _assign_item_clusters(wide_queries), wide_members.count],
    )

    representatives = broadcast_if_small(
        clusters.filter(xxhash64("item") == col("circle")), n_wide
    )
    cluster_queries = join_lookup(wide_queries, representatives, "item").select(
        *groups.keys, col("circle").alias("item")
    )
    shortlist_length = _TOP_FACTOR * (k + 1)
    shortlists = materialize(
        _top_partners_per_cluster(
            cluster_queries, wide_members, groups, shortlist_length
        )
    )

    # Treat each shortlist as an extra owner of its cluster's items. Unlisted partners add at most its lowest score.
    item_shortlists = join_lookup(
        clusters, pack_partners(shortlists, ["circle"]), "circle"
    ).withColumn("slack", array_min("units"))
    # Pruning threshold: a pair must reach the item's k-th best score from the shortlist alone.
    other_partners = F.filter(
        arrays_zip("partners", "units"),
        lambda member: member["partners"] != col("item"),
    )
    threshold = coalesce(
        get(sort_array(other_partners["units"], asc=False), k - 1), lit(0)
    )
    item_shortlists = item_shortlists.withColumns(
        {"needed": threshold, **dict.fromkeys(groups.owner, lit(0))}
    )
    scores = count_cooccurrences(queries, members, groups, k, extra=item_shortlists)
    scores = join_lookup(scores, broadcast_if_small(clusters, n_wide), "item", "left")
    scores = join_lookup(
        scores,
        broadcast_if_small(shortlists.drop("units"), n_wide * shortlist_length),
        ["circle", "partner"],
        "left",
    )
    # Shortlisted pairs have final scores but count their wide owners as one. Other pairs lack both contributions.
    scores = scores.withColumns(
        {
            "n": col("n") + coalesce(col("owners") - 1, lit(0)),
            "circle": when(isnull("owners"), col("circle")),
        }
    )
    # Each tile emitted its local top pairs. Keep only k final scores, and retain each partial one by ranking it alone.
    scores = scores.withColumn("open", when(col("circle").isNotNull(), col("partner")))
    scores = top_k(scores, ["item", "open"], [desc("score"), "partner"], k).drop(
        "open", "rank"
    )
    return _ask(
        scores,
        cluster_queries.withColumnRenamed("item", "circle"),
        wide_members,
        groups,
        n_wide,
    )


def _assign_item_clusters(queries: DataFrame) -> DataFrame:
    """Assign each item a cluster id, ``circle``: the cluster's smallest item, hashed to distinguish it from that item."""
    group_key = struct(*queries.drop("item").columns)
    # XOR of the digests gives an order-independent fingerprint of a set of groups without collecting them.
    digests = queries.groupBy("item").agg(
        *(bit_xor(bits).alias(field) for field, bits in digest(group_key).items())
    )
    cluster_ids = digests.groupBy(*DIGEST_FIELDS).agg(
        xxhash64(F.min("item")).alias("circle")
    )
    return materialize(
        join_lookup(digests, cluster_ids, DIGEST_FIELDS).select("item", "circle")
    )


def _top_partners_per_cluster(
    queries: DataFrame, members: DataFrame, groups: GroupStats, length: int
) -> DataFrame:
    """Return each cluster's top ``length`` partners, with their ``units`` and number of ``owners``."""
    if groups.are_days:
        # An account that buys on many days creates many clusters, but can be set aside where it is the only large one.
        links = count_links(
            queries.withColumns({"needed": lit(1), "spare": lit(1)}),
            members,
            groups,
            length,
        )
        scores = links.withColumn("score", col("n"))
    else:
        scores = count_cooccurrences(queries, members, groups, length)
    return (
        _top_k_by_score(scores, length)
        .select("item", "partner", "score", "n")
        .toDF("circle", "partner", "units", "owners")
    )


def _ask(
    scores: DataFrame,
    asked: DataFrame,
    members: DataFrame,
    groups: GroupStats,
    n_wide: int,
) -> DataFrame:
    """Add the wide owners' contributions to the score and owner count of each pair with a non-null ``circle``."""
    is_match = col("units").isNotNull()
    if groups.are_days:
        asked = asked.groupBy("circle", *groups.owner).agg(
            collect_list("day").alias("days")
        )
        members = members.groupBy(*groups.owner, "partner", "units").agg(
            collect_list("day").alias("partner_days")
        )
        is_match = arrays_overlap("days", "partner_days")
    else:
        asked = broadcast_if_small(asked, n_wide)
        members = broadcast_if_small(members, n_wide)
    contributions = join_lookup(
        join_lookup(scores, asked, "circle", "left"),
        members,
        [*groups.owner, "partner"],
        "left",
    )
    return contributions.groupBy("item", "partner").agg(
        (F.max("score") + total(when(is_match, col("units")))).alias("score"),
        (F.max("n") + count_if(is_match)).alias("n"),
    )
