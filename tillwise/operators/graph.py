"""The graph that companion links form. Every loop cuts its lineage in the shared folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    least,
    lit,
    struct,
)

from tillwise.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from tillwise.session import materialize

_ITERATIONS_PER_CHECKPOINT = 4


def build_companion_chains(pairs: DataFrame) -> DataFrame:
    """From each article, the ``reached_id`` at every ``hop`` along companions, until an article would come again.

    Each pass appends the known path of a chain's end, so a chain of length n takes log n passes. A pass stores only
    the hops that it adds, and leaves finished chains where they are.
    """
    links = pairs.filter(col("article_id") != col("companion_id"))
    paths = materialize(
        links.select(
            "article_id", lit(1).alias("hop"), col("companion_id").alias("reached_id")
        )
    )
    added, length = paths, 1
    while n_open := (ends := added.filter(col("hop") == length)).count():
        behind, ahead = (
            _filter_paths_by_start(paths, ends.select(start), n_open)
            for start in ("article_id", "reached_id")
        )
        onward = join_lookup(
            ends.toDF("article_id", "so_far", "end"),
            ahead.toDF("end", "hop", "reached_id"),
            "end",
        )
        onward = onward.select(
            "article_id", (col("so_far") + col("hop")).alias("hop"), "reached_id"
        )
        visits = behind.unionByName(
            onward.filter(col("article_id") != col("reached_id"))
        )
        first_visits = visits.groupBy("article_id", "reached_id").agg(
            F.min("hop").alias("hop")
        )
        if length == 1:
            # The first pass covers every chain, and also merges repeated links.
            paths = added = materialize(first_visits.select(paths.columns))
        else:
            added = materialize(
                first_visits.filter(col("hop") > length).select(paths.columns)
            )
            paths = paths.unionByName(added)
        length *= 2
    return paths


def _filter_paths_by_start(
    paths: DataFrame, starts: DataFrame, n_starts: int
) -> DataFrame:
    """The paths from these starts, or all paths if picking them out would take a shuffle."""
    if n_starts > MAX_BROADCAST_ROWS:
        return paths
    return paths.join(broadcast(starts.toDF("article_id")), "article_id", "left_semi")


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """A ``label`` per article in ``pairs``, equal exactly for those that links connect.

    With one companion per article, all paths in a connected group end in the same cycle or dead end, whose smallest
    id is the label. An article that is nobody's companion lies on no other's path, so it stays out of the search and
    takes its companion's label afterwards.
    """
    links = materialize(pairs.select("article_id", "companion_id"))
    reached = links.select("companion_id").distinct().toDF("article_id")
    labels = _label_by_pointer_jumping(
        links.join(reached, "article_id", "left_semi")
    ).toDF("companion_id", "label")
    labelled = join_lookup(links, labels, "companion_id", "left")
    return labelled.select(
        "article_id", coalesce("label", "companion_id").alias("label")
    )


def _label_by_pointer_jumping(pairs: DataFrame) -> DataFrame:
    """Each pass doubles how far every article has looked ahead, until all linked articles agree on their ``label``."""
    companion = col("companion_id")
    state = materialize(
        pairs.select(
            "article_id",
            companion,
            companion.alias("ahead"),
            companion.alias("smallest"),
        )
    )
    while True:
        further = state.select("article_id", "ahead", "smallest").toDF(
            "ahead", "next_ahead", "next_smallest"
        )
        state = materialize(
            join_lookup(state, further, "ahead", "left").select(
                "article_id",
                companion,
                coalesce("next_ahead", "ahead").alias("ahead"),
                least("smallest", "next_smallest").alias("smallest"),
                coalesce("next_smallest", "ahead").alias("label"),
            )
        )
        labels = state.select("article_id", "label")
        linked = join_lookup(
            state, labels.toDF("companion_id", "other_label"), "companion_id"
        )
        if linked.filter(col("label") != col("other_label")).isEmpty():
            return labels


def build_companion_groups(pairs: DataFrame, sold: DataFrame) -> DataFrame:
    """Each article of ``sold``, which holds its ``units``, with the smallest id, size and units of its group."""
    members = sold.join(find_connected_components(pairs), "article_id", "left")
    members = materialize(members.withColumn("label", coalesce("label", "article_id")))
    groups = members.groupBy("label").agg(
        F.min("article_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("units").alias("group_units"),
    )
    return join_lookup(members, groups, "label").select(
        "article_id", "group_id", "group_size", "group_units"
    )


def centrality(
    companions: DataFrame,
    articles: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """PageRank of the distinct ``articles`` over ``top_companions``, with links weighted by score.

    An article without companions shares its value among all. It is nobody's companion either, so all such articles
    hold just the base value that everyone gets, and that value follows from a formula instead of a job per iteration.
    """
    links = companions.groupBy("article_id").agg(
        collect_list(struct("companion_id", "score")).alias("links"),
        F.sum("score").alias("all_scores"),
    )
    graph = materialize(articles.join(links, "article_id", "left"))
    n, n_linked = graph.agg(count("*"), count("links")).first()
    base = 1 / max(n, 1)
    received = graph.select("article_id", lit(0.0).alias("received")).limit(0)

    def values() -> DataFrame:
        value = base + damping * coalesce("received", lit(0.0))
        # Both sides are already partitioned by article, so an iteration's only shuffle is that of its sums.
        return graph.join(received.hint("merge"), "article_id", "left").withColumn(
            "centrality", value
        )

    for done in range(1, iterations + 1):
        sent = values().select(
            (col("centrality") / col("all_scores")).alias("per_unit"), inline("links")
        )
        received = sent.groupBy(col("companion_id").alias("article_id"))
        received = received.agg(F.sum(col("per_unit") * col("score")).alias("received"))
        base = (1 - damping + damping * (n - n_linked) * base) / max(n, 1)
        if done % _ITERATIONS_PER_CHECKPOINT == 0:
            received = materialize(received)
    return values().select("article_id", "centrality")
