"""Exact top-k maximum inner product search over articles, without scoring every customer-article pair.

A dot product is bounded by the product of the two norms (Cauchy-Schwarz). Articles are therefore scanned in blocks by
descending norm, and a customer's search stops once their k-th best score exceeds the upper bound for all remaining
articles (Teflioudi, Gemulla and Mykytiuk, 2015).
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    xxhash64,
)

from tillwise.functions.vectors import dot
from tillwise.models.factorization import as_matrix
from tillwise.operators.ordering import rank_all
from tillwise.operators.reshaping import union_all
from tillwise.session import materialize, choose_num_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of customers, and of articles, in the score matrix that a task holds in memory at once.
_TILE_SIZE = 1024
# Approximate maximum number of customers that share one replica of an article block.
_GROUP_SIZE = 100_000
_ROUNDING_FACTOR = 1 + 1e-9


def top_k_articles(
    user_factors: DataFrame,
    item_factors: DataFrame,
    dimensions: int,
    k: int,
    block_size: int = 100_000,
) -> DataFrame:
    """Return the ``rank``, ``article_id`` and ``score`` of the top ``k`` articles for each ``customer_id``.

    Ties are broken by smallest id. Each pass cogroups one block of ``block_size`` articles with every group of
    unfinished customers. The vectors are never collected to the driver.
    """
    with_norms = item_factors.select(
        "article_id",
        "vector",
        sqrt(dot("vector", "vector", dimensions)).alias("length"),
    )
    ranked = materialize(rank_all(with_norms, [], [desc("length"), "article_id"]))
    pending = user_factors.select("customer_id", "vector").withColumns(
        {
            "ids": array().cast("array<bigint>"),
            "scores": array().cast("array<double>"),
            "done": lit(False),
        }
    )
    schema = pending.schema.toNullable()
    pending = materialize(pending)
    finished = []
    for start in range(0, ranked.count(), block_size):
        if not (n_pending := pending.count()):
            break
        n_partitions = choose_num_partitions(pending, n_pending / _GROUP_SIZE)
        n_groups = max(n_partitions, math.ceil(n_pending / _GROUP_SIZE))
        block = ranked.filter(col("rank").between(start + 1, start + block_size))
        sides = (
            pending.withColumn(
                "group", pmod(xxhash64("customer_id"), lit(n_groups)).cast("int")
            ),
            block.withColumn("group", explode(sequence(lit(0), lit(n_groups - 1)))),
        )
        customers, articles = (
            side.repartition(n_partitions, "group").groupBy("group") for side in sides
        )
        scored = customers.cogroup(articles).applyInArrow(
            lambda group, block: _update_group_top_k(group, block, k), schema
        )
        scored = materialize(scored)
        finished.append(scored.filter("done"))
        pending = scored.filter("NOT done")
    exploded = union_all([*finished, pending]).select(
        "customer_id", "scores", posexplode("ids")
    )
    return exploded.selectExpr(
        "customer_id", "pos + 1 AS rank", "col AS article_id", "scores[pos] AS score"
    )


def _update_group_top_k(group: pa.Table, block: pa.Table, k: int) -> pa.Table:
    customers = group.drop_columns("group")
    updated_batches = list(
        _update_top_k(customers.to_batches(), block.sort_by("rank"), k)
    )
    return pa.Table.from_batches(updated_batches) if updated_batches else customers


def _update_top_k(
    batches: list[pa.RecordBatch], block: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    article_ids = block["article_id"].to_numpy()
    item_norms = block["length"].to_numpy()
    item_factors = as_matrix(block["vector"].combine_chunks())
    for customers in (
        batch[start : start + _TILE_SIZE]
        for batch in batches
        for start in range(0, len(batch), _TILE_SIZE)
    ):
        user_factors, ids, scores = (
            as_matrix(customers[name]) for name in ("vector", "ids", "scores")
        )
        pad_width = ((0, 0), (0, min(k - ids.shape[1], len(article_ids))))
        ids = np.pad(ids, pad_width)
        scores = np.pad(scores, pad_width, constant_values=-np.inf)
        user_norms = np.linalg.norm(user_factors, axis=1) * _ROUNDING_FACTOR
        for start in range(0, len(article_ids), _TILE_SIZE):
            rows = np.flatnonzero(scores[:, -1] <= user_norms * item_norms[start])
            new_scores = user_factors[rows] @ item_factors[start : start + _TILE_SIZE].T
            candidate_ids = np.hstack(
                (
                    ids[rows],
                    np.broadcast_to(
                        article_ids[start : start + _TILE_SIZE], new_scores.shape
                    ),
                )
            )
            ids[rows], scores[rows] = _select_top_k(
                candidate_ids, np.hstack((scores[rows], new_scores)), ids.shape[1]
            )
        done = (ids.shape[1] == k) & (scores[:, -1] > user_norms * item_norms[-1])
        yield pa.record_batch(
            [*customers.columns[:2], list(ids), list(scores), done],
            customers.column_names,
        )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` ids and scores by descending score, breaking ties by smallest id.

    Only scores at or above the k-th highest are sorted.
    """
    row, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    order = np.lexsort((ids[row, column], -scores[row, column], row))
    top_k = order[np.searchsorted(row, np.arange(len(scores)))[:, None] + np.arange(k)]
    return ids[row[top_k], column[top_k]], scores[row[top_k], column[top_k]]
