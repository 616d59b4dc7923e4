"""Connected components by distributed union-find.

In each pass, every task runs union-find on the edges incident to its nodes and contracts each set to a random root. A
node seen by several tasks connects their roots, and those edges form the next, smaller graph. Random roots shrink the
graph geometrically regardless of its topology, so even a long chain needs only a logarithmic number of passes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct

from tillwise.llm.arrays import mix64
from tillwise.llm.batches import Batches, coalesce_batches
from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.session import materialize

EDGES_SCHEMA = "a long, b long"


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its ``component``, identified by an arbitrary member.

    A task holds about ``links_per_task`` edges at a time, and high-degree nodes are split across tasks.
    """
    a, b = col("a"), col("b")
    both_directions = inline(array(struct(a, b), struct(b.alias("a"), a.alias("b"))))
    passes = []
    fits_one_task = False
    while True:
        partitioned = (
            edges.coalesce(1)
            if fits_one_task
            else edges.select(both_directions).hint("rebalance", "a")
        )
        find_roots = partial(
            _union_find_batches, n_links=links_per_task, seed=len(passes)
        )
        forests = materialize(
            partitioned.sortWithinPartitions("a").mapInArrow(
                find_roots, "node long, root long"
            )
        )
        roots = (
            forests
            if fits_one_task
            else materialize(forests.groupBy("node").agg(F.min("root")))
        )
        passes.append(roots.toDF("node", "component"))
        if fits_one_task:
            break
        root_edges = (
            join_lookup(forests, passes[-1], "node")
            .select("root", "component")
            .toDF("a", "b")
        )
        edges = materialize(root_edges.filter(a != b).distinct())
        if not (n_edges := edges.count()):
            break
        fits_one_task = n_edges <= links_per_task

    components = passes.pop()
    for prev_pass in reversed(passes):
        merged = join_lookup(
            prev_pass,
            broadcast_if_small(components.toDF("component", "into")),
            "component",
            "left",
        )
        components = materialize(
            merged.select("node", coalesce("into", "component").alias("component"))
        )
    return components


def _union_find_batches(batches: Batches, n_links: int, seed: int) -> Batches:
    for batch in coalesce_batches(batches, n_links):
        nodes, roots = union_find(batch["a"].to_numpy(), batch["b"].to_numpy(), seed)
        yield pa.record_batch({"node": nodes, "root": roots})


def union_find(
    a: np.ndarray, b: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges and their roots. A set's root is its node with the lowest seeded hash."""
    endpoints = np.concatenate((a, b))
    _, first_indices, node_indices = np.unique(
        mix64(mix64(endpoints) + seed), return_index=True, return_inverse=True
    )
    parent = np.arange(len(first_indices))
    edges = node_indices.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return endpoints[first_indices], endpoints[first_indices[parent]]
