"""SimHash near-duplicate detection using Hamming distances to pivot fingerprints.

By the triangle inequality, fingerprints within ``radius`` bits of each other differ by at most ``radius`` in their
distance to any pivot. A pair is therefore pruned if its largest pivot distance difference exceeds the radius, and the
exact Hamming distance is computed only for the remaining candidates.

Pivots also provide the blocking keys. They are chosen in ``radius + 3`` families, each of which differs from a common
origin in a disjoint set of bits. A differing bit affects only one family, so a near-duplicate pair has the same
distances relative to the origin in at least three families. Each combination of three families defines a grid of
cells, and candidate pairs are generated within each cell. Oversized cells are subdivided using new families over the
bits that still vary within them. No matches are lost, and no task processes more than ``cell_size`` fingerprints from
one cell.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    isnull,
    lit,
    struct,
)

from tillwise.llm.arrays import mix64, run_offsets, sorted_distinct
from tillwise.llm.batches import Batches, align_batches_to_groups
from tillwise.llm.components import EDGES_SCHEMA, connected_components, union_find
from tillwise.llm.expressions import text_or_empty
from tillwise.llm.rows import fetch_rows, row_key
from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.session import materialize

_SHINGLE_SEED = 42
_AGREEING_FAMILIES = 3
_CELLS_SCHEMA = "cell long, free_bits long, fingerprint long"
_SCATTERED_PIVOTS = mix64(np.arange(1, 33))
_ORIGIN = _SCATTERED_PIVOTS[:1]


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, cell_size: int = 1024
) -> DataFrame:
    """Cluster near-duplicates, returning ``row_key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and ``is_first`` flags the component's first row. Texts are not truncated.
    A text that is null or has no words gets fingerprint 0 and is matched like any other. Null ids sort last, so
    ``component_id`` is null only if all of the component's ids are; ties are broken by ``row_key``. Duplicate rows each
    get the same result, other columns are ignored, and empty input produces empty output.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = compute_fingerprints(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )
    fingerprints = materialize(docs.select(row_key(docs), "doc_id", fingerprint))
    components = connected_components(
        hamming_links(fingerprints, radius, cell_size)
    ).toDF("fingerprint", "component")
    members = join_lookup(
        fingerprints, broadcast_if_small(components), "fingerprint", "left"
    ).withColumns(
        {
            "component": coalesce("component", "fingerprint"),
            "place": struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key"),
        }
    )
    representatives = members.groupBy("component").agg(F.min("place").alias("first"))
    return join_lookup(members, representatives, "component").select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        (col("place") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep only the first row of each component found by ``simhash_components``, preserving all columns."""
    return fetch_rows(
        docs,
        simhash_components(docs, **options)
        .filter("is_first")
        .select("row_key")
        .distinct(),
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of ``text`` as a signed 64-bit integer, ignoring ASCII case.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(shingle), _SHINGLE_SEED)
            for shingle in shingles
        ],
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def hamming_links(fingerprints: DataFrame, radius: int, cell_size: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all fingerprint pairs within ``radius``."""
    n_families = radius + _AGREEING_FAMILIES
    root_cell = {"cell": lit(0).cast("long"), "free_bits": lit(-1).cast("long")}
    to_subdivide = fingerprints.select("fingerprint").distinct().withColumns(root_cell)
    leaf_cells = []
    while True:
        cells = materialize(
            to_subdivide.mapInArrow(
                partial(_subdivide_cells, n_families=n_families), _CELLS_SCHEMA
            )
        )
        sizes = (
            cells.filter(bit_count("free_bits") >= n_families).groupBy("cell").count()
        )
        oversized = materialize(sizes.filter(col("count") > cell_size).select("cell"))
        if not (n_oversized := oversized.count()):
            break
        oversized = broadcast_if_small(oversized, n_oversized)
        leaf_cells.append(join_lookup(cells, oversized, "cell", "left_anti"))
        to_subdivide = join_lookup(cells, oversized, "cell", "left_semi")
    by_cell = (
        reduce(DataFrame.unionByName, leaf_cells, cells)
        .drop("free_bits")
        .repartition("cell")
    )
    return by_cell.sortWithinPartitions("cell").mapInArrow(
        partial(_find_links_in_cells, radius=radius), EDGES_SCHEMA
    )


def pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Hamming distance from each fingerprint (row) to each pivot (column)."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).view(
        np.int8
    )


def _subdivide_cells(batches: Batches, n_families: int) -> Batches:
    """Assign each fingerprint to one subcell per combination of pivot families."""
    bit_masks = 1 << np.arange(64, dtype=np.uint64)
    for batch in batches:
        all_free_bits = batch["free_bits"].to_numpy().view(np.uint64)
        for free_bits in sorted_distinct(all_free_bits):
            members = batch.filter(all_free_bits == free_bits)
            fingerprints, cell_hashes = members["fingerprint"].to_numpy(), mix64(
                members["cell"].to_numpy()
            )
            bits = bit_masks[bit_masks & free_bits != 0]
            families = [bits[i::n_families] for i in range(n_families)]
            family_hashes = [
                _hash_pivot_distances(fingerprints, family) for family in families
            ]
            for family_ids in combinations(range(n_families), _AGREEING_FAMILIES):
                remaining_bits = free_bits - sum(families[i].sum() for i in family_ids)
                subcells = mix64(
                    cell_hashes
                    + remaining_bits
                    + sum(family_hashes[i] for i in family_ids)
                )
                yield pa.record_batch(
                    {
                        "cell": subcells.view(np.int64),
                        "free_bits": np.full(len(subcells), remaining_bits).view(
                            np.int64
                        ),
                        "fingerprint": fingerprints,
                    }
                )


def _hash_pivot_distances(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Hash each fingerprint's distances to one family of pivots, minus its distance to the origin.

    The pivots are generated by cumulatively flipping ``bits`` in the origin.
    """
    relative_distances = pivot_distances(
        fingerprints, _ORIGIN ^ bits.cumsum()
    ) - pivot_distances(fingerprints, _ORIGIN)
    return relative_distances.astype(np.uint64) @ mix64(bits)


def _find_links_in_cells(batches: Batches, radius: int) -> Batches:
    for batch in align_batches_to_groups(batches, "cell"):
        sizes = np.diff(run_offsets(batch["cell"].to_numpy()))
        candidates = batch.filter(np.repeat(sizes > 1, sizes))
        pairs = np.hstack(
            list(
                _find_pairs_within_radius(
                    candidates["cell"].to_numpy(),
                    candidates["fingerprint"].to_numpy(),
                    radius,
                )
            )
        )
        nodes, roots = union_find(*pairs)
        yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)


def _find_pairs_within_radius(
    cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Scan each cell by distance to the first pivot, prune pairs using the other pivots, and verify exact distances."""
    distances = pivot_distances(fingerprints, _SCATTERED_PIVOTS)
    order = np.lexsort((distances[:, 0], cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    left = np.arange(len(cells))
    for offset in count(1):
        left = left[left + offset < len(cells)]
        left = left[
            (cells[left + offset] == cells[left])
            & (distances[left + offset, 0] - distances[left, 0] <= radius)
        ]
        candidates = left[
            np.abs(distances[left + offset] - distances[left]).max(axis=1) <= radius
        ]
        pairs = np.stack((fingerprints[candidates], fingerprints[candidates + offset]))
        yield pairs[
            :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= radius
        ]
        if not len(left):
            return
