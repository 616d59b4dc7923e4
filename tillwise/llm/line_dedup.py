"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus.

1. Compute a MinHash signature of each line's character shingles and split it into LSH bands. Only 12 bytes per band
   are shuffled to find the lines that share a bucket.
2. Key each bucket by its smallest line hash, the leader, so the many buckets of a duplicate cluster merge into a few
   neighbourhoods. Fetch the text of only those lines and link them by exact Jaccard similarity.
3. Verify large neighbourhoods in random overlapping slices, which connects a duplicate cluster in linear time.
   Members outside a neighbourhood's largest component are then compared with all others, so no edge is missed.
4. Compute connected components with distributed union-find and keep the first line of each.

Lines and shingles are identified by 64-bit hashes.
"""

import math
from functools import partial, reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.arrays import (
    mix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
    sorted_distinct,
    window_hashes,
)
from tillwise.llm.batches import (
    Batches,
    coalesce_batches,
    encode_hash_partitions,
    pack_records,
    text_chunks,
    unpack_records,
    align_batches_to_groups,
)
from tillwise.llm.characters import code_points
from tillwise.llm.checkpoints import materialize_and_free_shuffles
from tillwise.llm.components import EDGES_SCHEMA, connected_components
from tillwise.llm.expressions import let
from tillwise.llm.rows import row_key
from tillwise.operators.joins import broadcast_if_small, join_lookup

_BAND_ENTRY = np.dtype([("bucket", "<u4"), ("line", "<i8")])
_ENTRIES_PER_TASK = 2**20
# A short line costs as much to verify as one of this many characters.
_LEAST_LOAD = 1024
_BLANKS = " \t\v\f\r"
_MARKS = 2**16


class LineMatchConfig(NamedTuple):
    """Lines match at a Jaccard similarity of at least ``threshold`` over shingles of ``shingle_chars`` characters.

    A pair of similarity s becomes a candidate with probability ``1 - (1 - s**rows_per_band)**n_bands``: by default
    99.6% at the threshold and 99.98% at 0.85.
    """

    shingle_chars: int = 7
    threshold: float = 0.8
    n_bands: int = 18
    rows_per_band: int = 6


def dedup_lines(
    docs: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    slice_chars: int = 2**19,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``removed`` lines.

    ``removed`` lists each dropped ``line_no`` (zero-based) with the ``kept_doc_id`` and ``kept_line_no`` of the line
    retained for its component: the first by id, nulls last, then by position. ``slice_chars`` bounds the amount of
    text verified together and does not affect which candidates match.

    Lines are split on line feeds and compared in full after trimming whitespace. Blank lines are always kept, and a
    line shorter than a shingle only matches exact duplicates. Null text stays null and has no lines. Identical rows
    are treated as one document and each get its result. Other columns are ignored. Empty input gives empty output.
    """
    lines = _explode_lines(docs)
    occurrences = materialize_and_free_shuffles(
        lines.select("place", "line", length("text").alias("n_chars"))
    )
    distinct = materialize_and_free_shuffles(
        occurrences.groupBy("line").agg(
            F.min("place").alias("place"),
            count("*").alias("n_copies"),
            F.max("n_chars").alias("n_chars"),
        )
    )
    members = _build_neighbourhoods(
        _find_candidate_buckets(lines, distinct.count(), matching),
        distinct,
        slice_chars,
    )
    components = _find_line_components(members, lines, matching, slice_chars)

    with_components = distinct.join(broadcast_if_small(components), "line", "left")
    duplicated = with_components.filter(
        col("component").isNotNull() | (col("n_copies") > 1)
    )
    duplicated = duplicated.withColumn("component", coalesce("component", "line"))
    first_occurrences = duplicated.groupBy("component").agg(
        F.min("place").alias("kept")
    )
    canonical_lookup = join_lookup(
        duplicated.select("line", "component"), first_occurrences, "component"
    )
    to_remove = join_lookup(occurrences, canonical_lookup, "line").filter(
        col("place") != col("kept")
    )
    removal = struct(
        "place.line_no",
        *(col("kept")[name].alias(f"kept_{name}") for name in ("doc_id", "line_no")),
    )
    removals = materialize_and_free_shuffles(
        to_remove.groupBy("place.row_key").agg(
            sort_array(collect_list(removal)).alias("removed")
        )
    )

    return join_lookup(
        docs.select(row_key(docs), "doc_id", "text"), removals, "row_key", "left"
    ).select(
        "doc_id",
        when(isnull("removed"), col("text"))
        .otherwise(_remove_lines(col("removed.line_no")))
        .alias("text"),
        coalesce(array_size(split("text", "\n")), lit(0)).alias("n_lines"),
        coalesce("removed", array()).alias("removed"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its position (``place``), hash (``line``) and trimmed ``text``."""
    exploded = docs.select(row_key(docs), "doc_id", "text").select(
        "row_key", "doc_id", posexplode(split("text", "\n")).alias("line_no", "raw")
    )
    # Trimming scans the whole line, so skip it when there is no leading or trailing whitespace.
    raw = col("raw")
    is_padded = reduce(
        or_, (raw.startswith(char) | raw.endswith(char) for char in _BLANKS)
    )
    text = when(is_padded, btrim(raw, lit(_BLANKS))).otherwise(raw)
    position = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "line_no")
    return exploded.select(
        position.alias("place"), xxhash64(text).alias("line"), text.alias("text")
    ).filter("text <> ''")


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(split("text", "\n"), join_remaining_lines)


def _find_candidate_buckets(
    lines: DataFrame, n_lines: int, matching: LineMatchConfig
) -> DataFrame:
    """Return ``(bucket, line)`` for the LSH buckets that contain more than one distinct line."""
    n_partitions = max(math.ceil(n_lines * matching.n_bands / _ENTRIES_PER_TASK), 1)
    entries = lines.select("line", "text").mapInArrow(
        partial(_emit_band_entries, matching=matching, n_shares=n_partitions),
        "target long, records binary, salt long",
    )
    return materialize_and_free_shuffles(
        entries.groupBy("target", "salt").applyInArrow(
            _filter_colliding_entries, "bucket long, line long"
        )
    )


def _emit_band_entries(
    batches: Batches, matching: LineMatchConfig, n_shares: int
) -> Batches:
    """Emit packed band entries, with at most two unsalted lines per bucket and batch.

    Any further lines are already known to collide, so they are salted to avoid skew.
    """

    def to_band_entries(chunk: pa.RecordBatch) -> pa.RecordBatch:
        buckets = encode_hash_partitions(
            band_hashes(chunk["text"].to_pylist(), matching).ravel(), n_shares
        )
        return pa.record_batch(
            {
                "bucket": buckets,
                "line": np.tile(chunk["line"].to_numpy(), matching.n_bands),
            }
        )

    deduplicated = (
        batch.take(np.unique(batch["line"].to_numpy(), return_index=True)[1])
        for batch in batches
    )
    for entries in coalesce_batches(
        map(to_band_entries, text_chunks(deduplicated)), _ENTRIES_PER_TASK
    ):
        buckets, lines = _deduplicate_entries(
            entries["bucket"].to_numpy(), entries["line"].to_numpy()
        )
        records = np.rec.fromarrays([buckets, lines], dtype=_BAND_ENTRY)
        is_overflow = ranges(0, np.diff(run_offsets(buckets))) >= 2
        yield pack_records(buckets[~is_overflow] >> 32, records[~is_overflow], salt=0)
        yield pack_records(
            buckets[is_overflow] >> 32,
            records[is_overflow],
            salt=1 + TaskContext.get().partitionId(),
        )


def _filter_colliding_entries(packed: pa.Table) -> pa.Table:
    records, _ = unpack_records(packed, _BAND_ENTRY)
    buckets = packed["target"][0].as_py() << 32 | records["bucket"].astype(np.int64)
    buckets, lines = _deduplicate_entries(buckets, records["line"])
    sizes = np.diff(run_offsets(buckets))
    has_collision = (sizes > 1) | (packed["salt"][0].as_py() > 0)
    return pa.table({"bucket": buckets, "line": lines}).filter(
        np.repeat(has_collision, sizes)
    )


def _deduplicate_entries(
    buckets: np.ndarray, lines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by bucket and drop consecutive duplicates, so a bucket with two entries left has two distinct lines."""
    order = np.argsort(buckets)
    buckets, lines = buckets[order], lines[order]
    is_new = np.append(True, (buckets[1:] != buckets[:-1]) | (lines[1:] != lines[:-1]))
    return buckets[is_new], lines[is_new]


def _shingles(
    texts: list[str], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle hashes and each text's start and end offsets. Short texts are padded to a single shingle."""
    points, offsets = code_points([text.ljust(width, "\n") for text in texts])
    return window_hashes(points, width), offsets[:-1], offsets[1:] - (width - 1)


def band_hashes(texts: list[str], matching: LineMatchConfig) -> np.ndarray:
    """Hash the bands of each text's MinHash signature, returning one row per band and one column per text."""
    hashes, starts, ends = _shingles(texts, matching.shingle_chars)
    shingles = hashes.astype(np.uint32)
    # Overwrite windows that cross a text boundary with a valid shingle so they cannot affect the minimum.
    shingles[ends[:-1, None] + np.arange(matching.shingle_chars - 1)] = shingles[
        starts[:-1, None]
    ]
    # Each odd multiplier permutes the 32-bit integers. The shingles are mixed well enough for this simple hash family.
    multipliers = mix64(np.arange(1, matching.n_bands * matching.rows_per_band + 1)) | 1
    permuted = np.empty_like(shingles)
    signatures = np.stack(
        [
            np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), starts)
            for multiplier in multipliers.astype(np.uint32)
        ]
    )
    return mix64(
        (signatures * multipliers[:, None])
        .reshape(matching.n_bands, matching.rows_per_band, -1)
        .sum(axis=1)
    )


def _build_neighbourhoods(
    buckets: DataFrame, distinct: DataFrame, slice_chars: int
) -> DataFrame:
    """Pair each ``line`` with the ``leader`` of each of its buckets and add the neighbourhood's ``n_slices``."""
    leaders = buckets.groupBy("bucket").agg(F.min("line").alias("leader"))
    members = (
        join_lookup(buckets, leaders, "bucket").select("leader", "line").distinct()
    )
    members = materialize_and_free_shuffles(
        members.join(distinct.select("line", "n_chars"), "line")
    )
    return materialize_and_free_shuffles(
        _with_slice_count(members, "n_slices", slice_chars)
    )


def _with_slice_count(
    members: DataFrame, output_col: str, slice_chars: int
) -> DataFrame:
    total_cost = F.sum(greatest("n_chars", lit(_LEAST_LOAD)))
    n_slices = least(ceil(total_cost / slice_chars), count("*"))
    return join_lookup(
        members, members.groupBy("leader").agg(n_slices.alias(output_col)), "leader"
    )


def _slice(count_col: str, salt: int = 0) -> Column:
    return pmod(xxhash64("line", "leader", lit(salt)), col(count_col))


def _find_line_components(
    members: DataFrame, lines: DataFrame, matching: LineMatchConfig, slice_chars: int
) -> DataFrame:
    """Return the connected ``component`` of each ``line`` that has a verified match."""
    candidates = broadcast_if_small(
        materialize_and_free_shuffles(members.select("line").distinct())
    )
    texts = materialize_and_free_shuffles(
        join_lookup(
            lines.select("line", "text"), candidates, "line", "left_semi"
        ).dropDuplicates(["line"])
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        partitioned = join_lookup(
            groups.select("group", "line"), texts, "line"
        ).repartition("group")
        return materialize_and_free_shuffles(
            partitioned.sortWithinPartitions("group").mapInArrow(
                partial(_verify_candidates, matching=matching), EDGES_SCHEMA
            )
        )

    slice_assignments = members.withColumn(
        "slice",
        explode(array_distinct(array(_slice("n_slices"), _slice("n_slices", salt=1)))),
    )
    edges = find_edges(
        slice_assignments.withColumn("group", xxhash64("leader", "slice"))
    )
    components = connected_components(edges).toDF("line", "component")

    sliced = members.filter(col("n_slices") > 1)
    unresolved = materialize_and_free_shuffles(
        _members_outside_largest_component(sliced, components)
    )
    if unresolved.isEmpty():
        return components
    extra_edges = find_edges(
        _build_comparison_groups(
            sliced,
            materialize_and_free_shuffles(
                _with_slice_count(unresolved, "n_stray_slices", slice_chars)
            ),
        )
    )
    return connected_components(components.toDF("a", "b").union(extra_edges)).toDF(
        "line", "component"
    )


def _members_outside_largest_component(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members outside the largest component of their neighbourhood."""
    with_components = members.join(broadcast_if_small(components), "line", "left")
    with_components = with_components.withColumn(
        "component", coalesce("component", "line")
    )
    sizes = with_components.groupBy("leader", "component").count()
    largest = sizes.groupBy("leader").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    return (
        join_lookup(with_components, largest, "leader")
        .filter(col("component") != col("largest"))
        .select(members.columns)
    )


def _build_comparison_groups(members: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Build one ``group`` for each pairing of a neighbourhood slice with a slice of its unresolved members."""

    def explode_slice_ids(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    member_slices = join_lookup(
        members, unresolved.select("leader", "n_stray_slices").distinct(), "leader"
    )
    member_slices = member_slices.select(
        "leader",
        "line",
        _slice("n_slices").alias("slice"),
        explode_slice_ids("n_stray_slices").alias("visit"),
    )
    unresolved_slices = unresolved.select(
        "leader",
        "line",
        explode_slice_ids("n_slices").alias("slice"),
        _slice("n_stray_slices").alias("visit"),
    )
    return member_slices.union(unresolved_slices).withColumn(
        "group", xxhash64("leader", "slice", "visit")
    )


def _verify_candidates(batches: Batches, matching: LineMatchConfig) -> Batches:
    for batch in align_batches_to_groups(text_chunks(batches), "group"):
        hashes, starts, ends = _shingles(
            batch["text"].to_pylist(), matching.shingle_chars
        )
        shingle_sets = [
            sorted_distinct(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        roots = np.concatenate(
            [
                start
                + cluster_similar_sets(shingle_sets[start:end], matching.threshold)
                for start, end in pairwise(
                    run_offsets(batch["group"].to_numpy()).tolist()
                )
            ]
        )
        lines = batch["line"].to_numpy()
        yield pa.record_batch({"a": lines, "b": lines[roots]}).filter(
            lines != lines[roots]
        )


def cluster_similar_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Return the smallest index in each sorted set's component, linking sets at Jaccard similarity >= ``threshold``.

    Each set is compared only with unvisited sets, so a duplicate cluster takes a single pass.
    """
    roots = np.arange(len(sets))
    if len(sets) <= 2:
        return roots * (not _is_similar(sets[0], sets[-1], threshold))
    unvisited, sizes = roots.copy(), np.array([len(values) for values in sets])
    low_bits = (np.concatenate(sets) & (_MARKS - 1)).astype(np.intp)
    frontier = []
    while len(unvisited) > (0 if frontier else 1):
        if frontier:
            current = frontier.pop()
        else:
            current, unvisited, low_bits, sizes = (
                unvisited[0],
                unvisited[1:],
                low_bits[sizes[0] :],
                sizes[1:],
            )
        current_set = sets[current]
        # Low-bit matches give an upper bound on the intersection size, which prunes most sets before exact comparison.
        bitmap = np.zeros(_MARKS, bool)
        bitmap[current_set & (_MARKS - 1)] = True
        max_overlap = np.minimum(
            np.add.reduceat(
                bitmap.take(low_bits), sizes.cumsum() - sizes, dtype=np.int32
            ),
            len(current_set),
        )
        is_match = max_overlap / (len(current_set) + sizes - max_overlap) >= threshold
        is_match[np.flatnonzero(is_match)] = [
            _is_similar(current_set, sets[candidate], threshold)
            for candidate in unvisited[is_match]
        ]
        if is_match.any():
            roots[unvisited[is_match]] = roots[current]
            frontier += unvisited[is_match].tolist()
            unvisited, sizes, low_bits = (
                unvisited[~is_match],
                sizes[~is_match],
                low_bits[np.repeat(~is_match, sizes)],
            )
    return roots


def _is_similar(one: np.ndarray, other: np.ndarray, threshold: float) -> bool:
    merged = np.concatenate((one, other))
    merged.sort(kind="stable")
    n_common = np.count_nonzero(merged[1:] == merged[:-1])
    return n_common / (len(merged) - n_common) >= threshold
