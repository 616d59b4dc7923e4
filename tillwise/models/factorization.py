"""Implicit-feedback matrix factorization by alternating least squares (Hu, Koren and Volinsky, 2008).

Each id's factor vector solves normal equations that are sums over its interactions. A skewed id can therefore be salted
across several slots, whose partial sums are merged before solving, without changing the result. MLlib's ALS would
process such an id in a single task.

The ids on each side (users or items) are partitioned into a few blocks. Each vector from the opposite side is written
once per task group that needs it, rather than once per interaction. A block's task keeps those vectors in memory while
it streams through its interactions, which are packed once up front.
"""

import math
import sys
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwise.functions.vectors import l2_normalize
from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.operators.packing import (
    decode,
    encode,
    iter_packed_rows,
    split_by_partition,
)
from tillwise.operators.pair_sums import find_run_starts
from tillwise.operators.teams import TASK_GROUP_SIZE, apply_in_task_groups
from tillwise.session import materialize, choose_num_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITERATIONS = 4
_REG_PARAM = 0.05
_RATINGS_PER_TASK = 1_000_000
_VECTOR_BYTES_PER_BLOCK = 2**29

_OPPOSITE_SIDE = {"user": "item", "item": "user"}

# Sorting by part puts a block's vectors first, followed by its interactions in the order they were packed.
_PACKS_SCHEMA = "block array<int>, part long, columns array<binary>"
_VECTORS_MARKER = -1


class Factorization:
    """Latent factors whose dot product estimates a customer's preference for an article.

    ``tastes`` holds the user factors, one ``vector`` per ``customer_id``. ``traits`` holds the item factors, one per
    ``article_id``, along with ``n_buyers``.
    """

    def __init__(
        self,
        interactions: DataFrame,
        dimensions: int,
        confidence: float,
        slot_size: int = 500_000,
    ):
        """Fit to a ``strength`` per customer and article, where 1 has the weight of ``confidence`` non-purchases."""
        interactions = materialize(interactions)
        # Customers get a numeric surrogate key. The checkpoint fixes the row order, so keys are stable on task retries.
        customers = materialize(
            interactions.groupBy("customer_id").agg(count("*").alias("n_user"))
        )
        self._customers = customers.withColumn("user", monotonically_increasing_id())
        articles = materialize(
            interactions.groupBy("article_id").agg(count("*").alias("n_item"))
        )
        self._dimensions = dimensions
        self._slot_size = slot_size
        self._bands = {
            "user": _bands(customers, "n_user"),
            "item": _bands(articles, "n_item"),
        }
        self._n_blocks = {
            side: self._count_blocks(side, choose_num_partitions(interactions, 1))
            for side in _OPPOSITE_SIDE
        }

        skewed_articles = broadcast_if_small(articles.filter(col("n_item") > slot_size))
        with_counts = join_lookup(
            join_lookup(interactions, self._customers, "customer_id"),
            skewed_articles,
            "article_id",
            "left",
        )
        weighted = with_counts.withColumns(
            {"item": col("article_id"), "weight": confidence * col("strength")}
        )
        ratings = materialize(
            weighted.select("user", "n_user", "item", "n_item", "weight").na.drop(
                subset="item"
            )
        )
        self._ratings = {side: self._packed(ratings, side) for side in _OPPOSITE_SIDE}

        routes = self._ratings["user"].mapInArrow(
            _extract_routes, "user long, targets array<int>"
        )
        routes = routes.groupBy("user").agg(
            array_distinct(flatten(collect_set("targets"))).alias("targets")
        )
        initial_vector = array(
            *(xxhash64("customer_id", lit(dim)) / 2.0**63 for dim in range(dimensions))
        )
        user_factors = self._customers.join(routes, "user", "left").select(
            "user", initial_vector.alias("vector"), "targets"
        )
        self._traits = self._fit(
            "item",
            materialize(
                user_factors.withColumn("vector", l2_normalize("vector", dimensions))
            ),
        )
        for _ in range(_ITERATIONS - 1):
            self._traits = self._fit("item", self._fit("user", self._traits))
        item_factors = self._traits.drop("targets").toDF("article_id", "vector")
        self.traits = item_factors.join(
            articles.toDF("article_id", "n_buyers"), "article_id"
        )

    @cached_property
    def tastes(self) -> DataFrame:
        """The final iteration's user factors, computed lazily because the item factors do not depend on them."""
        return (
            self._fit("user", self._traits)
            .join(self._customers, "user")
            .select("customer_id", "vector")
        )

    def _count_blocks(self, side: str, n_blocks: int) -> int:
        """Estimate the fewest blocks, at least ``n_blocks``, such that each one's input vectors fit in task memory."""
        max_vectors = max(_VECTOR_BYTES_PER_BLOCK // (8 * self._dimensions), 1)
        while (
            sum(
                band.n_ids * (1 - (1 - 1 / n_blocks) ** band.mean)
                for band in self._bands[_OPPOSITE_SIDE[side]]
            )
            > max_vectors
        ):
            n_blocks = math.ceil(1.2 * n_blocks)
        return n_blocks

    def _slot(self, side: str) -> Column:
        n_slots = ceil(col(f"n_{side}") / self._slot_size)
        return when(n_slots > 1, pmod(xxhash64(_OPPOSITE_SIDE[side]), n_slots))

    def _block(self, side: str) -> Column:
        return pmod(
            xxhash64(lit(side), side, self._slot(side)), lit(self._n_blocks[side])
        ).cast("int")

    def _packed(self, ratings: DataFrame, side: str) -> DataFrame:
        """Pack the ratings by block and id, tagging each with the ``target`` block that needs the id's vector next."""
        keyed_ratings = ratings.select(
            self._block(side).alias("block"),
            col(side).alias("id"),
            coalesce(self._slot(side) + 1, lit(0)).alias("slot"),
            col(_OPPOSITE_SIDE[side]).alias("other"),
            self._block(_OPPOSITE_SIDE[side]).alias("target"),
            "weight",
        )
        n_ratings = sum(band.n_ids * band.mean for band in self._bands[side])
        partitioned = keyed_ratings.repartition(
            choose_num_partitions(keyed_ratings, n_ratings / _RATINGS_PER_TASK),
            "id",
            "slot",
        )
        return materialize(
            partitioned.sortWithinPartitions("block", "id").mapInArrow(
                _pack_ratings, _PACKS_SCHEMA
            )
        )

    def _fit(self, side: str, fixed_factors: DataFrame) -> DataFrame:
        """Solve one side with the other held fixed. Return each id's vector and the blocks (``targets``) needing it."""
        gram = np.zeros((self._dimensions,) * 2)
        partial_grams = fixed_factors.select("vector").mapInArrow(
            _compute_gram_matrices, "place long, value double"
        )
        for flat_index, value in partial_grams.groupBy("place").sum("value").collect():
            gram.flat[flat_index] = value

        def solve_block(block: DataFrame) -> DataFrame:
            return block.sortWithinPartitions("block", "part").mapInArrow(
                partial(_solve_complete_ids, gram=gram),
                "id long, vector array<double>, targets array<int>, sums array<double>",
            )

        n_blocks = self._n_blocks[side]
        packed_factors = fixed_factors.toDF("id", "vector", "targets").mapInArrow(
            partial(_pack_vectors, n_blocks=n_blocks), _PACKS_SCHEMA
        )
        fitted = materialize(
            apply_in_task_groups(
                packed_factors.union(self._ratings[side]),
                "block",
                n_blocks,
                solve_block,
            )
        )
        factors = fitted.filter(isnull("sums")).drop("sums")
        if any(band.most > self._slot_size for band in self._bands[side]):
            sums = (
                fitted.select("id", posexplode("sums"))
                .groupBy("id", "pos")
                .agg(F.sum("col").alias("col"))
            )
            sums = sums.groupBy("id").agg(
                sort_array(collect_list(struct("pos", "col")))["col"].alias("sums")
            )
            skewed_factors = sums.mapInArrow(
                partial(_solve_split_ids, gram=gram), "id long, vector array<double>"
            )
            all_blocks = sequence(lit(0), lit(self._n_blocks[_OPPOSITE_SIDE[side]] - 1))
            factors = factors.union(
                materialize(skewed_factors.withColumn("targets", all_blocks))
            )
        return factors.withColumnRenamed("id", side)


def _bands(id_counts: DataFrame, count_col: str) -> list:
    """Return a log2 histogram of interaction counts, with ``n_ids``, ``mean`` and maximum (``most``) per bin."""
    bins = id_counts.groupBy(ceil(log2(count_col)))
    return bins.agg(
        count("*").alias("n_ids"),
        avg(count_col).alias("mean"),
        F.max(count_col).alias("most"),
    ).collect()


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = as_matrix(batch["vector"])
        gram = (vectors.T @ vectors).ravel()
        yield pa.record_batch({"place": np.arange(len(gram)), "value": gram})


def _packs_to_batch(rows: list[tuple]) -> pa.RecordBatch:
    pack_type = pa.struct(
        {
            "block": pa.list_(pa.int32()),
            "part": pa.int64(),
            "columns": pa.list_(pa.binary()),
        }
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, pack_type))


def _pack_ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_index, batch in enumerate(filter(len, batches)):
        packs = []
        for start, end in pairwise(
            [*find_run_starts(batch["block"].to_numpy()), len(batch)]
        ):
            blocks, ids, slots, other_ids, targets, weights = (
                column.to_numpy() for column in batch[start:end].columns
            )
            unique_weights, weight_codes = np.unique(
                weights.astype(np.float64), return_inverse=True
            )
            run_starts = find_run_starts(ids)
            runs = (
                ids[run_starts],
                np.diff(run_starts, append=len(ids)),
                slots[run_starts],
            )
            columns = [
                *map(encode, (*runs, targets, other_ids, weight_codes)),
                unique_weights.tobytes(),
            ]
            packs.append(
                (
                    [int(blocks[0])],
                    TaskContext.get().partitionId() << 32 | batch_index,
                    columns,
                )
            )
        yield _packs_to_batch(packs)


def _iter_id_runs(pack: dict) -> Iterator[tuple[tuple[int, bool], set[int], slice]]:
    """Yield ``(id, is_split)``, the target blocks and the row slice for each run of equal ids in packed ratings."""
    ids, lengths, slots, targets = (
        decode(column).tolist() for column in pack["columns"][:4]
    )
    start = 0
    for entity_id, length, slot in zip(ids, lengths, slots):
        run = slice(start, start := start + length)
        yield (entity_id, slot > 0), set(targets[run]), run


def _extract_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    route_type = pa.struct({"user": pa.int64(), "targets": pa.list_(pa.int32())})
    for pack in iter_packed_rows(batches):
        routes = [
            (user_id, list(targets)) for (user_id, _), targets, _ in _iter_id_runs(pack)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(routes, route_type))


def _pack_vectors(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Pack together the vectors that have the same target blocks within a task group."""
    n_task_groups = math.ceil(n_blocks / TASK_GROUP_SIZE)
    bits = 1 << np.arange(TASK_GROUP_SIZE)
    for batch in filter(len, batches):
        ids, vectors, targets = (
            batch["id"].to_numpy(),
            as_matrix(batch["vector"]),
            batch["targets"],
        )
        is_target = np.zeros((len(ids), n_task_groups * TASK_GROUP_SIZE), bool)
        is_target[
            np.repeat(np.arange(len(ids)), targets.value_lengths().fill_null(0)),
            targets.flatten().to_numpy(),
        ] = True
        yield _packs_to_batch(
            [
                (
                    (start + np.flatnonzero(block_mask & bits)).tolist(),
                    _VECTORS_MARKER,
                    [encode(ids[rows]), vectors[rows].tobytes()],
                )
                for start in range(0, n_blocks, TASK_GROUP_SIZE)
                for block_mask, (rows,) in enumerate(
                    split_by_partition(
                        is_target[:, start : start + TASK_GROUP_SIZE] @ bits,
                        2**TASK_GROUP_SIZE,
                        [np.arange(len(ids))],
                    )
                )
                if block_mask and len(rows)
            ]
        )


def _normal_equations_by_run(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[tuple]:
    """Yield ``(id, is_split)``, the target blocks and the normal equations ``[A | b]`` for each run of equal ids."""
    penalty = _REG_PARAM * np.eye(dimensions, dimensions + 1)
    for (_, part), packs in groupby(
        iter_packed_rows(batches), itemgetter("block", "part")
    ):
        if part == _VECTORS_MARKER:
            sorted_ids, rows, factors = _unpack_vectors(packs, dimensions)
            continue
        for pack in packs:
            other_ids, weight_codes, unique_weights = pack["columns"][4:]
            weights = np.frombuffer(unique_weights)[decode(weight_codes)]
            vectors = factors[rows[sorted_ids.searchsorted(decode(other_ids))]]
            weighted = np.column_stack((vectors * weights[:, None], 1 + weights))
            for key, targets, run in _iter_id_runs(pack):
                yield key, targets, vectors[run].T @ weighted[run] + (
                    run.stop - run.start
                ) * penalty


def _unpack_vectors(
    packs: Iterator[dict], dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed vectors into sorted ids, their row indices in the factor matrix, and the matrix itself."""
    ids, buffer = [], bytearray()
    for pack in packs:
        ids.append(decode(pack["columns"][0]))
        buffer += pack["columns"][1]
    return *np.unique(np.concatenate(ids), return_index=True), np.frombuffer(
        buffer
    ).reshape(-1, dimensions)


def _solve_complete_ids(
    batches: Iterator[pa.RecordBatch], gram: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Solve for the ids whose ratings are all in this task, and emit partial sums for ids split across slots."""
    vector_type = pa.list_(pa.float64())
    result_type = pa.struct(
        {
            "id": pa.int64(),
            "vector": vector_type,
            "targets": pa.list_(pa.int32()),
            "sums": vector_type,
        }
    )
    rows = []
    for (entity_id, is_split), runs in groupby(
        _normal_equations_by_run(batches, len(gram)), itemgetter(0)
    ):
        _, targets, sums = next(runs)
        for _, run_targets, run_sums in runs:
            targets |= run_targets
            sums += run_sums
        rows.append(
            (entity_id, None, None, sums.ravel())
            if is_split
            else (entity_id, _solve_normal_equations(sums, gram), [*targets], None)
        )
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, result_type))
            rows = []
    yield pa.RecordBatch.from_struct_array(pa.array(rows, result_type))


def _solve_split_ids(
    batches: Iterator[pa.RecordBatch], gram: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = [
            _solve_normal_equations(sums.reshape(len(gram), -1), gram)
            for sums in as_matrix(batch["sums"])
        ]
        yield pa.record_batch({"id": batch["id"], "vector": vectors})


def _solve_normal_equations(sums: np.ndarray, gram: np.ndarray) -> np.ndarray:
    return np.linalg.solve(gram + sums[:, :-1], sums[:, -1])
