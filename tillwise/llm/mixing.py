"""Mix sources to target weights, as shards of fixed-length token blocks.

Each source's documents are concatenated and split into numbered blocks. Every shard samples its slot count per source
from a multinomial distribution. A source's draws are mapped through a keyed permutation of its block numbers, reseeded
each epoch, so blocks are sampled without replacement within an epoch. Slots are then joined to blocks by block number.

Sampling needs only document sizes. Text is shuffled only for ``blocks`` and ``documents``.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwise.llm.arrays import mix64, ranges
from tillwise.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    let,
    integer_divide,
    text_or_empty,
)
from tillwise.llm.rows import fetch_rows, with_row_number, row_key
from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.operators.ordering import with_running_totals
from tillwise.session import materialize

_SHARDS_PER_TASK = 16
_FEISTEL_ROUNDS = 6


class MixConfig(NamedTuple):
    """The mix is ``total_share`` times as large as the corpus, and repeats no source more than ``max_epochs`` times."""

    total_share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    blocks_per_shard: int = 1024
    seed: int = 0


class CorpusMix:
    """A weighted mix of ``docs``, where ``weights`` is a table of ``source`` and ``weight``.

    ``tokens`` is an array per document and defaults to its words with their trailing whitespace. The token budget is
    allocated by weight, and whatever a source cannot supply within its epoch limit is redistributed to the others.
    Targets are met to the nearest token, so the last block of an epoch or a target may be partial.

    Null text has no tokens, and long text spans multiple blocks. A null source is treated as a regular source. Sources
    without a positive weight are not sampled, and a source with several weights uses the largest. Documents are
    ordered by row hash, so ids may be null or duplicated and reruns are deterministic. Duplicate rows are counted
    separately, and other columns are passed through. Empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        config: MixConfig = MixConfig(),
        tokens: Column | None = None,
    ):
        self._docs = docs
        self._tokens = (
            regexp_extract_all(
                text_or_empty(), lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            )
            if tokens is None
            else tokens
        )
        size = greatest(array_size(self._tokens), lit(0)).cast("long")
        sizes = materialize(
            docs.select(row_key(docs), "doc_id", _source_join_key(), size.alias("size"))
        )
        self._sources = source_targets(sizes, weights, config)
        doc_offsets = with_running_totals(
            with_row_number(sizes), ["stream"], ["row_key", "row_no"], {"end": "size"}
        )
        self._laid_out = materialize(doc_offsets.drop("total_end"))
        self._spans = _fill_slots(
            draw_slots(self._sources, config), self._laid_out, config.block_tokens
        )

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and tokens ``taken`` over all epochs."""
        sampled_counts = self._spans.groupBy("row_no").agg(
            F.sum("n_tokens").alias("taken")
        )
        return join_lookup(
            self._laid_out.join(sampled_counts, "row_no", "left"),
            broadcast_if_small(self._sources),
            "stream",
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "stream.source",
        )

    def blocks(self) -> DataFrame:
        """Return one block per ``shard`` and ``slot``, with its ``source``, ``tokens`` and ``doc_ids``."""
        tokens = self._docs.select(
            row_key(self._docs), self._tokens.alias("tokens")
        ).dropDuplicates(["row_key"])
        part = struct(
            "end",
            "doc_id",
            F.slice("tokens", col("start") + 1, col("n_tokens")).alias("tokens"),
        )
        by_slot = join_lookup(self._spans, tokens, "row_key").groupBy(
            "shard", "slot", "stream"
        )
        return by_slot.agg(sort_array(collect_list(part)).alias("parts")).select(
            "shard",
            "slot",
            "stream.source",
            flatten("parts.tokens").alias("tokens"),
            col("parts.doc_id").alias("doc_ids"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled input rows, one per document and epoch. Tokens must be substrings of the text.

        If the sampled blocks cover only part of a document, its ``text`` contains only that part.
        """
        span = struct("start", "n_tokens")
        epoch_spans = self._spans.groupBy("row_key", "row_no", "epoch").agg(
            when(
                F.sum("n_tokens") < F.max("size"), sort_array(collect_list(span))
            ).alias("parts")
        )
        temp_col = "_" * max(map(len, self._docs.columns)) + "parts"
        parts = col(temp_col)
        sampled_docs = fetch_rows(
            self._docs, epoch_spans.select("row_key", col("parts").alias(temp_col))
        )
        sampled_tokens = let(
            self._tokens,
            lambda tokens: flatten(
                transform(
                    parts,
                    lambda part: F.slice(tokens, part["start"] + 1, part["n_tokens"]),
                )
            ),
        )
        text = when(parts.isNull(), col("text")).otherwise(
            array_join(sampled_tokens, "")
        )
        return sampled_docs.withColumn("text", text).drop(temp_col)


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("stream")


def source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``.

    The number of tokens per unit of weight increases until the budget is allocated or the sources are exhausted.
    """
    max_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").alias("weight")
    )
    sources = (
        sizes.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(max_weights, "stream", "left")
    )
    sources = materialize(
        sources.withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
    )
    max_tokens = config.max_epochs * col("source_size")
    rate = 0.0
    while True:
        exhausted = col("weight") * rate >= max_tokens
        remaining_budget = config.total_share * F.sum("source_size") - F.sum(
            when(exhausted, max_tokens).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~exhausted, col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.select(
                "stream",
                "source_size",
                least(max_tokens, col("weight") * rate).alias("target"),
            )
        rate = next_rate


def draw_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Sample a block per ``shard`` and ``slot``, returning its ``stream``, ``epoch``, ``block`` and used ``length``.

    Each source's draws are assigned to tasks round-robin, and each task distributes its draws across a few shards.
    """
    size = col("source_size")
    quota = F.round("target").cast("long")

    def count_blocks(n_tokens: Column) -> Column:
        return integer_divide(n_tokens + config.block_tokens - 1, config.block_tokens)

    active_sources = sources.filter(quota > 0).withColumns(
        {
            "quota": quota,
            "n_draws": integer_divide(quota, size) * count_blocks(size)
            + count_blocks(quota % size),
            "key": xxhash64(lit(config.seed), "stream"),
        }
    )
    n_shards = math.ceil(
        (active_sources.agg(F.sum("n_draws")).first()[0] or 1) / config.blocks_per_shard
    )
    n_tasks = math.ceil(n_shards / _SHARDS_PER_TASK)
    assignments = active_sources.withColumn(
        "first_draw", explode(sequence(lit(0), least("n_draws", lit(n_tasks)) - 1))
    )
    assignments = assignments.withColumn(
        "task", (pmod("key", lit(n_tasks)) + col("first_draw")) % n_tasks
    )

    def draw_task_shards(task_sources: pa.Table) -> pa.Table:
        return _draw_shards(
            task_sources, config, n_tasks, math.ceil(n_shards / n_tasks)
        )

    return assignments.groupBy("task").applyInArrow(
        draw_task_shards,
        "shard long, slot long, stream struct<source: string>, epoch long, block long, length long",
    )


def _draw_shards(
    sources: pa.Table, config: MixConfig, n_tasks: int, n_shards: int
) -> pa.Table:
    sources = sources.sort_by("key")
    task, keys, sizes, quotas, first_draws, n_draws = (
        sources[name].to_numpy()
        for name in ("task", "key", "source_size", "quota", "first_draw", "n_draws")
    )
    rng = np.random.default_rng([config.seed, task[0]])
    n_assigned = (n_draws - first_draws + n_tasks - 1) // n_tasks
    n_used = np.zeros_like(n_assigned)
    shards = []
    for shard_index in range(n_shards):
        counts = _sample_capped_multinomial(
            rng,
            math.ceil((n_assigned - n_used).sum() / (n_shards - shard_index)),
            n_assigned - n_used,
        )
        source = np.repeat(np.arange(len(counts)), counts)
        draw = first_draws[source] + n_tasks * ranges(n_used, counts)
        size = sizes[source]
        epoch, index_in_epoch = np.divmod(draw, -(-size // config.block_tokens))
        remaining_tokens = (
            np.minimum(size, quotas[source] - epoch * size)
            - index_in_epoch * config.block_tokens
        )
        shards.append(
            pa.table(
                {
                    "shard": np.full(len(source), task[0] * n_shards + shard_index),
                    "slot": rng.permutation(len(source)),
                    "stream": sources["stream"].take(source),
                    "epoch": epoch,
                    "block": permute_indices(
                        index_in_epoch,
                        size // config.block_tokens,
                        keys[source] + epoch,
                    ),
                    "length": np.minimum(remaining_tokens, config.block_tokens),
                }
            )
        )
        n_used += counts
    return pa.concat_tables(shards)


def _sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to each source's remaining quota, resampling any slots over quota."""
    counts = np.zeros_like(quotas)
    while n_unfilled := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``. Larger indices are unchanged.

    Uses a Feistel network over the next even power of two, with cycle walking until the result is in range.
    """
    result = indices.copy()
    half_bits = (np.frexp(sizes)[1].astype(np.int64) + 1) // 2
    pending = np.flatnonzero(indices < sizes)
    while len(pending):
        bits = half_bits[pending]
        key = mix64(keys[pending])
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + 1)
            left, right = (
                right,
                left ^ mix64(key ^ right.view(np.uint64)).view(np.int64) & mask,
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= sizes[pending]]
    return result


def _fill_slots(
    slots: DataFrame, doc_offsets: DataFrame, block_tokens: int
) -> DataFrame:
    """Join slots to the documents they overlap, adding each span's ``start`` in the document and its ``n_tokens``."""
    doc_start = col("end") - col("size")
    doc_end = col("end")
    blocks = sequence(
        integer_divide(doc_start, block_tokens),
        integer_divide(doc_end - 1, block_tokens),
    )
    doc_blocks = doc_offsets.filter(col("size") > 0).withColumn(
        "block", explode(blocks)
    )
    span_start = greatest(doc_start, col("block") * block_tokens)
    span_end = least(doc_end, col("block") * block_tokens + col("length"))
    # Force a sort-merge join: Spark estimates the slots' size from their few input rows and could broadcast them.
    overlaps = (
        slots.hint("merge")
        .join(doc_blocks, ["stream", "block"])
        .filter(span_start < span_end)
    )
    return overlaps.withColumns(
        {
            "start": (span_start - doc_start).cast("int"),
            "n_tokens": (span_end - span_start).cast("int"),
        }
    )
