"""The inner loop of ``pairing.count_cooccurrences``: aggregate the partner contributions for each item in a tile.

As exploded rows, every candidate pair would pass through two hash aggregations only to be discarded. Sorting them
in NumPy buffers is several times faster, and only the few sums that survive pruning become rows.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize these functions with the task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMS_SCHEMA = "item long, partner long, score long, n long"

# Larger batches are aggregated in chunks to bound buffer sizes.
_OFFERS_PER_STEP = 2**16


def sum_pair_contributions(
    batches: Iterable[pa.RecordBatch], k: int | None, once_per: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum contributions per pair and prune the pairs that cannot qualify.

    Input must be sorted by ``share``, ``item`` and the ``once_per`` columns. Each row lists ``partners`` and optionally
    their ``units``. If ``once_per`` is given, rows with the same values in those columns count a partner only once.
    A sum is kept if, with the item's ``slack`` added, it reaches both the item's ``needed`` threshold and its ``k``-th
    highest sum. Each ``share`` (shard) of an item is aggregated separately, so a task never buffers more than one.

    Partners are encoded as integers in [0, 2**31). ``itself`` holds the item's own code if that differs from ``item``.
    """
    pending_batches = []
    for batch in _slice_batches(batches):
        if pending_batches and _first_key(pending_batches[0]) != _first_key(batch):
            yield _sum_complete_items(pa.concat_batches(pending_batches), k, once_per)
            pending_batches = []
        if last_item_start := find_run_starts(batch["item"].to_numpy())[-1]:
            yield _sum_complete_items(
                pa.concat_batches([*pending_batches, batch[:last_item_start]]),
                k,
                once_per,
            )
            pending_batches = []
        pending_batches.append(batch[last_item_start:])
    if pending_batches:
        yield _sum_complete_items(pa.concat_batches(pending_batches), k, once_per)


def _first_key(batch: pa.RecordBatch) -> tuple[pa.Scalar, pa.Scalar]:
    return batch["share"][0], batch["item"][0]


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        boundaries = np.union1d(
            find_run_starts(batch["share"].to_numpy()),
            range(0, len(batch), _OFFERS_PER_STEP),
        )
        for start, end in pairwise([*boundaries, len(batch)]):
            yield batch[start:end]


def _sum_complete_items(
    batch: pa.RecordBatch, k: int | None, once_per: Sequence[str]
) -> pa.RecordBatch:
    item_starts = find_run_starts(batch["item"].to_numpy())
    items = batch["item"].to_numpy()[item_starts]
    list_lengths = batch["partners"].value_lengths().to_numpy()
    partners = batch["partners"].flatten().to_numpy()
    # Encode each pair as one sortable integer, with the item index in the high bits.
    partner_bits = int(partners.max()).bit_length()
    item_prefixes = np.arange(len(items)) << partner_bits

    # A stable sort groups each pair's contributions into one run and preserves their order.
    pair_keys, sort_indices = _stable_sort_with_indices(
        np.repeat(item_prefixes, np.add.reduceat(list_lengths, item_starts)) | partners
    )
    if once_per:
        distinct_indices = find_run_starts(
            pair_keys,
            *(
                np.repeat(np.asarray(batch[name]), list_lengths)[sort_indices]
                for name in once_per
            ),
        )
        pair_keys, sort_indices = (
            pair_keys[distinct_indices],
            sort_indices[distinct_indices],
        )
    pair_starts = find_run_starts(pair_keys)
    scores = counts = np.diff(pair_starts, append=len(pair_keys))
    if "units" in batch.schema.names:
        cumulative_units = np.cumsum(
            batch["units"].flatten().to_numpy()[sort_indices], dtype=np.int64
        )
        scores = np.diff(cumulative_units[pair_starts + counts - 1], prepend=0)
    pair_keys = pair_keys[pair_starts]
    item_indices = pair_keys >> partner_bits
    partner_codes = pair_keys & (2**partner_bits - 1)

    # The input includes self-pairs. Zero their scores so they can't displace a real partner from the top k.
    item_codes = (
        batch["itself"].to_numpy()[item_starts]
        if "itself" in batch.schema.names
        else items
    )
    is_not_self = item_codes[item_indices] != partner_codes
    scores = scores * is_not_self
    slack, min_scores = (
        np.maximum.reduceat(batch[name].to_numpy(), item_starts)
        for name in ("slack", "needed")
    )
    if k:
        kth_indices = _kth_largest_indices(
            item_indices, np.searchsorted(pair_keys, item_prefixes), scores, k
        )
        min_scores = np.maximum(min_scores, scores[kth_indices])
    selected = np.flatnonzero(
        is_not_self & (scores >= (min_scores - slack)[item_indices])
    )
    if k:
        kth_indices = kth_indices[item_indices[selected]]
        selected = selected[
            (scores[selected] + slack[item_indices[selected]] > scores[kth_indices])
            | (selected <= kth_indices)
        ]
    return pa.record_batch(
        {
            "item": items[item_indices[selected]],
            "partner": partner_codes[selected],
            "score": scores[selected],
            "n": counts[selected],
        }
    )


def _kth_largest_indices(
    item_indices: np.ndarray, item_starts: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the index of each item's ``k``-th highest score, or its lowest if it has fewer. Lower indices win ties."""
    if k == 1:
        max_indices = np.flatnonzero(
            scores == np.maximum.reduceat(scores, item_starts)[item_indices]
        )
        return max_indices[np.searchsorted(max_indices, item_starts)]
    _, ranked_indices = _stable_sort_with_indices(
        (item_indices + 1) * (scores.max() + 1) - scores
    )
    return ranked_indices[
        item_starts + np.minimum(np.diff(item_starts, append=len(item_indices)), k) - 1
    ]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column changes value."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.append(True, changes))


def _stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative keys and return them with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        sort_indices = np.argsort(keys, kind="stable")
        return keys[sort_indices], sort_indices
    # Packing the index into the low bits lets a plain vectorized sort replace the much slower argsort.
    packed_keys = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed_keys >> index_bits, packed_keys & (2**index_bits - 1)
