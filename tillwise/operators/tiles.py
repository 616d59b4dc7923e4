"""Join items to partners within each group without replicating the group for every item.

Items and partners are each hash-partitioned into a few blocks, and a *tile* pairs one item block with one partner
block. An item is replicated once per partner block and a partner once per item block, regardless of group size. All
contributions to a pair land in one tile, so its sum is final there, while a hot item's pairs spread over many tasks.

Each tile's task keeps its partner block in memory and streams the items in slices. Adjacent tiles form a task group
that shares one copy of these items.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

from tillwise.operators.packing import (
    decode,
    encode,
    iter_packed_rows,
    split_by_partition,
    hash_partition_ids,
)
from tillwise.operators.pair_sums import find_run_starts, sum_pair_contributions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A pack encodes one chunk of groups for a range of tiles: one tile's partners, or a slice of a task group's items.
PACKS = pa.schema(
    {
        "tile": pa.int32(),
        "last_tile": pa.int32(),
        "slice": pa.int32(),
        "chunk": pa.int64(),
        "columns": pa.list_(pa.binary()),
    }
)
_PARTNERS = -1

_ROWS_PER_CHUNK = 1_000_000
_ITEMS_PER_SLICE = 2_000_000
_PARTNERS_PER_BLOCK = 16_000_000
_LEAST_ITEM_BLOCKS = 2
_LEAST_PARTNER_BLOCKS = 12

# Sized so that a batch's arrays fit in the CPU cache.
_PAIRS_PER_BATCH = 2**16


class TileGrid(NamedTuple):
    """Grid dimensions: item blocks, partner blocks, slices per item block and tiles per task group."""

    item_blocks: int
    partner_blocks: int
    slices: int
    team_size: int = 1


def plan_grid(n_rows: int, n_tasks: int, task_group_size: int) -> TileGrid:
    """Plan a grid of at least ``n_tasks`` tiles in which each partner block and item slice fits in one task."""
    partner_blocks = max(
        _LEAST_PARTNER_BLOCKS,
        math.isqrt(n_tasks),
        math.ceil(n_rows / _PARTNERS_PER_BLOCK),
    )
    partner_blocks += -partner_blocks % task_group_size
    item_blocks = max(_LEAST_ITEM_BLOCKS, math.ceil(n_tasks / partner_blocks))
    return TileGrid(
        item_blocks,
        partner_blocks,
        max(math.ceil(n_rows / item_blocks / _ITEMS_PER_SLICE), 1),
        task_group_size,
    )


def deal(
    batches: Iterable[pa.RecordBatch],
    grid: TileGrid,
    keys: Sequence[str],
    once_per: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Partition rows into ``PACKS`` batches. The input must be sorted by ``keys``, with groups of bounded size.

    A row has an ``item`` with its ``needed`` and ``slack``, a ``partner`` with its ``units``, or both. The item in
    an ``is_extra`` group is replicated to every partner block, since its thresholds apply to all of its pairs.
    """
    for chunk_index, rows in enumerate(_rebatch_by_group(batches, keys)):
        chunk_id = TaskContext.get().partitionId() << 32 | chunk_index
        for tile, packs in groupby(
            _build_packs(rows, grid, keys, once_per), itemgetter(0)
        ):
            records = [
                {
                    "tile": tile,
                    "last_tile": last_tile,
                    "slice": slice_id,
                    "chunk": chunk_id,
                    "columns": list(map(encode, columns)),
                }
                for _, last_tile, slice_id, columns in packs
            ]
            yield pa.RecordBatch.from_pylist(records, PACKS)


def _group_start_mask(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    changes = (
        pc.not_equal(rows[key][1:], rows[key][:-1]).fill_null(False) for key in keys
    )
    return np.append(
        True, np.logical_or.reduce([np.asarray(change) for change in changes])
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to about ``_ROWS_PER_CHUNK`` rows, splitting only at group boundaries."""
    buffer, n_buffered = [], 0
    for batch in filter(len, batches):
        if n_buffered >= _ROWS_PER_CHUNK:
            is_group_start = _group_start_mask(
                pa.concat_batches([buffer[-1][-1:], batch]), keys
            )[1:]
            if is_group_start.any():
                yield pa.concat_batches([*buffer, batch[: is_group_start.argmax()]])
                buffer = []
                n_buffered = 0
                batch = batch[is_group_start.argmax() :]
        buffer.append(batch)
        n_buffered += len(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _build_packs(
    rows: pa.RecordBatch, grid: TileGrid, keys: Sequence[str], once_per: Sequence[str]
) -> Iterator[tuple]:
    """Yield ``(first_tile, last_tile, slice_id, columns)`` for each pack.

    A task group receives only the groups that have both items and partners in its tiles, renumbered from zero.
    """
    is_group_start = _group_start_mask(rows, keys)
    group_ids = np.cumsum(is_group_start) - 1
    n_groups = is_group_start.sum()
    dedup_keys = [np.asarray(rows[name])[is_group_start] for name in once_per]

    def extract_side(*names: str) -> list[np.ndarray]:
        is_valid = rows[names[0]].is_valid()
        return [
            group_ids[np.asarray(is_valid)],
            *(rows[name].filter(is_valid).to_numpy() for name in names),
        ]

    def build_group_mask(groups: np.ndarray) -> np.ndarray:
        return np.bincount(groups, minlength=n_groups) > 0

    partner_cols, item_cols = extract_side("partner", "units"), extract_side(
        "item", "needed", "slack"
    )
    blocks = split_by_partition(
        hash_partition_ids(partner_cols[1], grid.partner_blocks),
        grid.partner_blocks,
        partner_cols,
    )
    # Sort the items so that delta encoding produces small values.
    item_order = np.argsort(item_cols[1])
    n_slices = grid.item_blocks * grid.slices
    item_cols = [column[item_order] for column in item_cols]
    slice_ids = hash_partition_ids(item_cols[1], n_slices)
    slices = split_by_partition(slice_ids, n_slices, item_cols)
    has_items = [
        build_group_mask(item_cols[0][slice_ids // grid.slices == block])
        for block in range(grid.item_blocks)
    ]
    is_extra = "is_extra" in keys and np.asarray(rows["is_extra"])[is_group_start]
    has_partners = [build_group_mask(groups) | is_extra for groups, *_ in blocks]

    for item_block, first_block in product(
        range(grid.item_blocks), range(0, grid.partner_blocks, grid.team_size)
    ):
        block_range = slice(first_block, first_block + grid.team_size)
        first_tile = item_block * len(blocks) + first_block
        has_both = has_items[item_block] & np.logical_or.reduce(
            has_partners[block_range]
        )
        if not has_both.any():
            continue
        local_group_ids = np.cumsum(has_both) - 1
        for tile, (groups, partners, units) in enumerate(
            blocks[block_range], first_tile
        ):
            selected = has_both[groups]
            sizes = np.bincount(
                local_group_ids[groups[selected]], minlength=local_group_ids[-1] + 1
            )
            yield tile, tile, _PARTNERS, [
                partners[selected],
                units[selected],
                sizes,
                *(key[has_both] for key in dedup_keys),
            ]
        for slice_id in range(grid.slices):
            groups, items, needed, slack = slices[item_block * grid.slices + slice_id]
            if len(selected := np.flatnonzero(has_both[groups])):
                columns = [
                    np.diff(items[selected], prepend=0),
                    local_group_ids[groups[selected]],
                    needed[selected],
                    slack[selected],
                ]
                yield first_tile, first_tile + grid.team_size - 1, slice_id, columns


class _PartnerBlock:
    """A tile's partners, stored contiguously by group and dictionary-encoded as ``codes`` into the sorted ``ids``."""

    def __init__(self, packs: Sequence[dict]):
        def decode_column(index: int) -> Iterator[np.ndarray]:
            return (decode(pack["columns"][index]) for pack in packs)

        encoded = (
            pa.chunked_array(decode_column(0)).dictionary_encode().combine_chunks()
        )
        self.ids, code_mapping = np.unique(encoded.dictionary, return_inverse=True)
        self.codes = code_mapping.astype(np.int32)[encoded.indices.to_numpy()]
        downcast_units = (
            units.astype(np.min_scalar_type(-1 - units.max(initial=0)))
            for units in decode_column(1)
        )
        self.units = np.concatenate(list(downcast_units))
        sizes = list(decode_column(2))
        self.first_group = dict(
            zip((pack["chunk"] for pack in packs), np.cumsum([0, *map(len, sizes)]))
        )
        self.offsets = np.append(0, np.cumsum(np.concatenate(sizes)))
        self.owners = [
            np.concatenate(list(decode_column(index)))
            for index in range(3, len(packs[0]["columns"]))
        ]

    def codes_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the dictionary code for each ID, or -1 if it is not in the block."""
        codes = np.searchsorted(self.ids, ids)
        return np.where(self.ids.take(codes, mode="clip") == ids, codes, -1)

    def share(
        self, shard_id: int, n_shares: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets, codes and units for one of ``n_shares`` partner shards."""
        if n_shares == 1:
            return self.offsets, self.codes, self.units
        indices = np.flatnonzero(self.codes % n_shares == shard_id)
        return (
            np.searchsorted(indices, self.offsets),
            self.codes[indices],
            self.units[indices],
        )


def sum_tiles(
    batches: Iterable[pa.RecordBatch],
    k: int | None,
    once_per: Sequence[str],
    crowd: int,
) -> Iterator[pa.RecordBatch]:
    """Apply ``sum_pair_contributions`` to ``PACKS`` batches sorted by tile and slice.

    Partners are sharded so that about ``crowd`` contributions per item are processed at a time.
    """
    for (_, slice_id), packs in groupby(
        iter_packed_rows(batches), itemgetter("tile", "slice")
    ):
        if slice_id == _PARTNERS:
            block = _PartnerBlock(list(packs))
        elif len(block.ids):
            for sums in sum_pair_contributions(
                _iter_contributions(
                    _unpack_query_items(packs, block, once_per), block, crowd
                ),
                k,
                once_per,
            ):
                yield sums.set_column(
                    1, "partner", pa.array(block.ids[sums["partner"].to_numpy()])
                )


def _unpack_query_items(
    packs: Iterable[dict], block: _PartnerBlock, once_per: Sequence[str]
) -> dict[str, np.ndarray]:
    """Decode the columns of one item slice, sorted by item and then by the ``once_per`` keys."""
    decoded = []
    for pack in packs:
        deltas, groups, needed, slack = map(decode, pack["columns"])
        decoded.append(
            (
                np.cumsum(deltas),
                groups + block.first_group[pack["chunk"]],
                needed,
                slack,
            )
        )
    query_items = dict(
        zip(("item", "group", "needed", "slack"), map(np.concatenate, zip(*decoded)))
    )
    query_items |= {
        name: values[query_items["group"]]
        for name, values in zip(once_per, block.owners)
    }
    order = np.lexsort([query_items[name] for name in (*once_per, "item")])
    return {name: column[order] for name, column in query_items.items()}


def _iter_contributions(
    query_items: dict[str, np.ndarray], block: _PartnerBlock, crowd: int
) -> Iterator[pa.RecordBatch]:
    """Lazily yield batches that pair each query item with the partners in its group."""
    groups = query_items.pop("group")
    item_starts = find_run_starts(query_items["item"])
    # Copy an item's thresholds to all of its rows, since the row that carries them may have no partner in this block.
    per_item = {
        name: np.maximum.reduceat(query_items[name], item_starts)
        for name in ("needed", "slack")
    }
    per_item["itself"] = block.codes_of(query_items["item"][item_starts])
    query_items |= {
        name: np.repeat(values, np.diff(item_starts, append=len(groups)))
        for name, values in per_item.items()
    }
    pair_counts = np.add.reduceat(
        block.offsets[groups + 1] - block.offsets[groups], item_starts
    )
    n_shards = math.ceil(pair_counts.max() / crowd)
    for shard_id in range(n_shards):
        offsets, codes, units = block.share(shard_id, n_shards)
        starts = offsets[groups]
        rows = pa.record_batch({**query_items, "share": np.full(len(groups), shard_id)})
        sizes = offsets[groups + 1] - starts
        if not sizes.all():
            rows = rows.filter(sizes > 0)
            starts = starts[sizes > 0]
            sizes = sizes[sizes > 0]
        pair_offsets = np.append(0, np.cumsum(sizes))
        batch_bounds = np.union1d(
            np.searchsorted(
                pair_offsets, np.arange(0, pair_offsets[-1], _PAIRS_PER_BATCH)
            ),
            [len(rows)],
        )
        for start, end in pairwise(batch_bounds):
            list_offsets = pair_offsets[start : end + 1] - pair_offsets[start]
            indices = np.arange(list_offsets[-1]) + np.repeat(
                starts[start:end] - list_offsets[:-1], sizes[start:end]
            )
            contributions = rows[start:end]
            for name, values in (
                ("partners", codes[indices]),
                ("units", units[indices]),
            ):
                contributions = contributions.append_column(
                    name, pa.LargeListArray.from_arrays(list_offsets, values)
                )
            yield contributions
