"""Tests that tiled pair sums match a naive count regardless of how the groups are partitioned and batched."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tillwise.operators import tiles
from tillwise.operators.packing import decode, encode


@pytest.mark.parametrize(
    "numbers", [[], [0, 0], [255, 256, 70_000], [-(2**63), -1, 2**63 - 1]]
)
def test_encode_decode_round_trip(numbers):
    assert decode(encode(np.array(numbers, np.int64))).tolist() == numbers


@pytest.mark.parametrize("grid", [tiles.TileGrid(1, 1, 1), tiles.TileGrid(3, 5, 4)])
@pytest.mark.parametrize("crowd", [7, 10**6])
def test_tiled_sums_match_naive_counts(monkeypatch, grid, crowd):
    monkeypatch.setattr(
        tiles, "TaskContext", Mock(**{"get.return_value.partitionId.return_value": 0})
    )
    monkeypatch.setattr(tiles, "_ROWS_PER_CHUNK", 40)
    monkeypatch.setattr(tiles, "_PAIRS_PER_BATCH", 16)
    rng = random.Random(1)
    ids = [-(2**63), 2**63 - 1, *range(-3, 20)]
    groups = [
        {
            article: rng.randint(1, 300)
            for article in rng.sample(ids, rng.randint(1, 12))
        }
        for _ in range(40)
    ]
    input_table = pa.Table.from_pylist(
        [
            {
                "owner": group_id,
                "item": article,
                "needed": 0,
                "slack": 0,
                "partner": article,
                "units": units,
            }
            for group_id, group in enumerate(groups)
            for article, units in group.items()
        ]
    )
    packed_table = pa.Table.from_batches(
        tiles.deal(input_table.to_batches(7), grid, ["owner"], [])
    )
    sorted_batches = packed_table.sort_by(
        [("tile", "ascending"), ("slice", "ascending")]
    ).to_batches(3)
    actual = pa.Table.from_batches(
        tiles.sum_tiles(sorted_batches, None, [], crowd)
    ).to_pylist()

    expected = Counter()
    for group in groups:
        expected.update(
            {
                (item, partner): units
                for item in group
                for partner, units in group.items()
                if partner != item
            }
        )
    assert sorted(
        ((row["item"], row["partner"]), row["score"]) for row in actual
    ) == sorted(expected.items())
