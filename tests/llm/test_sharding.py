import random
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents, edge_case_rows, random_text, row
from tests.shop import make_df, collect_sorted_rows
from tillwise.llm.sharding import hilbert_index, hilbert_shards, write_shards

DIMENSIONS = ["source", "lang", "n_chars"]


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    grid_df = make_df(
        spark,
        product(range(2**bits), repeat=n_axes),
        ", ".join(f"x{axis} int" for axis in range(n_axes)),
    )
    cells = collect_sorted_rows(
        grid_df.select(
            hilbert_index([col(name) for name in grid_df.columns], bits).alias("index"),
            "*",
        )
    )
    assert [cell[0] for cell in cells] == list(range(2 ** (bits * n_axes)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(cells)
    )


def skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        row(
            doc_id,
            random_text(rng, rng.randint(1, 50)),
            rng.choice("abcd"),
            rng.choice("xy"),
        )
        for doc_id in range(200)
    ]
    return rows + [row(7, "a third of all rows")] * 101


def test_shards_are_balanced_and_ordered_regardless_of_partitioning(spark, settings):
    rows = skewed_rows() + edge_case_rows()

    def collect_layout(rows) -> list[tuple]:
        sharded_df = hilbert_shards(documents(spark, rows), DIMENSIONS, 8)
        assert (
            sharded_df.columns.count("shard") == 1
            and "dotted.name" in sharded_df.columns
        )
        return collect_sorted_rows(
            sharded_df.select(
                "shard",
                "slot",
                "curve_index",
                "doc_id",
                "text",
                "lang",
                "source",
                "n_chars",
            )
        )

    layout = collect_layout(rows)
    assert Counter(doc[3:] for doc in layout) == Counter(rows)
    shard_sizes = Counter(doc[0] for doc in layout)
    assert set(shard_sizes.values()) == {39, 40}
    assert [doc[:2] for doc in layout] == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert all(prev[2] <= curr[2] for prev, curr in pairwise(layout))
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_layout(rows[::-1]) == layout


def test_weights_are_balanced_to_within_one_row(spark):
    rows = skewed_rows()
    sharded_df = hilbert_shards(
        documents(spark, rows), DIMENSIONS, 5, weight=col("n_chars")
    )
    loads = [load for _, load in sharded_df.groupBy("shard").sum("n_chars").collect()]
    assert len(loads) == 5 and all(
        abs(load - sum(loads) / 5) <= max(doc[4] for doc in rows) for load in loads
    )


def test_files_can_be_pruned_on_either_dimension(spark, tmp_path):
    points_df = spark.range(4096).selectExpr(
        "id % 64 AS x", "format_string('%02d', id div 64) AS y"
    )
    write_shards(
        hilbert_shards(points_df, ["x", "y"], 4),
        f"{tmp_path}/shards",
        rows_per_file=256,
    )
    row_groups = [
        pq.ParquetFile(path).metadata.row_group(0)
        for path in tmp_path.rglob("*.parquet")
    ]
    assert (
        sum(row_group.num_rows for row_group in row_groups) == 4096
        and len(row_groups) == 16
    )
    for column_idx, value in enumerate([20, "20"]):
        column_stats = [
            row_group.column(column_idx).statistics for row_group in row_groups
        ]
        assert sum(stats.min <= value <= stats.max for stats in column_stats) == 4


def test_handles_fewer_rows_than_shards_and_rejects_too_many_index_bits(spark):
    docs = documents(spark, [(None,) * 5])
    assert collect_sorted_rows(
        hilbert_shards(docs, DIMENSIONS, 8).select("shard", "slot")
    ) == [(0, 0)]
    with pytest.raises(ValueError):
        hilbert_shards(docs, DIMENSIONS * 2, 8, bits=12)
