import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_rows, row, tokenize
from tests.shop import make_df, collect_sorted_rows
from tillwise.llm import jobs
from tillwise.llm.mixing import CorpusMix, MixConfig, permute_indices

WEIGHTS_SCHEMA = "source string, weight double"
SMALL_BLOCKS = MixConfig(block_tokens=8, blocks_per_shard=20)


def make_source_rows(source_sizes: dict) -> list[tuple]:
    """Build rows with the given word count per source. Every word is unique and prefixed with its source name."""
    rng, rows = random.Random(1), []
    for source, size in source_sizes.items():
        words = [f"{source}_{i}" for i in range(size)]
        while words:
            n_words = rng.randint(1, 40)
            rows.append(row(len(rows), "\n".join(words[:n_words]), source))
            words = words[n_words:]
    return rows


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_indices_returns_permutation_for_each_key(size):
    indices = np.arange(size + 1)
    permutations = [
        permute_indices(
            indices, np.full_like(indices, size), np.full_like(indices, key)
        ).tolist()
        for key in (-1, 7)
    ]
    assert all(
        sorted(perm) == list(range(size + 1)) and perm[-1] == size
        for perm in permutations
    )
    assert size < 16 or permutations[0] != permutations[1] != sorted(permutations[1])


def test_usage_blocks_and_documents_are_consistent(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_source_rows(
        {"big": 4000, "mid": 800, "rare": 101, None: 999, "unwanted": 100}
    )
    weights_df = make_df(
        spark,
        [("big", 1.0), ("mid", 3.0), ("rare", 4.0), (None, 2.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mix = CorpusMix(documents(spark, rows), weights_df, SMALL_BLOCKS)

    # 'rare' hits the epoch cap immediately; 'mid' hits it only after the excess from 'rare' is redistributed.
    # The other two weighted sources share the remaining 3,297 words.
    targets = {"big": 1099, "mid": 2400, "rare": 303, None: 2198, "unwanted": 0}
    usage = mix.usage().orderBy("doc_id").collect()
    assert {doc.source: doc.target for doc in usage} == pytest.approx(targets)
    assert {
        source: sum(doc.taken for doc in usage if doc.source == source)
        for source in targets
    } == targets

    blocks = mix.blocks().orderBy("shard", "slot").collect()
    token_counts = Counter(token.strip() for block in blocks for token in block.tokens)
    assert [doc.taken for doc in usage] == [
        sum(token_counts[word] for word in tokenize(doc[1])) for doc in rows
    ]
    assert {token_counts[f"None_{i}"] for i in range(999)} == {2, 3}
    assert max(token_counts.values()) == 3
    assert sum(len(block.tokens) != 8 for block in blocks) <= 8

    shard_sizes = Counter(block.shard for block in blocks)
    assert (
        len(shard_sizes) > 16
        and max(shard_sizes.values()) <= min(shard_sizes.values()) + 2
    )
    expected_slots = [
        (shard, slot)
        for shard in range(len(shard_sizes))
        for slot in range(shard_sizes[shard])
    ]
    assert [block[:2] for block in blocks] == expected_slots
    assert (
        len(
            {
                sum(block.source == "mid" for block in blocks if block.shard == shard)
                for shard in shard_sizes
            }
        )
        > 3
    )

    assert (
        Counter(
            word for doc in mix.documents().collect() for word in tokenize(doc.text)
        )
        == token_counts
    )
    repartitioned_mix = CorpusMix(
        documents(spark, rows[::-1]).repartition(5), weights_df, SMALL_BLOCKS
    )
    assert repartitioned_mix.blocks().orderBy("shard", "slot").collect() == blocks


def test_counts_every_edge_case_row(spark):
    docs = documents(spark, edge_case_rows())
    mix = CorpusMix(
        docs,
        make_df(spark, [("web", 1.0), ("web", None), (None, 1.0)], WEIGHTS_SCHEMA),
        MixConfig(total_share=9),
    )
    expected = Counter(
        (doc[0], len(tokenize(doc[1])), 3 * len(tokenize(doc[1])))
        for doc in edge_case_rows()
    )
    assert (
        Counter(map(tuple, mix.usage().select("doc_id", "size", "taken").collect()))
        == expected
    )
    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    assert Counter(doc[:5] for doc in mixed_df.collect()) == Counter(
        3 * [doc for doc in edge_case_rows() if tokenize(doc[1])]
    )


def test_default_weights_cycle_in_code_point_order(spark):
    docs = documents(
        spark,
        [row(1, "", source) for source in ["b", None, "B", "\U0001f9e5", "ｚ", "b"]],
    )
    assert dict(collect_sorted_rows(jobs.source_weights(docs))) == {
        "B": 1,
        "b": 2,
        "ｚ": 3,
        "\U0001f9e5": 1,
        None: 2,
    }
