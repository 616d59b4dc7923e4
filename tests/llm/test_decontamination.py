import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_rows, random_text, row
from tests.shop import make_df, read_rows, collect_sorted_rows
from tillwise.llm import jobs
from tillwise.llm.arrays import window_hashes
from tillwise.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    WindowFingerprints,
    decontaminate,
    find_leaks,
    flag_contaminated,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_search_matches_brute_force(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(40)] * 2
    queries = [
        rng.choice(indexed) ^ sum(1 << bit for bit in rng.sample(range(64), n % 14))
        for n in range(3000)
    ]
    matches = HammingIndex(np.array(indexed, np.uint64), MatchConfig(radius)).search(
        np.array(queries, np.uint64)
    )
    assert list(zip(*matches)) == [
        (query_idx, entry_idx)
        for query_idx, a in enumerate(queries)
        for entry_idx, b in enumerate(indexed)
        if (a ^ b).bit_count() <= radius
    ]


@pytest.mark.parametrize("n_votes", [1, 20, 63, 64, 255, 699])
def test_sliding_fingerprints_match_per_window_majority_vote(n_votes):
    word_hashes = np.random.default_rng(0).integers(2**63, size=2000, dtype=np.uint64)
    word_hashes[1000:] = word_hashes[0]
    bits = np.unpackbits(window_hashes(word_hashes, 2).view(np.uint8)).reshape(-1, 64)
    votes = np.array(
        [
            2 * bits[start : start + n_votes].sum(axis=0) > n_votes
            for start in range(2000 - n_votes)
        ]
    )
    assert np.array_equal(
        WindowFingerprints(word_hashes, 699).from_votes(n_votes),
        np.packbits(votes).view(np.uint64),
    )


@pytest.mark.parametrize("index_bytes", [2**26, 90_000])
def test_finds_only_exact_and_near_duplicate_leaks(spark, index_bytes):
    rng = random.Random(1)
    short_item = random_text(rng, 12)
    long_item = random_text(rng, 300)
    null_id_item = random_text(rng, 13)
    words = long_item.split()
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (None, null_id_item),
        (4, None),
        (5, ""),
        (6, "too short"),
    ]
    passages = {
        1: short_item,
        2: short_item.upper().replace(" ", ",\n“"),
        3: " ".join([*words[:100], "changed", *words[101:]]),
        4: null_id_item,
        5: " ".join(rng.sample(words, len(words))),
        6: " ".join(words[:150]),
        7: "too short",
    }
    rows = [
        row(
            doc_id, f"\U0001f9e5 {random_text(rng, 200)} {text} {random_text(rng, 200)}"
        )
        for doc_id, text in passages.items()
    ]
    rows += [
        row(8, f"{short_item} {short_item}"),
        row(9, " ".join(words[:150])),
        row(10, " ".join(words[150:])),
        *edge_case_rows(),
    ]
    leaks = find_leaks(
        documents(spark, rows).coalesce(1),
        make_df(spark, items, ITEMS_SCHEMA),
        index_bytes=index_bytes,
    )
    leaks = leaks.orderBy("doc_id").collect()
    actual = [
        (leak.doc_id, leak.item_id, rows[leak.doc_id - 1][1][leak.start : leak.end])
        for leak in leaks
    ]
    assert actual == [
        (1, 1, short_item),
        (2, 1, passages[2]),
        (3, 2, passages[3]),
        (4, None, null_id_item),
        (8, 1, short_item),
    ]
    assert leaks[-1].start == 0

    original, edited = (
        {tuple(text.split()[i : i + 5]) for i in range(296)}
        for text in (long_item, passages[3])
    )
    intersection_weight, union_weight = (
        sum(len("".join(shingle)) for shingle in shingles)
        for shingles in (original & edited, original | edited)
    )
    assert [leak.similarity for leak in leaks] == pytest.approx(
        [1, 1, intersection_weight / union_weight, 1, 1]
    )


def assert_matches_brute_force(
    spark, texts: list[list[str]], items: list[list[str]]
) -> int:
    """Assert that ``find_leaks`` matches a brute-force weighted Jaccard search and return the number of leaks.

    Each text must be derived from the item at the same index.
    """

    def compute_shingle_weights(words: list[str]) -> Counter:
        shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in Counter(shingles).items()
            }
        )

    expected = []
    for doc_id, (text, item) in enumerate(zip(texts, items)):
        window_size, item_weights = min(len(text), len(item)), compute_shingle_weights(
            item
        )
        window_weights = (
            compute_shingle_weights(text[i : i + window_size])
            for i in range(len(text) - window_size + 1)
        )
        similarities = [
            (weights & item_weights).total() / (weights | item_weights).total()
            for weights in window_weights
        ]
        if (similarity := max(similarities)) >= 0.8:
            offset = similarities.index(similarity)
            start = len("".join(text[:offset])) + offset
            end = len(" ".join(text[: offset + window_size]))
            expected.append((doc_id, doc_id, start, end, similarity))
    docs = documents(spark, [row(*pair) for pair in enumerate(map(" ".join, texts))])
    leaks = find_leaks(
        docs, make_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(leaks.drop("row_key")) == expected
    return len(expected)


def test_finds_near_duplicates_regardless_of_hamming_distance(spark):
    rng = random.Random(3)
    items = [
        random_text(rng, rng.randint(40, 100)).split() * rng.choice([1, 1, 2])
        for _ in range(300)
    ]
    texts = []
    # Synthetic edits: replace one span of words so each copy is close to the similarity threshold.
    for item in items:
        n_replaced = len(item) // 9
        offset = rng.choice([0, 0, 10])
        edited = (
            item[:offset]
            + random_text(rng, n_replaced).split()
            + item[offset + n_replaced :]
        )
        texts.append(random_text(rng, 8).split() + edited + random_text(rng, 8).split())
    assert 100 < assert_matches_brute_force(spark, texts, items) < 300


def test_document_shorter_than_item_is_compared_in_full(spark):
    rng = random.Random(4)
    spans = [(0, 37), (1, 38), (2, 36), (0, 20), (0, 5), (0, 4), (0, 0), (0, 33)]
    items = [random_text(rng, 38).split() for _ in spans]
    texts = [item[start:end] for item, (start, end) in zip(items, spans)]
    assert assert_matches_brute_force(spark, texts, items) == 4


def test_flags_contamination_per_row_not_per_doc_id(spark):
    item = random_text(random.Random(2), 15)
    docs = documents(
        spark, [row(9005, item), row(None, item), row(None, item), *edge_case_rows()]
    )
    benchmark_df = make_df(spark, [(1, item)], ITEMS_SCHEMA)
    assert Counter(
        doc[:5] for doc in decontaminate(docs, benchmark_df).collect()
    ) == Counter(edge_case_rows())
    assert Counter(
        doc.contaminated for doc in flag_contaminated(docs, benchmark_df).collect()
    ) == {True: 3, False: 12}
    assert decontaminate(docs, make_df(spark, [], ITEMS_SCHEMA)).count() == 15


def test_job_flags_documents_containing_benchmark_items(spark, medium_shop):
    items = [item["text"] for item in read_rows(medium_shop, "benchmark")]
    docs = read_rows(medium_shop, "documents")
    expected_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged_ids = {
        doc.doc_id
        for doc in jobs.benchmark_leaks(spark, medium_shop)
        .filter("contaminated")
        .collect()
    }
    assert expected_ids and flagged_ids == expected_ids
