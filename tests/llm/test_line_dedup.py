import random
from collections import Counter
from functools import cache
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    row,
    brute_force_components,
)
from tillwise.llm import line_dedup
from tillwise.llm.line_dedup import LineMatchConfig, band_hashes, dedup_lines

# Use many short LSH bands so that no pair near the similarity threshold is missed.
HIGH_RECALL_MATCHING = LineMatchConfig(n_bands=30, rows_per_band=3)


@cache
def shingles(line: str) -> frozenset:
    return frozenset(line[start : start + 7] for start in range(max(len(line) - 6, 1)))


def jaccard(a: str, b: str) -> float:
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def add_typos(rng: random.Random, line: str, n_typos: int) -> str:
    typo_positions = set(rng.sample(range(len(line)), n_typos))
    return "".join(
        rng.choice("XYZ") if pos in typo_positions else char
        for pos, char in enumerate(line)
    )


@pytest.mark.parametrize("slice_chars", [2**19, 8 * 1024])
def test_removed_lines_match_brute_force(spark, slice_chars):
    rng = random.Random(1)
    lines = [random_text(rng, 18) for _ in range(4)]
    for _ in range(300):
        lines.append(add_typos(rng, rng.choice(lines), rng.randrange(4)))
    lines += [random_text(rng, 10) for _ in range(40)] + ["ab", "ab", "abc", "abcdefg"]
    rng.shuffle(lines)
    components = brute_force_components(lines, lambda a, b: jaccard(a, b) >= 0.8)
    first_occurrences = {}
    canonical_locations = [
        first_occurrences.setdefault(components[line], divmod(i, 6))
        for i, line in enumerate(lines)
    ]

    rows = [
        row(doc_id, "\n".join(lines[6 * doc_id : 6 * doc_id + 6]))
        for doc_id in range(58)
    ]
    actual = dedup_lines(
        documents(spark, rows), HIGH_RECALL_MATCHING, slice_chars
    ).collect()
    assert len(actual) == 58
    for doc in actual:
        canonical_by_pos = {
            pos: canonical_locations[6 * doc.doc_id + pos] for pos in range(6)
        }
        assert doc.removed == [
            (pos, *canonical)
            for pos, canonical in canonical_by_pos.items()
            if canonical != (doc.doc_id, pos)
        ]
        assert doc.text == "\n".join(
            lines[6 * doc.doc_id + pos]
            for pos, canonical in canonical_by_pos.items()
            if canonical == (doc.doc_id, pos)
        )


def test_default_bands_match_borderline_pairs_but_not_unrelated_lines():
    rng = random.Random(2)
    pairs = [
        (line, add_typos(rng, line, 3))
        for line in (random_text(rng, 34) for _ in range(3000))
    ]
    borderline = [pair for pair in pairs if 0.8 <= jaccard(*pair) < 0.82]
    left, right = (
        band_hashes(list(side), LineMatchConfig()) for side in zip(*borderline)
    )
    assert left.shape[1] > 1000 and (left == right).any(axis=0).mean() >= 0.99
    assert len(np.unique(left)) == left.size


def test_handles_edge_case_rows(spark):
    line = random_text(random.Random(3), 12)
    rows = [
        row(None, line),
        row(2, f"\n \t{line}\r\n\n{line}\n"),
        row(3, line),
        row(3, line),
        *edge_case_rows(),
    ]
    actual = Counter(doc[:3] for doc in dedup_lines(documents(spark, rows)).collect())
    unchanged = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1)
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert actual == Counter(
        [
            (None, "", 1),
            (2, f"\n \t{line}\r\n\n", 5),
            (3, "", 1),
            (3, "", 1),
            *unchanged,
        ]
    )


def test_skips_pairwise_comparison_for_sets_sharing_only_a_template(monkeypatch):
    rng = np.random.default_rng(4)
    template, *unique_parts = rng.integers(0, 2**63, (101, 100)).astype(np.uint64)
    sets = [np.sort(np.append(template, unique_part)) for unique_part in unique_parts]
    is_similar_spy = Mock(wraps=line_dedup._is_similar)
    monkeypatch.setattr(line_dedup, "_is_similar", is_similar_spy)
    assert line_dedup.cluster_similar_sets(
        [*sets, sets[7][:160], sets[8][:159]], 0.8
    ).tolist() == [*range(100), 7, 101]
    assert is_similar_spy.call_count == 1
