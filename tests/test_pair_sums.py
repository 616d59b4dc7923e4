"""Per-partition pair aggregation matches a reference implementation regardless of batch boundaries."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tillwise.operators.pair_sums import sum_pair_contributions


def random_offers(seed: int, max_units: int) -> list[dict]:
    rng = random.Random(seed)
    contributions = []
    for item in range(12):
        limits = {"needed": rng.choice([0, 0, 3]), "slack": rng.choice([0, 0, 2])}
        for owner in sorted(rng.choices(range(4), k=rng.randint(1, 9))):
            partners = rng.sample(range(14), rng.randint(1, 6))
            units = [rng.randint(1, max_units) for _ in partners]
            contributions.append(
                {
                    "share": 0,
                    "item": item,
                    "owner": owner,
                    "partners": partners,
                    "units": units,
                    **limits,
                }
            )
    return contributions


def reference_pair_counts(
    contributions: list[dict], k: int | None, deduplicate_by_owner: bool
) -> list[tuple]:
    scores = defaultdict(Counter)
    counts = Counter()
    seen = set()
    for i, contribution in enumerate(contributions):
        for partner, units in zip(contribution["partners"], contribution["units"]):
            dedup_key = (
                contribution["item"],
                partner,
                contribution["owner"] if deduplicate_by_owner else i,
            )
            if partner != contribution["item"] and dedup_key not in seen:
                seen.add(dedup_key)
                scores[
                    contribution["item"], contribution["needed"], contribution["slack"]
                ][partner] += units
                counts[dedup_key[:2]] += 1
    top_pairs = []
    for (item, min_score, slack), partner_scores in scores.items():
        top_k_cutoff = sorted(
            ((score, -partner) for partner, score in partner_scores.items()),
            reverse=True,
        )[:k][-1]
        top_pairs += [
            (item, partner, score, counts[item, partner])
            for partner, score in partner_scores.items()
            if score + slack >= min_score and (score + slack, -partner) >= top_k_cutoff
        ]
    return sorted(top_pairs)


@pytest.mark.parametrize("k", [None, 1, 3, 50])
@pytest.mark.parametrize("once_per", [[], ["owner"]])
@pytest.mark.parametrize("most_units", [1, 3, 2**53])
def test_pair_sums_match_reference(monkeypatch, k, once_per, most_units):
    monkeypatch.setattr("tillwise.operators.pair_sums._OFFERS_PER_STEP", 25)
    for batch_size in (1, 2, 5, 1000):
        contributions = random_offers(batch_size, most_units)
        batches = sum_pair_contributions(
            pa.Table.from_pylist(contributions).to_batches(batch_size), k, once_per
        )
        actual = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        assert actual == reference_pair_counts(contributions, k, bool(once_per))


def test_each_item_shard_is_aggregated_separately():
    contributions = [
        {"share": shard, "item": 1, "partners": [2], "needed": 0, "slack": 0}
        for shard in (0, 0, 1, 2, 2, 2)
    ]
    for batch_size in (1, 4):
        batches = sum_pair_contributions(
            pa.Table.from_pylist(contributions).to_batches(batch_size), None, []
        )
        assert [row["score"] for batch in batches for row in batch.to_pylist()] == [
            2,
            1,
            3,
        ]
