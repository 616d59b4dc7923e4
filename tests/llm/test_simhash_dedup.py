import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    null_last,
    edge_case_rows,
    random_text,
    row,
    brute_force_components,
    tokenize,
)
from tests.shop import make_df, read_rows, collect_sorted_rows
from tillwise.llm import jobs
from tillwise.llm.components import union_find
from tillwise.llm.simhash_dedup import (
    drop_near_duplicates,
    hamming_links,
    simhash_components,
)


def reference_simhash(text: str | None) -> int:
    words = tokenize(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_components(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text, *_ in rows]
    components = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
    )
    min_doc_ids = {}
    for (doc_id, *_), fingerprint in sorted(
        zip(rows, fingerprints), key=lambda pair: null_last(pair[0][0])
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc[0], fingerprint, min_doc_ids[components[fingerprint]])
        for doc, fingerprint in zip(rows, fingerprints)
    ]


def near_duplicate_rows() -> list[tuple]:
    rng = random.Random(1)
    originals = [random_text(rng, 300) for _ in range(8)]
    texts = [
        f"{rng.choice(originals)} {random_text(rng, rng.randrange(12))}"
        for _ in range(100)
    ]
    texts += ["One", "one", "one two", "ONE\ttwo", "É", "é"]
    return [
        *(row(doc_id, text) for doc_id, text in enumerate(texts)),
        row(None, texts[0]),
        *edge_case_rows(),
    ]


def test_components_match_brute_force(spark):
    rows = near_duplicate_rows()
    actual = simhash_components(documents(spark, rows)).collect()
    assert Counter(
        (doc.doc_id, doc.fingerprint % 2**64, doc.component_id) for doc in actual
    ) == Counter(reference_simhash_components(rows))


def test_keeps_exactly_one_row_per_component(spark):
    text = random_text(random.Random(2), 50)
    docs = documents(
        spark,
        [
            row(5, text),
            row(3, text + " "),
            row(3, text),
            row(None, text),
            *edge_case_rows(),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [-9007, 3, 9000, 9003, 9004, 9005, 9005, 9006, None]
    assert (
        sorted((doc.doc_id for doc in deduped_df.collect()), key=null_last) == expected
    )


@pytest.mark.parametrize("radius, cell_size", [(3, 1024), (3, 40), (1, 8)])
def test_hamming_links_preserve_connectivity_in_skewed_buckets(
    spark, radius, cell_size
):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(60)]
    fingerprints = {
        centres[0] ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), radius + 2))
        for _ in range(400)
    }
    for n_flips in range(radius + 2):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
            for centre in centres
        }
    df = make_df(
        spark,
        [(value - 2**64 * (value >> 63),) for value in fingerprints],
        "fingerprint long",
    )
    edges = hamming_links(df, radius, cell_size).toArrow()
    roots = dict(
        zip(
            *(
                array.view(np.uint64).tolist()
                for array in union_find(*map(np.asarray, edges.columns))
            )
        )
    )
    actual = brute_force_components(
        fingerprints, lambda a, b: roots.get(a, a) == roots.get(b, b)
    )
    assert actual == brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= radius
    )


def test_job_matches_brute_force(spark, small_shop):
    expected = reference_simhash_components(
        [tuple(doc.values()) for doc in read_rows(small_shop, "documents")]
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert collect_sorted_rows(jobs.near_duplicate_groups(spark, small_shop)) == sorted(
        expected_hex
    )
