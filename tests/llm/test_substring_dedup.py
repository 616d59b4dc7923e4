import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import documents, null_last, edge_case_rows, random_text, row
from tests.shop import read_rows, collect_sorted_rows
from tillwise.llm import jobs
from tillwise.llm.bwt import CollectionIndex, scratch_folder
from tillwise.llm.substring_dedup import remove_repeats


@pytest.mark.parametrize("depth, page_rows", [(3, 1), (3, 7), (5, 1000), (300, 16)])
def test_index_matches_naive_suffix_sort(tmp_path, depth, page_rows):
    rng = np.random.default_rng(page_rows)
    strings = rng.choice(np.array([0, 97, 255], np.uint8), (40, 9))
    lengths = rng.integers(0, 10, 40)
    suffixes = sorted(
        (bytes(strings[string_id, start:length]), -length, string_id, start)
        for string_id, length in enumerate(lengths)
        for start in range(length + 1)
    )
    with scratch_folder(str(tmp_path)) as scratch_dir:
        index = CollectionIndex(strings, lengths, depth, scratch_dir, page_rows)
        bwt, lcp = map(np.concatenate, zip(*index.pages()))
        long_suffixes = index.long_suffixes()
    assert bwt.tolist() == [
        strings[string_id, start - 1] if start else 0
        for *_, string_id, start in suffixes
    ]
    expected_lcp = [
        0,
        *(
            min(len(os.path.commonprefix([a[0], b[0]])), depth)
            for a, b in pairwise(suffixes)
        ),
    ]
    assert lcp.tolist() == expected_lcp
    assert list(zip(*long_suffixes)) == [
        (*suffix[2:], n)
        for suffix, n in zip(suffixes, expected_lcp)
        if len(suffix[0]) >= depth
    ]
    assert not any(tmp_path.iterdir())


def reference_remove_repeats(rows, window: int) -> list[tuple]:
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text, *_ in sorted(rows, key=lambda doc: null_last(doc[0]))
    ]
    first_doc_by_window, results = {}, []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                first_doc_by_window.setdefault(text[start : start + window], doc_id)
                != doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                tuple(match.span() for match in re.finditer(b"\1+", removal_mask)),
                deduplicated,
            )
        )
    return results


@pytest.mark.parametrize(
    "window, options",
    [
        (50, {}),
        (50, {"block_bytes": 5000, "common_anchor": 4}),
        (9, {"block_bytes": 20_000}),
        (1, {}),
    ],
)
def test_remove_repeats_matches_brute_force_reference(spark, settings, window, options):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"})
    rng = random.Random(1)
    source = random_text(rng, 300)

    def random_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(40, 130)]

    texts = [
        "".join(
            rng.choice([random_excerpt(), random_text(rng, 5), source[:60]])
            for _ in range(5)
        )
        for _ in range(80)
    ]
    texts += [
        "z" * 49,
        "z" * 50,
        "z" * 500,
        "xy" * 200,
        "yx" * 30,
        "\0" * 60,
        "\0" * 51,
        "q" * 30,
        "q" * 30,
        "q" * 60,
    ]
    rows = [
        row(doc_id, text)
        for doc_id, text in zip(rng.sample(range(-100, 100), len(texts)), texts)
    ]
    rows += [
        row(None, source[:100]),
        row(9999, edge_case_rows()[3][1][5000:60_000]),
        *edge_case_rows(),
    ]
    actual = remove_repeats(documents(spark, rows), window, **options).collect()
    assert Counter(
        (*doc[:2], tuple(map(tuple, doc.spans)), bytes(doc.kept)) for doc in actual
    ) == Counter(reference_remove_repeats(rows, window))


def test_repeated_passages_job_matches_brute_force_reference(spark, small_shop):
    rows = [tuple(doc.values()) for doc in read_rows(small_shop, "documents")]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_remove_repeats(rows, 50)
    ]
    assert (
        collect_sorted_rows(jobs.repeated_passages(spark, small_shop).drop("spans"))
        == expected
    )
