import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import documents, edge_case_rows, random_text, row, tokenize
from tests.shop import make_df, read_rows, collect_sorted_rows
from tillwise.llm import jobs, quantile_sketch
from tillwise.llm.quality import drop_low_quality, evaluate_quality

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "é\t", "\r\n", "\x0b"], k=size))
        for size in range(120)
    ]
    text_at_threshold = f"a b c d e {random_text(rng, 40)} a b c d e"
    texts += ["a a a a a", "a a a a a a", "x " * 50_000, text_at_threshold]
    rows = [
        *(row(doc_id, text) for doc_id, text in enumerate(texts)),
        *edge_case_rows(),
    ]
    results = (
        evaluate_quality(documents(spark, rows))
        .select("doc_id", *COUNT_COLUMNS, "kept")
        .collect()
    )
    assert Counter(result[:-1] for result in results) == Counter(
        (doc[0], *reference_counts(doc[1])) for doc in rows
    )
    assert not any(result.kept and result.base_failed for result in results)
    assert reference_counts(text_at_threshold)[-2:] == (10, False)


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    rng = random.Random(2)

    def make_table_text() -> str:
        return random_text(rng, 60).replace(" ", "| ")

    rows = [row(i, random_text(rng, 60), "news") for i in range(200)]
    rows += [row(200 + i, make_table_text(), None) for i in range(55)]
    rows += [
        row(300, make_table_text(), "news"),
        row(301, random_text(rng, 60).upper(), "news"),
    ]
    rows += [row(302, random_text(rng, 60) + " #", "news")]
    rows += [
        row(303, make_table_text(), "tiny"),
        row(304, make_table_text(), "tiny", "xx"),
        row(305, random_text(rng, 60), "tiny", "xx"),
    ]
    rows += [row(0, "the id of a good document"), rows[1]]
    docs = documents(spark, rows)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(doc.doc_id for doc in filtered_df.collect()) == sorted(
        [*range(255), 1, 302, 305]
    )


def test_merged_sketches_match_single_sketch_and_are_accurate(spark):
    rng = random.Random(3)
    values = [0.0] * 100 + [rng.lognormvariate(0, 3) for _ in range(900)]
    df = make_df(
        spark,
        [("all", rng.randrange(5), x) for x in [*values, None]],
        "key string, part int, x double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["key", "part"], "x"), ["key"]
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantile_sketch.sketch(df, ["key"], "x")
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    exact_quantiles = [
        sorted(values)[math.ceil(p * 1000) - 1] for p in probabilities.values()
    ]
    _, n, *estimates = quantile_sketch.quantiles(
        merged_df, ["key"], probabilities
    ).first()
    assert n == 1000 and estimates == pytest.approx(
        exact_quantiles, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_job_agrees_with_quality_labels(spark, medium_shop):
    label_by_id = {
        label["doc_id"]: label["quality"] for label in read_rows(medium_shop, "labels")
    }
    results = [
        doc
        for doc in jobs.quality_verdicts(spark, medium_shop).collect()
        if not doc.base_failed
    ]
    confusion_matrix = Counter(
        (label_by_id.get(doc.doc_id), doc.kept) for doc in results
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
