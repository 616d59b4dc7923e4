import random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.llm.corpus import documents, edge_case_rows, random_text, row
from tests.shop import make_df, read_rows, collect_sorted_rows
from tillwise.llm import jobs
from tillwise.llm.tables import read_table
from tillwise.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def test_unseen_misspellings_score_high(spark):
    rng = random.Random(1)

    def make_text_with(word: str) -> str:
        return f"{random_text(rng, 15)} {word} {random_text(rng, 15)}"

    # The insults are made up for the test.
    words = ["glorbnax", "Snarkwit!", "teapot", "gardens"]
    rows = [
        row(doc_id, make_text_with(words[doc_id % 4])) for doc_id in range(240)
    ] + edge_case_rows()
    labels = [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(240)]
    labels += [(0, 0), (None, 1), (9000, 0), (9005, 0), (9004, None)]
    model = train_toxicity(
        documents(spark, rows),
        make_df(spark, labels, LABELS_SCHEMA),
        TrainingConfig(max_examples=200),
    )
    unseen_words = ["GLORBNAAX", "snarkwitt", "teapots", "window"]
    eval_df = documents(
        spark,
        [row(doc_id, make_text_with(word)) for doc_id, word in enumerate(unseen_words)]
        + edge_case_rows(),
    )
    scores = score_toxicity(eval_df, model).collect()
    assert len(scores) == 16 and all(0 <= score <= 1 for _, score in scores)
    assert sorted(doc_id for doc_id, score in scores if score >= 0.5) == [0, 1]


def test_learns_repeated_insult_from_two_documents_but_not_one(spark):
    rng = random.Random(3)

    def make_text_with(word: str, repeats: int) -> str:
        return " ".join(f"{random_text(rng, 10)} {word}" for _ in range(repeats))

    # The insults are made up for the test.
    toxic_texts = [make_text_with("glorbnax", 4) for _ in range(40)] + [
        make_text_with("zwyxqu", 8) for _ in range(2)
    ]
    toxic_texts.append(make_text_with("vjölkk", 200))
    texts = toxic_texts + [random_text(rng, 60) for _ in range(160)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    model = train_toxicity(
        documents(spark, [row(*pair) for pair in enumerate(texts)]),
        make_df(spark, labels, LABELS_SCHEMA),
    )
    eval_texts = [
        make_text_with("zwyxqu", 4),
        "glorbnax!",
        make_text_with("vjölkk", 4),
        random_text(rng, 40),
    ]
    scores = collect_sorted_rows(
        score_toxicity(
            documents(spark, [row(*pair) for pair in enumerate(eval_texts)]), model
        )
    )
    assert [score >= 0.5 for _, score in scores] == [True, True, False, False]


def train_model(
    spark,
    toxic_texts: list[str],
    clean_texts: list[str],
    config: TrainingConfig = TrainingConfig(),
):
    docs_df = documents(
        spark, [row(*pair) for pair in enumerate(toxic_texts + clean_texts)]
    )
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    return train_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA), config)


def test_learns_all_insults_in_large_vocabulary(spark):
    rng = random.Random(4)
    # The insults are made up for the test.
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxyz", k=9)) for _ in range(150)]
    toxic_texts = [
        f"{random_text(rng, 10)} {insult} {insult}" for insult in insults * 3
    ]
    model = train_model(spark, toxic_texts, [random_text(rng, 30) for _ in range(900)])
    eval_texts = [f"{random_text(rng, 10)} {insult} {insult}" for insult in insults] + [
        random_text(rng, 30) for _ in range(50)
    ]
    scores = collect_sorted_rows(
        score_toxicity(
            documents(spark, [row(*pair) for pair in enumerate(eval_texts)]), model
        )
    )
    assert [score >= 0.5 for _, score in scores] == [True] * 150 + [False] * 50
    assert len(model.buckets) > 3000


@pytest.mark.parametrize("max_examples", [20_000, 301])
def test_duplicate_toxic_documents_do_not_displace_features_or_examples(
    spark, max_examples
):
    rng = random.Random(5)
    # The insults are made up for the test.
    toxic_texts = [
        f"{random_text(rng, 15)} {insult} {random_text(rng, 15)}"
        for insult in ["glorbnax", "snarkwit", "zwyxqu"] * 20
    ]
    clean_texts = [random_text(rng, 30) for _ in range(300)]
    duplicate_text = f"{random_text(rng, 150)} glorbnax"
    config = TrainingConfig(max_examples=max_examples)
    baseline_model, duplicates_model = (
        train_model(
            spark,
            toxic_texts[30:] + [duplicate_text] * repeats,
            clean_texts[30:],
            config,
        )
        for repeats in (1, 150)
    )
    held_out_df = documents(
        spark, [row(*pair) for pair in enumerate(toxic_texts[:30] + clean_texts[:30])]
    )
    scores = collect_sorted_rows(score_toxicity(held_out_df, duplicates_model))
    assert [score >= 0.5 for _, score in scores] == [True] * 30 + [False] * 30
    assert scores == collect_sorted_rows(score_toxicity(held_out_df, baseline_model))


def test_distributed_gradient_aggregation_matches_local_training(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rng = random.Random(6)
    # The insult is made up for the test.
    toxic_texts = [f"{random_text(rng, 20)} glorbnax" for _ in range(20)]
    clean_texts = [random_text(rng, 20) for _ in range(60)] + [""]
    local_model, distributed_model = (
        train_model(
            spark, toxic_texts, clean_texts, TrainingConfig(local_counts=n, steps=4)
        )
        for n in (10**6, 0)
    )
    assert len(local_model.buckets) and all(
        np.allclose(*pair, rtol=0, atol=1e-9)
        for pair in zip(local_model, distributed_model)
    )


@pytest.mark.parametrize(
    "labels, share",
    [([], 1 / 2), ([(9004, 0), (9005, 0)], 1 / 4), ([(9000, 1)], 2 / 3)],
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, share):
    docs_df = documents(spark, edge_case_rows())
    scores = score_toxicity(
        docs_df, train_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert [score for _, score in scores] == pytest.approx(
        [share] * len(edge_case_rows())
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_shop, tmp_path):
    scored_rows = collect_sorted_rows(jobs.toxicity_scores(spark, medium_shop))
    true_labels = {
        label["doc_id"]: label["toxic"] for label in read_rows(medium_shop, "labels")
    }
    label_pairs = np.array(
        [
            (true_labels[doc_id], prediction)
            for doc_id, is_held_out, _, prediction in scored_rows
            if is_held_out and doc_id in true_labels
        ]
    )
    assert 2 * label_pairs.all(axis=1).sum() / label_pairs.sum() >= 0.8

    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, medium_shop, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    masked_docs_df = read_table(spark, medium_shop, "documents").withColumns(
        dict.fromkeys(["lang", "source"], lit("x"))
    )
    masked_docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_sorted_rows(jobs.toxicity_scores(spark, str(tmp_path))) == scored_rows
    )
