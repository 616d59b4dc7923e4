import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    null_last,
    edge_case_rows,
    random_text,
    row,
    tokenize,
)
from tests.shop import make_df, read_rows


@pytest.fixture(scope="module")
def item() -> str:
    return random_text(random.Random(1), 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, item) -> str:
    path = tmp_path_factory.mktemp("pipeline")
    make_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_handles_edge_case_rows(spark, folder, item):
    rng = random.Random(2)
    text = random_text(rng, 400)
    rows = [
        row(1, text),
        row(2, text + " more"),
        row(3, f"{random_text(rng, 30)} {item}"),
        row(4, "spam " * 50),
        *edge_case_rows(),
    ]
    input_ids = Counter(doc[0] for doc in rows)
    results = {
        name: stage(spark, documents(spark, rows), folder)
        for name, stage in corpus_pipeline.STAGES
    }
    assert all(
        result.dtypes == make_df(spark, [], DOCUMENTS_SCHEMA).dtypes
        for result in list(results.values())[:-1]
    )

    def get_dropped_ids(name: str) -> list:
        return sorted(
            (
                input_ids - Counter(doc.doc_id for doc in results[name].collect())
            ).elements(),
            key=null_last,
        )

    assert get_dropped_ids("quality_rules") == [4, 9000, 9001, 9002, None]
    assert get_dropped_ids("simhash_near_dedup") == [2, 9001, 9002, 9004, None]
    assert get_dropped_ids("benchmark_decontamination") == [3]
    assert Counter(doc[:5] for doc in results["sharding"].collect()) == Counter(rows)
    mixed_rows = results["source_mixing"].collect()
    assert sum(doc.doc_id == 9006 for doc in mixed_rows) == 3
    assert sum(len(tokenize(doc.text)) for doc in mixed_rows) == sum(
        len(tokenize(doc[1])) for doc in rows
    )
    assert all(doc.n_chars == len(doc.text) for doc in mixed_rows)


def test_pipeline_handles_empty_input(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_pipeline_removes_leaks_duplicates_and_short_documents(spark, small_shop):
    text_by_id = {
        doc["doc_id"]: doc["text"] for doc in read_rows(small_shop, "documents")
    }
    result = corpus_pipeline.run(spark, small_shop).collect()
    retained_texts = [text_by_id[doc_id] for doc_id in {doc.doc_id for doc in result}]
    assert len(text_by_id) / 2 < len(retained_texts) == len(set(retained_texts))
    assert all(len(tokenize(text)) >= 10 for text in retained_texts)
    assert not any(
        item["text"] in text
        for item in read_rows(small_shop, "benchmark")
        for text in retained_texts
    )
    assert {doc.shard for doc in result} == set(range(8))
