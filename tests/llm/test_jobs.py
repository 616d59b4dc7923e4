import zlib
from collections import Counter

import pytest

from tests.llm.corpus import documents, edge_case_rows
from tests.shop import make_df
from tillwise.llm import jobs


def write_corpus(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, [], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.mark.parametrize("job", jobs.JOBS)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_shard_layout_covers_every_row(spark, tmp_path):
    layout = jobs.shard_layout(
        spark, write_corpus(spark, tmp_path, edge_case_rows())
    ).collect()
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in edge_case_rows()
    ]
    assert Counter(doc[:4] for doc in layout) == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in encoded_docs
    )
    assert sorted(Counter(doc.shard for doc in layout).values()) == [1] * 4 + [2] * 4
