"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input directory.
``spark-submit corpus_pipeline.py INPUT OUTPUT`` runs all stages and writes the shards.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwise.llm.decontamination import decontaminate
from tillwise.llm.jobs import N_SHARDS, SHARD_DIMENSIONS, source_weights
from tillwise.llm.mixing import CorpusMix
from tillwise.llm.quality import drop_low_quality
from tillwise.llm.sharding import hilbert_shards, write_shards
from tillwise.llm.simhash_dedup import drop_near_duplicates
from tillwise.llm.tables import COLUMNS, read_table
from tillwise.session import build_session, resolve_work_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (e.g. null or empty text) or their language and source thresholds."""
    return drop_low_quality(_select_document_columns(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates, choosing the smallest ID."""
    return drop_near_duplicates(_select_document_columns(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontaminate(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size.

    A document appears once per epoch in which it is sampled, trimmed to the sampled blocks.
    """
    mixed_df = CorpusMix(
        _select_document_columns(docs), source_weights(docs)
    ).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``curve_index``, ``shard`` and ``slot`` columns."""
    return hilbert_shards(_select_document_columns(docs), SHARD_DIMENSIONS, N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result as Parquet to a new shared directory.

    Stages ignore columns outside the ``documents`` schema and return empty output for empty input. See each stage's
    operator for how it handles nulls, ties and duplicate rows.
    """
    work_dir = resolve_work_dir(spark, None)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS["documents"])


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.input), args.output)
