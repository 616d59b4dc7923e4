"""Jobs that run each operator with production settings on the full tables of an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillwise.llm.decontamination import flag_contaminated
from tillwise.llm.expressions import text_or_empty
from tillwise.llm.line_dedup import dedup_lines
from tillwise.llm.mixing import CorpusMix
from tillwise.llm.quality import evaluate_quality
from tillwise.llm.secret_scan import PATTERNS, scan_secrets
from tillwise.llm.sharding import hilbert_shards
from tillwise.llm.simhash_dedup import simhash_components
from tillwise.llm.substring_dedup import remove_repeats
from tillwise.llm.tables import read_table
from tillwise.llm.toxicity import score_toxicity, train_toxicity
from tillwise.operators.ordering import rank_all
from tillwise.session import materialize

N_SHARDS = 8
SHARD_DIMENSIONS = ("source", "lang", "n_chars")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secret spans and counts per document, treating each document as a repository owned by its source.

    ``spans`` lists all findings as ``kind:start:end``; ``base_sha256`` hashes that list for the known patterns only.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_findings(findings: Column) -> Column:
        return _listed(findings, "kind", "start", "end")

    return scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    ).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_findings(filter_findings("kind", *PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_findings(col("findings")).alias("spans"),
        *(
            size(filter_findings("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
        format_findings(filter_findings("verdict", "live")).alias("live_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it meets the thresholds for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outlying", ",").alias("outlying"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, using a Hilbert curve over source, language and length.

    Shards are balanced by row count, so ``law`` is ``rows``. Adding a shard moves every boundary, so ``grown_shard``
    is null.
    """
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (length(text_bytes).cast("long") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            *SHARD_DIMENSIONS,
        )
    )
    return hilbert_shards(doc_metadata, SHARD_DIMENSIONS, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches as ``item_id:start:end``."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        size("leaks").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        _listed(col("leaks"), "item_id", "start", "end").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    return simhash_components(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from each document and list them as ``line_no:kept_doc_id:kept_line_no``."""
    return dedup_lines(read_table(spark, data_dir, "documents")).withColumns(
        {
            "n_removed": size("removed"),
            "removed": _listed(
                col("removed"), "line_no", "kept_doc_id", "kept_line_no"
            ),
        }
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte ranges that duplicate 50 bytes of an earlier document, and a hash of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _listed(col("spans"), "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix weighted by ``source_weights``."""
    docs = read_table(spark, data_dir, "documents")
    return CorpusMix(docs, source_weights(docs)).usage()


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code-point order, nulls last."""
    ranked = rank_all(docs.select("source").distinct(), [], [asc_nulls_last("source")])
    return ranked.select("source", ((col("rank") - 1) % 3 + 1).alias("weight"))


def _listed(entries: Column, *fields: str) -> Column:
    """Format an array of structs as a string, separating fields with colons and entries with commas."""
    return array_join(
        transform(
            entries, lambda entry: concat_ws(":", *(entry[name] for name in fields))
        ),
        ",",
    )


JOBS = (
    quality_verdicts,
    toxicity_scores,
    secret_findings,
    near_duplicate_groups,
    deduplicated_lines,
    repeated_passages,
    benchmark_leaks,
    source_mix,
    shard_layout,
)
