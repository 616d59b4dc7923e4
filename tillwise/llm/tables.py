"""Corpus tables, each stored as ``NAME.parquet`` in a single input directory."""

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting only the columns listed in ``COLUMNS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*COLUMNS[name])
