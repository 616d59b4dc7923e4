"""Checkpoints for steps whose shuffles are about as large as the corpus."""

from pyspark.sql import DataFrame

from tillwise.session import materialize


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    materialized = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return materialized
