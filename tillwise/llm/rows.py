"""Helpers for computing results on a narrow projection and joining them back to the full rows.

The join key is a hash of all columns, so null or duplicate ids cannot cause join fan-out or attach one row's result
to another. Rows that are equal in every column share a key and are interchangeable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.session import materialize


def row_key(df: DataFrame) -> Column:
    """Return a 128-bit hash of all columns, aliased as ``row_key``."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = col("`" + name.replace("`", "``") + "`")
        # Spark's hash functions skip nulls and do not support maps or variants.
        hash_inputs += [
            column.isNull(),
            column.cast("string") if "map<" in dtype or "variant" in dtype else column,
        ]
    hashes = (xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    return struct(*hashes).alias("row_key")


def with_row_number(checkpointed_df: DataFrame) -> DataFrame:
    """Add a unique ``row_no``. The input must be checkpointed so that row order and ids are stable across task retries."""
    return checkpointed_df.withColumn("row_no", monotonically_increasing_id())


def _with_row_key(df: DataFrame) -> DataFrame:
    return df.select(row_key(df), struct("*").alias("row"))


def drop_rows(df: DataFrame, rows_to_drop: DataFrame) -> DataFrame:
    """Drop the rows whose ``row_key`` is in ``rows_to_drop``. Shuffles ``df`` only if there are too many keys to broadcast."""
    keys = broadcast_if_small(materialize(rows_to_drop.select("row_key").distinct()))
    return join_lookup(_with_row_key(df), keys, "row_key", "left_anti").select("row.*")


def fetch_rows(df: DataFrame, results: DataFrame) -> DataFrame:
    """Join each row of ``results`` to one row of ``df`` on ``row_key``. Result columns replace any of the same name."""
    result_cols = [name for name in results.columns if name != "row_key"]
    distinct_rows = _with_row_key(df).dropDuplicates(["row_key"])
    passthrough_cols = [
        col("row")[name].alias(name) for name in df.drop(*result_cols).columns
    ]
    return join_lookup(results, distinct_rows, "row_key").select(
        *passthrough_cols, *result_cols
    )
