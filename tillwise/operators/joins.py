"""Skew-tolerant equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

# A few tens of megabytes for the narrow tables this threshold applies to.
MAX_BROADCAST_ROWS = 500_000

_MORE_THAN_ANY_TABLE_HAS = 2**24


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts the lookup table if it is small, and otherwise splits skewed partitions across several tasks.
    It silently skips this skew optimization if the table is already partitioned by the join key, as an aggregate of
    ``rows`` is, or if a later step could reuse the join's partitioning. Both partitionings are therefore cleared.
    """
    join_keys = keys if isinstance(keys, str) else list(keys)
    return _clear_output_partitioning(
        rows.join(_clear_output_partitioning(table), join_keys, how)
    )


def _clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without merging partitions or moving rows."""
    return df.coalesce(_MORE_THAN_ANY_TABLE_HAS)


def broadcast_if_small(table: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table of a few fixed-width columns if its row count is small.

    Rows are counted unless ``n_rows`` is given. Spark estimates a checkpoint's size from its source tables, so without
    the hint it would shuffle the other side of the join before learning the actual size.
    """
    n_rows = table.count() if n_rows is None else n_rows
    return broadcast(table) if n_rows <= MAX_BROADCAST_ROWS else table


def build_surrogate_key(keys: DataFrame) -> Column:
    """Return a unique, non-null surrogate key expression for a materialized table of distinct keys.

    Uses a 64-bit hash, falling back to a struct of the key columns if there is a hash collision.
    """
    key_hash = xxhash64(*keys.columns)
    return (
        key_hash
        if keys.groupBy(key_hash).count().filter(col("count") > 1).isEmpty()
        else struct(*keys.columns)
    )


def filter_new_rows(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose unique key is not in ``existing_df``.

    The scan of ``existing_df`` is limited to the range of the first key column in ``rows``. If that column increases
    over time, like a record number or a date, Parquet statistics let the scan skip the remaining data.
    """
    min_key, max_key = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
    in_range_df = existing_df.filter(col(keys[0]).between(lit(min_key), lit(max_key)))
    return rows.join(in_range_df, list(keys), "left_anti").select(rows.columns)
