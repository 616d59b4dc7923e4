"""Helpers for combining small results into a single report DataFrame."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Apply ``union_all`` with a leading column that names each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Evaluate structs of aggregates in one pass and return one row per struct, even if ``df`` is empty."""
    return df.agg(array(*agg_structs).alias("rows")).select(inline("rows"))
