"""Read and write CSV files with a header row, enforcing a declared schema on read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from tillwise.functions.parsing import NULL_TOKENS, null_if_token, try_parse
from tillwise.functions.values import fail_if_null
from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.operators.ordering import with_running_totals
from tillwise.session import materialize

# RFC 4180: a quote is escaped by doubling it, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool = False,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read a CSV file or directory and cast its columns to ``schema``.

    Columns are matched by header name, ignoring order and case; extra columns are dropped. If ``seq`` is in the schema
    but not the files, rows are numbered from 0 in file order. A malformed record, an unparseable value or a missing
    required value fails the job that reads it. ``tables.read_table`` persists the result so it is parsed only once.

    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, multiLine=multi_line, mode="FAILFAST", enforceSchema=False
    )
    raw_columns = {name.lower(): raw_df[f"`{name}`"] for name in raw_df.columns}
    missing_columns = [name for name in schema.names if name.lower() not in raw_columns]
    if missing_columns not in ([], ["seq"]):
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    columns = [
        _cast_field(raw_columns[field.name.lower()], field, null_tokens)
        for field in schema
        if field.name not in missing_columns
    ]
    if not missing_columns:
        return raw_df.select(columns)
    return _add_seq_in_file_order(raw_df, columns).select(schema.names)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Sort order is preserved across files in filename order."""
    df.write.options(**_CSV_OPTIONS).csv(path, emptyValue="")


def _cast_field(text: Column, field: StructField, null_tokens: Sequence[str]) -> Column:
    nullable_text = null_if_token(text, null_tokens)
    # DataFrame libraries export integer columns that contain nulls as floats (1.0, 2.0, ...).
    normalized = (
        regexp_replace(nullable_text, r"\.0+\z", "")
        if isinstance(field.dataType, IntegralType)
        else nullable_text
    )
    value = fail_if_null(try_parse(normalized, field.dataType), text, field.name)
    return (when(nullable_text.isNotNull(), value) if field.nullable else value).alias(
        field.name
    )


def _add_seq_in_file_order(raw_df: DataFrame, columns: list[Column]) -> DataFrame:
    """Add a zero-based ``seq`` in file order. Row ids are consecutive within a block, so only blocks need sorting."""
    block_keys = ["_file", "_block_start"]
    indexed_df = materialize(
        raw_df.select(
            *columns,
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_block_start"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    blocks_df = indexed_df.groupBy(block_keys).agg(
        count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    offsets_df = with_running_totals(
        blocks_df, [], block_keys, {"_rows_so_far": "_rows"}
    ).select(*block_keys, (col("_rows_so_far") - 1 - col("_last_id")).alias("_shift"))
    joined_df = join_lookup(
        indexed_df, broadcast_if_small(materialize(offsets_df)), block_keys
    )
    return joined_df.withColumn("seq", col("_id") + col("_shift"))
