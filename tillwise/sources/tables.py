"""Readers for the input tables. Each table is Parquet or CSV, stored as a single file or a directory of files.

Tables are read from ``NAME.parquet`` or ``NAME.csv`` in the input directory, unless a session config overrides the path.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import get_shared_dir
from tillwise.sources import files
from tillwise.sources.csv_files import read_csv_table
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.store import Table

PATH_SETTING = "spark.tillwise.table.{}.path"

# Set to 'true' to allow line breaks in quoted CSV fields. This limits parallelism to one task per file.
MULTI_LINE_SETTING = "spark.tillwise.table.{}.multiLine"

_PARQUET_MAGIC = b"PAR1"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's path, preferring Parquet if the directory contains both formats."""
    if configured_path := spark.conf.get(PATH_SETTING.format(name), None):
        return configured_path.rstrip("/")
    for extension in ("parquet", "csv"):
        path = f"{data_dir}/{name}.{extension}"
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the table is CSV (possibly compressed), checking its extension and then its magic bytes."""
    if extension_match := re.search(r"\.(parquet|csv(\.(gz|bz2|zst))?)$", path.lower()):
        return extension_match[1] != "parquet"
    return files.read_first_bytes(spark, path, len(_PARQUET_MAGIC)) not in (
        _PARQUET_MAGIC,
        b"",
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema.

    CSV is validated and converted to Parquet once per version of the source files. The copy is cached in the shared
    directory, so later jobs can reuse it with column pruning and predicate pushdown.
    """
    path = resolve_table_path(spark, data_dir, name)
    if not is_csv(spark, path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    multi_line = (
        spark.conf.get(MULTI_LINE_SETTING.format(name), "false").lower() == "true"
    )
    cache_key = f"{name}-{files.fingerprint(spark, path)}-{'records' if multi_line else 'lines'}"
    parquet_cache = Table(
        spark, f"{get_shared_dir(spark)}/tillwise/converted/{cache_key}"
    )
    if not parquet_cache.exists():
        parquet_cache.replace(read_csv_table(spark, path, SCHEMAS[name], multi_line))
    return parquet_cache.read()
