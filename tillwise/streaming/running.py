"""Helpers for reading streams and starting streaming queries."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import is_csv, resolve_table_path

# Takes a micro-batch and its label. A batch that is replayed after a restart has the same rows and the same label.
BatchHandler = Callable[[DataFrame, str], None]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 2000
) -> DataFrame:
    """Read an input table's Parquet files as a stream, using the declared schema."""
    if is_csv(spark, path := resolve_table_path(spark, data_dir, name)):
        raise ValueError(f"Only Parquet can be streamed, not {path}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # Spark can stream a single file only through a glob pattern, which also works for a directory.
    parent_dir, separator, basename = re.sub(
        r"[][{}*?,\\]", r"\\\g<0>", path
    ).rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{basename}}}")


def start(
    writer: DataStreamWriter, base_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint under ``base_dir``.

    The query triggers every ``interval``, such as '10 minutes'. Without one, it processes the available data and stops.
    """
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{base_dir}/progress").start()


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, base_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handler``. See ``start``."""
    return start(
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: handler(batch, f"batch-{batch_id}")
        ),
        base_dir,
        interval,
    )
