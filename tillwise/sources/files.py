"""File operations missing from the DataFrame API, built on Hadoop FileSystem so they work on any cluster storage."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, coalesce, count, format_string, lit, xxhash64


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, which other tools can resolve without knowing Hadoop's default filesystem."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex[:8]}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory if it exists. Only use this on paths the caller created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"Could not remove {path}")


def read_first_bytes(spark: SparkSession, path: str, n: int) -> bytes:
    """Return the first ``n`` bytes of a file, or of one data file in a directory; empty bytes if there is no file."""
    if not exists(spark, path):
        return b""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    for row in files_df.select("path").take(1):
        fs, hadoop_path = _get_fs_and_path(spark, row.path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readNBytes(n))
        finally:
            stream.close()
    return b""


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the paths, sizes and modification times of the data files under ``paths`` without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(
        format_string("%d-%016x", count("*"), coalesce(digest, lit(0)))
    ).first()[0]
