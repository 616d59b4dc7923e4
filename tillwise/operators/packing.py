"""Compact binary encoding of arrays, avoiding the time and space overhead of one Spark row per number."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode(numbers: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so that near-constant bytes take almost no space."""
    numbers = np.ascontiguousarray(numbers, "<i8")
    byte_width = (int(numbers.view("<u8").max(initial=1)).bit_length() + 7) // 8
    planes = numbers.view(np.uint8).reshape(-1, 8).T[:byte_width]
    frames = (pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes)
    return b"".join([np.array([len(numbers), byte_width], "<u4").tobytes(), *frames])


def decode(packed: bytes) -> np.ndarray:
    """Decode the output of ``encode`` into an array of 64-bit integers."""
    count, byte_width = np.frombuffer(packed, "<u4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(packed[8:], count * byte_width, "zstd"), np.uint8
    )
    numbers = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(byte_width, count)):
        numbers[:, byte_index] = plane
    return numbers.view("<i8").ravel()


def iter_packed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, copying them out of their batch one at a time because their values are large."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def hash_partition_ids(ids: np.ndarray, n_partitions: int) -> np.ndarray:
    """Hash each id to a partition, distributing them evenly regardless of patterns in the ids."""
    hashes = ids.astype(np.uint64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(multiplier)
    return (hashes >> np.uint64(32)).astype(np.int64) % n_partitions


def split_by_partition(
    partition_ids: np.ndarray, n_partitions: int, columns: Sequence[np.ndarray]
) -> list[tuple[np.ndarray, ...]]:
    """Split the columns into one tuple of arrays per partition, indexed from 0 and preserving row order."""
    sort_indices = np.argsort(
        partition_ids.astype(np.min_scalar_type(n_partitions)), kind="stable"
    )
    boundaries = np.cumsum(np.bincount(partition_ids, minlength=n_partitions))[:-1]
    return list(
        zip(*(np.split(column[sort_indices], boundaries) for column in columns))
    )
