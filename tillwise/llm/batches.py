"""Rebatch a task's Arrow input, and pack small records for a shuffle."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import lengths_to_offsets, run_offsets

Batches = Iterator[pa.RecordBatch]


def text_chunks(batches: Iterable[pa.RecordBatch], n_bytes: int = 2**16) -> Batches:
    """Yield slices of about ``n_bytes`` of non-null ``text`` so arrays fit the CPU cache. Texts are never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + 1
        )[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // n_bytes)):
            yield batch.slice(start, end - start)


def coalesce_batches(batches: Iterable[pa.RecordBatch], n_rows: int) -> Batches:
    """Concatenate consecutive batches until they reach ``n_rows`` rows. The last batch may be smaller."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            yield pa.concat_batches(buffered)
            buffered, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_batches(buffered)


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by a numeric ``key`` so that no group spans batches. The caller must bound group sizes."""
    last_group = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*last_group, batch])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        last_group = [combined.slice(last_group_start)]
    yield from last_group


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null binary values, and their offsets."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_records(targets: np.ndarray, records: np.ndarray, **labels) -> pa.RecordBatch:
    """Pack ``records`` into one binary value per ``target`` row, adding a constant column for each label.

    This amortizes Spark's per-row time and space overhead, which dominates for records of a few bytes.
    """
    order = np.argsort(targets, kind="stable")
    offsets = run_offsets(targets[order])
    buffers = [
        None,
        pa.py_buffer(offsets * records.itemsize),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    n_rows = len(offsets) - 1
    return pa.record_batch(
        {
            "target": targets[order[offsets[:-1]]].astype(np.int64),
            "records": pa.Array.from_buffers(pa.large_binary(), n_rows, buffers).cast(
                pa.binary()
            ),
            **{name: pa.repeat(value, n_rows) for name, value in labels.items()},
        }
    )


def unpack_records(
    rows: pa.RecordBatch | pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked records and the record count of each packed row."""
    data, offsets = get_binary_buffers(pa.table(rows)["records"].combine_chunks())
    return data.view(dtype), np.diff(offsets) // dtype.itemsize


def encode_hash_partitions(hashes: np.ndarray, n_shares: int) -> np.ndarray:
    """Reduce the upper 32 bits of each hash to a partition ID, so that only the lower 32 need to be shuffled."""
    return ((hashes >> 32) % n_shares << 32 | hashes & 0xFFFFFFFF).view(np.int64)
