"""Exact substring deduplication: use suffix arrays to remove passages that also occur in an earlier document.

A single suffix array over the corpus would need one distributed pass per byte of the longest document. Instead, the
corpus is partitioned into many collections of short pieces so that identical windows are always co-located:

1. A window's anchor (minimizer) is the smallest hash among its substrings of about half its length, so identical
   windows have the same anchor. Consecutive windows with the same anchor form a piece.
2. Anchors are counted. A piece whose anchor occurs only once cannot contain a duplicate and is filtered out.
3. The remaining pieces are partitioned into collections by anchor. Very common anchors would cause skew, so each block
   first deduplicates their pieces, keeping the earliest, then splits these into windows partitioned by window hash.
4. Each collection's distinct pieces are indexed column by column (see ``bwt``). Adjacent suffixes that share a
   window-length prefix give all occurrences of that window, and those outside its earliest document are removed.

Hashes are used only to route pieces; every removal is based on an exact byte match.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, when, xxhash64

from tillwise.llm.arrays import (
    mix64,
    find_segment_indices,
    ranges,
    run_offsets,
    window_hashes,
)
from tillwise.llm.batches import (
    Batches,
    get_binary_buffers,
    encode_hash_partitions,
    pack_records,
    text_chunks,
    unpack_records,
)
from tillwise.llm.bwt import CollectionIndex, scratch_folder
from tillwise.llm.checkpoints import materialize_and_free_shuffles
from tillwise.llm.expressions import integer_divide, text_or_empty
from tillwise.llm.rows import with_row_number
from tillwise.operators.reshaping import union_all
from tillwise.session import materialize, get_shared_dir, choose_num_partitions
from tillwise.sources import files

_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u4"), ("count", "<u2")])
_REPEATED_ANCHOR_DTYPE = np.dtype([("anchor", "<i8"), ("is_common", "?")])
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("end", "<u4")])
_PACKED_SCHEMA = "target long, records binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_MAX_DOC_ID = 2**63 - 1
_PIECES_PER_BATCH = 2**14


class _Layout(NamedTuple):
    window: int
    n_shares: int
    common_anchor: int

    @property
    def anchor_bytes(self) -> int:
        return max(self.window // 2 - 1, 1)

    @property
    def windows_per_piece(self) -> int:
        return self.window - self.anchor_bytes + 1

    @property
    def crowded_collection(self) -> int:
        """Piece count above which a collection is deduplicated incrementally, keeping the earliest document's copies."""
        return 16 * self.common_anchor

    @property
    def piece(self) -> np.dtype:
        """Record dtype for a piece: its zero-padded bytes, length and source location."""
        bytes_field = ("bytes", "u1", (self.window + self.windows_per_piece - 1,))
        return np.dtype(
            [
                bytes_field,
                ("length", "<u2"),
                ("doc_id", "<i8"),
                ("block", "<i8"),
                ("start", "<u4"),
            ]
        )


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = 2**22,
    common_anchor: int = 20_000,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns each row's ``doc_id``, the ``n_bytes`` of its UTF-8 text, the maximal removed ``spans`` (end exclusive) and
    the ``kept`` bytes, which may begin or end inside a multi-byte character. Matches are found in the original input
    and never cross document boundaries. ``block_bytes`` and ``common_anchor`` control task size and do not affect the
    result. Index files are written to ``scratch_dir`` (default: the shared directory), which PyArrow must be able to
    open from the executors.

    Null text is treated as empty, texts are not truncated, and repeats within a document are preserved. Null ids sort
    last. Rows with the same id, including duplicate rows, each get a result and are not deduplicated against each
    other. Other columns are ignored, and empty input produces empty output.
    """
    scratch_path = files.qualify_path(
        docs.sparkSession, scratch_dir or get_shared_dir(docs.sparkSession)
    )
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    serialized = materialize(
        texts.mapInArrow(
            partial(_serialize_blocks, n_bytes=block_bytes), "n_bytes long, rows binary"
        )
    )
    n_bytes = serialized.agg(F.sum("n_bytes")).first()[0] or 1
    layout = _Layout(
        window,
        math.ceil(n_bytes / block_bytes),
        min(common_anchor, np.iinfo(_ANCHOR_COUNT_DTYPE["count"]).max),
    )
    blocks = with_row_number(serialized).select(col("row_no").alias("block"), "rows")

    def find_repeated(anchor_counts: pa.Table) -> pa.Table:
        return pa.table(_find_repeated_anchors(anchor_counts, layout))

    anchor_counts = blocks.mapInArrow(
        partial(_count_anchors, layout=layout), f"{_PACKED_SCHEMA}, block long"
    )
    repeated_anchors = materialize_and_free_shuffles(
        anchor_counts.groupBy("target").applyInArrow(
            find_repeated, f"{_PACKED_SCHEMA}, share long"
        )
    )

    # Pieces overlap, so their total size can exceed that of a repetitive corpus. Shuffle them in roughly corpus-sized passes.
    n_pieces = (
        repeated_anchors.agg(F.sum(length("records"))).first()[0] or 1
    ) / _REPEATED_ANCHOR_DTYPE.itemsize
    n_passes = min(
        math.ceil(n_pieces * layout.piece.itemsize / n_bytes), layout.n_shares
    )
    pass_id = integer_divide(col("share") * n_passes, layout.n_shares)
    spans = union_all(
        _find_spans(blocks, repeated_anchors.filter(pass_id == i), layout, scratch_path)
        for i in range(n_passes)
    )
    return (
        blocks.groupBy("block")
        .cogroup(spans.groupBy("target"))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _find_spans(
    blocks: DataFrame, repeated_anchors: DataFrame, layout: _Layout, scratch_dir: str
) -> DataFrame:
    """Find duplicate spans in the pieces with the given anchors, packed by source block."""

    def pack_block_pieces(block: pa.Table, block_anchors: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_pack_pieces(block, block_anchors, layout))

    def search_collection(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _find_collection_spans(batches, layout, scratch_dir)

    pieces = (
        blocks.groupBy("block")
        .cogroup(repeated_anchors.groupBy("target"))
        .applyInArrow(pack_block_pieces, f"{_PACKED_SCHEMA}, settled boolean")
    )
    # Partition by id: collections are few and large, so hash partitioning would give some tasks several times the load.
    collection_id = when(
        col("settled"), pmod(xxhash64("target"), lit(layout.n_shares))
    ).otherwise(col("target"))
    partitioned = pieces.withColumn("share", collection_id.cast("int")).repartitionById(
        choose_num_partitions(pieces, layout.n_shares), "share"
    )
    return materialize_and_free_shuffles(
        partitioned.groupBy("share", "settled").applyInArrow(
            search_collection, _PACKED_SCHEMA
        )
    )


def _serialize_blocks(batches: Batches, n_bytes: int) -> Batches:
    """Serialize blocks of whole documents as compressed Arrow streams. Block size is unaffected by key skew."""
    for chunk in text_chunks(batches, n_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as stream:
            stream.write(chunk)
        yield pa.record_batch(
            {"n_bytes": [chunk.nbytes], "rows": [sink.getvalue().to_pybytes()]}
        )


def _deserialize_block(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_py()).read_next_batch()


def _locate_pieces(docs: pa.RecordBatch, layout: _Layout) -> tuple[np.ndarray, ...]:
    """Return each piece's byte offset within the block, its length and its anchor."""
    chunk_results, chunk_offset = [], 0
    for chunk in text_chunks([docs]):
        data, offsets = get_binary_buffers(chunk["text"])
        anchors = _sliding_minima(
            window_hashes(data, layout.anchor_bytes), layout.windows_per_piece
        )
        boundaries = np.sort(
            np.append(run_offsets(anchors), offsets[offsets < len(anchors)]),
            kind="stable",
        )
        starts = boundaries[:-1]
        ends = np.minimum(
            boundaries[1:],
            offsets[find_segment_indices(offsets, starts) + 1] - layout.window + 1,
        )
        # A run of equal anchors yields multiple pieces only in periodic text, and none if all its windows cross documents.
        n_pieces = np.maximum(-((starts - ends) // layout.windows_per_piece), 0)
        starts = (
            np.repeat(starts, n_pieces) + ranges(0, n_pieces) * layout.windows_per_piece
        )
        n_windows = np.minimum(
            np.repeat(ends, n_pieces) - starts, layout.windows_per_piece
        )
        chunk_results.append(
            (
                chunk_offset + starts,
                n_windows + layout.window - 1,
                encode_hash_partitions(mix64(anchors[starts]), layout.n_shares),
            )
        )
        chunk_offset += len(data)
    return tuple(map(np.concatenate, zip(*chunk_results)))


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _count_anchors(batches: Batches, layout: _Layout) -> Batches:
    for batch in batches:
        for block, rows in zip(batch["block"], batch["rows"]):
            anchors, counts = np.unique(
                _locate_pieces(_deserialize_block(rows), layout)[2], return_counts=True
            )
            anchor_counts = np.rec.fromarrays(
                [anchors, np.minimum(counts, layout.common_anchor)],
                dtype=_ANCHOR_COUNT_DTYPE,
            )
            yield pack_records(anchors >> 32, anchor_counts, block=block)


def _find_repeated_anchors(packed: pa.Table, layout: _Layout) -> pa.RecordBatch:
    """Return this hash partition's anchors that occur more than once, packed by block, flagging the very common ones."""
    anchor_counts, n_per_block = unpack_records(packed, _ANCHOR_COUNT_DTYPE)
    _, group_ids = np.unique(anchor_counts["anchor"], return_inverse=True)
    totals = np.bincount(group_ids, anchor_counts["count"])[group_ids]
    repeated = np.flatnonzero(totals > 1)
    anchors = packed["target"][0].as_py() << 32 | anchor_counts["anchor"][
        repeated
    ].astype(np.int64)
    records = np.rec.fromarrays(
        [anchors, totals[repeated] >= layout.common_anchor],
        dtype=_REPEATED_ANCHOR_DTYPE,
    )
    return pack_records(
        np.repeat(packed["block"].to_numpy(), n_per_block)[repeated],
        records,
        share=packed["target"][0],
    )


def _pack_pieces(block: pa.Table, packed_anchors: pa.Table, layout: _Layout) -> Batches:
    """Pack a block's pieces by target collection.

    Pieces with very common anchors are deduplicated within the block first, and their duplicates are emitted as
    ``settled`` spans, which need no further matching.
    """
    docs = _deserialize_block(block["rows"][0])
    data, offsets = get_binary_buffers(docs["text"])
    repeated_anchors, _ = unpack_records(packed_anchors, _REPEATED_ANCHOR_DTYPE)
    starts, lengths, anchors = _locate_pieces(docs, layout)
    is_repeated = _is_in(anchors, repeated_anchors["anchor"])
    starts, lengths, anchors = (
        starts[is_repeated],
        lengths[is_repeated],
        anchors[is_repeated],
    )
    columns = np.arange(layout.piece["bytes"].shape[0])
    byte_slices = sliding_window_view(
        np.append(data, np.zeros(len(columns), np.uint8)), len(columns)
    )
    doc_ids = docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()

    def extract_pieces(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        pieces = np.empty(len(starts), layout.piece)
        pieces["bytes"] = byte_slices[starts] * (columns < lengths[:, None])
        pieces["length"], pieces["start"], pieces["block"] = (
            lengths,
            starts,
            block["block"][0].as_py(),
        )
        pieces["doc_id"] = doc_ids[find_segment_indices(offsets, starts)]
        return pieces

    is_common = _is_in(
        anchors, repeated_anchors["anchor"][repeated_anchors["is_common"]]
    )
    yield pack_records(
        anchors[~is_common] >> 32,
        extract_pieces(starts[~is_common], lengths[~is_common]),
        settled=False,
    )

    common_pieces, duplicates = _split_earliest_and_duplicates(
        extract_pieces(starts[is_common], lengths[is_common])
    )
    yield _pack_pieces_as_spans(duplicates, settled=True)
    for batch_start in range(0, len(common_pieces), _PIECES_PER_BATCH):
        piece_batch = common_pieces[batch_start : batch_start + _PIECES_PER_BATCH]
        window_starts = ranges(
            piece_batch["start"], piece_batch["length"] - (layout.window - 1)
        )
        windows, duplicates = _split_earliest_and_duplicates(
            extract_pieces(window_starts, np.full(len(window_starts), layout.window))
        )
        yield _pack_pieces_as_spans(duplicates, settled=True)
        yield pack_records(
            mix64(windows["bytes"] @ mix64(columns + 1)) % layout.n_shares,
            windows,
            settled=False,
        )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _group_identical_pieces(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group pieces by content, returning each piece's group id and each group's smallest ``doc_id``."""
    content = np.ascontiguousarray(
        pieces[:, None].view(np.uint8)[:, : pieces.dtype.fields["doc_id"][1]]
    )
    values = pa.Array.from_buffers(
        pa.binary(content.shape[1]), len(pieces), [None, pa.py_buffer(content.ravel())]
    )
    group_ids = values.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(pieces), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, group_ids, np.ascontiguousarray(pieces["doc_id"]))
    return group_ids, min_doc_ids


def _split_earliest_and_duplicates(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    group_ids, min_doc_ids = _group_identical_pieces(pieces)
    is_duplicate = pieces["doc_id"] > min_doc_ids[group_ids]
    return pieces[~is_duplicate], pieces[is_duplicate]


def _pack_pieces_as_spans(pieces: np.ndarray, **labels) -> pa.RecordBatch:
    return _pack_spans(
        pieces["block"], pieces["start"], pieces["start"] + pieces["length"], **labels
    )


def _pack_spans(
    blocks: np.ndarray, starts: np.ndarray, ends: np.ndarray, **labels
) -> pa.RecordBatch:
    """Pack spans by block, merging any span that overlaps and extends the previous one."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (
        (blocks[1:] != blocks[:-1])
        | (starts[1:] < starts[:-1])
        | (starts[1:] >= ends[:-1])
    )
    is_boundary[1:-1] |= ends[1:] < ends[:-1]
    merged_spans = np.rec.fromarrays(
        [starts[is_boundary[:-1]], ends[is_boundary[1:]]], dtype=_SPAN_DTYPE
    )
    return pack_records(blocks[is_boundary[:-1]], merged_spans, **labels)


def _find_collection_spans(
    batches: Batches, layout: _Layout, scratch_dir: str
) -> Batches:
    """Find duplicate spans in one collection's pieces. Spans marked ``settled`` pass through unchanged."""
    pieces = np.empty(0, layout.piece)
    for batch in batches:
        if batch["settled"][0].as_py():
            yield batch.select(["target", "records"])
        else:
            pieces = np.concatenate((pieces, unpack_records(batch, layout.piece)[0]))
        if len(pieces) > layout.crowded_collection:
            pieces, duplicates = _split_earliest_and_duplicates(pieces)
            yield _pack_pieces_as_spans(duplicates)
    if not len(pieces):
        return
    group_ids, doc_ids = _group_identical_pieces(pieces)
    min_doc_ids = _earliest_doc_per_window(
        pieces.take(np.unique(group_ids, return_index=True)[1]),
        doc_ids,
        layout,
        scratch_dir,
    )
    for batch_start in range(0, len(pieces), _PIECES_PER_BATCH):
        piece_batch = pieces[batch_start : batch_start + _PIECES_PER_BATCH]
        piece_indices, window_offsets = np.nonzero(
            piece_batch["doc_id"][:, None]
            > min_doc_ids[group_ids[batch_start : batch_start + _PIECES_PER_BATCH]]
        )
        starts = piece_batch["start"][piece_indices] + window_offsets
        yield _pack_spans(
            piece_batch["block"][piece_indices], starts, starts + layout.window
        )


def _earliest_doc_per_window(
    pieces: np.ndarray, doc_ids: np.ndarray, layout: _Layout, scratch_dir: str
) -> np.ndarray:
    """Return the smallest ``doc_id`` containing each window, indexed by distinct piece (row) and window offset (column)."""
    with scratch_folder(scratch_dir) as index_dir:
        columns = np.asfortranarray(pieces["bytes"])
        suffixes = CollectionIndex(
            columns, pieces["length"].astype(np.int64), layout.window, index_dir
        ).long_suffixes()
    is_run_start = suffixes.common < layout.window
    run_min_doc_ids = np.minimum.reduceat(
        doc_ids[suffixes.string], np.flatnonzero(is_run_start)
    )
    min_doc_ids = np.full((len(pieces), layout.windows_per_piece), _MAX_DOC_ID)
    min_doc_ids[suffixes.string, suffixes.start] = run_min_doc_ids[
        is_run_start.cumsum() - 1
    ]
    return min_doc_ids


def _remove_spans(block: pa.Table, packed_spans: pa.Table) -> pa.Table:
    docs = _deserialize_block(block["rows"][0])
    data, offsets = get_binary_buffers(docs["text"])
    spans, _ = unpack_records(packed_spans, _SPAN_DTYPE)
    # Sorting starts and ends independently preserves byte coverage. A merged span stops where the next start exceeds its end.
    starts, ends = (
        np.sort(spans[field]).astype(np.int64) for field in _SPAN_DTYPE.names
    )
    doc_indices = find_segment_indices(offsets, starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    doc_indices = doc_indices[is_boundary[:-1]]
    keep_mask = np.ones(len(data), bool)
    keep_mask[ranges(starts, ends - starts)] = False
    deduplicated_texts = [
        data[start:end][keep_mask[start:end]].tobytes()
        for start, end in pairwise(offsets)
    ]
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], _SPAN_DTYPE.names
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(doc_indices, np.arange(len(offsets))), merged_spans
            ),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
    )
