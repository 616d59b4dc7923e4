"""Find benchmark items that have leaked into documents.

For every item length, a SimHash is computed for each sliding window of that many words in each document. Item
fingerprints are indexed by four 16-bit blocks. Fingerprints within Hamming distance ``radius`` differ by at most
``radius // 4`` bits in some block, and all such variants are indexed, so no fingerprint within the radius is missed
(multi-index hashing; Norouzi, Punjani and Fleet, 2012). Each candidate is then verified by its exact weighted Jaccard
similarity.

An edited copy can meet the similarity threshold and still fall outside any practical radius. A text that contains one
of an item's rarest shingles is therefore also scanned with an upper bound on each window's similarity, and windows
that could beat the best index match are verified too. Documents are scanned within their partitions, never shuffled.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    make_valid_utf8,
    sort_array,
    struct,
)

from tillwise.llm.arrays import (
    lengths_to_offsets,
    find_segment_indices,
    ranges,
    run_offsets,
    sorted_distinct,
    window_hashes,
)
from tillwise.llm.batches import Batches, text_chunks
from tillwise.llm.characters import Words, split_words
from tillwise.llm.expressions import text_or_empty
from tillwise.llm.rows import drop_rows, row_key
from tillwise.operators.joins import join_lookup
from tillwise.session import materialize

Items = list[tuple[int | None, str]]
# Tuples of (text index, item index, index of the window's first word, similarity upper bound).
Candidates = Iterator[tuple[int, int, int, float]]

_N_BLOCKS = 4
_BLOCK_VALUES = np.arange(2**16)
# Fingerprints use word bigrams, because an edit changes fewer bigrams than longer shingles.
_FINGERPRINT_WORDS = 2
_PREFILTER_BITS = 20
_TEXT_BYTES_PER_CHUNK = 2**18
_MATCH_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "similarity": pa.float64(),
    }
)


class MatchConfig(NamedTuple):
    """Match settings: the index's Hamming ``radius``, the shingle size in words and the similarity ``threshold``."""

    radius: int = 11
    shingle_words: int = 5
    threshold: float = 0.8

    def block_flips(self) -> np.ndarray:
        """Return every XOR mask by which the closest block of two fingerprints within the radius can differ."""
        return _BLOCK_VALUES[
            np.bitwise_count(_BLOCK_VALUES) <= self.radius // _N_BLOCKS
        ]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    index_bytes: int = 2**26,
) -> DataFrame:
    """Return the best window per document and leaked item: ``row_key, doc_id, item_id, start, end, similarity``.

    Positions are code points, end exclusive. Case and punctuation are ignored. A shingle's weight is its length times
    its count, which down-weights runs of short function words. A benchmark whose index would exceed ``index_bytes`` is
    searched in several passes, one shard at a time.

    Null texts are treated as empty, and texts are never truncated. Items shorter than a shingle or two words never
    match. A document shorter than an item is one window, compared with the whole item. Ties go to the earliest window.
    Null ids are preserved, duplicate documents and items count once, other columns are ignored, and an empty input
    returns no rows.
    """
    text = make_valid_utf8(text_or_empty()).alias("text")
    corpus = docs.select(row_key(docs), "doc_id", text)
    schema = f"{corpus.drop('text').schema.toDDL()}, item_id long, start long, end long, similarity double"
    items = benchmark.select("item_id", text).distinct().toLocalIterator()
    results = []
    for shard in _split_items_by_index_size(items, matching, index_bytes):
        shard_bc = docs.sparkSession.sparkContext.broadcast(shard)
        results.append(
            materialize(
                corpus.mapInArrow(
                    partial(_scan_for_leaks, items=shard_bc, matching=matching), schema
                )
            )
        )
        shard_bc.unpersist()
    return reduce(DataFrame.unionByName, results).distinct()


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its ``leaks`` from ``find_leaks`` sorted by item."""
    leaks = sort_array(collect_list(struct(*_MATCH_SCHEMA.names))).alias("leaks")
    leaks_by_row = find_leaks(docs, benchmark, **options).groupBy("row_key").agg(leaks)
    return join_lookup(
        docs.select(row_key(docs), "doc_id"), leaks_by_row, "row_key", "left"
    ).select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows matched by ``find_leaks``, preserving all columns."""
    return drop_rows(docs, find_leaks(docs, benchmark, **options))


def _split_items_by_index_size(
    items: Iterable, matching: MatchConfig, index_bytes: int
) -> Iterator[Items]:
    entry_bytes = 12 * _N_BLOCKS * len(matching.block_flips())
    shard, shard_bytes = [], 0
    for item_id, text in items:
        item_bytes = entry_bytes + 40 * len(text)
        if shard and shard_bytes + item_bytes > index_bytes:
            yield shard
            shard, shard_bytes = [], 0
        shard.append((item_id, text))
        shard_bytes += item_bytes
    yield shard


def _count_simhash_features(n_words: np.ndarray) -> np.ndarray:
    """Count the bigrams that contribute to a window's SimHash, dropping the last one if the count is even.

    An odd count prevents ties and lets windows of two adjacent lengths be fingerprinted in one pass.
    """
    return (n_words - _FINGERPRINT_WORDS) | 1


class WindowFingerprints:
    """SimHashes of all sliding windows over a sequence of words.

    Each bit has a running +1/-1 counter and is set for a window over which that counter increases. The 64 counters are
    stored as bit planes, with plane k holding bit k of every counter, so that one operation updates all of them.
    """

    def __init__(self, word_hashes: np.ndarray, max_features: int):
        decrements = ~window_hashes(word_hashes, _FINGERPRINT_WORDS)
        flips = ~np.zeros_like(decrements)
        self._planes = []
        for _ in range(max_features.bit_length() + 1):
            self._planes.append(
                np.append(np.uint64(0), np.bitwise_xor.accumulate(flips))
            )
            # An increment carries past a 1 bit, and a decrement borrows past a 0 bit.
            flips &= self._planes[-1][:-1] ^ decrements

    def from_votes(self, n_features: int) -> np.ndarray:
        """Fingerprint each window of ``n_features`` bigrams as the sign bits of its start minus end counters."""
        *low_planes, sign = self._planes[: n_features.bit_length() + 1]
        borrow, diff, scratch = np.zeros((3, len(sign[n_features:])), np.uint64)
        for plane in low_planes:
            np.bitwise_xor(plane[:-n_features], plane[n_features:], out=diff)
            diff &= np.bitwise_xor(plane[n_features:], borrow, out=scratch)
            borrow ^= diff
        return borrow ^ sign[:-n_features] ^ sign[n_features:]


class HammingIndex:
    """Finds every indexed fingerprint within the Hamming radius of a query."""

    def __init__(self, fingerprints: np.ndarray, matching: MatchConfig):
        self._fingerprints = fingerprints
        self._radius = matching.radius
        flips = matching.block_flips()
        self._tables = []
        for block in _blocks(fingerprints):
            variants = (block[:, None] ^ flips).astype(np.uint16).ravel()
            order = np.argsort(variants, kind="stable").astype(np.int32)
            offsets = run_offsets(variants[order]).astype(np.int32)
            self._tables.append(
                (variants[order[offsets[:-1]]], offsets, order // len(flips))
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of each pair within the radius, ordered by query."""
        matches = []
        slot_by_value = np.empty(len(_BLOCK_VALUES), np.uint16)
        for block, (values, offsets, entries) in zip(_blocks(queries), self._tables):
            is_indexed = np.zeros(len(_BLOCK_VALUES), bool)
            is_indexed[values], slot_by_value[values] = (
                True,
                _BLOCK_VALUES[: len(values)],
            )
            hits = np.flatnonzero(is_indexed.take(block))
            slots = slot_by_value[block[hits]]
            counts = offsets[1:][slots] - offsets[slots]
            query_ids = np.repeat(hits, counts)
            entry_ids = entries[ranges(offsets[slots], counts)]
            in_radius = (
                np.bitwise_count(queries[query_ids] ^ self._fingerprints[entry_ids])
                <= self._radius
            )
            matches.append(
                query_ids[in_radius] * len(self._fingerprints) + entry_ids[in_radius]
            )
        return np.divmod(
            sorted_distinct(np.concatenate(matches)), len(self._fingerprints)
        )


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T


class _Shingles(NamedTuple):
    """The hash and weight of the shingle that starts at each word."""

    hashes: np.ndarray
    weights: np.ndarray

    def part(self, start: int, end: int) -> "_Shingles":
        return _Shingles(self.hashes[start:end], self.weights[start:end])


def _shingles(words: Words, width: int) -> _Shingles:
    return _Shingles(
        window_hashes(words.hashes, width), _window_sums(words.lengths, width)
    )


def _window_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[width:] - prefix_sums[:-width]


def _similarity_upper_bounds(text: _Shingles, item: _Shingles) -> np.ndarray:
    """Return an upper bound on each window's similarity by counting all repeats of the item's shingles as overlap."""
    width = min(len(text.hashes), len(item.hashes))
    item_weight = item.weights.sum()
    item_hashes = np.sort(item.hashes)
    is_shared = (
        item_hashes.take(np.searchsorted(item_hashes, text.hashes), mode="clip")
        == text.hashes
    )
    intersection = np.minimum(
        _window_sums(text.weights * is_shared, width), item_weight
    )
    return intersection / (
        _window_sums(text.weights, width) + item_weight - intersection
    )


class _PrefixFilter:
    """Indexes enough of each item's rarest shingles that the rest cannot reach the threshold (prefix filtering)."""

    def __init__(
        self,
        words: Words,
        shingles: _Shingles,
        items: np.ndarray,
        matching: MatchConfig,
    ):
        self._width = matching.shingle_words
        counts = np.diff(words.offsets)[items] - self._width + 1
        hashes, weights = (
            column[ranges(words.offsets[items], counts)] for column in shingles
        )
        item_indices = np.repeat(items, counts)
        offsets = lengths_to_offsets(counts)
        _, shingle_ids, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        order = np.lexsort((-weights, frequencies[shingle_ids], item_indices))
        cum_weights = lengths_to_offsets(weights[order])
        start = np.repeat(cum_weights[offsets[:-1]], counts)
        end = np.repeat(cum_weights[offsets[1:]], counts)
        prefix = order[(end - cum_weights[:-1]) / (end - start) >= matching.threshold]
        prefix = prefix[np.argsort(hashes[prefix])]
        self._hashes = hashes[prefix]
        self._owners = item_indices[prefix]
        self._is_listed = np.zeros(2**_PREFILTER_BITS, bool)
        self._is_listed[self._hashes >> 64 - _PREFILTER_BITS] = True

    def search(self, words: Words, shingles: _Shingles) -> Iterator[tuple[int, int]]:
        """Yield the (text index, item index) pairs that share an indexed shingle."""
        hits = np.flatnonzero(
            self._is_listed[(shingles.hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        starts, ends = (
            np.searchsorted(self._hashes, shingles.hashes[hits], side)
            for side in ("left", "right")
        )
        text_indices = find_segment_indices(words.offsets, hits)
        is_match = (starts < ends) & (
            hits + self._width <= words.offsets[text_indices + 1]
        )
        matches = np.unique(
            np.column_stack((text_indices, starts, ends - starts))[is_match], axis=0
        )
        for start, end in pairwise(run_offsets(matches[:, 0])):
            for item_idx in sorted_distinct(
                self._owners[ranges(*matches[start:end, 1:].T)]
            ):
                yield matches[start, 0], item_idx


class _BenchmarkIndex:
    """Search index over benchmark items, with one ``HammingIndex`` per SimHash feature count."""

    def __init__(self, texts: list[str], matching: MatchConfig):
        self._words = split_words(texts)
        self._matching = matching
        self._sizes = np.diff(self._words.offsets)
        eligible_items = np.flatnonzero(
            self._sizes >= max(matching.shingle_words, _FINGERPRINT_WORDS)
        )
        self._shingles = _shingles(self._words, matching.shingle_words)
        self._rare = _PrefixFilter(
            self._words, self._shingles, eligible_items, matching
        )
        feature_counts = _count_simhash_features(self._sizes[eligible_items])
        self._indexes = {}
        for n_features in sorted_distinct(feature_counts).tolist():
            items = eligible_items[feature_counts == n_features]
            word_hashes = self._words.hashes[
                ranges(self._words.offsets[items], self._sizes[items])
            ]
            windows = WindowFingerprints(word_hashes, n_features).from_votes(n_features)
            self._indexes[n_features] = items, HammingIndex(
                windows[lengths_to_offsets(self._sizes[items])[:-1]], matching
            )

    def best_windows(
        self, texts: list[str]
    ) -> dict[tuple[int, int], tuple[int, int, float]]:
        """Return the start, end and similarity of the best matching window, keyed by (text index, item index)."""
        words = split_words(texts)
        text_sizes, best = np.diff(words.offsets), {}
        for text_idx, item_idx, first_word, bound in chain(
            self._close_windows(words), self._promising_windows(words)
        ):
            n_words = min(self._sizes[item_idx], text_sizes[text_idx])
            start = words.starts[first_word]
            best_start, _, best_similarity = best.get((text_idx, item_idx), (0, 0, 0))
            best_score = best_similarity, -best_start
            if (bound, -start) <= best_score or first_word + n_words > words.offsets[
                text_idx + 1
            ]:
                continue
            window_weights = self._shingle_weights(words, first_word, n_words)
            item_weights = self._shingle_weights(
                self._words, self._words.offsets[item_idx], self._sizes[item_idx]
            )
            similarity = (window_weights & item_weights).total() / (
                window_weights | item_weights
            ).total()
            if (
                similarity >= self._matching.threshold
                and (similarity, -start) > best_score
            ):
                last_word = first_word + n_words - 1
                best[text_idx, item_idx] = (
                    start,
                    words.starts[last_word] + words.lengths[last_word],
                    similarity,
                )
        return best

    def _close_windows(self, words: Words) -> Candidates:
        """Yield the windows whose fingerprint is within the Hamming radius of an item's fingerprint."""
        windows = WindowFingerprints(words.hashes, max(self._indexes, default=0))
        for n_features, (items, index) in self._indexes.items():
            first_words, entries = index.search(windows.from_votes(n_features))
            yield from zip(
                find_segment_indices(words.offsets, first_words),
                items[entries],
                first_words,
                repeat(1),
            )

    def _promising_windows(self, words: Words) -> Candidates:
        """Yield all windows that could reach the threshold, regardless of fingerprint, highest upper bound first."""
        width = self._matching.shingle_words
        shingles = _shingles(words, width)
        for text_idx, item_idx in self._rare.search(words, shingles):
            bounds = _similarity_upper_bounds(
                shingles.part(
                    words.offsets[text_idx], words.offsets[text_idx + 1] - width + 1
                ),
                self._shingles.part(
                    self._words.offsets[item_idx],
                    self._words.offsets[item_idx + 1] - width + 1,
                ),
            )
            positions = np.flatnonzero(bounds >= self._matching.threshold)
            for position in positions[np.argsort(-bounds[positions], kind="stable")]:
                yield text_idx, item_idx, words.offsets[text_idx] + position, bounds[
                    position
                ]

    def _shingle_weights(self, words: Words, offset: int, n_words: int) -> Counter:
        hashes, lengths = (
            column[offset : offset + n_words].tolist()
            for column in (words.hashes, words.lengths)
        )
        width = self._matching.shingle_words
        weights = Counter()
        for start in range(n_words - width + 1):
            weights[tuple(hashes[start : start + width])] += sum(
                lengths[start : start + width]
            )
        return weights


def _scan_for_leaks(
    batches: Batches, items: Broadcast, matching: MatchConfig
) -> Batches:
    index = _BenchmarkIndex([text for _, text in items.value], matching)
    for chunk in text_chunks(batches, _TEXT_BYTES_PER_CHUNK):
        if best := index.best_windows(chunk["text"].to_pylist()):
            leaks = chunk.drop_columns("text").take([text_idx for text_idx, _ in best])
            matches = [
                (items.value[item_idx][0], *window)
                for (_, item_idx), window in best.items()
            ]
            for field, values in zip(_MATCH_SCHEMA, zip(*matches)):
                leaks = leaks.append_column(field, pa.array(values, field.type))
            yield leaks
