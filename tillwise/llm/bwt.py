"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

The method is that of Bauer, Cox and Rosone (2013), extended to LCP arrays by Cox, Garofalo, Rosone and Sciortino
(2016). A file holds one row per suffix in sorted order: the symbol preceding the suffix, and its LCP with the previous
row. Each step extends every string's longest suffix by one symbol. The extended suffix's position follows from that
symbol's rank at the row of the unextended suffix (LF mapping), and its LCP from the minimum LCP since the symbol last
occurred. Suffixes are therefore never compared directly, and each step reads one file and writes the next
sequentially, a page at a time.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from tillwise.llm.arrays import lengths_to_offsets

_N_SYMBOLS = 256
_SYMBOL_BITS = 8


class Suffixes(NamedTuple):
    """Sorted suffixes, each with its LCP with the previous row of the full suffix array."""

    string: np.ndarray
    start: np.ndarray
    common: np.ndarray


@contextmanager
def scratch_folder(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory for one task attempt under a path or URI, and delete it on exit."""
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", parent))
    temp_dir = f"{path}/bwt-{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        yield fs.SubTreeFileSystem(temp_dir, filesystem)
    finally:
        filesystem.delete_dir(temp_dir)


class CollectionIndex:
    """BWT and LCP index of the byte strings ``strings[i, :lengths[i]]``, stored in files under ``folder``.

    LCP values are capped at ``depth``. Equal suffixes are ordered by descending string length.
    """

    def __init__(
        self,
        strings: np.ndarray,
        lengths: np.ndarray,
        depth: int,
        folder: fs.FileSystem,
        page_rows: int = 2**17,
    ):
        self._depth = depth
        self._folder = folder
        self._page_rows = page_rows
        self._row_type = np.min_scalar_type(depth << _SYMBOL_BITS)
        self._n_rows = self._n_steps = 0
        self._folder.open_output_stream(self._file()).close()
        self._long_rows, self._long_strings, self._long_starts = np.empty(
            (3, 0), np.int64
        )

        longest_first = np.argsort(-lengths, kind="stable")
        string_ids = np.empty(0, np.int64)
        extension = _Extension(depth)
        for start in range(lengths.max(initial=0), -1, -1):
            # Strings that end at this column start with their empty suffix, which sorts before all longer ones.
            n_prev_active = len(string_ids)
            n_active = np.count_nonzero(lengths >= start)
            changed_rows, lcp, is_new = extension.rows(first=n_active)
            new_rows = np.concatenate(
                (np.arange(n_prev_active, n_active), changed_rows[is_new])
            )
            string_ids = np.concatenate(
                (longest_first[n_prev_active:n_active], string_ids)
            )
            symbols = (
                strings[:, start - 1][string_ids]
                if start
                else np.zeros(n_active, np.uint8)
            )
            extension = self._insert(new_rows, symbols, changed_rows, lcp)
            self._follow_long_suffixes(
                new_rows, string_ids, start, lengths[string_ids] - start >= depth
            )
            string_ids = string_ids[np.argsort(symbols, kind="stable")]

    def pages(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the BWT symbols and LCP values page by page. The symbol preceding a whole string is 0."""
        with self._folder.open_input_stream(self._file()) as file:
            for start in range(0, self._n_rows, self._page_rows):
                page = self._read(file, min(self._page_rows, self._n_rows - start))
                yield page.astype(np.uint8), page >> _SYMBOL_BITS

    def long_suffixes(self) -> Suffixes:
        """Return the suffix array entries whose suffixes have at least ``depth`` symbols."""
        order = np.argsort(self._long_rows)
        rows = self._long_rows[order]
        by_page = np.split(
            rows,
            np.searchsorted(
                rows, range(self._page_rows, self._n_rows, self._page_rows)
            ),
        )
        lcp = [
            page_lcp[row_ids % self._page_rows]
            for (_, page_lcp), row_ids in zip(self.pages(), by_page)
        ]
        return Suffixes(
            self._long_strings[order],
            self._long_starts[order],
            np.concatenate([rows[:0], *lcp]),
        )

    def _file(self) -> str:
        return f"rows-{self._n_steps}"

    def _read(self, file, n_rows: int) -> np.ndarray:
        return np.frombuffer(
            file.read(n_rows * self._row_type.itemsize), self._row_type, n_rows
        )

    def _insert(
        self,
        new_rows: np.ndarray,
        symbols: np.ndarray,
        changed_rows: np.ndarray,
        lcp: np.ndarray,
    ) -> "_Extension":
        """Merge new rows and LCP updates into the next file, computing the next extension in the same pass."""
        extension = _Extension(self._depth)
        old_file = self._file()
        self._n_steps += 1
        self._n_rows += len(new_rows)
        with self._folder.open_input_stream(
            old_file
        ) as src, self._folder.open_output_stream(self._file()) as dst:
            for start in range(0, self._n_rows, self._page_rows):
                end = min(start + self._page_rows, self._n_rows)
                inserts, updates = (
                    slice(*np.searchsorted(rows, (start, end)))
                    for rows in (new_rows, changed_rows)
                )
                is_new = np.zeros(end - start, bool)
                is_new[new_rows[inserts] - start] = True
                page = np.empty(end - start, self._row_type)
                page[~is_new] = self._read(src, len(page) - len(symbols[inserts]))
                page[new_rows[inserts] - start] = symbols[inserts]
                update_offsets = changed_rows[updates] - start
                page[update_offsets] = (
                    page[update_offsets].astype(np.uint8) | lcp[updates] << _SYMBOL_BITS
                )
                dst.write(page)
                extension.scan(page, is_new)
        self._folder.delete_file(old_file)
        return extension

    def _follow_long_suffixes(
        self,
        new_rows: np.ndarray,
        string_ids: np.ndarray,
        start: int,
        is_long: np.ndarray,
    ) -> None:
        row_shifts = np.searchsorted(
            new_rows - np.arange(len(new_rows)), self._long_rows, "right"
        )
        self._long_rows = np.append(self._long_rows + row_shifts, new_rows[is_long])
        self._long_strings = np.append(self._long_strings, string_ids[is_long])
        self._long_starts = np.append(self._long_starts, np.full(is_long.sum(), start))


class _Extension:
    """Computes the insert positions and LCP updates for extending the latest suffixes by one symbol."""

    def __init__(self, depth: int):
        self._depth = depth
        self._n_seen = np.zeros(_N_SYMBOLS, np.int64)
        # Minimum LCP since each symbol's last occurrence; -1 if the symbol has not occurred yet.
        self._least_since = np.full(_N_SYMBOLS, -1)
        self._found = [
            tuple(np.empty(0, dtype) for dtype in (np.uint8, np.int64, np.int64, bool))
        ]

    def scan(self, page: np.ndarray, is_new: np.ndarray) -> None:
        """Accumulate symbol ranks and LCP updates from the next page."""
        symbols = page.astype(np.uint8)
        by_symbol = np.argsort(symbols, kind="stable")
        bucket_starts = np.searchsorted(
            symbols, np.arange(_N_SYMBOLS, dtype=np.uint8), sorter=by_symbol
        )
        counts = np.diff(bucket_starts, append=len(page))
        present = np.flatnonzero(counts)

        # The LCP changes for a new suffix and for the next one with the same symbol, which may be its first in a page.
        needs_update = is_new.take(by_symbol)
        needs_update[1:] |= needs_update[:-1]
        needs_update[bucket_starts[present]] = True
        ranks = np.flatnonzero(needs_update)
        rows = by_symbol[ranks]
        row_symbols = symbols[rows]
        first_per_symbol = np.searchsorted(ranks, bucket_starts[present])
        range_starts = by_symbol[ranks - 1] + 1
        range_starts[first_per_symbol] = 0

        padded = np.append(page, page.dtype.type(self._depth << _SYMBOL_BITS))
        min_lcp = _range_min_lcp(padded, range_starts, rows + 1)
        min_lcp[first_per_symbol] = np.minimum(
            min_lcp[first_per_symbol], self._least_since[present]
        )
        symbol_ranks = ranks + (self._n_seen - bucket_starts).take(row_symbols)
        self._found.append(
            (
                row_symbols,
                symbol_ranks,
                np.minimum(min_lcp + 1, self._depth),
                is_new[rows],
            )
        )

        tail_starts = by_symbol[(bucket_starts + counts - 1)[present]] + 1
        self._least_since = np.minimum(self._least_since, page.min() >> _SYMBOL_BITS)
        self._least_since[present] = _range_min_lcp(
            padded, tail_starts, np.full(len(present), len(page))
        )
        self._n_seen += counts

    def rows(self, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the changed rows in ascending order, offset by ``first``, their LCP values and a mask of new rows."""
        symbols, symbol_ranks, lcp, is_new = map(np.concatenate, zip(*self._found))
        order = np.argsort(symbols, kind="stable")
        return (
            (symbol_ranks + (first + lengths_to_offsets(self._n_seen)).take(symbols))[
                order
            ],
            lcp[order],
            is_new[order],
        )


def _range_min_lcp(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each range of rows. An empty range returns the LCP of its start row."""
    minima = np.minimum.reduceat(rows, np.column_stack((starts, ends)).ravel())[::2]
    return (minima >> _SYMBOL_BITS).astype(np.int64)
