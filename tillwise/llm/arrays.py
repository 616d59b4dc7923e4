"""NumPy helpers shared by several operators. Hashes are unsigned 64-bit integers that wrap on overflow."""

import numpy as np

HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values by repeatedly doubling the window size."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    elements = hashes = values.astype(np.uint64)
    current_width = 1
    for bit in bin(width)[3:]:
        doubled = hashes[:-current_width] * pow(HASH_MULTIPLIER, current_width, 2**64)
        doubled += hashes[current_width:]
        hashes, current_width = doubled, 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * HASH_MULTIPLIER + elements[current_width:]
            current_width += 1
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting numbers is several times faster than ``np.unique``'s hash table."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]
