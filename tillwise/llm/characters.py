"""Convert texts to arrays of code points and word hashes."""

import unicodedata
from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import HASH_MULTIPLIER, mix64, lengths_to_offsets, ranges

# Covers the Basic Multilingual Plane: letters, marks and digits map to lowercase, and word separators map to 0.
_CASE_FOLD_TABLE = np.array(
    [
        (
            ord(chr(point).lower()[0])
            if unicodedata.category(chr(point))[0] in "LMN"
            else 0
        )
        for point in range(2**16)
    ],
    np.uint16,
)


class Words(NamedTuple):
    """The words of several texts as flat arrays; ``offsets`` marks the boundaries between texts."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the offsets of the texts."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in texts])


def normalized_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased ``code_points``, with 0 for whitespace and punctuation and as padding around each text."""
    points, offsets = code_points([f" {text} " for text in texts])
    return (
        np.where(
            points < len(_CASE_FOLD_TABLE),
            _CASE_FOLD_TABLE.take(points, mode="clip"),
            points,
        ),
        offsets,
    )


def split_words(texts: list[str]) -> Words:
    """Tokenize texts into words, ignoring case and punctuation. Word starts are code point offsets within each text."""
    symbols, text_offsets = normalized_code_points(texts)
    in_word = symbols != 0
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    powers = np.full(lengths.max(initial=0), HASH_MULTIPLIER, np.uint64).cumprod()
    hashes = np.add.reduceat(
        powers[ranges(0, lengths)] * symbols[in_word], lengths_to_offsets(lengths)[:-1]
    )
    offsets = np.searchsorted(starts, text_offsets)
    return Words(
        mix64(hashes),
        starts - np.repeat(text_offsets[:-1] + 1, np.diff(offsets)),
        lengths,
        offsets,
    )
