"""Vectorised feature hashing of character and word n-grams for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SPACE, LETTER, DIGIT, SYMBOL = range(4)
BLANK = ord(" ")

# Odd multipliers with well-distributed bits: 2^64 / golden ratio and the two SplitMix64 constants.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# The n-grams of a very long text are counted over windows of this many characters.
_WINDOW_CHARS = 1 << 19


class SparseCounts(NamedTuple):
    """A sparse count matrix of texts by hash buckets in COO format, sorted by text."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIXERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIXERS[1]
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return all code points and their row indices."""
    codes = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    return codes, np.repeat(np.arange(len(texts), dtype=np.int32), lengths)


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(character)[0], SYMBOL
    )


def fold_case(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points and their classes (space, letter, digit or symbol)."""
    counts = np.bincount(codes)
    lower = np.zeros(len(counts), np.uint32)
    classes = np.zeros(len(counts), np.uint8)
    for code in np.flatnonzero(counts).tolist():
        lower[code], classes[code] = ord(chr(code).lower()[0]), _classify_char(
            chr(code)
        )
    return lower.take(codes), classes.take(codes)


def _encode_cells(rows: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    return (rows.astype(np.int64) << bits) | (hashes >> np.uint64(64 - bits)).view(
        np.int64
    )


def _to_sparse_counts(cells: np.ndarray, counts: np.ndarray, bits: int) -> SparseCounts:
    return SparseCounts(cells >> bits, cells & ((1 << bits) - 1), counts)


def count_char_ngrams(
    texts: Sequence[str], sizes: Sequence[int], bits: int
) -> SparseCounts:
    """Count the lowercase character n-grams within the words of each text.

    A word is a run of letters padded with a space on each side. A word shorter than the smallest
    size counts as one n-gram, so every text that contains a letter has features.
    """
    codes, rows = to_code_points(texts)
    lower, classes = fold_case(codes)
    letters = np.pad(np.where(classes == LETTER, lower, BLANK), (0, max(sizes)), "edge")
    cells = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for start in range(0, len(rows), _WINDOW_CHARS):
        ngrams = _ngram_cells(
            letters[start:], rows[start : start + _WINDOW_CHARS], sizes, bits
        )
        new_cells, new_counts = np.unique(ngrams, return_counts=True)
        if start:
            new_cells, index = np.unique(
                np.append(cells, new_cells), return_inverse=True
            )
            new_counts = np.bincount(index, np.append(counts, new_counts)).astype(
                np.int64
            )
        cells, counts = new_cells, new_counts
    return _to_sparse_counts(cells, counts, bits)


def _ngram_cells(
    letters: np.ndarray, rows: np.ndarray, sizes: Sequence[int], bits: int
) -> np.ndarray:
    """Return an encoded (row, bucket) cell per n-gram that starts in the window of ``rows``."""
    n = len(rows)
    is_letter = letters[: n + max(sizes)] != BLANK
    hashes = letters[:n] * GOLDEN
    in_word = is_letter[:n] | is_letter[1 : n + 1]
    cells = []
    for size in range(2, max(sizes) + 1):
        hashes += letters[size - 1 : n + size - 1]
        hashes *= GOLDEN
        ends_with_letter = is_letter[size - 1 : n + size - 1]
        if size in sizes or size < min(sizes):
            is_whole_word = ~(is_letter[:n] | ends_with_letter)
            starts = np.flatnonzero(
                in_word if size in sizes else in_word & is_whole_word
            )
            cells.append(_encode_cells(rows[starts], hashes[starts], bits))
        in_word &= ends_with_letter
    return np.concatenate(cells)


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each run of ``values`` between consecutive ``starts``.

    Uses multilinear hashing: each position in a run has its own pseudo-random multiplier, so
    zeros contribute nothing.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    multipliers = mix64(np.arange(1, lengths.max() + 1, dtype=np.uint64))
    terms = multipliers.take(concat_ranges(np.zeros_like(starts), lengths))
    terms *= values[starts[0] :]
    return mix64(np.add.reduceat(terms, starts - starts[0]))


def count_word_ngrams(texts: Sequence[str], bits: int) -> SparseCounts:
    """Count lowercase unigrams and bigrams; a token is a run of letters, digits or symbols."""
    codes, rows = to_code_points(texts)
    lower, classes = fold_case(codes)
    starts = 1 + np.flatnonzero((classes[1:] != classes[:-1]) & (classes[1:] != SPACE))
    tokens = hash_runs(lower * (classes != SPACE), starts)
    rows = rows[starts]
    bigrams = _encode_cells(rows[1:], mix64(tokens[:-1] * GOLDEN + tokens[1:]), bits)[
        rows[1:] == rows[:-1]
    ]
    cells, counts = np.unique(
        np.append(_encode_cells(rows, tokens, bits), bigrams), return_counts=True
    )
    return _to_sparse_counts(cells, counts, bits)
