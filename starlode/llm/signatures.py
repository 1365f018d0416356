"""Word shingling, MinHash signatures, and a sequential Bayesian test to prune candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from starlode.llm.features import GOLDEN, hash_runs, mix64, concat_ranges

# Signatures store 16 bits per MinHash value. Collisions can only add candidates.
HASH_TYPE = np.dtype("<u2")

SKETCH_SCHEMA = "struct<n_shingles: long, signature: binary>"

# Byte lookup table for hashing: whitespace maps to 0 and every other byte to a nonzero value.
_BYTE_VALUES = np.array(
    [0 if bytes([b]).isspace() else b + 1 for b in range(256)], np.uint16
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and recall settings for near-duplicate detection.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text's shingle set holds its
    distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two texts
    match if their Jaccard similarity is at least ``threshold``. The false negative rate at the
    threshold is at most ``miss_probability``, split evenly between LSH banding and pruning.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-4
    n_hashes: int = 256
    batch: int = 32

    def __post_init__(self) -> None:
        if not (self.shingle_words >= 1 and 0 < self.threshold < 1 and 0 < self.batch):
            raise ValueError(
                "need shingle_words >= 1, 0 < threshold < 1 and batch >= 1"
            )
        if self.n_hashes % self.batch or not self.band_rows:
            raise ValueError(
                "n_hashes must be whole batches, and enough for the miss probability"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of hashes per LSH band that meets the false negative budget."""
        valid_band_sizes = [
            rows
            for rows in range(1, self.n_hashes + 1)
            if (1 - self.threshold**rows) ** (self.n_hashes // rows)
            <= self.miss_probability / 2
        ]
        return max(valid_band_sizes, default=0)

    @property
    def n_bands(self) -> int:
        """The number of LSH bands per signature."""
        return self.n_hashes // self.band_rows

    @cached_property
    def min_matches(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by hashes compared after each batch.

        Under a uniform prior, ``m`` matches in ``n`` hashes give the similarity a posterior of
        Beta(m + 1, n - m + 1), whose mass above ``t`` is P(Binomial(n + 1, t) <= m) (Satuluri and
        Parthasarathy, VLDB 2012). A pair is pruned when that mass is below ``bound``. Each check
        prunes a true match with probability at most ``bound / (1 - t)``, so ``bound`` is chosen to
        keep the total within the false negative budget.
        """
        t = self.threshold
        sample_sizes = range(self.batch, self.n_hashes + 1, self.batch)
        bound = self.miss_probability / 2 * (1 - t) / len(sample_sizes)

        def compute_cutoff(n: int) -> int:
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(posterior < bound for posterior in accumulate(pmf))

        return {n: compute_cutoff(n) for n in sample_sizes}

    def survivors(
        self, signature: np.ndarray, candidates: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Filter row ``indices`` into ``candidates`` to those that pass pruning after every batch."""
        match_counts = np.zeros(len(indices), np.int64)
        for n, cutoff in self.min_matches.items():
            if not len(indices):
                break
            batch = slice(n - self.batch, n)
            match_counts += (candidates[indices, batch] == signature[batch]).sum(1)
            meets_cutoff = match_counts >= cutoff
            indices = indices[meets_cutoff]
            match_counts = match_counts[meets_cutoff]
        return indices

    def met_before(
        self, signature: np.ndarray, candidates: np.ndarray, band: int
    ) -> np.ndarray:
        """Return a mask of the ``candidates`` that match ``signature`` in a band before ``band``."""
        n = band * self.band_rows
        matches = candidates[:, :n] == signature[:n]
        return matches.reshape(len(candidates), band, self.band_rows).all(2).any(1)

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def is_link(self, intersection_size: int, union_size: int) -> bool:
        """Return whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        numerator, denominator = self._ratio
        return intersection_size * denominator >= union_size * numerator

    def shingles(self, text: str) -> set[bytes]:
        """Return the unhashed shingle set for exact verification."""
        words = text.encode().lower().split()
        shifted = [
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        ]
        return set(map(b" ".join, zip(*shifted)))

    def sketch(self, texts: list[str]) -> pa.Array:
        """Return each text's ``n_shingles`` and MinHash ``signature`` (null if it has no shingles)."""
        hashes, lengths = self.hashed_sets(texts)
        starts = (np.cumsum(lengths) - lengths)[lengths > 0]

        # Each hash function multiplies by an odd number, which permutes the odd 32-bit numbers.
        odd_hashes = hashes.astype(np.uint32) | 1
        factors = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        minhashes = np.stack(
            [np.minimum.reduceat(odd_hashes * factor, starts) for factor in factors], 1
        )
        signatures = iter(((minhashes * GOLDEN) >> np.uint64(48)).astype(HASH_TYPE))
        serialized = [
            next(signatures).tobytes() if length else None for length in lengths
        ]
        return pa.StructArray.from_arrays(
            [lengths, pa.array(serialized, pa.binary())], ["n_shingles", "signature"]
        )

    def hashed_sets(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct 64-bit shingle hashes, and per-text counts."""
        hashes, lengths = self._shingle_hashes(texts)
        offsets = np.append(0, np.cumsum(lengths[lengths > 0]))
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1]] = True
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        return hashes[is_first], np.bincount(
            text_indices[is_first], minlength=len(texts)
        )

    def _shingle_hashes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles, including duplicates, and per-text counts."""
        encoded = [b" " + text.encode().lower() for text in texts]
        byte_values = _BYTE_VALUES.take(np.frombuffer(b"".join(encoded), np.uint8))
        word_starts = 1 + np.flatnonzero(
            (byte_values[1:] != 0) & (byte_values[:-1] == 0)
        )
        n_words = np.diff(
            np.searchsorted(word_starts, np.cumsum([0, *map(len, encoded)]))
        )

        # Zero-pad each text so that one shorter than the shingle size still yields a shingle.
        shingle_size = self.shingle_words
        text_offsets = np.cumsum(n_words + shingle_size) - (n_words + shingle_size)
        word_hashes = np.zeros(
            len(word_starts) + shingle_size * (len(texts) + 1), np.uint64
        )
        word_hashes[concat_ranges(text_offsets, n_words)] = hash_runs(
            byte_values, word_starts
        )
        hashes = np.zeros(len(word_hashes) - shingle_size, np.uint64)
        for offset in range(shingle_size):
            hashes = hashes * GOLDEN + word_hashes[offset : offset + len(hashes)]
        lengths = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
        return mix64(hashes[concat_ranges(text_offsets, lengths)]), lengths
