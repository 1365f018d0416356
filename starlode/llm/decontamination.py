"""Detect benchmark contamination in documents using approximate passage matching.

By the q-gram lemma, a text within ``k`` edits of a passage of ``m`` characters shares at least
``m + 1 - q * (k + 1)`` of its q-grams, on ``k + 1`` adjacent diagonals. Shared q-grams are counted
in overlapping bands of diagonals (Rasmussen, Stoye and Myers, J. Comput. Biol. 2006), using a
sliding window over the item, and only passages that reach the bound in a band are aligned.
The filter has no false negatives.

Texts are lowercased and each run of whitespace and punctuation is collapsed to a single space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.llm.batches import to_list_array, map_texts, sanitize_text
from starlode.llm.features import (
    BLANK,
    DIGIT,
    GOLDEN,
    LETTER,
    to_code_points,
    fold_case,
    concat_ranges,
)
from starlode.llm.tables import document_key, join_document_metrics
from starlode.plans.branches import union_all
from starlode.plans.lineage import materialize

_LEAKS = "array<struct<item_id: long, start: long, end: long, edits: long>>"

# Per-task batch sizes for counting shared q-grams and for aligning bands.
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 1 << 11

_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark passages against documents.

    A passage is a window of ``passage_chars`` characters of an item. By default one starts at every
    offset, so an excerpt is found wherever it starts; a larger ``stride`` can miss short excerpts.
    A shorter item is a single passage. Items under ``min_chars`` are skipped because they would
    match by chance. A match allows ``error_rate`` edits per character, capped so that at least one
    q-gram always stays intact.
    """

    passage_chars: int = 80
    stride: int = 1
    min_chars: int = 30
    error_rate: float = 0.08
    q: int = 10

    def __post_init__(self) -> None:
        is_ordered = 1 <= self.q <= self.min_chars <= self.passage_chars
        if not (is_ordered and self.stride >= 1 and 0 <= self.error_rate < 1):
            raise ValueError(
                "need 1 <= q <= min_chars <= passage_chars, a stride and a rate"
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return np.minimum(
            np.int64(length * self.error_rate + 1e-9), length // self.q - 1
        )

    def passages(self, length: int) -> list[tuple[int, int]]:
        """Return the start offset and length of each passage of an item."""
        if length < self.min_chars:
            return []
        size = min(length, self.passage_chars)
        return [
            (start, size)
            for start in (*range(0, length - size, self.stride), length - size)
        ]


def _normalise_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised code points, their row indices and their original offsets."""
    codes, rows = to_code_points(texts)
    lower, char_classes = fold_case(codes)
    in_word = (char_classes == LETTER) | (char_classes == DIGIT)
    indices = 1 + np.flatnonzero(in_word[1:] | in_word[:-1])
    text_starts = np.searchsorted(rows, np.arange(len(texts), dtype=rows.dtype)) + 1
    indices = indices[:-1][
        np.diff(rows[indices]) == 0
    ]  # Drop each text's trailing space.
    rows = rows[indices]
    return np.where(in_word, lower, BLANK)[indices], rows, indices - text_starts[rows]


def _qgram_hashes(chars: np.ndarray, q: int) -> np.ndarray:
    n = max(len(chars) - q + 1, 0)
    hashes = np.zeros(n, np.uint64)
    chars = chars.astype(np.uint64)
    for offset in range(q):
        hashes += chars[offset : offset + n]
        hashes *= GOLDEN
    return hashes


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Aggregate matches by row and item into (row, item, min start, max end, min edits)."""
    matches = matches[:, np.lexsort(matches[1::-1])]
    group_starts = np.flatnonzero(np.diff(matches[:2], prepend=-1).any(0))
    merged = np.minimum.reduceat(matches, group_starts, axis=1)
    merged[3] = np.maximum.reduceat(matches[3], group_starts)
    return merged


class PassageIndex:
    """An inverted index from sorted q-gram hashes to their offsets in the benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], matching: MatchSettings
    ) -> None:
        self.matching = matching
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
        chars, rows, _ = _normalise_texts([text for _, text in items])
        bounds = pairwise(np.searchsorted(rows, np.arange(len(items) + 1)).tolist())
        passages = [
            np.array(matching.passages(end - start), np.int64).reshape(-1, 2)
            + (start, 0)
            for start, end in bounds
        ]
        self.starts, self.lengths = np.vstack(
            [np.empty((0, 2), np.int64), *passages]
        ).T.copy()
        self.items = rows[self.starts]
        self.chars = np.pad(chars, (0, matching.passage_chars))
        self.budgets = matching.budget(self.lengths)
        n_qgrams = self.lengths - matching.q + 1
        self.min_hits = n_qgrams - matching.q * self.budgets

        # A band spans two bins, so all diagonals that a match can use fall within a single band.
        self.slack = int(matching.budget(matching.passage_chars))
        self.bin_width = self.slack + 1
        self.width = 2 * self.bin_width + 2 * self.slack

        first_idx = np.flatnonzero(np.diff(self.items, prepend=-1))
        ends = np.searchsorted(rows, self.items[first_idx], "right")
        offsets = concat_ranges(
            self.starts[first_idx], ends - self.starts[first_idx] - matching.q + 1
        )
        hashes = _qgram_hashes(chars, matching.q)[offsets]
        order = np.argsort(hashes)
        self.gram_offsets = offsets.astype(np.int32)[order]
        self.hashes, self.firsts, self.n_entries = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        bits = len(self.hashes).bit_length() + 5
        self.shift = np.uint64(64 - bits)
        self.may_occur = np.zeros(1 << bits, bool)
        self.may_occur[self.hashes >> self.shift] = True

    def search(self, texts: list[str]) -> pa.Array:
        """Return the benchmark items matched in each text."""
        chars, rows, offsets = _normalise_texts(texts)
        # Separate the texts with non-matching padding so that no band spans two of them.
        padding = self.matching.passage_chars + self.width
        positions = np.arange(len(chars)) + (rows + 1) * padding
        stream = np.zeros(len(chars) + (len(texts) + 1) * padding, np.uint32)
        stream[positions] = chars

        matches = [np.empty((5, 0), np.int64)]
        for passages, diagonals in self._bands(stream):
            for i in range(0, len(passages), _BANDS_AT_ONCE):
                batch = slice(i, i + _BANDS_AT_ONCE)
                matched, starts, ends, edits = self._align(
                    stream, passages[batch], diagonals[batch]
                )
                first = np.searchsorted(positions, starts)
                last = np.searchsorted(positions, ends) - 1
                columns = [
                    rows[first],
                    self.items[matched],
                    offsets[first],
                    offsets[last] + 1,
                    edits,
                ]
                matches.append(_merge_matches(np.stack(columns)))
        matched_rows, items, *spans = _merge_matches(np.concatenate(matches, axis=1))
        fields = pa.StructArray.from_arrays(
            [self.item_ids.take(items), *spans], ["item_id", "start", "end", "edits"]
        )
        return to_list_array(np.bincount(matched_rows, minlength=len(texts)), fields)

    def _bands(self, stream: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passages and first diagonals of bands that reach the q-gram lemma bound."""
        hashes = _qgram_hashes(stream, self.matching.q)
        positions = np.flatnonzero(
            self.may_occur.take((hashes >> self.shift).view(np.int64))
        )
        qgrams = np.searchsorted(self.hashes[:-1], hashes[positions])
        is_shared = self.hashes[qgrams] == hashes[positions]
        positions = positions[is_shared]
        qgrams = qgrams[is_shared]
        n_hits = self.n_entries[qgrams]

        splits = np.flatnonzero(
            np.diff((np.cumsum(n_hits) - n_hits) // _HITS_AT_ONCE, prepend=-1)
        )
        for start, end in pairwise([*splits.tolist(), len(positions)]):
            batch = slice(start, end + self.matching.passage_chars + self.slack)
            offsets = self.gram_offsets[
                concat_ranges(self.firsts[qgrams[batch]], n_hits[batch])
            ]
            bins = (
                np.repeat(positions[batch], n_hits[batch]) - offsets
            ) // self.bin_width
            # Bands overlap, so also count each hit in the band below unless that bin has no hits.
            hits = bins << 32 | offsets
            lower_band_hits = hits[np.isin(bins - 1, bins, kind="table")] - (1 << 32)
            yield from self._slide(np.sort(np.append(hits, lower_band_hits)))

    def _slide(self, hits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passages with enough hits in a band, each with its first diagonal in that band.

        ``hits`` must be sorted, with the band in the high 32 bits and the offset in the low 32.
        Each hit generates the passages in which it is the first hit, provided they also contain
        the hit that brings the count to ``min_hits``.
        """
        bands, offsets = hits >> 32, hits & 0xFFFFFFFF
        last = np.searchsorted(self.starts, offsets, "right") - 1
        end_idx = np.arange(len(hits)) + self.min_hits[last] - 1
        lookback = (
            self.lengths[last]
            - self.matching.q
            - (hits.take(end_idx, mode="clip") - hits)
        )
        lookback[1:] = np.minimum(lookback[1:], np.diff(hits) - 1)
        candidate_hits = np.flatnonzero((end_idx < len(hits)) & (lookback >= 0))
        for i in range(0, len(candidate_hits), _BANDS_AT_ONCE):
            batch = candidate_hits[i : i + _BANDS_AT_ONCE]
            first = np.maximum(
                np.searchsorted(self.starts, offsets[batch] - lookback[batch]),
                np.searchsorted(self.items, self.items[last[batch]]),
            )
            counts = last[batch] + 1 - first
            passages = concat_ranges(first, counts)
            yield passages, np.repeat(
                bands[batch], counts
            ) * self.bin_width + self.starts[passages]

    def _align(
        self, stream: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return (passage, start, end, edits) of each band's best alignment within the edit budget.

        Passages that match exactly at the first occurrence of their first q-gram skip the edit
        distance computation.
        """
        width = self.width
        n_rows = self.matching.passage_chars
        lengths = self.lengths[passages]
        min_diags = diagonals - self.slack
        text = sliding_window_view(stream, n_rows + width)[min_diags]
        pattern = sliding_window_view(self.chars, n_rows)[self.starts[passages]]
        prefix_eq = [
            text[:, i : i + width] == pattern[:, i, None]
            for i in range(self.matching.q)
        ]
        starts = np.all(prefix_eq, axis=0).argmax(1)
        mismatches = sliding_window_view(stream, n_rows)[min_diags + starts] != pattern
        inexact = (mismatches & (np.arange(n_rows) < lengths[:, None])).any(1)
        best = np.stack([np.zeros_like(starts), starts, starts])
        if inexact.any():
            best[:, inexact] = self._fewest_edits(
                text[inexact], pattern[inexact], lengths[inexact]
            )
        edits, starts, ends = best
        alignments = np.stack(
            [passages, min_diags + starts, min_diags + ends + lengths, edits]
        )
        return alignments[:, edits <= self.budgets[passages]]

    def _fewest_edits(
        self, text: np.ndarray, pattern: np.ndarray, lengths: np.ndarray
    ) -> tuple:
        """Return the edit distance and the start and end diagonals of each band's best alignment.

        The dynamic programming is vectorised across bands. Each cell is encoded as
        ``edits * width + start_diagonal``.
        """
        width = self.width
        text = text.T.copy()
        pattern = pattern.T.copy()
        cells = np.tile(np.arange(width, dtype=np.int32)[:, None], len(lengths))
        final = cells.copy()
        edit_cost = np.int32(width)
        last_rows = set((lengths - 1).tolist())
        # Power-of-two steps combine to cover any run of insertions within the edit budget.
        steps = [1 << power for power in range(self.slack.bit_length())]
        for row in range(lengths.max()):
            prev_cells = cells
            cells = cells + edit_cost * (text[row : row + width] != pattern[row])
            np.minimum(cells[:-1], prev_cells[1:] + edit_cost, out=cells[:-1])
            for step in steps:
                np.minimum(
                    cells[step:], cells[:-step] + step * edit_cost, out=cells[step:]
                )
            if row in last_rows:
                np.copyto(final, cells, where=lengths == row + 1)
        return *np.divmod(final.min(0), width), final.argmin(0)


def _iter_shards(items: Iterable[tuple], shard_chars: int) -> Iterator[list[tuple]]:
    shard, size = [], 0
    for item_id, text in items:
        if shard and size + len(text) > shard_chars:
            yield shard
            shard, size = [], 0
        shard.append((item_id, text))
        size += len(text)
    yield shard


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    shard_chars: int = 1_000_000,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document matches the item's ``text``.

    ``start`` and ``end`` span the matching passages, as code point offsets in the document, and
    ``edits`` is the edit distance of the closest match.

    Documents are scanned once per benchmark shard, without a shuffle. A shard holds whole items
    totalling at most ``shard_chars``, or a single longer item. Only its texts are broadcast;
    executors build the index, at about 100 bytes per character. Each shard's matches are
    materialized before the next shard is read, so memory use does not grow with the benchmark.

    Null and empty texts match nothing. Items are deduplicated, documents are not, and null ids
    are passed through. Other columns are ignored, and the result is empty if either input is.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    items = items.filter(F.length("text") >= matching.min_chars).distinct()

    def search_shard(shard: list[tuple]) -> DataFrame:
        shard_broadcast = docs.sparkSession.sparkContext.broadcast({"items": shard})

        def search_texts(texts: list[str]) -> pa.Array:
            cache = shard_broadcast.value
            if "index" not in cache:
                cache["index"] = PassageIndex(cache["items"], matching)
            return cache["index"].search(texts)

        leaks = map_texts("text", search_texts, _LEAKS, _BLOCK_BYTES).alias("leaks")
        matches = materialize(
            docs.select("doc_id", leaks).select("doc_id", F.inline("leaks"))
        )
        shard_broadcast.destroy()
        return matches

    return union_all(
        map(search_shard, _iter_shards(items.toLocalIterator(), shard_chars))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns.

    Rows that share an id are dropped together. A row with a null id is keyed by its text.
    """
    leaks = find_leaks(
        docs.select(document_key().alias("doc_id"), "text"), benchmark, matching
    )
    return join_document_metrics(
        docs, leaks.select("doc_id").distinct(), "left_anti", document_key()
    )
