"""Pack tokenized documents into training sequences with online, bounded-space bin packing.

Each partition keeps a fixed number of open bins and assigns each piece to the best-fitting one.
If the piece fits no bin and the limit is reached, the fullest bin is flushed (Csirik and Johnson,
Algorithmica 2001). Only the bins still open at the end of a partition are shuffled and merged.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.llm.batches import map_sorted_groups, map_partition_rows, sanitize_text
from starlode.llm.tokenizer import BroadcastTokenizer
from starlode.plans.lineage import materialize

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1

# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

# Number of low bits of a sequence id used as a counter. The high bits identify the partition or
# merge group that produced the sequence.
_COUNTER_BITS = 32


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, offset: int, length: int) -> DocumentPiece:
        """Return a slice of at most ``length`` tokens, starting at ``offset``."""
        return self._replace(
            start=self.start + offset, ids=self.ids[offset : offset + length]
        )

    def placed(self, sequence_id: int, offset: int) -> tuple:
        """Return the output row for this piece at the given position in a sequence."""
        ids = self.ids.astype(ID_TYPE, copy=False).tobytes()
        return (
            self.doc_id,
            self.start,
            len(self.ids),
            self.doc_tokens,
            sequence_id,
            offset,
            ids,
        )


def pack_best_fit(
    pieces: Iterable[DocumentPiece], length: int, max_open_bins: int
) -> Iterator[tuple[list[DocumentPiece], bool]]:
    """Yield each bin's pieces and whether the bin was still open at the end of the input."""
    open_bins: list[tuple[int, int, list[DocumentPiece]]] = (
        []
    )  # (free space, tie-breaker, pieces)
    for piece_index, piece in enumerate(pieces):
        size = len(piece.ids)
        best_fit_index = bisect_left(open_bins, (size,))
        if best_fit_index < len(open_bins):
            free_space, _, bin_pieces = open_bins.pop(best_fit_index)
        else:
            free_space, bin_pieces = length, []
            if size < length and len(open_bins) == max_open_bins:
                yield open_bins.pop(0)[2], False
        bin_pieces.append(piece)
        if free_space == size:
            yield bin_pieces, False
        else:
            insort(open_bins, (free_space - size, piece_index, bin_pieces))
    for _, _, bin_pieces in open_bins:
        yield bin_pieces, True


def pack_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    length: int = SEQUENCE_LENGTH,
    max_open_bins: int = 128,
    eos_id: int = END_OF_DOCUMENT,
    partitions_per_merge: int = 4,
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens, returning one row per piece.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    and ``ids`` (see ``ID_TYPE``). Each document is tokenized and terminated with ``eos_id``. It is
    split only if it exceeds the sequence length or ends up in a leftover bin: leftovers from each
    group of ``partitions_per_merge`` partitions are concatenated, leaving at most one partial
    sequence. Sequence ids are unique but not consecutive, and the layout depends on the input
    partitioning.

    Null or empty text produces only ``eos_id``. All rows are packed, including duplicates and rows
    with a null id. Best-fit ties go to the least recently updated bin. Other columns are ignored,
    and empty input returns no rows.
    """
    if min(length, max_open_bins, partitions_per_merge) < 1:
        raise ValueError(
            "length, open_windows and partitions_per_merge must be positive"
        )

    def tokenize_and_split(records: Iterator[tuple]) -> Iterator[DocumentPiece]:
        encoder = tokenizer.encoder()
        eos = np.array([eos_id], np.uint32)
        for doc_id, text in records:
            ids = np.concatenate([encoder.encode(text), eos])
            for start in range(0, len(ids), length):
                yield DocumentPiece(
                    doc_id, start, len(ids), ids[start : start + length]
                )

    def pack_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        bins = pack_best_fit(tokenize_and_split(records), length, max_open_bins)
        for sequence_id, (bin_pieces, is_leftover) in enumerate(
            bins, 2 * partition_id << _COUNTER_BITS
        ):
            merge_group = partition_id // partitions_per_merge if is_leftover else None
            offset = 0
            for piece in bin_pieces:
                yield *piece.placed(sequence_id, offset), merge_group
                offset += len(piece.ids)

    def merge_leftovers(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        base_sequence_id = (2 * key[0] + 1) << _COUNTER_BITS
        n_packed = 0
        for row in rows:
            piece = DocumentPiece(
                row.doc_id, row.start, row.doc_tokens, np.frombuffer(row.ids, ID_TYPE)
            )
            free_space = length - n_packed % length
            for part in (piece.part(0, free_space), piece.part(free_space, length)):
                if len(part.ids):
                    yield part.placed(
                        base_sequence_id + n_packed // length, n_packed % length
                    )
                    n_packed += len(part.ids)

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    packed = materialize(
        map_partition_rows(texts, pack_partition, f"{_PIECES_SCHEMA}, merge long")
    )
    leftovers = packed.filter(F.col("merge").isNotNull())
    merged = map_sorted_groups(
        leftovers, ["merge"], ["sequence_id", "offset"], merge_leftovers, _PIECES_SCHEMA
    )
    return packed.filter(F.col("merge").isNull()).drop("merge").union(merged)


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and padded ``ids``."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(ids, length * ID_TYPE.itemsize, padding).alias("ids"),
    )
