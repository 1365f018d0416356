"""Test sequence packing with an exact round trip, and the tokenizer against its reference library."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlode.llm import queries
from starlode.llm.packing import (
    DocumentPiece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from starlode.llm.tokenizer import BroadcastTokenizer
from tests import brute_force
from tests.llm.texts import create_documents_df, build_edge_case_rows, generate_text

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u3000",
    "'s",
    "'",
    "the",
    "7",
    "<|endoftext|>",
    "é",
    "!",
]


@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map("".join)
)
@settings(deadline=None, max_examples=500)
def test_encoder_matches_reference_tokenizer(tokenizer, encode, text):
    assert tokenizer.encoder().encode(text).tolist() == encode(text)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BroadcastTokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_best_fit_uses_tightest_window_or_evicts_fullest():
    pieces = [DocumentPiece(0, 0, 0, np.zeros(size)) for size in (6, 7, 2, 10, 5, 4, 8)]
    windows = [
        ([len(p.ids) for p in window], is_leftover)
        for window, is_leftover in pack_best_fit(pieces, 10, 2)
    ]
    assert windows == [
        ([10], False),
        ([7, 2], False),
        ([6, 4], False),
        ([8], True),
        ([5], True),
    ]


def sequence_lengths(pieces) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("partitions_per_merge", [1, 64])
def test_packing_round_trips_token_ids_for_edge_case_rows(
    spark, tokenizer, encode, partitions_per_merge
):
    rows = build_edge_case_rows() + [
        (100 + n, generate_text(n, 3 * n)) for n in range(60)
    ]
    packed_df = pack_documents(
        create_documents_df(spark, rows), tokenizer, 256, 8, 1, partitions_per_merge
    )
    pieces = packed_df.collect()
    assert max(sequence_lengths(pieces)) == 256
    sequence_rows = assemble_sequences(packed_df, 256, pad_id=70_000).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    assert all(
        sequences[row[0]][row[1] :] == [70_000] * (256 - row[1])
        for row in sequence_rows
    )
    actual = [
        (str(piece.doc_id), piece.doc_tokens, piece.start + n, token)
        for piece in pieces
        for n, token in enumerate(
            sequences[piece.sequence_id][piece.offset :][: piece.length]
        )
    ]
    encoded = [(str(doc_id), [*encode(text), 1]) for doc_id, text in rows]
    expected = [
        (doc_key, len(ids), *indexed_token)
        for doc_key, ids in encoded
        for indexed_token in enumerate(ids)
    ]
    assert sorted(actual) == sorted(expected)


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert pack_documents(create_documents_df(spark, []), tokenizer).isEmpty()


def test_packs_sample_with_minimal_padding(spark, sample_folder, encode):
    docs_pdf = brute_force.read(sample_folder, "documents")
    token_ids = {
        row.doc_id: np.array([*encode(row.text), 1], "<u4")
        for row in docs_pdf.itertuples()
    }
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, token_ids.values())) >= 0.99 * 2048 * len(lengths)
    )
    assert max(lengths) == 2048
