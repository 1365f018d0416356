"""Test the vectorised text kernels against plain Python string implementations."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starlode.llm import features
from starlode.llm.batches import ARROW_BATCH_BYTES, iter_text_blocks, map_texts

TEXTS_STRATEGY = st.lists(st.text("abAéж1. \n😀", max_size=30), min_size=1, max_size=4)


def counts_by_row(
    sparse_counts: features.SparseCounts, n_texts: int
) -> list[list[int]]:
    return [
        sorted(sparse_counts.counts[sparse_counts.rows == row])
        for row in range(n_texts)
    ]


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_char_ngrams_respect_word_boundaries(texts):
    expected = []
    for text in texts:
        padded = [f" {word} " for word in re.findall("[abéж]+", text.lower())]
        ngrams = [
            w[i : i + n] for w in padded for n in (5, 6) for i in range(len(w) - n + 1)
        ]
        expected.append(
            sorted(Counter(ngrams + [w for w in padded if len(w) < 5]).values())
        )
    assert (
        counts_by_row(features.count_char_ngrams(texts, (5, 6), 50), len(texts))
        == expected
    )


def test_char_ngram_counts_are_independent_of_window_size(monkeypatch):
    texts = ["some words and some other words " * 9, "", "words"]
    expected = features.count_char_ngrams(texts, (3, 5), 20)
    monkeypatch.setattr(features, "_WINDOW_CHARS", 7)
    assert all(
        map(np.array_equal, features.count_char_ngrams(texts, (3, 5), 20), expected)
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_ngrams_are_unigrams_and_bigrams(texts):
    token_lists = [re.findall("[abéж]+|1+|[.😀]+", text.lower()) for text in texts]
    expected = [
        sorted(Counter([*tokens, *zip(tokens, tokens[1:])]).values())
        for tokens in token_lists
    ]
    assert counts_by_row(features.count_word_ngrams(texts, 50), len(texts)) == expected


def test_blocks_cover_every_text_once():
    texts = ["x" * size for size in (0, 500, 10, 10, 2_000, 0, 0)]
    batches = [texts[block] for block in iter_text_blocks(pa.array(texts), 300)]
    assert sum(batches, []) == texts
    assert all(sum(map(len, batch[:-1])) < 300 for batch in batches)


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    # Synthetic test data containing a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        malformed_df.select(map_texts("text", pa.array, "string")).first()[0]
        == "a\ufffdb"
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    texts_df = spark.range(2_000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    mapped_df = texts_df.select(map_texts("text", pa.array, "string"))
    batch_sizes_df = mapped_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(row.n for row in batch_sizes_df.collect()) < 2 * ARROW_BATCH_BYTES
