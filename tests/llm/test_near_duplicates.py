"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlode.llm import near_duplicates, queries, tables
from starlode.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from starlode.llm.signatures import HASH_TYPE, SimilaritySettings
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents_df, generate_text, words


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_duplicate_groups(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets, groups = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(set_a & set_b)
        if set_a and 100 * n_shared >= threshold_pct * (
            len(set_a) + len(set_b) - n_shared
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, group == n, 1)
        for n, group in enumerate(groups)
    ]


def replace_random_words(original: list[str], n_edits: int, seed: int) -> str:
    positions = set(random.Random(seed).sample(range(len(original)), n_edits))
    return " ".join(
        f"new{seed}" if i in positions else word for i, word in enumerate(original)
    )


@given(
    st.lists(st.text("aAbÉé \n\x0b\x00\x1c\u00a0", max_size=25), min_size=1, max_size=5)
)
@settings(deadline=None)
def test_sketch_counts_and_signatures_match_shingle_sets(texts):
    config = SimilaritySettings(shingle_words=3)
    shingle_sets = [shingles(text, 3) for text in texts]
    sketches = config.sketch(texts).to_pylist()
    assert [sketch["n_shingles"] for sketch in sketches] == list(map(len, shingle_sets))
    assert [len(config.shingles(text)) for text in texts] == list(
        map(len, shingle_sets)
    )
    for (set_a, a), (set_b, b) in combinations(zip(shingle_sets, sketches), 2):
        assert (set_a == set_b) == (a["signature"] == b["signature"])


@pytest.mark.parametrize("n_words", [12, 400])
def test_minhash_match_rate_has_binomial_mean_and_std(n_words):
    config = SimilaritySettings(shingle_words=1)
    n_shared = n_words * 3 // 4
    word_lists = [[f"{seed}-{n}" for n in range(n_words)] for seed in range(400)]
    texts = [
        " ".join(part)
        for word_list in word_lists
        for part in (word_list[:n_shared], word_list)
    ]
    signature_bytes = b"".join(config.sketch(texts).field("signature").to_pylist())
    signatures = np.frombuffer(signature_bytes, HASH_TYPE).reshape(400, 2, 256)
    match_rates = (signatures[:, 0] == signatures[:, 1]).mean(1)
    assert match_rates.mean() == pytest.approx(0.75, abs=0.005)
    assert match_rates.std() == pytest.approx(math.sqrt(0.75 * 0.25 / 256), rel=0.15)


@pytest.mark.parametrize("threshold, miss", [(0.8, 1e-4), (0.85, 1e-4), (0.5, 1e-2)])
def test_miss_probability_is_bounded_and_dissimilar_pairs_are_pruned(threshold, miss):
    config = SimilaritySettings(threshold=threshold, miss_probability=miss)

    def pass_probability(similarity: float) -> float:
        batch_pmf = [
            math.comb(32, m) * similarity**m * (1 - similarity) ** (32 - m)
            for m in range(33)
        ]
        match_count_probs = np.ones(1)
        for min_matches in config.min_matches.values():
            match_count_probs = np.convolve(match_count_probs, batch_pmf)
            match_count_probs[:min_matches] = 0
        return match_count_probs.sum()

    lsh_miss_probability = (1 - threshold**config.band_rows) ** config.n_bands
    assert lsh_miss_probability + 1 - pass_probability(threshold) <= miss
    assert pass_probability(threshold - 0.25) < 0.001


@pytest.mark.parametrize("crowded_above", [2, 1_000])
def test_groups_match_brute_force_when_buckets_span_many_tiles(
    spark, monkeypatch, as_if_large, crowded_above
):
    monkeypatch.setattr(near_duplicates, "CROWDED_ABOVE", crowded_above)
    monkeypatch.setattr(near_duplicates, "SIDE_BYTES", 16_000)
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    source_words = words(1, 400)
    unique_words = [f"w{n}" for n in range(22)]
    texts = [replace_random_words(words(2, 100), seed % 5, seed) for seed in range(60)]
    texts += [replace_random_words(words(3, 150), 2, seed) for seed in range(40)]
    texts += [" ".join(source_words[5 * step :][:80]) for step in range(20)]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, seed % 14)}"
        for seed in range(10, 50)
    ]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:19]),
        " ".join(unique_words[4:]),
        "TWO\twords",
        "É",
        "é",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(5, 60_000),
        replace_random_words(words(5, 60_000), 500, 1),
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)), SimilaritySettings(3, 0.85)
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(texts, 3, 85))


def test_finds_single_duplicate_pair_among_templated_pages(spark):
    # Synthetic pages with 78% similarity. Only 2 and 3 reach 83%, and they first collide in a hot bucket.
    suffixes = [[f"{page}-{n}" for n in range(16)] for page in range(1_000)]
    suffixes[3][:4] = suffixes[2][:4]
    texts = [" ".join(words(2, 120) + suffix) for suffix in suffixes]
    expected = brute_force_duplicate_groups(texts, 5, 80)
    assert [doc_id for doc_id, _, _, is_kept, _ in expected if not is_kept] == [3]
    assert_rows_equal(
        find_near_duplicates(create_documents_df(spark, enumerate(texts))), expected
    )


def test_hot_buckets_need_about_one_comparison_per_document(spark, monkeypatch):
    # 2,000 exact duplicates, 4,000 near duplicates and 3,000 pages from one template: 22M candidate pairs.
    original_tiles = near_duplicates._tiles
    pair_counts = []

    def count_pairs(buckets):
        pivoted = (
            original_tiles(buckets)
            .groupBy("band", "bucket", "low", "high")
            .pivot("side", [-1, 0, 1])
        )
        rows = pivoted.count().fillna(0).collect()
        pair_counts.append(
            sum(
                n_low * n_high + n_both * (n_both - 1) // 2
                for *_, n_low, n_both, n_high in rows
            )
        )
        return original_tiles(buckets)

    monkeypatch.setattr(near_duplicates, "_tiles", count_pairs)
    duplicate_expr = f"'{generate_text(1, 120)} ' || greatest(id, 2000)"
    template_expr = f"concat_ws(' ', '{generate_text(2, 120)}', transform(sequence(1, 16), n -> id || '-' || n))"
    docs_df = spark.range(9_000, numPartitions=3).selectExpr(
        "id AS doc_id", f"if(id < 6000, {duplicate_expr}, {template_expr}) AS text"
    )
    expected = [(0, 6_000), *[(doc_id, 1) for doc_id in range(6_000, 9_000)]]
    assert_rows_equal(
        find_near_duplicates(docs_df).groupBy("component_id").count(), expected
    )
    assert sum(pair_counts) <= 12_000


def test_deduplication_keeps_one_complete_row_per_group(spark):
    first, second, third = (words(seed, 200) for seed in (1, 2, 3))
    expected_rows = [
        (3, " ".join(first)),
        (5, " ".join(second)),
        (None, " ".join(third)),
        (6, None),
    ]
    expected_rows += [(7, None), (8, "the longer version")]
    duplicate_rows = [
        (4, replace_random_words(first, 2, 0)),
        (None, expected_rows[0][1]),
        expected_rows[1],
        expected_rows[2],
        (8, "short"),
    ]
    assert_rows_equal(
        drop_near_duplicates(
            create_documents_df(spark, duplicate_rows + expected_rows)
        ),
        create_documents_df(spark, expected_rows),
    )


def test_rejects_settings_that_cannot_meet_miss_probability():
    with pytest.raises(ValueError):
        SimilaritySettings(threshold=0.01)


def test_sample_groups_match_sql(spark, sample_folder):
    groups_df = queries.near_duplicate_groups(spark, sample_folder)
    assert_matches_sql(groups_df, queries.NEAR_DUPLICATE_GROUPS_SQL, sample_folder)
