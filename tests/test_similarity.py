"""Test exact and MinHash similarity search against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starlode.operators import minhash, overlap, similarity
from starlode.operators.baskets import with_basket_sizes
from starlode.plans.branches import run_concurrently
from starlode.plans.lineage import materialize
from starlode.queries import similarity as queries
from tests import brute_force
from tests.brute_force import create_entries_df
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def baskets(folder) -> brute_force.Baskets:
    return brute_force.read_baskets(folder, "business")


@pytest.fixture(scope="module")
def truth(baskets) -> dict[tuple[str, str], float]:
    return brute_force.pairwise_jaccard(baskets)


@pytest.fixture(scope="module")
def signatures(spark, folder, baskets) -> dict[str, np.ndarray]:
    rows = queries.minhash_signatures(spark, folder).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(key, len(users)) for key, users in baskets.items()]
    )
    return {row.business_id: np.array(row.signature) for row in rows}


def count_matching_bands(signatures, band_size: int) -> dict[tuple[str, str], int]:
    bands = {
        key: signature.reshape(-1, band_size) for key, signature in signatures.items()
    }
    counts = {
        (id_1, id_2): int((bands[id_1] == bands[id_2]).all(1).sum())
        for id_1, id_2 in combinations(sorted(signatures), 2)
    }
    return {pair: count for pair, count in counts.items() if count}


@pytest.mark.parametrize("threshold", [0.1, 1 / 3, 0.7, 1.0])
def test_exact_search_matches_brute_force(spark, odd_folder, as_if_large, threshold):
    baskets = brute_force.read_baskets(odd_folder, "user")
    pairs_df = similarity.similar_baskets(
        create_entries_df(spark, baskets), threshold
    ).pairs()
    ground_truth = brute_force.pairwise_jaccard(baskets)
    expected = [
        (*pair, jaccard)
        for pair, jaccard in ground_truth.items()
        if jaccard >= threshold
    ]
    assert_rows_equal(pairs_df.select("id_1", "id_2", "similarity"), expected)


def test_large_near_duplicate_group_avoids_pair_explosion(spark):
    # Any two of these 50,000 businesses are similar: 1.2 billion pairs.
    entries_df = spark.range(50_000).selectExpr(
        "lpad(id, 5, '0') AS basket_id",
        "explode(array('crawler', 'robot', string(id))) AS item",
    )
    matches = similarity.similar_baskets(entries_df)
    clusters_df = (
        matches.clusters().groupBy("cluster_id", "cluster_size", "n_links").count()
    )
    assert_rows_equal(clusters_df, [("00000", 50_000, 49_999, 50_000)])
    nearest_df = (
        matches.nearest(F.col("similarity"), 2).groupBy("place", "neighbour_id").count()
    )
    expected = [
        (1, "00000", 49_999),
        (1, "00001", 1),
        (2, "00001", 49_998),
        (2, "00002", 2),
    ]
    assert_rows_equal(nearest_df, expected)


def test_hot_item_avoids_pair_explosion(spark):
    # All 50,000 businesses share the crawler, but each shares a second user with only two others.
    entries_df = spark.range(50_000).selectExpr(
        "string(id) AS basket_id",
        "explode(array('crawler', string(id), string(id + 1))) AS item",
    )
    n_overlapping, n_exact, n_minhash = run_concurrently(
        spark,
        lambda: similarity.overlapping_baskets(entries_df, 2).pairs().count(),
        lambda: similarity.similar_baskets(entries_df).pairs().count(),
        lambda: minhash.similar_baskets_by_minhash(entries_df).pairs().count(),
    )
    assert n_overlapping == n_exact == 49_999
    assert n_minhash >= 0.99 * n_exact


def test_signatures_estimate_similarity(baskets, truth, signatures):
    estimates = {
        pair: np.mean(signatures[pair[0]] == signatures[pair[1]]) for pair in truth
    }
    assert {len(signature) for signature in signatures.values()} == {150}
    is_close = [
        abs(estimates[pair] - jaccard) <= 0.15
        for pair, jaccard in truth.items()
        if jaccard
    ]
    assert np.mean(is_close) >= 0.99
    assert all(
        estimates[pair] == jaccard
        for pair, jaccard in truth.items()
        if jaccard in (0, 1)
    )
    subset_pairs = [pair for pair in truth if baskets[pair[0]] <= baskets[pair[1]]]
    assert all(
        (signatures[subset] >= signatures[superset]).all()
        for subset, superset in subset_pairs
    )


def test_lsh_candidates_and_buckets_match_signature_bands(
    spark, folder, truth, signatures
):
    expected = count_matching_bands(signatures, 3)
    candidates_df = queries.lsh_candidate_pairs(spark, folder)
    assert_rows_equal(candidates_df, [(*pair, n) for pair, n in expected.items()])
    buckets = queries.lsh_buckets(spark, folder).collect()
    bucket_pairs = [
        pair for row in buckets for pair in combinations(row.business_ids, 2)
    ]
    assert Counter(bucket_pairs) == expected
    assert (
        sum(jaccard >= 0.5 and pair not in expected for pair, jaccard in truth.items())
        <= 3
    )


@pytest.mark.parametrize("crowded_above", [2, 10_000])
def test_minhash_search_returns_similar_pairs_sharing_a_band_at_any_bucket_size(
    spark, folder, truth, signatures, monkeypatch, crowded_above
):
    monkeypatch.setattr(minhash, "CROWDED_ABOVE", crowded_above)
    entries_df = create_entries_df(spark, brute_force.read_baskets(folder, "business"))
    pairs_df = minhash.similar_baskets_by_minhash(
        entries_df, banding=minhash.Banding(25, 6)
    ).pairs()
    expected = [
        (*pair, truth[pair])
        for pair in count_matching_bands(signatures, 6)
        if truth[pair] >= 0.5
    ]
    assert len(expected) < sum(jaccard >= 0.5 for jaccard in truth.values())
    assert_rows_equal(pairs_df.select("id_1", "id_2", "similarity"), expected)


def test_minhash_search_retains_similar_pairs_in_oversized_buckets(
    spark, folder, truth, signatures, as_if_large
):
    expected = [
        (*pair, truth[pair])
        for pair in count_matching_bands(signatures, 3)
        if truth[pair] >= 0.5
    ]
    assert_rows_equal(queries.similar_businesses_minhash(spark, folder), expected)


def test_bucket_pagination_covers_all_members(spark, folder, monkeypatch):
    monkeypatch.setattr(queries, "PAGE_SIZE", 3)
    expected = [
        (band, members[0], offset // 3, members[offset : offset + 3], len(members))
        for band, members in queries.lsh_buckets(spark, folder).collect()
        for offset in range(0, len(members), 3)
    ]
    assert max(row[2] for row in expected) > 0
    assert_rows_equal(queries.lsh_bucket_pages(spark, folder), expected)


def test_candidate_count_equals_true_pair_count_when_all_items_are_frequent(spark):
    rng = random.Random(0)
    baskets = {
        str(n): frozenset(map(str, rng.sample(range(100), 2))) for n in range(20_000)
    }
    entries_df = materialize(
        overlap.with_item_frequency(
            with_basket_sizes(create_entries_df(spark, baskets))
        )
    )
    n_true_pairs = sum(n * (n - 1) // 2 for n in Counter(baskets.values()).values())
    assert overlap.overlap_candidates(entries_df, 2).count() == n_true_pairs


@pytest.mark.parametrize("min_shared", [1, 2, 3, 6])
def test_overlap_candidates_have_full_recall_across_basket_sizes(
    spark, as_if_large, min_shared
):
    rng = random.Random(min_shared)
    weights = [1 / (n + 2) for n in range(60)]
    baskets = {
        str(n): set(
            map(str, rng.choices(range(60), weights, k=rng.choice([2, 3, 5, 8, 30])))
        )
        for n in range(50)
    }
    entries_df = materialize(
        overlap.with_item_frequency(
            with_basket_sizes(create_entries_df(spark, baskets))
        )
    )
    basket_filter = F.col("basket_id") < "3"
    rows = overlap.overlap_candidates(
        entries_df, min_shared, wanted=basket_filter
    ).collect()
    candidate_pairs = {tuple(sorted((row.id_1, row.id_2))) for row in rows}
    pairs = [
        (id_1, id_2) for id_1, id_2 in combinations(sorted(baskets), 2) if id_1 < "3"
    ]
    assert len(candidate_pairs) == len(rows)
    true_pairs = {
        (a, b) for a, b in pairs if len(baskets[a] & baskets[b]) >= min_shared
    }
    assert true_pairs and candidate_pairs >= true_pairs


def test_banding_sweep_reports_exact_counts_and_recall(
    spark, folder, truth, signatures
):
    true_pairs = {pair for pair, jaccard in truth.items() if jaccard >= 0.5}
    expected = []
    for banding in queries.SWEPT_BANDINGS:
        candidates = count_matching_bands(signatures, banding.band_size)
        n_true_positives = len(true_pairs.intersection(candidates))
        recall = n_true_positives / len(true_pairs)
        expected.append(
            (*banding, len(true_pairs), len(candidates), n_true_positives, recall)
        )
    assert_rows_equal(queries.lsh_banding_sweep(spark, folder), expected)


def test_estimates_jaccard_for_requested_pairs_from_signatures(
    spark, folder, signatures
):
    requests = brute_force.read(folder, "pair_requests").query("kind == 'business'")
    expected = []
    for pair_id, _, id_1, id_2 in requests.itertuples(index=False):
        is_known = id_1 in signatures and id_2 in signatures
        estimate = (
            float(np.mean(signatures[id_1] == signatures[id_2])) if is_known else None
        )
        expected.append((pair_id, is_known, estimate))
    assert_rows_equal(queries.estimate_jaccard_for_pairs(spark, folder), expected)


def test_banding_rejects_short_signatures(spark):
    short_signatures_df = minhash.minhash_signatures(
        create_entries_df(spark, {"b": "uv"}), length=10
    )
    with pytest.raises(PySparkException, match="signatures of 150 values"):
        minhash.assign_band_buckets(short_signatures_df).collect()
