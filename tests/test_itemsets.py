"""Tests for frequent itemset mining, checked against brute-force subset counts."""

from __future__ import annotations

import random
from hashlib import md5

import pytest

from starlode.operators import itemsets
from starlode.queries.itemsets import (
    FREQUENT_BUSINESS_SETS_SQL,
    approx_frequent_business_sets,
)
from tests import brute_force
from tests.brute_force import create_entries_df
from tests.compare import assert_matches_sql, assert_rows_equal


def random_baskets(seed: int, count: int = 25) -> brute_force.Baskets:
    rng = random.Random(seed)
    items = ["", "10", "2", "A", "a", "a,b", "b", "c", "é"]
    return {f"u{n}": set(rng.sample(items, rng.randint(1, 8))) for n in range(count)}


@pytest.mark.parametrize("support", [1, 3, 7, 26])
def test_finds_frequent_itemsets_of_all_sizes(spark, support):
    baskets = random_baskets(support)
    frequent = itemsets.frequent_itemsets(create_entries_df(spark, baskets), support)
    assert_rows_equal(
        frequent, brute_force.find_frequent_itemsets(baskets, support).items()
    )


def test_equivalence_classes_too_large_for_one_row_yield_same_itemsets(
    spark, as_if_large
):
    baskets = random_baskets(2, count=40)
    frequent = itemsets.frequent_itemsets(create_entries_df(spark, baskets), 6)
    assert_rows_equal(frequent, brute_force.find_frequent_itemsets(baskets, 6).items())


def test_avoids_pair_explosion_when_large_baskets_are_fewer_than_min_support(spark):
    # Seven baskets of 20,000 frequent items contain 1.4 billion pairs, of which one is frequent.
    large_baskets = spark.range(7 * 20_000).selectExpr(
        "string(id % 7)", "string(id div 7)"
    )
    small_baskets = spark.range(20_000).selectExpr(
        "'visitor' || greatest(id, 1)", "string(id)"
    )
    frequent = itemsets.frequent_itemsets(
        large_baskets.union(small_baskets).toDF("basket_id", "item"), 8
    )
    assert frequent.count() == 20_001
    assert_rows_equal(frequent.filter("size(items) > 1"), [(["0", "1"], 8)])


def test_near_duplicate_baskets_are_mined_as_one_group(spark):
    # Listing the basket IDs for each of these 4,095 itemsets would produce 20 million rows.
    entries = spark.range(5_000).selectExpr(
        "string(id) AS basket_id", "explode(array_append(sequence(1, 12), -id)) AS item"
    )
    frequent = itemsets.frequent_itemsets(
        entries.selectExpr("basket_id", "string(item) AS item"), 8
    )
    assert_rows_equal(
        frequent.distinct().groupBy("support").count(), [(5_000, 2**12 - 1)]
    )
    assert frequent.count() == 2**12 - 1


@pytest.mark.parametrize("chunks", [1, 2])
def test_son_candidates_depend_only_on_data_and_chunk_count(spark, as_if_large, chunks):
    baskets = random_baskets(4)
    supports = brute_force.find_frequent_itemsets(baskets, 1)
    expected = {}
    for chunk_id in range(chunks):
        chunk_keys = {
            key
            for key in baskets
            if int(md5(key.encode()).hexdigest()[14], 16) % chunks == chunk_id
        }
        frequent = brute_force.find_frequent_itemsets(
            {key: baskets[key] for key in chunk_keys}, 7 * len(chunk_keys) / 25
        )
        expected |= {items: supports[items] for items in frequent}
    candidates = itemsets.son_candidates(create_entries_df(spark, baskets), 7, chunks)
    assert_rows_equal(candidates.select("items", "support"), expected.items())


@pytest.mark.parametrize("chunks", [1, 3])
def test_son_finds_same_itemsets_for_any_chunk_count(spark, chunks):
    baskets = random_baskets(5)
    candidates = itemsets.son_candidates(create_entries_df(spark, baskets), 8, chunks)
    frequent = candidates.filter("is_frequent").select("items", "support")
    assert_rows_equal(frequent, brute_force.find_frequent_itemsets(baskets, 8).items())


def test_sampled_supports_approximate_exact_supports(spark):
    baskets = random_baskets(6, count=10_000)
    exact = brute_force.find_frequent_itemsets(baskets, 1)
    threshold = 1_500
    rows = itemsets.widespread_itemsets(
        create_entries_df(spark, baskets), 0.15, 8, sample=0.17
    ).collect()
    estimated = {tuple(items): support for items, support in rows}
    clearly_frequent = [
        items for items, support in exact.items() if support >= 1.25 * threshold
    ]
    relative_errors = [
        abs(support / exact[items] - 1) for items, support in estimated.items()
    ]
    assert (
        sum(items in estimated for items in clearly_frequent)
        >= 0.95 * len(clearly_frequent)
        > 0
    )
    assert all(exact[items] >= threshold / 2 for items in estimated)
    assert 0 < max(relative_errors) <= 0.25


def test_sampling_is_disabled_by_default(spark, sample_folder):
    baskets = random_baskets(6, count=2_000)
    frequent = itemsets.widespread_itemsets(create_entries_df(spark, baskets), 0.25, 8)
    assert_rows_equal(
        frequent, brute_force.find_frequent_itemsets(baskets, 500).items()
    )
    business_sets = approx_frequent_business_sets(spark, sample_folder)
    assert_matches_sql(business_sets, FREQUENT_BUSINESS_SETS_SQL, sample_folder)
