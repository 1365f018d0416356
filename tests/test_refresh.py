"""Test incremental refresh of stored results across large, small and replayed batches."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from starlode.jobs.refresh import refresh_frequent_sets, refresh_similar_businesses
from starlode.operators import increments
from starlode.operators.baskets import business_baskets, user_baskets
from starlode.operators.itemsets import frequent_itemsets
from starlode.operators.similarity import similar_baskets
from starlode.plans.lineage import materialize
from starlode.sources.store import ResultStore
from tests import brute_force
from tests.compare import assert_rows_equal

PAIRS_SCHEMA = "user_id string, business_id string"


def generate_batches() -> list[list[tuple[str, str]]]:
    """Return three batches: an initial load of two towns, an update to one, and only duplicates."""
    rng = random.Random(8)

    def generate_visits(town: str, count: int) -> list[tuple[str, str]]:
        id_pairs = [(rng.randrange(9), rng.randrange(7)) for _ in range(count)]
        return [(f"{town}{user}", f"{town}{business}") for user, business in id_pairs]

    first = generate_visits("north", 55) + generate_visits("south", 55)
    second = generate_visits("north", 9)
    first += [("local", "kiosk"), ("local", "stall")]
    second += [
        ("tourist", "kiosk"),
        ("guide", "kiosk"),
        ("tourist", "inn"),
        ("tourist", "bar"),
    ]
    return [first, second, first[:5] + second]


def group_into_baskets(pairs) -> brute_force.Baskets:
    baskets = defaultdict(set)
    for basket_id, item in pairs:
        baskets[basket_id].add(item)
    return baskets


def expected_itemset_status(previous_support: int, current_support: int) -> str:
    if previous_support < 3:
        return "new"
    return "same" if previous_support == current_support else "grown"


def test_frequent_itemset_refresh_is_correct_and_idempotent(spark, tmp_path):
    seen, statuses = [], set()
    for batch_id, batch in enumerate(generate_batches()):
        previous = defaultdict(
            int, brute_force.find_frequent_itemsets(group_into_baskets(seen), 1)
        )
        seen += batch
        expected = [
            (
                items,
                current,
                previous[items],
                expected_itemset_status(previous[items], current),
            )
            for items, current in brute_force.find_frequent_itemsets(
                group_into_baskets(seen), 3
            ).items()
        ]
        statuses.update(row[-1] for row in expected if batch_id == 1)
        for _ in range(2):
            batch_df = spark.createDataFrame(batch, PAIRS_SCHEMA)
            assert_rows_equal(
                refresh_frequent_sets(batch_df, batch_id, str(tmp_path), 3), expected
            )
    assert statuses == {"new", "grown", "same"}


def expected_pair_status(previous_similarity: float, current_similarity: float) -> str:
    if min(previous_similarity, current_similarity) < 0.5:
        return "added" if previous_similarity < current_similarity else "removed"
    return "same" if previous_similarity == current_similarity else "changed"


def test_similar_pair_refresh_is_correct_and_idempotent(spark, tmp_path):
    seen, statuses = [], set()
    for batch_id, batch in enumerate(generate_batches()):
        previous = defaultdict(
            float, brute_force.pairwise_jaccard(group_into_baskets(seen))
        )
        seen += [(business, user) for user, business in batch]
        expected = [
            (
                *pair,
                previous[pair],
                current,
                expected_pair_status(previous[pair], current),
            )
            for pair, current in brute_force.pairwise_jaccard(
                group_into_baskets(seen)
            ).items()
            if max(previous[pair], current) >= 0.5
        ]
        statuses.update(row[-1] for row in expected if batch_id == 1)
        for _ in range(2):
            batch_df = spark.createDataFrame(batch, PAIRS_SCHEMA)
            assert_rows_equal(
                refresh_similar_businesses(batch_df, batch_id, str(tmp_path)), expected
            )
        stored_df = ResultStore(spark, str(tmp_path)).snapshot("pairs")
        assert_rows_equal(
            stored_df, [(*row[:2], row[3]) for row in expected if row[-1] != "removed"]
        )
    assert statuses == {"added", "removed", "changed", "same"}


@pytest.fixture(scope="module")
def small_delivery(spark):
    """Return a multi-town initial load and a 1% increment, both with a hot user and hot business."""
    rng = random.Random(4)
    samples = [
        (t, rng.randrange(7), rng.randrange(5)) for t in range(300) for _ in range(25)
    ]
    visits = {
        (f"{town}u{user}", f"{town}b{business}") for town, user, business in samples
    }
    visits |= {
        pair for user, business in visits for pair in [("hot", business), (user, "hot")]
    }
    rows = [("hot", "hot"), *rng.sample(sorted(visits), len(visits))]
    increment = rows[1 : len(rows) // 100]
    initial = rows[:1] + rows[len(rows) // 100 :]
    assert all("hot" in ids for ids in zip(*increment))
    return [
        materialize(spark.createDataFrame(batch, PAIRS_SCHEMA).coalesce(1))
        for batch in (initial, increment)
    ]


def test_small_batch_mines_few_entries(spark, tmp_path, small_delivery):
    entries_df = increments.combine_entries_with_stats(
        *map(user_baskets, small_delivery)
    )
    assert (
        increments.select_affected_entries(entries_df, 4).count()
        < 0.2 * entries_df.count()
    )
    for batch_id, batch_df in enumerate(small_delivery):
        refreshed_df = refresh_frequent_sets(batch_df, batch_id, str(tmp_path), 4)
    expected_df = frequent_itemsets(entries_df.select("basket_id", "item"), 4)
    assert_rows_equal(refreshed_df.select("items", "support"), expected_df)


def test_small_batch_generates_few_candidate_pairs(spark, tmp_path, small_delivery):
    entries_df = increments.combine_entries_with_stats(
        *map(business_baskets, small_delivery)
    )
    expected_df = similar_baskets(entries_df.select("basket_id", "item")).pairs()
    assert (
        increments.incremental_candidate_pairs(entries_df, 0.5).distinct().count()
        < 0.25 * expected_df.count()
    )
    for batch_id, batch_df in enumerate(small_delivery):
        refresh_similar_businesses(batch_df, batch_id, str(tmp_path))
    stored_df = ResultStore(spark, str(tmp_path)).snapshot("pairs")
    assert_rows_equal(stored_df, expected_df.select("id_1", "id_2", "similarity"))
