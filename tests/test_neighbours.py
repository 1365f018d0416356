"""Correlation and neighbour prediction edge cases not covered by whole- and half-star ratings."""

from __future__ import annotations

import random
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlode.functions.stars import clamp
from starlode.operators import correlation, neighbours, overlap
from starlode.operators.ratings import predict_user_mean
from starlode.queries.inputs import read_ratings
from starlode.sources.tables import SCHEMAS, read_table
from tests.compare import assert_rows_equal

REQUEST_SCHEMA = "user_id string, business_id string"


def create_ratings_df(spark, **ratings_by_user):
    rows = [
        (user, f"b{position}", float(stars))
        for user, vector in ratings_by_user.items()
        for position, stars in enumerate(vector)
    ]
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], SCHEMAS["ratings"]
    )


def test_clamp_returns_null_for_null_and_nan(spark):
    values = [None, float("nan"), float("-inf"), 0.0, 2.25, 9.0]
    df = spark.createDataFrame([(value,) for value in values], "stars double")
    assert [row[0] for row in df.select(clamp("stars")).collect()] == [
        None,
        None,
        1,
        1,
        2.25,
        5,
    ]


def test_pearson_correlation_is_numerically_stable(spark, as_if_large):
    ratings = create_ratings_df(
        spark,
        rising=[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7],
        constant=[3.3] * 7,
        arch=[1.1, 2.7, 4.9, 5, 4.9, 2.7, 1.1],
        huge=[1e9 + step for step in range(7)],
        tiny=[-1e-9 * step for step in range(7)],
    )
    pairs = spark.createDataFrame(
        [(other, "rising", other) for other in ("constant", "arch", "huge", "tiny")],
        "name string, id_1 string, id_2 string",
    )
    correlations = correlation.pearson_for_pairs(
        correlation.rating_entries(ratings), pairs
    )
    weights = dict(correlations.select("name", "weight").collect())
    assert weights["constant"] == weights["arch"] == 0
    assert (weights["huge"], weights["tiny"]) == pytest.approx((1, -1))


def test_falls_back_to_user_mean_when_no_neighbour_exceeds_min_weight(
    spark, odd_folder
):
    ratings = read_ratings(spark, odd_folder)
    requests = read_table(spark, odd_folder, "score_requests")
    predicted = neighbours.predict_user_cf(
        ratings, requests, min_weight=1.0, default=3.6
    )
    assert_rows_equal(
        predicted.drop("n_neighbours"), predict_user_mean(ratings, requests)
    )


def test_negative_weights_apply_only_when_weight_sum_is_positive(spark):
    ratings = create_ratings_df(
        spark, asker=[2, 4], friend=[1, 2, 6], other=[2, 3, 1], rival=[5, 1, 4, 2]
    )
    requests = spark.createDataFrame([("asker", "b2"), ("asker", "b3")], REQUEST_SCHEMA)
    predicted = neighbours.predict_user_cf(ratings, requests, min_weight=-2)
    assert_rows_equal(
        predicted, [("asker", "b2", 3, 3.0 + (3 - 1 - 1) / 1), ("asker", "b3", 1, 3.0)]
    )


def test_weights_are_rounded_before_thresholding_and_averaging(spark):
    # The weights are 1 and 0.866 (0.9 to one decimal place); the deviations are 1.5 and -0.75.
    ratings = create_ratings_df(
        spark, asker=[1, 2, 3], friend=[1, 2, 3, 4], other=[2, 2, 5, 2]
    )
    requests = spark.createDataFrame([("asker", "b3")], REQUEST_SCHEMA)
    predicted = neighbours.predict_at_thresholds(
        ratings, requests, [0.88, 0.9], decimals=1
    )
    weighted_stars = 2 + (1.5 - 0.9 * 0.75) / 1.9
    assert_rows_equal(
        predicted,
        [("asker", "b3", 0.88, 2, weighted_stars), ("asker", "b3", 0.9, 1, 3.5)],
    )


def test_recommends_from_single_neighbour_when_min_votes_is_one(spark):
    ratings = create_ratings_df(spark, asker=[1, 2, 3], friend=[2, 3, 4, 5, 1])
    recommended = neighbours.recommend_user_cf(ratings, min_votes=1)
    assert_rows_equal(
        recommended, [("asker", 1, "b3", 1, 4.0), ("asker", 2, "b4", 1, 1.0)]
    )


def test_hot_business_requests_are_not_joined_to_all_raters(spark):
    # 40,000 requests for a business with 40,000 raters; each user correlates with one other.
    ratings = spark.range(80_000).selectExpr(
        "id AS rating_id",
        "string(id div 2) AS user_id",
        "if(id % 2 = 0, 'hot', string(id div 4)) AS business_id",
        "if(id % 2 = 0, 5D, 2D) AS stars",
    )
    requests = ratings.filter("business_id = 'hot'").select("user_id", "business_id")
    predicted = neighbours.predict_user_cf(ratings, requests)
    assert_rows_equal(
        predicted.groupBy("n_neighbours", F.round("stars", 9)).count(),
        [(2, 5.0, 40_000)],
    )


def test_unknown_numeric_ids_get_default_rating(spark):
    pair_schema = "user_id long, business_id long"
    ratings = spark.createDataFrame(
        [(0, 1, 1, 5.0)], f"rating_id long, {pair_schema}, stars double"
    )
    requests = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], pair_schema)
    predicted = neighbours.predict_user_cf(ratings, requests)
    assert_rows_equal(predicted, [(1, 1, 0, 5.0), (1, 2, 0, 3.0), (2, 1, 0, 3.0)])


def test_overlap_search_is_limited_to_heavy_users_without_missing_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(overlap, "POPULAR_ABOVE", 9)
    monkeypatch.setattr(overlap, "PAGE_ITEMS", 6)
    rng = random.Random(0)
    original_search = overlap.overlap_candidates
    searched_users = set()

    def search_spy(entries, *args, **kwargs):
        searched_users.update(row.basket_id for row in entries.collect())
        return original_search(entries, *args, **kwargs)

    monkeypatch.setattr(overlap, "overlap_candidates", search_spy)
    # Five clusters of eight users. Every third user also rated business -1; user 40 rated all others.
    rated = {
        n: [n // 8 * 6 + b for b in rng.sample(range(6), 1 + n % 5)] for n in range(40)
    }
    rated = {n: items + [-1] * (n % 3 == 0) for n, items in rated.items()} | {
        40: range(30)
    }
    stars = {
        n: {b: float(rng.randint(1, 5)) for b in items} for n, items in rated.items()
    }
    rows = [
        (n, *rating)
        for n, user_ratings in stars.items()
        for rating in user_ratings.items()
    ]
    entries = spark.createDataFrame(rows, "basket_id long, item long, stars double")
    pairs = correlation.find_correlated_users(entries).links

    expected = []
    for user_1, user_2 in combinations_with_replacement(stars, 2):
        co_ratings = [
            (stars[user_1][b], stars[user_2][b])
            for b in stars[user_1]
            if b in stars[user_2]
        ]
        if len(co_ratings) >= 2:
            x, y = np.transpose(co_ratings)
            weight = float(np.corrcoef(x, y)[0, 1]) if x.std() and y.std() else 0.0
            expected.append((user_1, user_2, len(co_ratings), weight))
    ordered_ids = F.least("id_1", "id_2"), F.greatest("id_1", "id_2")
    assert_rows_equal(pairs.select(*ordered_ids, "n_shared", "weight"), expected)
    assert searched_users == {*range(0, 40, 3), 40}
