"""Tests for the ALS model and its downstream operators, using NumPy and holdout accuracy."""

from __future__ import annotations

import pickle
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starlode.jobs import models
from starlode.operators import blend, evaluation, factors
from starlode.operators.factors import FactorModel, FactorSettings, fit_als
from starlode.operators.vector_search import top_dot_products
from starlode.plans.branches import map_concurrently
from starlode.plans.lineage import materialize
from starlode.queries import factors as queries
from starlode.queries.catalog import Query
from starlode.queries.files import PREDICT_RATINGS_USER_MEAN_SQL, predict_ratings_als
from starlode.queries.inputs import read_ratings
from starlode.settings import DELIVERY_CUTOFF
from starlode.sources.csv_lines import read_rating_lines
from tests import brute_force
from tests.brute_force import rmse
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def ratings(sample_folder) -> pd.DataFrame:
    return brute_force.filter_valid_ratings(brute_force.read(sample_folder, "ratings"))


@pytest.fixture(scope="module")
def results(spark, sample_folder) -> dict[Query, pd.DataFrame]:
    """Run the ALS queries concurrently on the sample data and return the results by query."""
    als_queries = [
        predict_ratings_als,
        queries.als_factors,
        queries.als_score_from_saved_model,
        queries.als_recommendations,
        queries.als_fold_in_new_users,
        queries.als_holdout_predictions,
        queries.als_parameter_search,
        queries.als_convergence,
    ]
    pdfs = map_concurrently(
        spark, lambda query: query(spark, sample_folder).toPandas(), als_queries
    )
    return dict(zip(als_queries, pdfs))


def vectors(factors_pdf: pd.DataFrame, kind: str) -> dict[str, np.ndarray]:
    return {
        row.id: np.array(row.factors)
        for row in factors_pdf[factors_pdf.kind == kind].itertuples()
    }


def assert_factors_fit_ratings(
    factors_pdf: pd.DataFrame, ratings: pd.DataFrame
) -> None:
    users = vectors(factors_pdf, "user")
    businesses = vectors(factors_pdf, "business")
    scores = [
        users[row.user_id] @ businesses[row.business_id] for row in ratings.itertuples()
    ]
    baseline = ratings.groupby("user_id").stars.transform("mean")
    assert rmse(scores - ratings.stars) <= 0.75 * rmse(baseline - ratings.stars)
    for kind in ("user", "business"):
        counts = factors_pdf[factors_pdf.kind == kind].set_index("id").n_ratings
        assert counts.to_dict() == ratings[f"{kind}_id"].value_counts().to_dict()


def test_factors_fit_the_ratings(results, ratings):
    factors_pdf = results[queries.als_factors]
    assert set(factors_pdf.factors.map(len)) == {4}
    assert_factors_fit_ratings(factors_pdf, ratings)


def test_hot_business_is_split_across_blocks_without_changing_factors(
    spark, ratings, monkeypatch
):
    hot_rows = [(f"fan{n}", "hot", 1.0 + n % 5) for n in range(len(ratings) // 2)]
    hot_rows += [(user, "hot", 4.0) for user in ratings.user_id.unique()]
    columns = ["user_id", "business_id", "stars"]
    skewed = pd.concat(
        [ratings[columns], pd.DataFrame(hot_rows, columns=columns)], ignore_index=True
    )
    skewed_df = materialize(spark.createDataFrame(skewed))
    unsplit_factors = fit_als(skewed_df).factors.toPandas().sort_values(["kind", "id"])

    monkeypatch.setattr(factors, "MAX_PAIRS_PER_BLOCK", len(skewed) // 7)
    with factors.FactorTrainer(skewed_df) as trainer:
        blocks = trainer._blocks["business"].collect()
        split_factors = trainer.fit().factors.toPandas().sort_values(["kind", "id"])
    assert (
        max(len(pickle.loads(block.content).columns) for block in blocks)
        < len(skewed) / 4
    )
    assert np.allclose(
        np.stack(split_factors.factors), np.stack(unsplit_factors.factors), atol=1e-6
    )
    assert_factors_fit_ratings(split_factors, skewed)

    users = vectors(split_factors, "user")
    businesses = vectors(split_factors, "business")
    for user, user_ratings in skewed[skewed.user_id.isin(ratings.user_id)].groupby(
        "user_id"
    ):
        rated_factors = np.stack(
            [businesses[business] for business in user_ratings.business_id]
        )
        gram = rated_factors.T @ rated_factors + 0.01 * len(user_ratings) * np.eye(4)
        assert np.allclose(gram @ users[user], rated_factors.T @ user_ratings.stars)


def test_training_handles_empty_blocks(spark, monkeypatch):
    monkeypatch.setattr(factors, "MAX_PAIRS_PER_BLOCK", 1)
    pairs = spark.range(12).selectExpr(
        "string(id % 2) AS user_id", "string(id div 2) AS business_id"
    )
    model = fit_als(pairs.withColumn("stars", F.lit(4.0)), FactorSettings(iterations=2))
    assert [row.stars for row in model.predict(pairs).collect()] == pytest.approx(
        [4] * 12, abs=0.1
    )


def assert_beats_user_means(predicted: pd.DataFrame, ratings: pd.DataFrame) -> None:
    means = ratings.assign(
        mean=ratings.groupby("user_id").stars.transform("mean").clip(1, 5)
    )
    joined = predicted.merge(
        means, on=["user_id", "business_id"], suffixes=("", "_given")
    )
    assert len(joined) >= 20
    assert rmse(joined.stars - joined.stars_given) <= rmse(
        joined["mean"] - joined.stars_given
    )


def test_als_beats_user_mean_baseline_on_rated_pairs(spark, sample_folder, results):
    lines = read_rating_lines(spark, f"{sample_folder}/rating_lines.parquet")
    assert_beats_user_means(results[predict_ratings_als], lines.accepted.toPandas())


def test_saved_model_scores_match_factor_dot_products(results, ratings, sample_folder):
    requests = brute_force.read(sample_folder, "score_requests")
    scored = results[queries.als_score_from_saved_model].merge(requests)
    assert sorted(scored.request_id) == sorted(requests.request_id)
    users, businesses = (
        vectors(results[queries.als_factors], kind) for kind in ("user", "business")
    )
    for row in scored.itertuples():
        user_vec = users.get(row.user_id)
        business_vec = businesses.get(row.business_id)
        assert row.user_factors == pytest.approx(user_vec, abs=1e-6)
        assert row.business_factors == pytest.approx(business_vec, abs=1e-6)
        assert row.is_cold == (user_vec is None or business_vec is None)
        assert row.stars == pytest.approx(
            3 if row.is_cold else np.clip(user_vec @ business_vec, 1, 5)
        )
    assert_beats_user_means(scored, ratings)


def test_every_request_gets_a_prediction_within_rating_range(spark, odd_folder):
    predicted = predict_ratings_als(spark, odd_folder)
    requests_sql = f"SELECT user_id, business_id FROM ({PREDICT_RATINGS_USER_MEAN_SQL})"
    assert_matches_sql(
        predicted.select("user_id", "business_id"), requests_sql, odd_folder
    )
    predicted_pdf = predicted.toPandas()
    assert predicted_pdf.stars.between(1, 5).all()
    assert set(predicted_pdf[predicted_pdf.is_cold].stars) == {3.0}
    assert predicted_pdf[predicted_pdf.user_id == "stranger"].is_cold.all()
    assert predicted_pdf.groupby(["user_id", "business_id"]).stars.nunique().max() == 1


def test_recommendations_are_exact_top_k_unrated_businesses(
    spark, odd_folder, tmp_path, as_if_large
):
    recs = models.store_recommendations(
        read_ratings(spark, odd_folder), str(tmp_path)
    ).toPandas()
    saved_factors = FactorModel.load(spark, f"{tmp_path}/factors").factors.toPandas()
    businesses = vectors(saved_factors, "business")
    valid_ratings = brute_force.filter_valid_ratings(
        brute_force.read(odd_folder, "ratings")
    )
    for user, user_vec in vectors(saved_factors, "user").items():
        unrated = businesses.keys() - set(
            valid_ratings[valid_ratings.user_id == user].business_id
        )
        scores = {business: user_vec @ businesses[business] for business in unrated}
        user_recs = recs[recs.user_id == user].sort_values("place")
        assert list(user_recs.score) == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )
        assert list(user_recs.score) == pytest.approx(
            [scores[key] for key in user_recs.business_id]
        )
        assert user_recs.business_id.is_unique


def test_recommendation_scores_match_returned_factors(results, ratings):
    recs = results[queries.als_recommendations]
    products = np.stack(recs.user_factors) * np.stack(recs.business_factors)
    assert len(recs) == 10 * ratings.user_id.nunique()
    assert np.allclose(products.sum(1), recs.score)
    assert recs.merge(ratings, on=["user_id", "business_id"]).empty


def test_nearest_businesses_have_highest_cosine_similarity(
    spark, sample_folder, ratings, as_if_large
):
    nearest = queries.als_nearest_businesses(spark, sample_folder).toPandas()
    nearest = nearest.sort_values(["business_id", "place"])
    unit_vectors = np.stack(nearest[nearest.place == 1].factors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(ratings.business_id.nunique())
    assert np.allclose(
        nearest.cosine, -np.sort(-cosines)[:, :5].ravel(), rtol=0, atol=1e-7
    )


def test_vector_search_handles_duplicates_zero_vectors_and_negative_scores(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    item_vecs = np.vstack(
        [rng.random((150, 3)) + 0.1, np.ones((100, 3)), np.zeros((2, 3))]
    )
    query_vecs = np.vstack(
        [rng.normal(size=(60, 3)), -np.ones((2, 3)), np.zeros((1, 3))]
    )
    excluded_pairs = (
        [(0, item) for item in range(250)]
        + [(1, item) for item in range(252)]
        + [(60, 251)]
    )

    def to_df(matrix, id_col):
        rows = [(str(i), vector) for i, vector in enumerate(matrix.tolist())]
        return materialize(
            spark.createDataFrame(rows, f"{id_col} string, vector array<double>")
        )

    excluded_df = spark.createDataFrame(
        excluded_pairs, "query_id string, item_id string"
    )
    top_k = top_dot_products(
        to_df(query_vecs, "query_id"), to_df(item_vecs, "item_id"), excluded_df, 4
    )
    scores = query_vecs @ item_vecs.T
    scores[tuple(zip(*excluded_pairs))] = -np.inf
    expected = [
        (str(query_id), rank, score)
        for query_id, top_scores in enumerate((-np.sort(-scores)[:, :4]).tolist())
        for rank, score in enumerate(top_scores, 1)
        if score > -np.inf
    ]
    assert_rows_equal(top_k.select("query_id", "place", "score"), expected)


def test_fold_in_computes_least_squares_factors_for_new_users(results, sample_folder):
    factors_pdf = results[queries.als_fold_in_new_users]
    reviews = brute_force.filter_valid_ratings(
        brute_force.read(sample_folder, "reviews")
    )
    train_reviews = reviews[reviews.received_at < DELIVERY_CUTOFF]
    assert_factors_fit_ratings(factors_pdf, train_reviews)
    is_new_user = ~reviews.user_id.isin(train_reviews.user_id)
    fold_in_reviews = reviews[
        is_new_user & reviews.business_id.isin(train_reviews.business_id)
    ]
    businesses = vectors(factors_pdf, "business")
    new_users = vectors(factors_pdf, "new_user")
    assert new_users.keys() == set(fold_in_reviews.user_id) != set()
    for user, user_ratings in fold_in_reviews.groupby("user_id"):
        rated_factors = np.stack(user_ratings.business_id.map(businesses))
        gram = rated_factors.T @ rated_factors + 0.01 * len(user_ratings) * np.eye(4)
        assert np.allclose(gram @ new_users[user], rated_factors.T @ user_ratings.stars)


def test_add_new_users_is_idempotent(spark, tmp_path):
    rows = [("user", "old", 1, [1.0, 0.0]), ("business", "b", 1, [0.0, 2.0])]
    FactorModel(spark.createDataFrame(rows, factors.FACTOR_SCHEMA)).save(
        f"{tmp_path}/model"
    )
    new_ratings = spark.createDataFrame(
        [("old", "b", 1.0), ("new", "b", 5.0), ("lost", "elsewhere", 2.0)],
        "user_id string, business_id string, stars double",
    )
    settings = FactorSettings(rank=2, regularisation=1)
    for _ in range(2):
        model = models.add_new_users(new_ratings, f"{tmp_path}/model", settings)
        assert_rows_equal(model.factors, [*rows, ("new_user", "new", 1, [0.0, 2.0])])
    assert_rows_equal(
        model.predict(new_ratings.drop("stars")).select("stars"),
        [(1.0,), (4.0,), (3.0,)],
    )


def test_tuned_model_beats_user_mean_baseline_without_label_leakage(
    spark, sample_folder, results, ratings
):
    holdout = results[queries.als_holdout_predictions].set_index("rating_id")
    assert set(holdout.index) == set(ratings.groupby("user_id").rating_id.max())
    warm = holdout[~holdout.is_cold]
    cold = holdout[holdout.is_cold]
    assert rmse(warm.predicted - warm.actual) <= 0.95 * rmse(
        warm.baseline - warm.actual
    )
    assert set(zip(cold.baseline, cold.predicted)) == {(3.6, 3.0)}

    is_holdout = F.col("rating_id").isin(holdout.index.tolist())
    altered_stars = F.when(is_holdout, 1.0).otherwise(F.col("stars"))
    altered_ratings = read_ratings(spark, sample_folder).withColumn(
        "stars", altered_stars
    )
    rerun = (
        evaluation.factor_backtest(altered_ratings).toPandas().set_index("rating_id")
    )
    assert np.allclose(
        rerun.predicted[holdout.index], holdout.predicted, rtol=0, atol=1e-9
    )


def test_best_hyperparameters_beat_user_mean_baseline(results):
    metrics = results[queries.als_parameter_search]
    assert set(zip(metrics.n_factors, metrics.reg_pct)) == set(
        product((2, 4, 8), (1, 10, 30))
    )
    (best,) = metrics[metrics.is_best].itertuples()
    assert best.holdout_rmse == metrics.holdout_rmse.min() < best.baseline_rmse
    assert (metrics.train_rmse < metrics.holdout_rmse).all()


def test_loss_decreases_monotonically(results, ratings):
    metrics = results[queries.als_convergence].sort_values("n_rounds")
    baseline = rmse(ratings.groupby("user_id").stars.transform("mean") - ratings.stars)
    assert list(metrics.n_rounds) == [1, 2, 5, 10, 20]
    assert set(metrics.n_ratings) == {len(ratings)}
    assert np.allclose(metrics.baseline_rmse, baseline)
    assert metrics.loss.is_monotonic_decreasing
    assert metrics.train_rmse.iloc[-1] <= 0.75 * baseline


@pytest.mark.parametrize(
    "actual, expected",
    [
        ("0.25 * neighbour_stars + 0.75 * factor_stars", [0, 0.25, 0.75]),
        ("2 * factor_stars - user_mean_stars", [0, 0, 1]),
    ],
)
def test_blend_weights_are_optimal(spark, actual, expected):
    columns = [
        F.rand(seed).alias(f"{name}_stars")
        for seed, name in zip((10, 20, 30), blend.BLEND_COMPONENTS)
    ]
    predictions = spark.range(500).select(*columns)
    train_df = predictions.selectExpr("*", f"{actual} AS actual", "false AS is_cold")
    assert list(blend.fit_weights(train_df).values()) == pytest.approx(
        expected, abs=1e-6
    )


def test_blend_holdout_rmse_is_comparable_to_best_component(spark, sample_folder):
    predicted = blend.predict_blend(
        *evaluation.hold_out_latest(read_ratings(spark, sample_folder))
    )
    warm = predicted.filter("NOT is_cold").toPandas()
    component_rmse = {
        name: rmse(warm[f"{name}_stars"] - warm.actual)
        for name in blend.BLEND_COMPONENTS
    }
    assert rmse(warm.stars - warm.actual) <= 1.02 * min(component_rmse.values())
    assert rmse(warm.stars - warm.actual) <= 0.9 * component_rmse["user_mean"]


def test_blend_scores_every_request(spark, odd_folder):
    scored = queries.blend_predictions(spark, odd_folder).toPandas()
    requests = brute_force.read(odd_folder, "score_requests")
    weighted_sum = sum(
        scored[f"{name}_stars"] * scored[f"{name}_weight"]
        for name in blend.BLEND_COMPONENTS
    )
    assert sorted(scored.request_id) == sorted(requests.request_id)
    assert scored.stars.between(1, 5).all()
    assert np.allclose(scored.stars, weighted_sum)
