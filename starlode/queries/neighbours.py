"""User similarity and neighbourhood-based collaborative filtering (CF) queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.operators import correlation, evaluation, neighbours
from starlode.queries import sql
from starlode.queries.inputs import read_pair_requests, read_ratings
from starlode.sources.tables import read_table

# In hundredths. The last threshold exceeds any correlation, so it gives the user-mean baseline error.
SWEPT_THRESHOLDS = (0, 25, 50, 75, 250)

_MATRIX = sql.rating_matrix_sql(sql.VALID_RATINGS)
_WEIGHTS = sql.weights(sql.VALID_RATINGS)


def _read_rating_entries(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.rating_entries(read_ratings(spark, folder))


def pearson_for_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation of ratings for the requested user pairs."""
    pairs = read_pair_requests(spark, folder, "user")
    correlations = correlation.pearson_for_pairs(
        _read_rating_entries(spark, folder), pairs
    )
    return correlations.select("pair_id", "n_shared", "weight")


PEARSON_FOR_PAIRS_SQL = f"""
    SELECT pair_id, coalesce(n_shared, 0) AS n_shared, coalesce(weight, 0) AS weight
    FROM pair_requests LEFT JOIN {_WEIGHTS} USING (id_1, id_2) WHERE kind = 'user'"""


def pearson_user_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation for all user pairs with at least two co-rated businesses."""
    pairs = correlation.find_correlated_pairs(_read_rating_entries(spark, folder))
    return pairs.toDF("user_id_1", "user_id_2", "n_shared", "weight")


PEARSON_USER_SIMILARITY_SQL = f"""
    SELECT id_1 AS user_id_1, id_2 AS user_id_2, n_shared, weight
    FROM {_WEIGHTS} WHERE id_1 < id_2 AND n_shared >= 2"""


def nearest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's ten most correlated neighbours with at least three co-rated businesses."""
    return correlation.find_nearest_users(_read_rating_entries(spark, folder))


NEAREST_USERS_SQL = f"""
    SELECT id_1 AS user_id,
           row_number() OVER (PARTITION BY id_1 ORDER BY round(weight, 9) DESC, id_2)::INT AS place,
           id_2 AS neighbour_id, n_shared, weight
    FROM {_WEIGHTS} WHERE id_1 <> id_2 AND n_shared >= 3 AND weight > 0 QUALIFY place <= 10"""


def recommend_user_cf(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend each user's top five unrated businesses using user-based CF.

    A candidate must have been rated by at least two of the user's nearest neighbours.
    """
    return neighbours.recommend_user_cf(read_ratings(spark, folder))


RECOMMEND_USER_CF_SQL = f"""
    WITH voted AS (
        SELECT nearest.user_id, business_id, count(*)::INT AS n_neighbours,
               sum(weight * deviation) / sum(weight) AS shift
        FROM ({NEAREST_USERS_SQL}) nearest JOIN {_MATRIX} vote ON vote.user_id = neighbour_id
        GROUP BY ALL HAVING count(*) >= 2),
    scored AS (
        SELECT user_id, business_id, n_neighbours, greatest(1, least(5, mean + shift)) AS stars
        FROM voted ANTI JOIN {_MATRIX} USING (user_id, business_id)
        JOIN (SELECT DISTINCT user_id, mean FROM {_MATRIX}) USING (user_id))
    SELECT user_id, row_number() OVER best_first::INT AS place, business_id, n_neighbours, stars
    FROM scored
    WINDOW best_first AS (PARTITION BY user_id ORDER BY round(stars, 9) DESC, business_id)
    QUALIFY place <= 5"""


def predict_business_cf(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each requested rating from the user's ratings of correlated businesses."""
    requests = read_table(spark, folder, "score_requests")
    predictions = neighbours.predict_business_cf(read_ratings(spark, folder), requests)
    return predictions.select("request_id", "n_neighbours", "stars")


PREDICT_BUSINESS_CF_SQL = f"""
    WITH swapped_ratings AS (
        SELECT * REPLACE (business_id AS user_id, user_id AS business_id) FROM {sql.VALID_RATINGS}),
    swapped_requests AS (
        SELECT * REPLACE (business_id AS user_id, user_id AS business_id) FROM score_requests)
    SELECT request_id, n_neighbours, stars
    FROM {sql.neighbour_predictions_sql("swapped_ratings", "swapped_requests")}"""


def predict_from_similar_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each requested rating from the user's ratings of Jaccard-similar businesses."""
    requests = read_table(spark, folder, "score_requests")
    predictions = neighbours.predict_from_similar_businesses(
        read_ratings(spark, folder), requests
    )
    return predictions.select("request_id", "n_neighbours", "stars")


PREDICT_FROM_SIMILAR_BUSINESSES_SQL = f"""
    SELECT request_id, coalesce(n, 0) AS n_neighbours,
           if(is_cold, 3.6, greatest(1, least(5, coalesce(average, mean)))) AS stars
    FROM {sql.mean_predictions_sql(sql.VALID_RATINGS, "score_requests")}
    LEFT JOIN (
        SELECT request_id, count(*) AS n, sum(similarity * stars) / sum(similarity) AS average
        FROM score_requests request
        JOIN {sql.basket_overlaps_sql(sql.basket_entries_sql(sql.VALID_RATINGS, "business_id", "user_id"))}
            ON id_1 = request.business_id AND id_1 <> id_2 AND similarity >= 0.5
        JOIN {_MATRIX} vote ON vote.user_id = request.user_id AND vote.business_id = id_2
        GROUP BY request_id) USING (request_id)"""


def user_cf_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the holdout RMSE of user-based CF at five weight thresholds."""
    thresholds = [percent / 100 for percent in SWEPT_THRESHOLDS]
    sweep_results = evaluation.neighbour_threshold_sweep(
        read_ratings(spark, folder), thresholds
    )
    percent = F.round(F.col("min_weight") * 100).cast("int").alias("threshold_pct")
    return sweep_results.select(percent, "n_held", "n_with_neighbours", "rmse")


USER_CF_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(
    f"""
    SELECT {percent} AS threshold_pct, count(*) AS n_held,
           count(*) FILTER (n_neighbours > 0) AS n_with_neighbours,
           sqrt(avg((stars - actual) ^ 2)) AS rmse
    FROM {sql.neighbour_predictions_sql(sql.TRAINING_RATINGS, sql.HOLDOUT_RATINGS, percent / 100)}"""
    for percent in SWEPT_THRESHOLDS
)
