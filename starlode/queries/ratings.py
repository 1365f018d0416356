"""Rating queries: id encoding, the rating matrix, user means and lookup-based predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.jobs.models import store_encoded_ratings
from starlode.operators import evaluation, ids, ratings
from starlode.plans.branches import union_all
from starlode.plans.lineage import new_scratch_path
from starlode.queries import sql
from starlode.queries.inputs import read_ratings
from starlode.settings import PAGE_SIZE
from starlode.sources.tables import read_table

HISTORY_BANDS = [0, 1, 5, 10, 20]


def id_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Map the ratings' user and business ids to separate zero-based indexes in lexicographic order."""
    return union_all(
        dictionary.select(F.lit(kind).alias("kind"), "id", "idx")
        for kind, dictionary in ids.build_id_dictionaries(
            read_ratings(spark, folder)
        ).items()
    )


ID_DICTIONARIES_SQL = f"""
    SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx
    FROM {sql.bidirectional_pairs_sql(sql.VALID_RATINGS)} GROUP BY kind, id"""


def encode_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ratings with integer indexes and return the stored rows with their decoded ids."""
    output_path = new_scratch_path(spark, "encoded")
    encoded_ratings, dictionaries = store_encoded_ratings(
        read_ratings(spark, folder), output_path
    )
    return ids.decode_ids(encoded_ratings, dictionaries).select(
        "rating_id", "user_idx", "business_idx", "stars", "user_id", "business_id"
    )


ENCODE_RATINGS_SQL = f"""
    SELECT rating_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
           dense_rank() OVER (ORDER BY business_id) - 1 AS business_idx, stars, user_id, business_id
    FROM {sql.VALID_RATINGS}"""


def flag_cold_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Flag cold-start requests, whose user or business does not appear in the ratings."""
    requests = read_table(spark, folder, "score_requests")
    flagged_requests = ratings.flag_cold_start_requests(
        read_ratings(spark, folder), requests
    )
    return flagged_requests.select(
        "request_id", "user_known", "business_known", "is_cold"
    )


FLAG_COLD_REQUESTS_SQL = f"""
    SELECT request_id, user_known, business_known, is_cold
    FROM {sql.mean_predictions_sql(sql.VALID_RATINGS, "score_requests")}"""


def fill_known_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each requested pair's latest rating, clamped to the scale and defaulting to 3.0."""
    latest_ratings = ratings.get_latest_ratings(read_ratings(spark, folder))
    predictions = ratings.fill_predictions(
        read_table(spark, folder, "score_requests"), latest_ratings
    )
    return predictions.select("request_id", "has_score", "stars")


FILL_KNOWN_RATINGS_SQL = f"""
    SELECT request_id, known.stars IS NOT NULL AS has_score,
           greatest(1, least(5, coalesce(known.stars, 3))) AS stars
    FROM score_requests LEFT JOIN {sql.rating_matrix_sql(sql.VALID_RATINGS)} known USING (user_id, business_id)"""


def user_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's rating count, distinct business count and mean rating."""
    return ratings.user_mean_rating(read_ratings(spark, folder))


USER_MEAN_RATING_SQL = f"""
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT business_id) AS n_businesses,
           avg(stars) AS mean_stars
    FROM {sql.VALID_RATINGS} GROUP BY user_id"""


def rating_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sparse rating vector of each user and each business, one vector per row."""
    return ratings.rating_vectors(read_ratings(spark, folder))


RATING_VECTORS_SQL = f"""
    SELECT kind, id, list(other_id ORDER BY other_id) AS other_ids,
           list(stars ORDER BY other_id) AS stars
    FROM {sql.bidirectional_pairs_sql(sql.rating_matrix_sql(sql.VALID_RATINGS))} GROUP BY kind, id"""


def rating_vector_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return rating vectors in pages of at most 100 entries to bound row size for hot keys."""
    return ratings.rating_vector_pages(read_ratings(spark, folder), PAGE_SIZE)


RATING_VECTOR_PAGES_SQL = f"""
    SELECT kind, id, skipped // {PAGE_SIZE} AS page,
           other_ids[skipped + 1 : skipped + {PAGE_SIZE}] AS other_ids,
           stars[skipped + 1 : skipped + {PAGE_SIZE}] AS stars, n_entries
    FROM (
        SELECT *, len(stars) AS n_entries, unnest(range(0, len(stars), {PAGE_SIZE})) AS skipped
        FROM ({RATING_VECTORS_SQL}))"""


def user_mean_holdout_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the user-mean baseline on each user's latest rating, grouped by history length."""
    return evaluation.user_mean_errors(read_ratings(spark, folder), HISTORY_BANDS)


USER_MEAN_HOLDOUT_ERRORS_SQL = f"""
    SELECT list_max(list_filter({HISTORY_BANDS}, lambda bound: bound <= n_ratings)) AS min_history,
           count(*) AS n_held, count(*) FILTER (is_cold) AS n_cold,
           sqrt(avg((baseline - actual) ^ 2)) AS rmse, avg(abs(baseline - actual)) AS mae
    FROM {sql.mean_predictions_sql(sql.TRAINING_RATINGS, sql.HOLDOUT_RATINGS)} GROUP BY min_history"""
