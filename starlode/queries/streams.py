"""Queries that run each streaming job over all available data in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlode.jobs.streams import open_stream
from starlode.plans.lineage import new_scratch_path
from starlode.queries import sql
from starlode.queries.itemsets import COUNT_ITEMSET_SUPPORT_SQL
from starlode.settings import ACTIVE_USER_THRESHOLD, MIN_SUPPORT


def _run_available_now(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return open_stream(spark, name, folder, new_scratch_path(spark, name)).catch_up()


def stream_review_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all reviews and return the final review profile."""
    return _run_available_now(spark, folder, "review_profile")


STREAM_REVIEW_PROFILE_SQL = f"SELECT * FROM {sql.review_profile_sql('reviews')}"


def stream_state_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all reviews and return the states ranked by mean star rating."""
    return _run_available_now(spark, folder, "state_stars")


STREAM_STATE_STARS_SQL = f"""
    SELECT state, n_reviews, stars, place FROM {sql.state_ranking_sql("reviews", "businesses")}"""


def stream_monthly_top_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all reviews and return the 20 most reviewed businesses per month."""
    return _run_available_now(spark, folder, "monthly_top_businesses")


STREAM_MONTHLY_TOP_BUSINESSES_SQL = """
    SELECT month_start, row_number() OVER busiest_first::INT AS place, business_id, n_reviews
    FROM (
        SELECT date_trunc('month', make_timestamp(epoch_us(reviewed_at)))::DATE AS month_start,
               business_id, count(*) AS n_reviews
        FROM reviews WHERE reviewed_at IS NOT NULL AND business_id IS NOT NULL GROUP BY ALL)
    WINDOW busiest_first AS (PARTITION BY month_start ORDER BY n_reviews DESC, business_id)
    QUALIFY place <= 20"""


def stream_active_user_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all interactions and return the baskets with more than 8 businesses."""
    return _run_available_now(spark, folder, "active_user_baskets")


STREAM_ACTIVE_USER_BASKETS_SQL = f"""
    SELECT basket AS user_id, list(item ORDER BY item) AS business_ids, size AS n_businesses
    FROM {sql.basket_entries_sql("interactions")} WHERE size > {ACTIVE_USER_THRESHOLD} GROUP BY basket, size"""


def stream_itemset_support(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all interactions and return the support of the watched itemsets."""
    return _run_available_now(spark, folder, "itemset_support")


STREAM_ITEMSET_SUPPORT_SQL = f"""
    SELECT set_id, support, support >= {MIN_SUPPORT} AS is_frequent
    FROM ({COUNT_ITEMSET_SUPPORT_SQL}) WHERE set_size > 0"""


def stream_rating_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all ratings and return the latest per user-business pair, with the user's mean."""
    return _run_available_now(spark, folder, "rating_upsert")


STREAM_RATING_UPSERT_SQL = f"""
    SELECT user_id, business_id, rating_id, stars, count(*) OVER pair AS n_ratings,
           avg(stars) OVER (PARTITION BY user_id) AS user_mean
    FROM {sql.VALID_RATINGS}
    WINDOW pair AS (PARTITION BY user_id, business_id)
    QUALIFY rating_id = max(rating_id) OVER pair"""


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all score requests and return their user-mean predictions."""
    return _run_available_now(spark, folder, "score_requests")


STREAM_SCORE_REQUESTS_SQL = f"""
    SELECT request_id, user_id, business_id, baseline AS stars
    FROM {sql.mean_predictions_sql(sql.VALID_RATINGS, "score_requests")}"""
