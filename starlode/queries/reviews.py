"""Counts, rankings and data quality audits for the reviews and businesses tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlode.jobs.summaries import store_monthly_sketches
from starlode.operators import profile, sketches, states
from starlode.plans.lineage import new_scratch_path
from starlode.queries import sql
from starlode.sources.tables import read_table


def _read_reviews_and_businesses(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "reviews"), read_table(spark, folder, "businesses")


def review_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return seven summary metrics for the reviews table as a single row."""
    return profile.review_profile(read_table(spark, folder, "reviews"))


REVIEW_PROFILE_SQL = f"SELECT * FROM {sql.review_profile_sql('reviews')}"


def review_counts_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews per user and per business."""
    return profile.count_by_key(read_table(spark, folder, "reviews"))


REVIEW_COUNTS_BY_KEY_SQL = f"""
    SELECT kind, id, count(*) AS n_reviews
    FROM {sql.bidirectional_pairs_sql("reviews")} WHERE id IS NOT NULL GROUP BY ALL"""


def top_users_and_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 users and top 20 businesses by exact review count."""
    top_ids = profile.top_ids_by_review_count(review_counts_by_key(spark, folder))
    return top_ids.select("kind", "place", "id", "n_reviews")


TOP_USERS_AND_BUSINESSES_SQL = f"""
    SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY n_reviews DESC, id)::INT AS place,
           id, n_reviews
    FROM ({REVIEW_COUNTS_BY_KEY_SQL}) QUALIFY place <= 20"""


def approx_top_users_and_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the top 20 users and businesses by review count without a counter for every id."""
    return sketches.approx_top_ids(read_table(spark, folder, "reviews"))


def approx_distinct_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users and businesses per month, per year and overall from stored sketches."""
    reviews = read_table(spark, folder, "reviews")
    output_path = new_scratch_path(spark, "summaries")
    return sketches.estimate_distinct_by_period(
        store_monthly_sketches(reviews, output_path)
    )


def reviews_with_state(spark: SparkSession, folder: str) -> DataFrame:
    """Join each review to its business's state, returning one row per matching listing."""
    reviews, businesses = _read_reviews_and_businesses(spark, folder)
    projected_reviews = reviews.select("review_id", "user_id", "business_id", "stars")
    return states.join_review_state(projected_reviews, businesses)


REVIEWS_WITH_STATE_SQL = """
    SELECT review_id, user_id, business_id, stars, state
    FROM reviews JOIN businesses USING (business_id)"""


def rank_states(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all states by mean review rating."""
    return states.rank_states(
        states.avg_stars_by_state(*_read_reviews_and_businesses(spark, folder))
    )


RANK_STATES_SQL = f"SELECT * FROM {sql.state_ranking_sql('reviews', 'businesses')}"


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five states by mean review rating."""
    state_means = states.avg_stars_by_state(
        *_read_reviews_and_businesses(spark, folder)
    )
    return states.top_states(state_means).select("place", "state", "stars", "n_reviews")


TOP_STATES_SQL = (
    f"SELECT place, state, stars, n_reviews FROM ({RANK_STATES_SQL}) WHERE place <= 5"
)


def state_review_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each state's reviews, including its mean rating and its reviewers' overall mean."""
    return states.state_review_profile(*_read_reviews_and_businesses(spark, folder))


STATE_REVIEW_PROFILE_SQL = f"""
    SELECT state, count(*) AS n_reviews, count(*) FILTER (useful > 0) AS n_review_useful,
           count(*) FILTER (rated > 4) AS n_review_5_star, max(length(text))::INT AS n_characters,
           count(DISTINCT user_id) AS n_user, count(DISTINCT business_id) AS n_business,
           avg(rated) AS stars,
           avg(usual) FILTER (user_id IS NOT NULL AND rated IS NOT NULL) AS usual_stars
    FROM (
        SELECT *, if(isfinite(stars), stars, NULL) AS rated,
               avg(rated) OVER (PARTITION BY user_id) AS usual
        FROM reviews)
    JOIN {sql.BUSINESS_STATES} USING (business_id)
    GROUP BY state"""


def top_businesses_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most reviewed businesses per state, with their mean ratings."""
    return states.top_businesses_by_state(*_read_reviews_and_businesses(spark, folder))


TOP_BUSINESSES_BY_STATE_SQL = f"""
    SELECT state,
           row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, business_id)::INT AS place,
           business_id, count(*) AS n_reviews, avg(stars) FILTER (isfinite(stars)) AS stars
    FROM reviews JOIN {sql.BUSINESS_STATES} USING (business_id)
    GROUP BY state, business_id QUALIFY place <= 20"""


def business_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report businesses with no reviews, or whose reviews the state join drops or duplicates."""
    return states.business_match_audit(*_read_reviews_and_businesses(spark, folder))


BUSINESS_MATCH_AUDIT_SQL = """
    SELECT business_id,
           CASE WHEN n_listings = 0 THEN 'unlisted' WHEN n_reviews = 0 THEN 'unreviewed'
                WHEN n_states > 1 THEN 'conflicting' WHEN n_listings > 1 THEN 'repeated'
           END AS problem, n_reviews, n_listings, n_states
    FROM (
        SELECT business_id, count(*) FILTER (is_review) AS n_reviews,
               count(*) FILTER (NOT is_review) AS n_listings, count(DISTINCT state) AS n_states
        FROM (SELECT business_id, state, false AS is_review FROM businesses
              UNION ALL SELECT business_id, NULL, true FROM reviews)
        GROUP BY business_id)
    WHERE business_id IS NOT NULL AND problem IS NOT NULL"""
