"""State-level rankings, profiles and audits of reviews joined to the business table.

Where possible, reviews are pre-aggregated per business to avoid skew, so even the most reviewed
business contributes only one row to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlode.functions.stars import is_finite
from starlode.operators import profile
from starlode.plans.ranking import number_rows, top_per_group
from starlode.plans.skew import skew_join


def _finite_stars() -> Column:
    return F.when(is_finite("stars"), F.col("stars"))


def _ranking_order() -> list[Column]:
    # Round so that equal means still tie despite floating-point error from summation order.
    return [F.round("stars", 12).desc(), F.col("state")]


def _business_state_lookup(businesses: DataFrame) -> DataFrame:
    return businesses.select("business_id", "state").dropna()


def join_review_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``state``. Unmatched reviews are dropped; duplicate business rows duplicate reviews."""
    joined = skew_join(
        reviews, businesses.select("business_id", "state"), "business_id"
    )
    return joined.select(*reviews.columns, "state")


def state_totals(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute the row count and ``star_sum`` per state over rated reviews joined to businesses."""
    per_business = (
        reviews.filter(is_finite("stars"))
        .groupBy("business_id")
        .agg(F.count("*").alias("n_reviews"), F.sum("stars").alias("star_sum"))
    )
    return merge_state_totals(
        skew_join(_business_state_lookup(businesses), per_business, "business_id")
    )


def merge_state_totals(totals: DataFrame) -> DataFrame:
    """Sum partial totals per state and compute the mean as ``stars``."""
    return (
        totals.groupBy("state")
        .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("star_sum").alias("star_sum"))
        .withColumn("stars", F.col("star_sum") / F.col("n_reviews"))
    )


def avg_stars_by_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each state's mean stars, averaged over reviews rather than per-business means."""
    return state_totals(reviews, businesses).select("state", "stars", "n_reviews")


def rank_states(state_means: DataFrame) -> DataFrame:
    """Add the rank as ``place``, ordered by ``stars`` descending and then by state."""
    ranked = number_rows(state_means, _ranking_order())
    return ranked.withColumn("place", F.col("place").cast("int"))


def top_states(state_means: DataFrame, k: int = 5) -> DataFrame:
    """Return the first ``k`` rows of ``rank_states`` without a full sort."""
    top_k = state_means.orderBy(*_ranking_order()).limit(k)
    return top_k.withColumn(
        "place", F.row_number().over(Window.orderBy(*_ranking_order()))
    )


def top_businesses_by_state(
    reviews: DataFrame, businesses: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` most reviewed businesses in each state, with their mean stars."""
    per_business = reviews.groupBy("business_id").agg(
        F.count("*").alias("n_reviews"), F.avg(_finite_stars()).alias("stars")
    )
    with_state = skew_join(
        _business_state_lookup(businesses).distinct(), per_business, "business_id"
    )
    top_k = top_per_group(
        with_state, ["state"], [F.desc("n_reviews"), "business_id"], k
    )
    return top_k.select("state", "place", "business_id", "n_reviews", "stars")


def state_review_profile(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute the review profile for each state.

    ``usual_stars`` averages each author's overall mean rating over the state's reviews. If
    ``stars`` exceeds it, the difference reflects business quality rather than reviewer bias.
    """
    with_length = profile.with_text_length(reviews)
    per_pair = with_length.groupBy("user_id", "business_id").agg(
        F.count("*").alias("n_reviews"),
        *profile.review_totals(),
        F.count(_finite_stars()).alias("n_rated"),
        F.sum(_finite_stars()).alias("star_sum"),
    )
    user_means = reviews.groupBy("user_id").agg(F.avg(_finite_stars()).alias("usual"))
    with_state = skew_join(
        per_pair, _business_state_lookup(businesses).distinct(), "business_id"
    )
    n_with_user_mean = F.sum(F.when(F.col("usual").isNotNull(), F.col("n_rated")))
    weighted_mean_sum = F.sum(F.col("usual") * F.col("n_rated"))
    return (
        skew_join(with_state, user_means, "user_id", "left")
        .groupBy("state")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            *profile.combine_totals(),
            profile.count_distinct_users(),
            profile.count_distinct_businesses(),
            F.try_divide(F.sum("star_sum"), F.sum("n_rated")).alias("stars"),
            F.try_divide(weighted_mean_sum, n_with_user_mean).alias("usual_stars"),
        )
    )


def business_match_audit(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Report businesses that are ``unlisted``, ``unreviewed``, ``conflicting`` or ``repeated``.

    State rankings drop reviews of unlisted businesses and overcount conflicting or repeated ones.
    """
    review_counts = reviews.groupBy("business_id").agg(F.count("*").alias("n_reviews"))
    listing_counts = businesses.groupBy("business_id").agg(
        F.count("*").alias("n_listings"), F.count_distinct("state").alias("n_states")
    )
    problem = (
        F.when(F.col("n_listings") == 0, "unlisted")
        .when(F.col("n_reviews") == 0, "unreviewed")
        .when(F.col("n_states") > 1, "conflicting")
        .when(F.col("n_listings") > 1, "repeated")
    )
    return (
        review_counts.join(listing_counts, "business_id", "full")
        .fillna(0)
        .select(
            "business_id",
            problem.alias("problem"),
            "n_reviews",
            "n_listings",
            "n_states",
        )
        .dropna()
    )
