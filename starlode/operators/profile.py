"""Summary statistics for a review table: counts, text length, and top users and businesses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.functions.stars import TOP_RATED_THRESHOLD, is_top_rated
from starlode.operators.baskets import ID_KINDS, stack_orientations
from starlode.plans.branches import union_all
from starlode.plans.ranking import top_per_group

DEFAULT_TOP_K = 20


def count_useful_reviews(threshold: int = 0) -> Column:
    """Count the reviews with more than ``threshold`` useful votes."""
    return F.count_if(F.col("useful") > threshold).alias("n_review_useful")


def count_top_rated_reviews(threshold: float = TOP_RATED_THRESHOLD) -> Column:
    """Count the reviews with finite stars above ``threshold``."""
    return F.count_if(is_top_rated(above=threshold)).alias("n_review_5_star")


def with_text_length(reviews: DataFrame) -> DataFrame:
    """Replace ``text``, if present, with ``text_length`` in code points."""
    if "text" not in reviews.columns:
        return reviews
    return reviews.withColumn("text_length", F.length("text")).drop("text")


def max_text_length() -> Column:
    """Return the maximum ``text_length``."""
    return F.max("text_length").alias("n_characters")


def count_distinct_users() -> Column:
    """Return the exact distinct count of users."""
    return F.count_distinct("user_id").alias("n_user")


def count_distinct_businesses() -> Column:
    """Return the exact distinct count of businesses."""
    return F.count_distinct("business_id").alias("n_business")


def review_totals() -> list[Column]:
    """Return the profile aggregates that need no ids. Apply ``with_text_length`` first."""
    return [count_useful_reviews(), count_top_rated_reviews(), max_text_length()]


def combine_totals() -> list[Column]:
    """Return aggregates that roll partial ``review_totals`` up to a coarser grain."""
    return [
        F.coalesce(F.sum("n_review_useful"), F.lit(0)).alias("n_review_useful"),
        F.coalesce(F.sum("n_review_5_star"), F.lit(0)).alias("n_review_5_star"),
        F.max("n_characters").alias("n_characters"),
    ]


def count_by_key(reviews: DataFrame) -> DataFrame:
    """Compute ``n_reviews`` per user and per business in one scan, labeled by ``kind``."""
    keyed_reviews = stack_orientations(reviews).filter(F.col("id").isNotNull())
    return keyed_reviews.groupBy("kind", "id").agg(F.count("*").alias("n_reviews"))


def top_ids_by_review_count(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` ids per kind by review count, with ``place``; break ties by id."""
    return top_per_group(counts, ["kind"], [F.desc("n_reviews"), "id"], k)


def assemble_profile(partial_stats: DataFrame, top_ids: DataFrame) -> DataFrame:
    """Combine partial statistics and top-k lists into a single-row profile.

    ``partial_stats`` has any number of rows with the totals, ``n_user`` and ``n_business``, which
    are aggregated. ``top_ids`` is the output of ``top_ids_by_review_count``.
    """
    agg_exprs = combine_totals()
    entry = F.struct(
        "place", F.struct("id", F.col("n_reviews").alias("count")).alias("leader")
    )
    for kind in ID_KINDS:
        ranked = F.sort_array(F.collect_list(F.when(F.col("kind") == kind, entry)))
        agg_exprs += [
            F.coalesce(F.sum(f"n_{kind}"), F.lit(0)).alias(f"n_{kind}"),
            ranked["leader"].alias(f"top20_{kind}"),
        ]
    return union_all([partial_stats, top_ids]).agg(*agg_exprs)


def review_profile(reviews: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return one row with three totals, plus a distinct count and top-k list per id kind."""
    counts = count_by_key(reviews)
    # Referencing n_reviews here too lets this branch reuse the top-k branch's shuffle.
    has_reviews = F.col("n_reviews") > 0
    distinct_counts = counts.agg(
        *[
            F.count_if(has_reviews & (F.col("kind") == kind)).alias(f"n_{kind}")
            for kind in ID_KINDS
        ]
    )
    totals = with_text_length(reviews).agg(*review_totals())
    return assemble_profile(
        union_all([totals, distinct_counts]), top_ids_by_review_count(counts, k)
    )
