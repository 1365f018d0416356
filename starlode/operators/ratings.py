"""Rating table transformations and lookup-based predictors.

*Ratings* have ``rating_id`` (higher is more recent), ``user_id``, ``business_id`` and ``stars``,
and have passed ``filter_valid_ratings``. *Requests* have ``user_id`` and ``business_id``.
Predictors preserve all request rows and columns and add ``stars``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions.stars import clamp, is_finite
from starlode.operators.baskets import PAIR_KEY, stack_orientations
from starlode.plans.branches import map_concurrently
from starlode.plans.lineage import materialize
from starlode.plans.ranking import collect_sorted, collect_sorted_pages
from starlode.plans.skew import skew_join

# Cold-start defaults for model and mean predictors, used if the user or business has no ratings.
MODEL_DEFAULT_STARS = 3.0
MEAN_DEFAULT_STARS = 3.6


def filter_valid_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null user and business ids and finite stars."""
    has_ids = F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    return raw_ratings.filter(has_ids & is_finite("stars"))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rating matrix: the latest ``stars`` for each user-business pair."""
    return ratings.groupBy(*PAIR_KEY).agg(F.max_by("stars", "rating_id").alias("stars"))


def user_means(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_stars`` per user, including superseded ratings."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), F.avg("stars").alias("mean_stars")
    )


def user_mean_rating(ratings: DataFrame) -> DataFrame:
    """Compute ``user_means`` plus ``n_businesses``, the number of distinct businesses rated."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("mean_stars"),
    )


def rating_vectors(ratings: DataFrame) -> DataFrame:
    """Return the rating matrix's rows and columns as parallel ``other_ids`` and ``stars`` arrays.

    In this export format, each vector is a single row and must fit in one task's memory.
    ``rating_vector_pages`` has no such limit. The library itself reads neither format.
    """
    vectors = collect_sorted(
        _rating_matrix_cells(ratings), ["kind", "id"], "cell", "cells"
    )
    return vectors.select(
        "kind", "id", F.col("cells.other_id").alias("other_ids"), "cells.stars"
    )


def rating_vector_pages(ratings: DataFrame, page_size: int) -> DataFrame:
    """Return ``rating_vectors`` in bounded pages, each with the full vector's ``n_entries``."""
    pages = collect_sorted_pages(
        _rating_matrix_cells(ratings), ["kind", "id"], "cell", page_size
    )
    array_exprs = ["values.other_id AS other_ids", "values.stars"]
    return pages.selectExpr("kind", "id", "page", *array_exprs, "n_values AS n_entries")


def _rating_matrix_cells(ratings: DataFrame) -> DataFrame:
    return stack_orientations(get_latest_ratings(ratings)).withColumn(
        "cell", F.struct("other_id", "stars")
    )


@dataclass(frozen=True)
class UserMeanModel:
    """Lookup tables for the user-mean predictor: ``user_means`` and the rated businesses."""

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> UserMeanModel:
        """Build the model from ratings."""
        return cls(user_means(ratings), ratings.select("business_id").distinct())

    def materialized(self) -> UserMeanModel:
        """Return a materialized copy of the model for reuse across request batches."""
        tables = (self.users, self.businesses)
        return UserMeanModel(
            *map_concurrently(self.users.sparkSession, materialize, tables)
        )

    def explain(
        self, requests: DataFrame, default: float = MEAN_DEFAULT_STARS
    ) -> DataFrame:
        """Add the prediction as ``baseline``, along with the columns it is derived from.

        These are the ``user_means`` columns, ``user_known``, ``business_known`` and
        ``is_cold``. A request is a cold start if either id is unknown.
        """
        businesses = self.businesses.withColumn("business_known", F.lit(True))
        with_user_means = skew_join(requests, self.users, "user_id", "left")
        baseline = F.when(F.col("is_cold"), default).otherwise(clamp("mean_stars"))
        return (
            skew_join(with_user_means, businesses, "business_id", "left")
            .fillna({"n_ratings": 0, "business_known": False})
            .withColumn("user_known", F.col("n_ratings") > 0)
            .withColumn("is_cold", ~(F.col("user_known") & F.col("business_known")))
            .withColumn("baseline", baseline)
        )

    def predict(
        self, requests: DataFrame, default: float = MEAN_DEFAULT_STARS
    ) -> DataFrame:
        """Add ``stars``: the user's clamped mean, or ``default`` for a cold-start request."""
        explained = self.explain(requests, default)
        return explained.select(*requests.columns, F.col("baseline").alias("stars"))


def flag_cold_start_requests(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Flag requests with an unknown user or business; see ``UserMeanModel.explain``."""
    return UserMeanModel.of(ratings).explain(requests)


def fill_predictions(
    requests: DataFrame, scores: DataFrame, default: float = MODEL_DEFAULT_STARS
) -> DataFrame:
    """Join scores, one per pair, to requests, adding ``has_score`` and the clamped ``stars``."""
    clamped_scores = scores.select(*PAIR_KEY, clamp("stars").alias("score"))
    return skew_join(requests, clamped_scores, PAIR_KEY, "left").select(
        *requests.columns,
        F.col("score").isNotNull().alias("has_score"),
        F.coalesce("score", F.lit(default)).alias("stars"),
    )


def predict_user_mean(
    ratings: DataFrame, requests: DataFrame, default: float = MEAN_DEFAULT_STARS
) -> DataFrame:
    """Predict the user's mean rating for each request; see ``UserMeanModel.predict``."""
    return UserMeanModel.of(ratings).predict(requests, default)
