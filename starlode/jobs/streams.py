"""Build and run streaming jobs over the tables in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from starlode.settings import ACTIVE_USER_THRESHOLD, MIN_SUPPORT
from starlode.sources.tables import read_table, stream_table
from starlode.streaming import baskets, ratings, reviews
from starlode.streaming.job import StreamJob

# Maps each job name to its streaming source table.
STREAMED_TABLES = {
    "review_profile": "reviews",
    "state_stars": "reviews",
    "monthly_top_businesses": "reviews",
    "active_user_baskets": "interactions",
    "itemset_support": "interactions",
    "rating_upsert": "ratings",
    "score_requests": "score_requests",
}


def open_stream(
    spark: SparkSession,
    name: str,
    folder: str,
    state_path: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Create one of the jobs in ``STREAMED_TABLES`` with the default settings."""
    source = stream_table(spark, folder, STREAMED_TABLES[name], files_per_batch)
    read_static = partial(read_table, spark, folder)
    match name:
        case "review_profile":
            return reviews.ReviewProfileStream(source, state_path)
        case "state_stars":
            return reviews.StateStarsStream(
                source, read_static("businesses"), state_path
            )
        case "monthly_top_businesses":
            return reviews.MonthlyTopBusinessesStream(source, state_path)
        case "active_user_baskets":
            return baskets.ActiveBasketsStream(
                source, state_path, ACTIVE_USER_THRESHOLD
            )
        case "itemset_support":
            return baskets.ItemsetSupportStream(
                source, read_static("watched_sets"), state_path, MIN_SUPPORT
            )
        case "rating_upsert":
            return ratings.RatingMatrixStream(source, state_path)
    return ratings.ScoreRequestsStream(source, read_static("ratings"), state_path)


def run_stream(
    spark: SparkSession,
    name: str,
    folder: str,
    state_path: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job until all available files have been processed.

    If ``every`` is set, e.g. to ``5 minutes``, the job keeps running with that trigger interval.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    job = open_stream(spark, name, folder, state_path, files_per_batch)
    job.start(**trigger).awaitTermination()
