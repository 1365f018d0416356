"""Readers for the input views of a data folder that several queries share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.operators.ratings import filter_valid_ratings
from starlode.settings import DELIVERY_CUTOFF
from starlode.sources.tables import read_table


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ratings that have both ids and a finite ``stars`` value."""
    return filter_valid_ratings(read_table(spark, folder, "ratings"))


def read_pair_requests(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the pair requests of the given kind as ``pair_id``, ``id_1`` and ``id_2``."""
    return (
        read_table(spark, folder, "pair_requests")
        .filter(F.col("kind") == kind)
        .drop("kind")
    )


def read_review_batches(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Split the reviews into those received before ``DELIVERY_CUTOFF`` and those at or after it."""
    reviews = read_table(spark, folder, "reviews")
    is_before_cutoff = F.col("received_at") < F.lit(DELIVERY_CUTOFF).cast(
        "timestamp_ltz"
    )
    return reviews.filter(is_before_cutoff), reviews.filter(~is_before_cutoff)
