"""Streaming jobs that maintain the rating matrix and score prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starlode.operators.baskets import PAIR_KEY
from starlode.operators.ratings import UserMeanModel, filter_valid_ratings
from starlode.plans.skew import skew_join
from starlode.sources.store import Batch
from starlode.streaming.job import StoredStreamJob, StreamJob


class RatingMatrixStream(StoredStreamJob):
    """Upserts the latest rating (by ``rating_id``) per user-business pair and each user's mean.

    A user's mean is stored once, in a row with a null ``business_id``, and joined at read time.
    A new rating therefore rewrites only two rows, regardless of how many ratings the user has.
    """

    def result(self) -> DataFrame:
        stored_df = self.store.merged("ratings", PAIR_KEY)
        user_means_df = stored_df.filter("business_id IS NULL").selectExpr(
            "user_id", "mean AS user_mean"
        )
        return skew_join(
            stored_df.filter("business_id IS NOT NULL").drop("mean"),
            user_means_df,
            "user_id",
        )

    def _changes(self) -> DataFrame:
        return (
            filter_valid_ratings(self.rows)
            .withColumn("business_id", F.explode(F.array("business_id", F.lit(None))))
            .groupBy(*PAIR_KEY)
            .agg(
                F.max("rating_id").alias("rating_id"),
                F.max_by("stars", "rating_id").alias("stars"),
                F.count("*").alias("n_ratings"),
                F.avg("stars").alias("mean"),
            )
        )

    def _publish(self, changes_df: DataFrame, batch: Batch) -> None:
        batch.merge("ratings", changes_df, PAIR_KEY)


class ScoreRequestsStream(StreamJob):
    """Appends a user-mean prediction for every request to ``<path>/predictions``.

    The ratings are summarised once per start. The file sink's log makes each answer appear
    exactly once to readers of the folder.
    """

    def __init__(self, requests: DataFrame, ratings: DataFrame, path: str) -> None:
        super().__init__(requests, path)
        self.predictions = (
            UserMeanModel.of(filter_valid_ratings(ratings))
            .materialized()
            .predict(requests)
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.predictions.schema).parquet(
            f"{self.path}/predictions"
        )

    def _writer(self) -> DataStreamWriter:
        writer = self.predictions.writeStream.format("parquet")
        return writer.option("path", f"{self.path}/predictions")
