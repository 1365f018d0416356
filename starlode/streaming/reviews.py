"""Streaming aggregations over reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions.dates import utc_month
from starlode.operators import profile, states
from starlode.operators.baskets import ID_KINDS, PAIR_KEY, stack_orientations
from starlode.plans.branches import union_all
from starlode.plans.ranking import top_per_group
from starlode.sources.store import Batch
from starlode.streaming.job import StoredStreamJob


class ReviewProfileStream(StoredStreamJob):
    """Publishes the review profile after every batch.

    A single Spark state store holds the review count per ID. Counts never decrease, so the top-k
    rankings can be recomputed from the previous rankings and the updated IDs. An ID is new if its
    first batch is also its latest, and new IDs are added to the published distinct counts. The
    cost of a batch is therefore proportional to its size.
    """

    def result(self) -> DataFrame:
        return self.store.snapshot("profile")

    def _changes(self) -> DataFrame:
        ids_df = (
            stack_orientations(self.rows.select(*PAIR_KEY))
            .select("kind", "id")
            .dropna()
        )
        # Rows with a null kind form a single group that holds the running totals.
        reviews = profile.with_text_length(self.rows.select("useful", "stars", "text"))
        # In a stream, current_timestamp() is the batch start time and is stable across replays.
        return (
            union_all([ids_df, reviews])
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("kind", "id")
            .agg(
                F.count("*").alias("n_reviews"),
                *profile.review_totals(),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def _publish(self, changes_df: DataFrame, batch: Batch) -> None:
        changes_df = batch.replace("changes", changes_df)
        candidates_df = changes_df.drop("is_new")
        id_counts_df = changes_df.filter("is_new").select(
            *[
                (F.col("kind") == kind).cast("long").alias(f"n_{kind}")
                for kind in ID_KINDS
            ]
        )
        if not batch.is_first:
            id_counts_df = id_counts_df.union(
                self.result().select(*id_counts_df.columns)
            )
            metric_columns = candidates_df.drop("kind", "id").columns
            union_df = candidates_df.unionByName(
                self.store.snapshot("standings").drop("place")
            )
            candidates_df = union_df.groupBy("kind", "id").agg(
                *[F.max(name).alias(name) for name in metric_columns]
            )
        rankings_df = batch.replace(
            "standings", profile.top_ids_by_review_count(candidates_df)
        )
        totals_df = union_all([rankings_df.filter("kind IS NULL"), id_counts_df])
        top_ids_df = rankings_df.select("kind", "id", "n_reviews", "place").dropna()
        batch.replace("profile", profile.assemble_profile(totals_df, top_ids_df))


class StateStarsStream(StoredStreamJob):
    """Publishes the ranking of states by mean star rating after every batch.

    Each batch is pre-aggregated by business before the join with ``businesses``, and its totals
    are added to the stored totals. The stored ranking is the only streaming state.
    """

    def __init__(self, reviews: DataFrame, businesses: DataFrame, path: str) -> None:
        super().__init__(reviews, path)
        self.businesses = businesses

    def result(self) -> DataFrame:
        return self.store.snapshot("ranking").select(
            "state", "n_reviews", "stars", "place"
        )

    def _changes(self) -> DataFrame:
        return self.rows.select("business_id", "stars")

    def _publish(self, changes_df: DataFrame, batch: Batch) -> None:
        totals_df = states.state_totals(changes_df, self.businesses)
        if not batch.is_first:
            totals_df = states.merge_state_totals(
                union_all([totals_df, self.store.snapshot("ranking")])
            )
        batch.replace("ranking", states.rank_states(totals_df))


class MonthlyTopBusinessesStream(StoredStreamJob):
    """Maintains the ``k`` most reviewed businesses per UTC month; late data updates past months."""

    _KEY = ("month_start", "place")

    def __init__(self, reviews: DataFrame, path: str, k: int = 20) -> None:
        super().__init__(reviews, path)
        self.k = k

    def result(self) -> DataFrame:
        return self.store.merged("lists", self._KEY)

    def _changes(self) -> DataFrame:
        monthly_df = self.rows.select(
            utc_month("reviewed_at").alias("month_start"), "business_id"
        )
        return (
            monthly_df.dropna()
            .groupBy(*monthly_df.columns)
            .agg(F.count("*").alias("n_reviews"))
        )

    def _publish(self, changes_df: DataFrame, batch: Batch) -> None:
        counts_df = batch.replace("changes", changes_df)
        if not batch.is_first:
            # Counts never decrease, so only the previous top k and the updated rows need ranking.
            months_df = counts_df.select("month_start").distinct()
            previous_top_df = (
                self.result().join(months_df, "month_start", "semi").drop("place")
            )
            counts_df = (
                counts_df.unionByName(previous_top_df)
                .groupBy("month_start", "business_id")
                .agg(F.max("n_reviews").alias("n_reviews"))
            )
        top_df = top_per_group(
            counts_df, ["month_start"], [F.desc("n_reviews"), "business_id"], self.k
        )
        batch.merge(
            "lists", top_df.select(*self._KEY, "business_id", "n_reviews"), self._KEY
        )
