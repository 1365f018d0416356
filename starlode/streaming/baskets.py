"""Streaming jobs that maintain user baskets and itemset support from interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions.sets import to_sorted_set
from starlode.operators.baskets import (
    PAIR_KEY,
    build_baskets,
    filter_baskets,
    user_baskets,
)
from starlode.operators.containment import count_itemset_support
from starlode.plans.branches import union_all
from starlode.plans.lineage import materialize
from starlode.plans.skew import skew_join
from starlode.sources.store import Batch
from starlode.streaming.job import StoredStreamJob


class _BasketStream(StoredStreamJob):
    """Stores state in ``entries``, with one row per user-business pair to bound row size."""

    def _changes(self) -> DataFrame:
        return self.rows.select(*PAIR_KEY)

    def _absorb(
        self, changes_df: DataFrame, batch: Batch
    ) -> tuple[DataFrame | None, DataFrame]:
        """Append new entries; return the affected baskets' entries before and after the batch."""
        if batch.is_first:
            return None, batch.merge("entries", user_baskets(changes_df))
        incoming_df = materialize(user_baskets(changes_df))
        basket_ids_df = incoming_df.select("basket_id").distinct()
        existing_df = materialize(
            skew_join(self.store.merged("entries"), basket_ids_df, "basket_id", "semi")
        )
        new_df = batch.merge(
            "entries", incoming_df.join(existing_df, incoming_df.columns, "anti")
        )
        return existing_df, existing_df.unionByName(new_df)


class ActiveBasketsStream(_BasketStream):
    """Upserts the changed baskets that have more than ``larger_than`` businesses."""

    def __init__(self, interactions: DataFrame, path: str, larger_than: int) -> None:
        super().__init__(interactions, path)
        self.larger_than = larger_than

    def result(self) -> DataFrame:
        return self.store.merged("baskets", ["user_id"])

    def _publish(self, changes_df: DataFrame, batch: Batch) -> None:
        _, entries_df = self._absorb(changes_df, batch)
        baskets_df = build_baskets(filter_baskets(entries_df, self.larger_than))
        batch.merge(
            "baskets",
            baskets_df.toDF("user_id", "business_ids", "n_businesses"),
            ["user_id"],
        )


class ItemsetSupportStream(_BasketStream):
    """Maintains the support count of each non-empty watched set of ``business_ids``.

    Support is counted only over the baskets affected by a batch, before and after the update,
    and the delta is added to the stored count.
    """

    def __init__(
        self, interactions: DataFrame, watched_sets: DataFrame, path: str, support: int
    ) -> None:
        super().__init__(interactions, path)
        itemsets_df = watched_sets.select(
            "set_id", to_sorted_set("business_ids").alias("items")
        )
        self.watched = itemsets_df.filter(F.size("items") > 0)
        self.support = support

    def result(self) -> DataFrame:
        return self.store.snapshot("supports")

    def _publish(self, changes_df: DataFrame, batch: Batch) -> None:
        before_df, after_df = self._absorb(changes_df, batch)
        support_df = self._count(after_df)
        if before_df is not None:
            retractions_df = self._count(before_df).withColumn(
                "support", -F.col("support")
            )
            count_dfs = [self.result(), support_df, retractions_df]
            support_df = (
                union_all(count_dfs)
                .groupBy("set_id")
                .agg(F.sum("support").alias("support"))
            )
        is_frequent = F.col("support") >= self.support
        batch.replace("supports", support_df.withColumn("is_frequent", is_frequent))

    def _count(self, entries_df: DataFrame) -> DataFrame:
        return count_itemset_support(entries_df, self.watched).select(
            "set_id", "support"
        )
