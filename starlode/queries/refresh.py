"""Incremental refresh queries that store results for one review batch, then apply the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlode.jobs import refresh
from starlode.plans.lineage import new_scratch_path
from starlode.queries import sql
from starlode.queries.inputs import read_review_batches
from starlode.settings import DELIVERY_CUTOFF, MIN_SUPPORT

_EARLIER = f"reviews WHERE received_at < TIMESTAMPTZ '{DELIVERY_CUTOFF}'"


def refresh_frequent_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh frequent business itemsets with the second review batch.

    Each itemset has status ``new``, ``grown`` or ``same``.
    """
    initial_batch, incremental_batch = read_review_batches(spark, folder)
    store_path = new_scratch_path(spark, "frequent-sets")
    refresh.refresh_frequent_sets(initial_batch, 1, store_path, MIN_SUPPORT)
    refreshed_sets = refresh.refresh_frequent_sets(
        incremental_batch, 2, store_path, MIN_SUPPORT
    )
    return refreshed_sets.withColumnRenamed("items", "business_ids")


REFRESH_FREQUENT_SETS_SQL = f"""
    WITH present AS {sql.frequent_itemsets_sql(sql.basket_entries_sql("reviews"), MIN_SUPPORT)}
    SELECT items AS business_ids, support, count(basket) AS support_before,
           CASE WHEN support_before < {MIN_SUPPORT} THEN 'new'
                WHEN support_before < support THEN 'grown' ELSE 'same' END AS status
    FROM present LEFT JOIN {sql.supporting_baskets_sql("present", sql.basket_entries_sql(_EARLIER))} USING (items)
    GROUP BY items, support"""


def refresh_similar_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh similar business pairs with the second review batch.

    Each pair has status ``added``, ``removed``, ``changed`` or ``same``.
    """
    initial_batch, incremental_batch = read_review_batches(spark, folder)
    store_path = new_scratch_path(spark, "similar-businesses")
    refresh.refresh_similar_businesses(initial_batch, 1, store_path)
    return refresh.refresh_similar_businesses(incremental_batch, 2, store_path)


REFRESH_SIMILAR_BUSINESSES_SQL = f"""
    SELECT id_1 AS business_id_1, id_2 AS business_id_2,
           coalesce(earlier.similarity, 0) AS similarity_before, present.similarity,
           CASE WHEN similarity_before < 0.5 THEN 'added'
                WHEN present.similarity < 0.5 THEN 'removed'
                WHEN present.similarity <> similarity_before THEN 'changed'
                ELSE 'same' END AS status
    FROM {sql.basket_overlaps_sql(sql.basket_entries_sql("reviews", "business_id", "user_id"))} present
    LEFT JOIN {sql.basket_overlaps_sql(sql.basket_entries_sql(_EARLIER, "business_id", "user_id"))} earlier
        USING (id_1, id_2)
    WHERE id_1 < id_2 AND greatest(present.similarity, similarity_before) >= 0.5"""
