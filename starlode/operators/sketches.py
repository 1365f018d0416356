"""Approximate aggregations backed by bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlode.functions import kernels
from starlode.functions.dates import utc_month
from starlode.operators.baskets import (
    ID_KINDS,
    basket_sizes,
    stack_orientations,
    entries_by_kind,
)
from starlode.operators.profile import DEFAULT_TOP_K, top_ids_by_review_count
from starlode.plans.branches import union_all
from starlode.plans.lineage import measure

# 2^15 HyperLogLog registers: at most 32 kB and a standard error of 0.6%.
LOG2_REGISTERS = 15

# Counters per frequent-items sketch: the count error is below 0.006% of the total row count.
MAX_TRACKED_IDS = 40_000
SHORTLIST_LENGTH = 1_000

# Sketches are first merged into this many buckets so that no single task has to merge them all.
N_MERGE_BUCKETS = 1_000


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % N_MERGE_BUCKETS).alias("lane")


def monthly_sketches(reviews: DataFrame) -> DataFrame:
    """Compute ``n_reviews`` and an HLL sketch per id kind by UTC ``month`` (null if undated)."""

    def build_sketch(kind: str) -> Column:
        # Hash the ids first because the sketch ignores empty strings.
        id_hash = F.when(F.col(f"{kind}_id").isNotNull(), F.xxhash64(f"{kind}_id"))
        return F.hll_sketch_agg(id_hash, LOG2_REGISTERS).alias(kind)

    return (
        reviews.groupBy(utc_month("reviewed_at").alias("month"), _merge_bucket())
        .agg(F.count("*").alias("n_reviews"), *map(build_sketch, ID_KINDS))
        .groupBy("month")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            *[F.hll_union_agg(kind).alias(f"{kind}_sketch") for kind in ID_KINDS],
        )
    )


def _combined_estimates() -> list[Column]:
    return [
        F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("n_reviews"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(f"{kind}_sketch")).alias(f"n_{kind}")
            for kind in ID_KINDS
        ],
    ]


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row of estimates for the months that start within the inclusive date range."""
    return sketches.filter(F.col("month").between(start_date, end_date)).agg(
        *_combined_estimates()
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Return estimates per ``period``: each month (e.g. ``2023-07``), each year, and ``all``."""
    periods = F.array(F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"))
    period_sketches = sketches.dropna(subset="month").withColumn(
        "period", F.explode(periods)
    )
    overall = sketches.agg(F.lit("all").alias("period"), *_combined_estimates())
    return (
        period_sketches.groupBy("period")
        .agg(*_combined_estimates())
        .unionByName(overall)
    )


def approx_top_ids(reviews: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Estimate the top ``k`` ids per kind by review count, without shuffling every id's count.

    A frequent-items sketch selects a bounded set of candidate ids, and a second scan counts them
    exactly. An id can be returned in place of another only if their counts differ by less than
    the sketch's error.
    """
    ids = stack_orientations(reviews).select("kind", "id").dropna()
    merged_sketch_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_IDS})"
    heavy_hitters = F.expr(
        f"approx_top_k_estimate({merged_sketch_sql}, {max(k, SHORTLIST_LENGTH)})"
    )
    candidates, candidate_counts = measure(
        ids.groupBy("kind", _merge_bucket())
        .agg(F.expr(f"approx_top_k_accumulate(id, {MAX_TRACKED_IDS})").alias("sketch"))
        .groupBy("kind")
        .agg(F.explode(heavy_hitters["item"]).alias("id")),
        **{kind: F.count_if(F.col("kind") == kind) for kind in ID_KINDS},
    )
    # The sketch reports only ids above its error bound, which may be too few on long-tailed data.
    fallback_candidates = [
        _top_ids_per_partition(ids, kind, k)
        for kind in ID_KINDS
        if candidate_counts[kind] < k
    ]
    counts = (
        ids.join(
            F.broadcast(union_all([candidates, *fallback_candidates])),
            ["kind", "id"],
            "semi",
        )
        .groupBy("kind", "id")
        .agg(F.count("*").alias("n_reviews"))
    )
    return top_ids_by_review_count(counts, k).select("kind", "place", "id", "n_reviews")


def _top_ids_per_partition(ids: DataFrame, kind: str, k: int) -> DataFrame:
    """Select candidates from the ``k`` most frequent ids in each partition."""
    partition_top_k = partial(kernels.leaders, capacity=max(k, MAX_TRACKED_IDS), k=k)
    return (
        ids.filter(F.col("kind") == kind)
        .select("id")
        .mapInArrow(partition_top_k, "id string, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "id")
        .limit(max(k, SHORTLIST_LENGTH))
        .select(F.lit(kind).alias("kind"), "id")
    )


def basket_size_quantiles(
    interactions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``n_baskets`` and the ``basket_size`` at each percentile ``pct``, per orientation.

    Uses an exact histogram of basket sizes. It stays small because ``n`` entries can produce at
    most ``sqrt(2n)`` distinct sizes.
    """
    kind_window = Window.partitionBy("kind")
    return (
        basket_sizes(entries_by_kind(interactions), ["kind"])
        .groupBy("kind", "n_items")
        .count()
        .withColumn("n_up_to", F.sum("count").over(kind_window.orderBy("n_items")))
        .withColumn("n_baskets", F.sum("count").over(kind_window))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(100 * F.col("n_up_to") >= F.col("pct") * F.col("n_baskets"))
        .groupBy("kind", "pct", "n_baskets")
        .agg(F.min("n_items").alias("basket_size"))
    )
