"""Top-k maximum inner product search (MIPS) without scoring every query-item pair.

Items are partitioned by direction into cones and, within a cone, by norm into pages. A page's
angle and maximum norm give an upper bound on its scores (Ram and Gray, KDD 2012). Each query first
scores two promising pages, and then only the pages whose bound exceeds its current ``k``-th score.
The result is exact, except that scores equal to about nine digits may be treated as ties.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions import kernels
from starlode.functions.vectors import dot, l2_normalize
from starlode.plans.branches import run_concurrently
from starlode.plans.lineage import materialize, measure
from starlode.plans.ranking import number_rows, top_per_group
from starlode.plans.skew import repartition_for_fan_out, skew_join, tile_skewed_join

# The page size is about sqrt(n_items), subject to these limits. There are at most twice as many
# pages as cones, which bounds the page statistics that are collected and sent to every task.
MIN_PAGE_SIZE = 256
MAX_CONES = 50_000

# A page probed by more queries than this is scored across several tasks.
QUERIES_PER_TASK = 20_000

_SCORES = "query_id string, item_id string, score double"


def top_dot_products(
    queries: DataFrame, items: DataFrame, excluded_pairs: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` items per query as ``query_id``, ``item_id``, ``score`` and ``place``.

    ``queries`` has ``query_id`` and ``vector``. ``items`` has ``item_id`` and ``vector`` and is
    read several times. ``excluded_pairs`` lists the query-item pairs to omit from the result.
    """
    n_items = items.count()
    if n_items:
        scores = _search_pages(queries, items, n_items, excluded_pairs, k)
    else:
        scores = queries.sparkSession.createDataFrame([], _SCORES)
    return top_per_group(scores, ["query_id"], [F.desc("score"), "item_id"], k)


def _search_pages(
    queries: DataFrame,
    items: DataFrame,
    n_items: int,
    excluded_pairs: DataFrame,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` scores on every page that it has to probe."""
    page_size = max(MIN_PAGE_SIZE, math.isqrt(n_items), math.ceil(n_items / MAX_CONES))
    cones = _sample_cones(items, math.ceil(n_items / page_size), page_size)
    paged_items = _assign_pages(items, cones, page_size)
    page_stats = kernels.PageStats(_compute_page_stats(paged_items).toArrow(), cones, k)

    initial_pages = F.array_distinct(
        F.arrow_udf(page_stats.most_promising, "array<long>")("vector")
    )
    paged_exclusions = skew_join(
        excluded_pairs, paged_items.select("item_id", "page", "slot"), "item_id"
    )
    slots = F.collect_set("slot").alias("skipped")
    (routed_queries, metrics), excluded_slots = run_concurrently(
        queries.sparkSession,
        lambda: measure(queries.withColumn("pages", initial_pages)),
        lambda: materialize(paged_exclusions.groupBy("query_id", "page").agg(slots)),
    )

    def score_pages(query_pages: DataFrame) -> DataFrame:
        probes = query_pages.select(
            "query_id", "vector", "floor", F.explode("pages").alias("page")
        )
        item_vectors, keys = paged_items.select("page", "item_id", "slot", "vector"), [
            "page"
        ]
        if metrics["rows"] > QUERIES_PER_TASK:
            probes, item_vectors, keys = tile_skewed_join(
                probes, item_vectors, keys, QUERIES_PER_TASK, page_size
            )
        probes = probes.join(excluded_slots, ["query_id", "page"], "left")
        n_results = metrics["rows"] * k
        left, right = (
            repartition_for_fan_out(df, keys, n_results).groupBy(*keys)
            for df in (probes, item_vectors)
        )
        return left.cogroup(right).applyInArrow(
            lambda query_batch, page: kernels.best_on_page(query_batch, page, k),
            _SCORES,
        )

    initial_scores = materialize(
        score_pages(routed_queries.withColumn("floor", F.lit(-math.inf)))
    )
    score_thresholds = initial_scores.groupBy("query_id").agg(
        F.get(F.sort_array(F.collect_list("score"), asc=False), k - 1).alias("floor")
    )
    candidate_pages = F.arrow_udf(page_stats.able_to_beat, "array<long>")(
        "vector", "floor"
    )
    second_pass_queries = (
        routed_queries.join(score_thresholds, "query_id", "left")
        .fillna(-math.inf, "floor")
        .withColumn("pages", F.array_except(candidate_pages, "pages"))
    )
    return initial_scores.unionByName(score_pages(materialize(second_pass_queries)))


def _sample_cones(
    items: DataFrame, n_cones: int, n_largest_norms: int
) -> kernels.ConePartitioner:
    """Sample item directions pseudo-randomly as axes, so that cones follow the data density."""
    norm = F.sqrt(dot("vector", "vector"))
    sampled_axes = (
        items.orderBy(norm == 0, F.xxhash64("item_id"))
        .limit(n_cones)
        .select(l2_normalize("vector"))
    )
    threshold_df = items.orderBy(norm.desc()).limit(n_largest_norms).agg(F.min(norm))
    axes, (norm_threshold,) = run_concurrently(
        items.sparkSession, sampled_axes.collect, threshold_df.first
    )
    return kernels.ConePartitioner(
        np.array(axes)[:, 0], norm_threshold * (1 + kernels.TIE_TOLERANCE)
    )


def _assign_pages(
    items: DataFrame, cones: kernels.ConePartitioner, page_size: int
) -> DataFrame:
    """Assign each item a ``slot`` by cone and descending norm, and split the slots into pages."""
    assign_cone = F.arrow_udf(
        cones.assign, "struct<cone: long, cosine: double, length: double>"
    )
    assigned = items.withColumn("placed", assign_cone("vector")).select(
        "item_id", "vector", "placed.*"
    )
    numbered = number_rows(
        materialize(assigned), ["cone", F.desc("length"), "item_id"], "slot", 0
    )
    return numbered.withColumn("page", F.col("cone") + F.expr(f"slot div {page_size}"))


def _compute_page_stats(paged_items: DataFrame) -> DataFrame:
    return paged_items.groupBy("page", "cone").agg(
        F.count("*").alias("n_items"),
        F.min("cosine").alias("cosine"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
