"""Recommend items by popularity or similarity, and backtest the suggestions on later data.

Suggestions are ``(basket_id, item)`` rows: at most ``k`` per basket, excluding items it already
contains. They are learned from all ``entries`` and generated for the baskets in ``target_entries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.operators.baskets import count_baskets
from starlode.operators.ids import dictionary_encode
from starlode.operators.itemsets import frequent_itemsets
from starlode.operators.overlap import item_frequencies
from starlode.operators.rules import suggest_items
from starlode.operators.similarity import SIMILARITY_THRESHOLD, similar_baskets
from starlode.plans.branches import run_concurrently, create_param_grid, union_all
from starlode.plans.lineage import frees_scratch, materialize
from starlode.plans.ranking import number_rows, top_per_group
from starlode.plans.skew import skew_join, tiled_join

_ENTRY_COLUMNS = ["basket_id", "item"]


def suggest_popular(entries: DataFrame, target_entries: DataFrame, k: int) -> DataFrame:
    """Suggest the items that appear in the most baskets, breaking ties by id."""
    ranked_items = number_rows(
        item_frequencies(entries), [F.desc("frequency"), "item"], "rank"
    )
    candidate_lists = target_entries.select(
        "basket_id", F.lit(0).alias("list")
    ).distinct()
    candidates = _top_missing_items(
        candidate_lists, ranked_items.withColumn("list", F.lit(0)), target_entries, k
    )
    return top_per_group(candidates, ["basket_id"], ["rank"], k).select(*_ENTRY_COLUMNS)


def suggest_similar(
    entries: DataFrame,
    target_entries: DataFrame,
    k: int,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Suggest the items most similar by co-occurrence to one in the basket, breaking ties by id."""
    matches = similar_baskets(
        entries.select("item", "basket_id").toDF(*_ENTRY_COLUMNS), threshold
    )
    item_groups = matches.copies.members.selectExpr("id AS item", "group_id")
    basket_groups = (
        skew_join(target_entries, item_groups, "item")
        .select("basket_id", "group_id")
        .distinct()
    )
    candidate_lists = materialize(
        tiled_join(basket_groups, matches.directed(), "group_id")
        .groupBy("basket_id", F.col("other_group").alias("list"))
        .agg(F.max("similarity").alias("similarity"))
    )
    ranked_items = number_rows(
        item_groups.toDF("item", "list"), ["list", "item"], "rank"
    )
    candidates = _top_missing_items(candidate_lists, ranked_items, target_entries, k)
    return top_per_group(
        candidates, ["basket_id"], [F.desc("similarity"), "item"], k
    ).select(*_ENTRY_COLUMNS)


def _top_missing_items(
    candidate_lists: DataFrame,
    ranked_items: DataFrame,
    target_entries: DataFrame,
    k: int,
) -> DataFrame:
    """Return items missing from each basket, including the top ``k`` of each candidate ``list``.

    Each top item is within ``k`` ranks of the start of the list or of an item already in the
    basket, so a long list is never replicated in full for each basket.
    """
    ranked_items = ranked_items.select("list", "rank", "item")
    list_offsets = ranked_items.groupBy("list").agg((F.min("rank") - 1).alias("rank"))
    existing_ranks = skew_join(target_entries, ranked_items, "item").drop("item")
    anchors = skew_join(candidate_lists, list_offsets, "list").unionByName(
        skew_join(existing_ranks, candidate_lists, ["basket_id", "list"])
    )
    candidate_ranks = anchors.withColumn(
        "rank", F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + k))
    )
    return skew_join(candidate_ranks.distinct(), ranked_items, ["list", "rank"]).join(
        target_entries, _ENTRY_COLUMNS, "anti"
    )


@frees_scratch
def backtest_suggestions(
    earlier: DataFrame, later: DataFrame, support: int, min_confidence: float, k: int
) -> DataFrame:
    """Evaluate each ``method`` by training on ``earlier`` and counting its hits in ``later``.

    ``n_users`` counts the test baskets: those with earlier items that later added new ones. Of
    these, ``n_served`` received a total of ``n_suggested`` suggestions, of which ``n_hits`` match
    an item that the basket added.
    """
    spark = earlier.sparkSession
    all_entries = union_all(
        [
            earlier.select(*_ENTRY_COLUMNS),
            later.select(*_ENTRY_COLUMNS, F.lit(True).alias("later")),
        ]
    )
    all_entries, _ = dictionary_encode(all_entries, *_ENTRY_COLUMNS)
    earlier, later = (
        all_entries.filter(predicate).select(*_ENTRY_COLUMNS)
        for predicate in ("later IS NULL", "later")
    )
    new_entries = materialize(later.join(earlier, _ENTRY_COLUMNS, "anti"))
    target_entries = materialize(
        skew_join(earlier, new_entries.select("basket_id").distinct(), "basket_id")
    )
    methods = {
        "popular": lambda: suggest_popular(earlier, target_entries, k),
        "sets": lambda: suggest_items(
            target_entries, frequent_itemsets(earlier, support), min_confidence, k
        ),
        "similar": lambda: suggest_similar(earlier, target_entries, k),
    }
    n_test_baskets, *results = run_concurrently(
        spark, lambda: count_baskets(target_entries), *methods.values()
    )
    suggestions = union_all(
        df.select(F.lit(name).alias("method"), *_ENTRY_COLUMNS)
        for name, df in zip(methods, results)
    )
    labelled = suggestions.join(
        new_entries.withColumn("is_hit", F.lit(True)), _ENTRY_COLUMNS, "left"
    )
    return materialize(
        union_all([labelled, create_param_grid(spark, ["method"], zip(methods))])
        .groupBy("method")
        .agg(
            F.lit(n_test_baskets).cast("long").alias("n_users"),
            F.count_distinct("basket_id").alias("n_served"),
            F.count("item").alias("n_suggested"),
            F.count("is_hit").alias("n_hits"),
        )
    )
