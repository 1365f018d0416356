"""Find the results an incremental batch can affect, starting from only the new entries.

``combined_entries`` is always the output of ``combine_entries_with_stats``. Each new entry is
expanded through its basket or its item, whichever has the lower fan-out, so neither a basket with
almost all items nor an item in almost all baskets pulls in the rest of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.operators import overlap
from starlode.operators.baskets import basket_sizes
from starlode.plans.branches import run_concurrently
from starlode.plans.lineage import materialize
from starlode.plans.skew import skew_join, tiled_join


def combine_entries_with_stats(
    existing_entries: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Union the entries and add ``is_fresh``, basket size ``n_items`` and item ``frequency``."""
    entries = existing_entries.withColumn("is_fresh", F.lit(False))
    entries = entries.unionByName(new_entries.withColumn("is_fresh", F.lit(True)))
    return materialize(
        skew_join(
            overlap.with_item_frequency(entries), basket_sizes(entries), "basket_id"
        )
    )


def _find_overlapping_baskets(entries: DataFrame, condition: Column) -> DataFrame:
    """Pair each matching entry's basket, ``id_1``, with every basket ``id_2`` that has its item."""
    left, right = (
        df.select("item", "basket_id", "n_items").toDF(
            "item", f"id_{side}", f"n_{side}"
        )
        for side, df in enumerate((entries.filter(condition), entries), 1)
    )
    return tiled_join(left, right, "item")


def _intersect_baskets(
    pairs: DataFrame, entries: DataFrame, value_column: str | None = None
) -> DataFrame:
    """Run ``common_items`` on only the baskets referenced by ``pairs``."""
    basket_ids = pairs.select(
        F.explode(F.array("id_1", "id_2")).alias("basket_id")
    ).distinct()
    relevant_entries = skew_join(entries, basket_ids, "basket_id", "semi")
    return overlap.common_items(
        overlap.order_pairs_by_size(pairs), relevant_entries, value=value_column
    )


def select_affected_entries(combined_entries: DataFrame, min_support: int) -> DataFrame:
    """Select entries covering all occurrences of frequent multi-item sets whose support increased.

    Such an itemset occurs in a changed basket and contains an item that is new to that basket.
    That item forms a frequent pair with each of the itemset's other items. The result is all
    occurrences of those pairs.
    """
    frequent = combined_entries.filter(F.col("frequency") >= min_support)
    transposed = frequent.selectExpr(
        "item AS basket_id",
        "basket_id AS item",
        "frequency AS n_items",
        "n_items AS n",
        "is_fresh",
    )

    def expand_by_items() -> DataFrame:
        """Pair a new item with the others in its small basket and intersect their basket lists."""
        pairs = _find_overlapping_baskets(
            transposed, F.expr("is_fresh AND n <= n_items")
        ).filter("id_1 != id_2")
        pairs = materialize(overlap.order_pairs_by_size(pairs).drop("item").distinct())
        return _intersect_baskets(pairs, transposed).select("id_1", "id_2", "item")

    def expand_by_baskets() -> DataFrame:
        """Intersect a large basket with the few baskets that contain its new item."""
        pairs = _find_overlapping_baskets(
            frequent, F.expr("is_fresh AND n_items > frequency")
        )
        pairs = pairs.selectExpr(*overlap.SIZED_PAIR, "item AS fresh")
        shared_items = _intersect_baskets(
            materialize(pairs.filter(f"id_1 != id_2 OR {min_support} = 1")), frequent
        )
        return shared_items.filter("item != fresh").select(
            "fresh", "item", F.explode(F.array("id_1", "id_2"))
        )

    by_items, by_baskets = run_concurrently(
        combined_entries.sparkSession, expand_by_items, expand_by_baskets
    )
    occurrences = materialize(
        by_items.toDF("one", "other", "basket_id").union(by_baskets).distinct()
    )
    frequent_pairs = (
        occurrences.groupBy("one", "other")
        .count()
        .filter(F.col("count") >= min_support)
    )
    item = F.explode(F.array("one", "other")).alias("item")
    return (
        skew_join(occurrences, frequent_pairs, ["one", "other"], "semi")
        .select("basket_id", item)
        .distinct()
    )


def incremental_candidate_pairs(
    combined_entries: DataFrame, threshold: float
) -> DataFrame:
    """Return a superset of the pairs (``id_1 < id_2``) that newly reach the similarity threshold.

    Similarity can only increase when the overlap grows, so such a pair shares a new item. If that
    item is popular, the basket that gained it is probed with the prefix filter instead of a direct
    join on the item.
    """
    is_popular = F.col("frequency") > overlap.POPULAR_ABOVE
    probe_baskets = (
        combined_entries.filter(F.col("is_fresh") & is_popular)
        .select("basket_id")
        .distinct()
    )
    flagged = skew_join(
        combined_entries,
        probe_baskets.withColumn("probes", F.lit(True)),
        "basket_id",
        "left",
    )
    direct_candidates, prefix_candidates = run_concurrently(
        combined_entries.sparkSession,
        lambda: _find_overlapping_baskets(
            combined_entries, F.col("is_fresh") & ~is_popular
        ).select(*overlap.SIZED_PAIR),
        lambda: overlap.jaccard_candidates(flagged, threshold, F.isnotnull("probes")),
    )
    size_filter = F.least("n_1", "n_2") / F.greatest("n_1", "n_2") >= threshold
    return (
        direct_candidates.union(prefix_candidates)
        .filter("id_1 != id_2")
        .filter(size_filter)
        .select(*_ordered_pair_columns())
    )


def similarity_changes(pairs: DataFrame, combined_entries: DataFrame) -> DataFrame:
    """Compute Jaccard ``similarity_before`` and ``similarity`` for distinct, overlapping pairs."""
    sizes = combined_entries.groupBy("basket_id").agg(
        F.count("*"), F.count_if(~F.col("is_fresh"))
    )
    for side in (1, 2):
        pairs = skew_join(
            pairs, sizes.toDF(f"id_{side}", f"n_{side}", f"old_{side}"), f"id_{side}"
        )
    return (
        _intersect_baskets(pairs, combined_entries, "is_fresh")
        .groupBy(*pairs.columns)
        .agg(
            F.expr("count(*) AS now"),
            F.expr("count_if(NOT (is_fresh_1 OR is_fresh_2)) AS old"),
        )
        .select(
            *_ordered_pair_columns(),
            F.expr(
                "zeroifnull(try_divide(old, old_1 + old_2 - old)) AS similarity_before"
            ),
            F.expr("now / (n_1 + n_2 - now) AS similarity"),
        )
    )


def _ordered_pair_columns() -> list[Column]:
    return [
        F.least("id_1", "id_2").alias("id_1"),
        F.greatest("id_1", "id_2").alias("id_2"),
    ]
