"""Incrementally refresh mining results, recomputing only what each input batch affects.

Batch numbers must increase. Refreshes are idempotent: replaying a batch number returns its
recorded changes without writing, and rows already ingested by an earlier batch have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.operators import increments
from starlode.operators.baskets import business_baskets, user_baskets
from starlode.operators.containment import count_itemset_support
from starlode.operators.ids import dictionary_encode
from starlode.operators.itemsets import frequent_itemsets
from starlode.operators.similarity import SIMILARITY_THRESHOLD, similar_baskets
from starlode.plans.branches import union_all
from starlode.plans.lineage import materialize, scratch_scope
from starlode.plans.skew import skew_join
from starlode.sources.store import Batch, ResultStore

_BUSINESS_PAIR = ["business_id_1", "business_id_2"]


def refresh_frequent_sets(
    delivery: DataFrame, number: int, store_path: str, support: int
) -> DataFrame:
    """Merge a batch of user and business ids into the stored frequent business itemsets.

    Returns all frequent itemsets with ``items``, ``support``, ``support_before`` and a ``status``
    of ``new``, ``grown`` or ``same``. ``support`` must be the same for every batch in a store.
    """
    store = ResultStore(delivery.sparkSession, store_path)
    if number not in store.batches():
        with scratch_scope(store.spark), store.commit(number) as batch:
            new_entries = _append_new_entries(batch, user_baskets(delivery))
            if batch.is_first:
                itemsets = _mine_initial_itemsets(new_entries, support).withColumn(
                    "support_before", F.lit(0)
                )
            else:
                stored_itemsets = store.snapshot("itemsets")
                itemsets = _merge_itemsets(
                    stored_itemsets, store.merged("entries"), new_entries, support
                )
            support_before = F.col("support_before").cast("long")
            status = (
                F.when(support_before < support, "new")
                .when(support_before < F.col("support"), "grown")
                .otherwise("same")
            )
            report = itemsets.select(
                "items", "support", support_before, status.alias("status")
            )
            batch.replace("itemsets", report)
    return store.snapshot("itemsets", number)


def refresh_similar_businesses(
    delivery: DataFrame,
    number: int,
    store_path: str,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Merge a batch of user and business ids into the stored ``pairs`` of similar businesses.

    Returns the pairs that are similar before or after the merge, with ``similarity_before``,
    ``similarity`` and a ``status`` of ``added``, ``removed``, ``changed`` or ``same``.
    ``threshold`` must be the same for every batch in a store.
    """
    store = ResultStore(delivery.sparkSession, store_path)
    if number not in store.batches():
        with scratch_scope(store.spark), store.commit(number) as batch:
            new_entries = _append_new_entries(batch, business_baskets(delivery))
            if batch.is_first:
                pairs = _find_similar_pairs(new_entries, threshold).withColumn(
                    "similarity_before", F.lit(0.0)
                )
            else:
                stored_pairs = store.snapshot("pairs")
                pairs = _merge_pairs(
                    stored_pairs, store.merged("entries"), new_entries, threshold
                )
            previous = F.col("similarity_before")
            current = F.col("similarity")
            status = (
                F.when(previous < threshold, "added")
                .when(current < threshold, "removed")
                .when(current != previous, "changed")
                .otherwise("same")
            )
            report = pairs.select(
                *_BUSINESS_PAIR, previous, current, status.alias("status")
            )
            changes = batch.replace("changes", report)
            batch.replace(
                "pairs",
                changes.filter(current >= threshold).select(*_BUSINESS_PAIR, current),
            )
    return store.snapshot("changes", number)


def _append_new_entries(batch: Batch, entries: DataFrame) -> DataFrame:
    """Append and return the entries not already stored by an earlier batch."""
    if not batch.is_first:
        entries = entries.join(
            batch.store.merged("entries"), ["basket_id", "item"], "anti"
        )
    return batch.merge("entries", entries)


def _mine_initial_itemsets(entries: DataFrame, support: int) -> DataFrame:
    encoded, (_, item_dictionary) = dictionary_encode(entries, "basket_id", "item")
    return item_dictionary.decode_sets(frequent_itemsets(encoded, support), "items")


def _merge_itemsets(
    stored_itemsets: DataFrame,
    old_entries: DataFrame,
    new_entries: DataFrame,
    support: int,
) -> DataFrame:
    """Update stored itemsets by mining only affected entries (based on Cheung et al., ICDE 1996).

    This gives the exact support of every frequent itemset that gained a basket. Other itemsets
    may be undercounted, so they keep their stored support.
    """
    all_entries = union_all([old_entries, new_entries.withColumn("fresh", F.lit(True))])
    all_entries, (_, item_dictionary) = dictionary_encode(
        all_entries, "basket_id", "item"
    )
    old_entries, new_entries = (
        all_entries.filter(cond).drop("fresh") for cond in ("fresh IS NULL", "fresh")
    )
    entry_stats = increments.combine_entries_with_stats(old_entries, new_entries)
    singletons = entry_stats.filter(F.col("is_fresh") & (F.col("frequency") >= support))
    mined = frequent_itemsets(
        materialize(increments.select_affected_entries(entry_stats, support)), support
    )
    affected = mined.filter("size(items) > 1").union(
        singletons.select(F.array("item"), "frequency").distinct()
    )
    merged = materialize(
        item_dictionary.decode_sets(
            affected.withColumn("codes", F.col("items")), "items"
        )
        .join(
            stored_itemsets.selectExpr("items", "support AS support_before"),
            "items",
            "full",
        )
        .withColumn("support", F.greatest("support", "support_before"))
    )
    newly_frequent = merged.filter("support_before IS NULL").selectExpr(
        "codes AS items", "items AS ids", "support AS present"
    )
    recounted = count_itemset_support(old_entries, newly_frequent).selectExpr(
        "ids AS items", "present AS support", "support AS support_before"
    )
    return (
        merged.filter("support_before IS NOT NULL").drop("codes").unionByName(recounted)
    )


def _find_similar_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    pairs = similar_baskets(entries, threshold).pairs()
    return pairs.select("id_1", "id_2", "similarity").toDF(
        *_BUSINESS_PAIR, "similarity"
    )


def _merge_pairs(
    stored_pairs: DataFrame,
    old_entries: DataFrame,
    new_entries: DataFrame,
    threshold: float,
) -> DataFrame:
    """Recompute similarity for stored pairs with a changed basket and for new candidate pairs."""
    entry_stats = increments.combine_entries_with_stats(old_entries, new_entries)
    changed_baskets = new_entries.select("basket_id", F.lit(True)).distinct()
    flagged = stored_pairs.toDF("id_1", "id_2", "similarity")
    for id_col in ("id_1", "id_2"):
        flagged = skew_join(
            flagged, changed_baskets.toDF(id_col, f"{id_col}_changed"), id_col, "left"
        )
    is_affected = F.coalesce("id_1_changed", "id_2_changed", F.lit(False))
    candidates = increments.incremental_candidate_pairs(entry_stats, threshold).union(
        flagged.filter(is_affected).select("id_1", "id_2")
    )
    scored = increments.similarity_changes(
        materialize(candidates.distinct()), entry_stats
    )
    return (
        scored.filter(F.greatest("similarity_before", "similarity") >= threshold)
        .union(
            flagged.filter(~is_affected).select(
                "id_1", "id_2", "similarity", "similarity"
            )
        )
        .toDF(*_BUSINESS_PAIR, "similarity_before", "similarity")
    )
