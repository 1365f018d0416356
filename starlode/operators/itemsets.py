"""Frequent itemset mining: find itemsets of any size that occur in at least ``support`` baskets.

Itemsets are partitioned by their least frequent item. Joins find the frequent pairs and their
baskets; pairs with the same least frequent item form an *equivalence class* that can be mined
independently (Zaki, TKDE 2000). Small classes are collected into one row each and expanded by
array intersection. In larger classes, identical baskets are deduplicated into one weighted basket.
Classes that are still too large are mined recursively with joins, using a prefix one item longer
(after Moens, Aksehirli and Goethals, BigData 2013).

``pyspark.ml.fpm.FPGrowth`` is not used because it needs each basket as one array and a list of
all frequent items in one process. With an absolute support, both grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlode.functions.sets import FINGERPRINT_COLUMNS, set_fingerprint, format_itemset
from starlode.operators.baskets import count_baskets, with_basket_sizes
from starlode.operators.containment import count_itemset_support
from starlode.operators.ids import dictionary_encode
from starlode.operators.overlap import (
    common_items,
    item_frequencies,
    overlap_candidates,
)
from starlode.plans.branches import map_concurrently, union_all
from starlode.plans.lineage import frees_scratch, materialize, measure
from starlode.plans.ranking import number_rows
from starlode.plans.skew import repartition_for_fan_out, skew_join

# Maximum number of entries in an equivalence class that is collected into a single row.
MAX_FOLDED_ENTRIES = 20_000

# Each basket is packed into one integer: this many low bits hold its index within the class,
# and the high bits hold its weight.
_NUMBER_BITS = 20

# Number of levels (one item each) to expand between repartitions.
LEVELS_PER_PASS = 5


def validate_support(support: int, chunks: int = 1) -> None:
    """Raise ``ValueError`` if ``support`` or ``chunks`` is less than 1."""
    if min(support, chunks) < 1:
        raise ValueError(
            f"support and chunks must be at least 1, not {support} and {chunks}"
        )


@frees_scratch
def frequent_itemsets(
    entries: DataFrame, support: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per frequent itemset, with sorted ``items`` and exact ``support``.

    Each combination of the ``within`` columns is mined separately, all in the same pass.
    """
    return _ItemsetSearch(support, list(within)).run(entries)


@dataclass(frozen=True)
class _ItemsetSearch:
    """Mines the itemsets that meet the minimum ``support``, grouped by the ``within`` columns."""

    support: int
    within: list[str]

    def run(self, entries: DataFrame) -> DataFrame:
        validate_support(self.support)
        return union_all(self._mine(entries, [])).withColumn(
            "items", F.sort_array("items")
        )

    def _mine(self, entries: DataFrame, prefix_cols: list[str]) -> list[DataFrame]:
        """Return DataFrames of the frequent itemsets that extend the prefix in ``prefix_cols``."""
        keys = [*self.within, *prefix_cols]
        # Transpose items and baskets so that finding frequent pairs becomes a set overlap join.
        transposed = entries.select(*keys, "item", "basket_id").toDF(
            *keys, "basket_id", "item"
        )
        frequent = with_basket_sizes(transposed, keys).filter(
            F.col("n_items") >= self.support
        )
        frequencies = item_frequencies(transposed, keys)
        inverted_index = materialize(skew_join(frequent, frequencies, [*keys, "item"]))
        single_extensions = inverted_index.select(
            *self.within,
            F.array(*prefix_cols, "basket_id").alias("items"),
            F.col("n_items").alias("support"),
        ).distinct()

        prefix_cols = [*prefix_cols, f"stem_{len(prefix_cols)}"]
        class_key = [*self.within, *prefix_cols]
        classes, stats = measure(
            common_items(
                overlap_candidates(inverted_index, self.support, keys),
                inverted_index,
                keys,
            )
            .select(*keys, "id_1", "id_2", "item")
            .toDF(*class_key, "item", "basket_id")
        )

        small, large = _split_by_size(classes, class_key, stats["rows"])
        small = small.withColumn("weight", F.lit(1).cast("long"))
        recursive_results = []
        if large is not None:
            deduped, deduped_stats = measure(_deduplicate_baskets(large, class_key))
            deduped_small, still_large = _split_by_size(
                deduped, class_key, deduped_stats["rows"]
            )
            small = small.unionByName(deduped_small)
            if still_large is not None:
                large_keys = still_large.select(*class_key).distinct()
                recursive_results = self._mine(
                    materialize(skew_join(classes, large_keys, class_key, "semi")),
                    prefix_cols,
                )
        roots = self._fold(
            repartition_for_fan_out(small, class_key, stats["rows"]), prefix_cols
        )
        return [single_extensions, *self._grow(roots), *recursive_results]

    def _fold(self, classes: DataFrame, prefix_cols: list[str]) -> DataFrame:
        """Collect each equivalence class into a single row.

        ``items`` holds the prefix, and ``branches`` holds each frequent extension with its baskets.
        """
        class_key = [*self.within, *prefix_cols]
        basket_index = F.dense_rank().over(
            Window.partitionBy(*class_key).orderBy("basket_id")
        )
        branch = F.struct("support", "item", "baskets")
        return (
            classes.withColumn(
                "basket", F.shiftleft("weight", _NUMBER_BITS) + basket_index
            )
            .groupBy(*class_key, "item")
            .agg(
                F.sum("weight").alias("support"),
                F.collect_list("basket").alias("baskets"),
            )
            .filter(F.col("support") >= self.support)
            .groupBy(*class_key)
            .agg(F.sort_array(F.collect_list(branch)).alias("branches"))
            .select(*self.within, F.array(*prefix_cols).alias("items"), "branches")
        )

    def _grow(self, roots: DataFrame) -> list[DataFrame]:
        """Expand the root nodes level by level and return all of their frequent descendants."""
        results = []
        next_level = F.inline(self._node_and_children())
        has_branches = F.size("branches") > 0
        while True:
            nodes = roots.withColumn("support", F.lit(None).cast("long"))
            for _ in range(LEVELS_PER_PASS):
                nodes = nodes.select(*self.within, next_level)
            nodes, stats = measure(
                nodes.dropna(subset="support"), left=F.sum(F.size("branches"))
            )
            results.append(nodes.drop("branches"))
            if not stats["left"]:
                return results
            roots = repartition_for_fan_out(
                nodes.filter(has_branches), ["items"], stats["left"] * self.support
            )

    def _node_and_children(self) -> Column:
        """Build an array of the current node, with its branches cleared, followed by its children.

        Each child appends one branch's item and intersects its baskets with each later branch's.
        """
        later_branches = "slice(branches, position + 2, size(branches))"
        intersections = f"""transform({later_branches}, later -> struct(
            later.item AS item, array_intersect(branch.baskets, later.baskets) AS baskets))"""
        total_weight = f"aggregate(next.baskets, 0L, (sum, one) -> sum + shiftright(one, {_NUMBER_BITS}))"
        with_support = f"""transform({intersections}, next -> struct(
            {total_weight} AS support, next.item AS item, next.baskets AS baskets))"""
        children = f"""transform(branches, (branch, position) -> struct(
            array_append(items, branch.item) AS items,
            branch.support AS support,
            filter({with_support}, next -> next.support >= {self.support}) AS branches))"""
        current_node = "struct(items, support, slice(branches, 1, 0) AS branches)"
        return F.expr(f"array_prepend({children}, {current_node})")


def _split_by_size(
    classes: DataFrame, class_key: list[str], n_entries: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split entries into classes that fit in one row and oversized classes (``None`` if none)."""
    large_keys = (
        classes.groupBy(*class_key).count().filter(F.col("count") > MAX_FOLDED_ENTRIES)
    )
    if n_entries <= MAX_FOLDED_ENTRIES or large_keys.isEmpty():
        return classes, None
    large_keys = materialize(large_keys)
    small = skew_join(classes, large_keys, class_key, "anti")
    return small, skew_join(classes, large_keys, class_key, "semi")


def _deduplicate_baskets(classes: DataFrame, class_key: list[str]) -> DataFrame:
    """Deduplicate identical baskets within each class, storing their count in ``weight``."""
    representatives = (
        classes.groupBy(*class_key, "basket_id")
        .agg(*set_fingerprint(F.col("item")))
        .groupBy(*class_key, *FINGERPRINT_COLUMNS)
        .agg(F.min("basket_id").alias("basket_id"), F.count("*").alias("weight"))
    )
    return skew_join(
        classes, representatives.drop(*FINGERPRINT_COLUMNS), [*class_key, "basket_id"]
    )


@frees_scratch
def son_candidates(entries: DataFrame, support: int, chunks: int = 2) -> DataFrame:
    """Return the two-pass SON candidate itemsets (Savasere, Omiecinski and Navathe, VLDB 1995).

    Baskets are assigned to chunks by the MD5 of their id. An itemset is a candidate if it meets
    the proportionally scaled ``support`` in at least one chunk, as every frequent itemset must.
    ``n_chunks`` counts those chunks; the second pass adds the overall ``support`` and
    ``is_frequent``.

    The candidate count grows as ``support / chunks`` falls. Chunks are not units of parallelism,
    so there is no reason to scale their number with the size of the cluster.
    """
    validate_support(support, chunks)
    if chunks == 1:
        itemsets = frequent_itemsets(entries, support)
        return itemsets.selectExpr(
            "items", "1 AS n_chunks", "support", "true AS is_frequent"
        )
    chunk = F.conv(F.substring(F.md5("basket_id"), 1, 15), 16, 10).cast("long") % chunks
    chunked, (_, item_codec) = dictionary_encode(
        entries.withColumn("chunk", chunk), "basket_id", "item"
    )
    chunk_sizes = dict(
        chunked.groupBy("chunk").agg(F.count_distinct("basket_id")).collect()
    ) or {0: 1}

    def mine_chunk(chunk_id: int) -> DataFrame:
        chunk_support = -(-support * chunk_sizes[chunk_id] // sum(chunk_sizes.values()))
        return frequent_itemsets(
            chunked.filter(F.col("chunk") == chunk_id), chunk_support
        )

    first_pass = materialize(
        union_all(map_concurrently(entries.sparkSession, mine_chunk, chunk_sizes))
        .groupBy("items")
        .agg(
            F.count("*").cast("int").alias("n_chunks"),
            F.sum("support").alias("support"),
        )
    )
    in_all_chunks = F.col("n_chunks") == len(chunk_sizes)
    recounted = count_itemset_support(
        chunked, first_pass.filter(~in_all_chunks).drop("support")
    )
    candidates = item_codec.decode_sets(
        first_pass.filter(in_all_chunks).unionByName(recounted), "items"
    )
    return candidates.withColumn("is_frequent", F.col("support") >= support)


def sort_itemsets(itemsets: DataFrame) -> DataFrame:
    """Add a formatted ``itemset``, its ``set_size``, and ``place``, its rank by size then items."""
    with_size = itemsets.withColumn("set_size", F.size("items"))
    return number_rows(with_size, ["set_size", "items"]).withColumn(
        "itemset", format_itemset("items")
    )


def support_sweep(
    entries: DataFrame, size_thresholds: Sequence[int], supports: Sequence[int]
) -> DataFrame:
    """Count frequent itemsets per basket size threshold, minimum support and itemset size.

    ``n_sets`` counts the itemsets and ``n_items`` their distinct items. A single run at the lowest
    support covers all combinations.
    """
    filtered = (
        with_basket_sizes(entries)
        .withColumn("larger_than", F.explode(F.lit(list(size_thresholds))))
        .filter(F.col("n_items") > F.col("larger_than"))
    )
    return (
        frequent_itemsets(materialize(filtered), min(supports), ["larger_than"])
        .withColumn("min_support", F.explode(F.lit(list(supports))))
        .filter(F.col("support") >= F.col("min_support"))
        .select(
            "larger_than", "min_support", F.size("items").alias("set_size"), "items"
        )
        .select("*", F.posexplode("items").alias("position", "item"))
        .groupBy("larger_than", "min_support", "set_size")
        .agg(
            F.count_if(F.col("position") == 0).alias("n_sets"),
            F.count_distinct("item").alias("n_items"),
        )
    )


@frees_scratch
def widespread_itemsets(
    entries: DataFrame,
    share: float,
    least_support: int,
    sample: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return itemsets that meet both relative support ``share`` and absolute ``least_support``.

    By default all baskets are mined. A ``sample`` below 1 selects that fraction of whole baskets
    by hash and scales the supports back up (Toivonen, VLDB 1996).
    """
    if not 0 < sample <= 1:
        raise ValueError(f"sample must be above 0 and at most 1, not {sample}")
    entries = materialize(entries)
    threshold = max(least_support, math.ceil(round(share * count_baskets(entries), 6)))
    sampled_support = math.ceil(sample * threshold)
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "basket_id"), F.lit(threshold))
    itemsets = frequent_itemsets(
        entries.filter(hash_bucket < sampled_support), sampled_support
    )
    scaled_support = F.round(F.col("support") * (threshold / sampled_support)).cast(
        "long"
    )
    return itemsets.withColumn("support", scaled_support)
