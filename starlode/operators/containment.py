"""Find the baskets that contain an itemset and count itemset support."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions.sets import set_digest
from starlode.operators.baskets import count_baskets
from starlode.plans.branches import union_all
from starlode.plans.lineage import measure
from starlode.plans.skew import skew_join, tiled_join


def baskets_containing(entries: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return one row for each non-empty set of ``items`` and each basket that contains it.

    Rows have ``basket_id`` and the itemset's ``digest`` (see ``set_digest``). ``entries`` is read
    several times.
    """
    sets, metrics = _order_members_by_frequency(entries, itemsets)
    matches = _find_containing_baskets(
        entries, sets.filter("size > 0"), metrics["n_starts"]
    )
    return skew_join(matches, sets, "number").select("digest", "basket_id")


def count_itemset_support(entries: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add ``support``, the number of baskets that contain the itemset ``items``.

    Every basket contains the empty set. Support is computed once per distinct itemset, and
    singletons need no containment join. Both inputs are read several times.
    """
    sets, metrics = _order_members_by_frequency(entries, itemsets)
    matches = _find_containing_baskets(
        entries, sets.filter("size > 1"), metrics["n_starts"]
    )
    counts = matches.groupBy("number").agg(F.count("*").alias("support"))
    supports = [
        counts.join(sets, "number").select("digest", "support"),
        sets.filter("size = 1").select(
            "digest", F.col("rarest_count").alias("support")
        ),
    ]
    if metrics["has_empty_set"]:
        empty_set_support = F.lit(count_baskets(entries)).alias("support")
        supports.append(sets.filter("size = 0").select("digest", empty_set_support))
    keyed = itemsets.withColumn("digest", set_digest("items"))
    with_support = skew_join(keyed, union_all(supports), "digest", "left")
    return with_support.drop("digest").fillna(0, "support")


def _order_members_by_frequency(
    entries: DataFrame, itemsets: DataFrame
) -> tuple[DataFrame, dict[str, Any]]:
    """Return distinct itemsets whose items all occur, with ``members`` in ascending frequency.

    ``number`` is a compact surrogate key that replaces the digest when an itemset fans out.
    """
    keyed = itemsets.withColumns(
        {"digest": set_digest("items"), "size": F.size("items")}
    )
    members = keyed.select("digest", "size", F.explode_outer("items").alias("item"))
    count_and_item = F.when(F.col("count").isNotNull(), F.struct("count", "item"))
    return measure(
        skew_join(members, entries.groupBy("item").count(), "item", "left")
        .groupBy("digest", "size")
        .agg(
            F.sort_array(F.collect_set(count_and_item))["item"].alias("members"),
            F.min("count").alias("rarest_count"),
        )
        .filter(F.size("members") == F.col("size"))
        .withColumn("number", F.monotonically_increasing_id()),
        has_empty_set=F.bool_or(F.col("size") == 0),
        n_starts=F.zeroifnull(F.sum("rarest_count")),
    )


def _find_containing_baskets(
    entries: DataFrame, sets: DataFrame, n_starts: int
) -> DataFrame:
    """Find candidate baskets by each itemset's rarest item, then check for its remaining items.

    A popular business in many itemsets is then only probed by a semi join, which avoids fan-out.
    """
    entries = entries.select("basket_id", "item")
    n_checks = F.greatest(F.col("size") - 1, F.lit(1))
    rarest_items = sets.select(
        "number",
        F.col("members")[0].alias("item"),
        n_checks.alias("n_checks"),
        F.slice("members", -n_checks, n_checks).alias("checks"),
    )
    probes = tiled_join(rarest_items, entries, "item", n_matches=n_starts).select(
        "number", "basket_id", "n_checks", F.explode("checks").alias("item")
    )
    return (
        skew_join(probes, entries, ["basket_id", "item"], "semi")
        .groupBy("number", "basket_id", "n_checks")
        .count()
        .filter(F.col("count") == F.col("n_checks"))
        .select("number", "basket_id")
    )
