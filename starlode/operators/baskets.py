"""Baskets: the set of businesses for a user, or the set of users for a business.

A single basket can hold a large share of all rows, so baskets are stored in long format as
*entries*: one row per distinct ``(basket_id, item)``. Arrays are built only for output.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.plans.branches import create_param_grid, union_all
from starlode.plans.lineage import materialize
from starlode.plans.ranking import collect_sorted
from starlode.plans.skew import skew_join

ID_KINDS = ("user", "business")
PAIR_KEY = ("user_id", "business_id")


def basket_entries(
    rows: DataFrame, basket_col: str, item_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return distinct basket entries keyed by ``basket_col``, dropping entries with nulls."""
    pairs = rows.select(
        *within, F.col(basket_col).alias("basket_id"), F.col(item_col).alias("item")
    )
    return pairs.dropna().distinct()


def user_baskets(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return entries with users as baskets and businesses as items."""
    return basket_entries(rows, "user_id", "business_id", within)


def business_baskets(rows: DataFrame) -> DataFrame:
    """Return entries with businesses as baskets and users as items."""
    return basket_entries(rows, "business_id", "user_id")


def distinct_pairs(rows: DataFrame) -> DataFrame:
    """Return the distinct user-business pairs with their row count, ``n_rows``."""
    return (
        rows.select(*PAIR_KEY)
        .dropna()
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("n_rows"))
    )


def stack_orientations(rows: DataFrame) -> DataFrame:
    """Unpivot each row's user and business into two rows of ``kind``, ``id`` and ``other_id``."""
    stacked = F.stack(
        F.lit(2), F.lit("user"), *PAIR_KEY, F.lit("business"), *reversed(PAIR_KEY)
    )
    return rows.select(
        stacked.alias("kind", "id", "other_id"), *rows.drop(*PAIR_KEY).columns
    )


def basket_sizes(entries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count the items in each basket as ``n_items``."""
    return entries.groupBy(*within, "basket_id").agg(F.count("*").alias("n_items"))


def with_basket_sizes(entries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the basket size, ``n_items``, to each entry."""
    return skew_join(entries, basket_sizes(entries, within), [*within, "basket_id"])


def filter_baskets(
    entries: DataFrame, larger_than: int, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the entries of baskets with strictly more than ``larger_than`` items."""
    if larger_than < 1:
        return entries
    return (
        with_basket_sizes(entries, within)
        .filter(F.col("n_items") > larger_than)
        .drop("n_items")
    )


def count_baskets(entries: DataFrame) -> int:
    """Count the distinct baskets."""
    return entries.select("basket_id").distinct().count()


def entries_by_kind(rows: DataFrame) -> DataFrame:
    """Return the entries of both user and business baskets, tagged by ``kind``."""
    return stack_orientations(distinct_pairs(rows).select(*PAIR_KEY)).toDF(
        "kind", "basket_id", "item"
    )


def build_baskets(
    entries: DataFrame, within: Sequence[str] = (), page_size: int | None = None
) -> DataFrame:
    """Aggregate baskets into sorted ``members`` arrays with their length, ``n_members``.

    Without ``page_size``, each basket is one row and must fit in a single task's memory. With it,
    larger baskets are split by hash into rows of about that many members, numbered by ``page``.
    """
    keys = [*within, "basket_id"]
    if page_size is None:
        baskets = collect_sorted(entries, keys, "item", "members")
    else:
        page = F.pmod(F.xxhash64("item"), F.ceil(F.col("n_items") / page_size)).alias(
            "page"
        )
        members = F.sort_array(F.collect_list("item")).alias("members")
        baskets = with_basket_sizes(entries, within).groupBy(*keys, page).agg(members)
    return baskets.withColumn("n_members", F.size("members").cast("long"))


def basket_stats(rows: DataFrame, size_thresholds: Sequence[int]) -> DataFrame:
    """Compute basket, distinct item and entry counts and max basket size per kind and threshold."""
    filtered_entries = (
        with_basket_sizes(materialize(entries_by_kind(rows)), ["kind"])
        .withColumn("larger_than", F.explode(F.lit(list(size_thresholds))))
        .filter(F.col("n_items") > F.col("larger_than"))
    )
    param_grid = create_param_grid(
        rows.sparkSession, ["kind", "larger_than"], product(ID_KINDS, size_thresholds)
    )
    return (
        union_all([filtered_entries, param_grid])
        .groupBy("kind", "larger_than")
        .agg(
            F.count_distinct("basket_id").alias("n_baskets"),
            F.count_distinct("item").alias("n_items"),
            F.count("item").alias("n_pairs"),
            F.coalesce(F.max("n_items"), F.lit(0)).alias("largest"),
        )
    )
