"""Brute-force reference implementations of the operators, using Python sets."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

Baskets = dict[str, set[str]]


def read(folder: str, table: str) -> pd.DataFrame:
    """Read a Parquet table from a data folder into pandas."""
    return pd.read_parquet(f"{folder}/{table}.parquet")


def filter_valid_ratings(ratings: pd.DataFrame) -> pd.DataFrame:
    """Return the ratings with non-null user and business IDs and finite stars."""
    return ratings[np.isfinite(ratings.stars)].dropna(subset=["user_id", "business_id"])


def read_baskets(folder: str, kind: str) -> Baskets:
    """Read the interactions and group them into baskets by user or by business."""
    baskets = defaultdict(set)
    for user_id, business_id in (
        read(folder, "interactions").dropna().itertuples(index=False)
    ):
        basket_id, item = (
            (user_id, business_id) if kind == "user" else (business_id, user_id)
        )
        baskets[basket_id].add(item)
    return dict(baskets)


def create_entries_df(
    spark: SparkSession, baskets: dict[str, Iterable[str]]
) -> DataFrame:
    """Create a DataFrame with one row per distinct (basket_id, item) pair."""
    rows = [
        (basket_id, item) for basket_id, items in baskets.items() for item in set(items)
    ]
    return spark.createDataFrame(rows, "basket_id string, item string").coalesce(2)


def find_frequent_itemsets(
    baskets: Baskets, min_support: int
) -> dict[tuple[str, ...], int]:
    """Find all frequent itemsets by counting every subset of every basket."""
    counts = Counter(
        subset
        for items in baskets.values()
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    return {subset: count for subset, count in counts.items() if count >= min_support}


def pairwise_jaccard(baskets: Baskets) -> dict[tuple[str, str], float]:
    """Return the Jaccard similarity of every basket pair, keyed with the smaller ID first."""
    return {
        (left, right): len(baskets[left] & baskets[right])
        / len(baskets[left] | baskets[right])
        for left, right in combinations(sorted(baskets), 2)
    }


def rmse(errors: Iterable[float]) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean(np.square(list(errors)))))
