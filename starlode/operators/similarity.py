"""Exact Jaccard similarity of baskets: intersection size divided by union size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.operators import overlap
from starlode.operators.matches import DuplicateGroups, Matches
from starlode.plans.lineage import materialize

SIMILARITY_THRESHOLD = 0.5


def jaccard_similarity(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``n_shared``, ``n_either`` and ``similarity`` to every row of ``pairs``.

    ``id_1`` and ``id_2`` may be swapped in the result. Unknown baskets are treated as empty, and
    two empty baskets have a null similarity. Duplicate pairs are compared once.
    """
    overlap_counts = overlap.compute_pair_measures(
        pairs, entries, [_count_shared_items()]
    )
    return _with_similarity(overlap_counts.fillna(0, "n_shared"))


def similar_baskets(
    entries: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> Matches:
    """Find all basket pairs with similarity of at least ``threshold``, with no false negatives."""
    validate_threshold(threshold)
    duplicate_groups, deduped_entries = _group_equivalent_baskets(entries)
    candidates = overlap.jaccard_candidates(deduped_entries, threshold)
    return verify_candidates(
        duplicate_groups, deduped_entries, candidates, F.col("similarity") >= threshold
    )


def overlapping_baskets(entries: DataFrame, min_shared: int) -> Matches:
    """Find all basket pairs sharing at least ``min_shared`` items, regardless of similarity."""
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, not {min_shared}")
    duplicate_groups, deduped_entries = _group_equivalent_baskets(entries)
    deduped_entries = deduped_entries.filter(F.col("n_items") >= min_shared)
    candidates = overlap.overlap_candidates(deduped_entries, min_shared)
    return verify_candidates(
        duplicate_groups, deduped_entries, candidates, F.col("n_shared") >= min_shared
    )


def validate_threshold(threshold: float) -> None:
    """Raise ``ValueError`` for a threshold outside (0, 1], which would match all pairs or none."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")


def verify_candidates(
    duplicate_groups: DuplicateGroups,
    entries: DataFrame,
    candidates: DataFrame,
    predicate: Column,
) -> Matches:
    """Score the candidates and each duplicate group's self-pair, then filter by ``predicate``."""
    pairs = candidates.unionByName(duplicate_groups.own_pairs(F.col("n_copies") > 1))
    overlap_counts = (
        overlap.common_items(pairs, entries)
        .groupBy(*pairs.columns)
        .agg(_count_shared_items())
    )
    return Matches(
        duplicate_groups,
        materialize(_with_similarity(overlap_counts).filter(predicate)),
    )


def _group_equivalent_baskets(entries: DataFrame) -> tuple[DuplicateGroups, DataFrame]:
    """Deduplicate baskets that differ only in items found in no other basket."""
    with_frequency = materialize(overlap.with_item_frequency(entries))
    is_shared = F.col("frequency") > 1
    duplicate_groups = DuplicateGroups.of_baskets(
        with_frequency, F.when(is_shared, F.col("item"))
    )
    return duplicate_groups, materialize(
        duplicate_groups.condense(with_frequency.filter(is_shared))
    )


def _count_shared_items() -> Column:
    return F.count("*").alias("n_shared")


def _with_similarity(pairs: DataFrame) -> DataFrame:
    union_size = F.col("n_1") + F.col("n_2") - F.col("n_shared")
    measures = {
        "n_either": union_size,
        "similarity": F.try_divide("n_shared", union_size),
    }
    return pairs.withColumns(measures).drop("n_1", "n_2")
