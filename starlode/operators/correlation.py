"""Pairwise Pearson correlation between users' ratings.

``weight`` is the Pearson correlation of two users' latest ratings of the ``n_shared`` businesses
that both rated, each user centred on their mean over those businesses only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.functions.statistics import pearson, with_pearson
from starlode.operators import overlap
from starlode.operators.ids import dictionary_encode
from starlode.operators.matches import DuplicateGroups, Matches
from starlode.operators.ratings import get_latest_ratings
from starlode.plans.branches import run_concurrently, union_all
from starlode.plans.lineage import materialize
from starlode.plans.skew import skew_join

# Weights and predictions that are equal to this many decimals are ranked as ties.
RANKING_DECIMALS = 9


def rating_entries(ratings: DataFrame) -> DataFrame:
    """Return the latest ratings as basket entries with ``stars``, one basket per user.

    ``find_correlated_users`` scans the entries many times, so callers should materialize them,
    ideally with dictionary-encoded ids.
    """
    return get_latest_ratings(ratings).toDF("basket_id", "item", "stars")


def pearson_for_pairs(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``n_shared`` and ``weight`` to ``pairs``; both are 0 if no business is co-rated.

    ``id_1`` and ``id_2`` may be swapped in the result.
    """
    pair_stats = overlap.compute_pair_measures(
        pairs, entries, _correlation_aggregates(), "stars"
    )
    return pair_stats.drop("n_1", "n_2").fillna(0, ["n_shared", "weight"])


def find_correlated_users(
    entries: DataFrame, min_shared: int = 2, wanted: DataFrame | None = None
) -> Matches:
    """Compute weights for pairs sharing at least ``min_shared`` businesses, including self-pairs.

    A single co-rated business always gives a zero weight, so there is no need to pair all raters
    of the most popular business. If ``wanted``, a DataFrame with ``user_id``, is given, pairs that
    involve none of those users may be omitted.

    Candidate generation and intersection only run for pairs in which each user rated many
    businesses or a popular one. ``overlap.single_page_overlaps`` returns the full overlaps of all
    other pairs.
    """
    duplicates, entries_with_frequency = run_concurrently(
        entries.sparkSession,
        lambda: DuplicateGroups.of_baskets(entries, F.struct("item", "stars")),
        lambda: materialize(overlap.with_item_frequency(entries)),
    )
    eligible_groups = _flag_eligible_groups(
        duplicates, entries_with_frequency, min_shared, wanted
    )
    deduplicated = materialize(
        eligible_groups.condense(entries_with_frequency, "is_plain", "is_wanted")
    )

    def correlate_single_page_pairs() -> DataFrame:
        overlaps = overlap.single_page_overlaps(deduplicated, min_shared, "stars")
        weighted = with_pearson(overlaps, "stars_1", "stars_2", "weight")
        n_shared = F.size("stars_1").cast("long").alias("n_shared")
        return materialize(weighted.select("id_1", "id_2", n_shared, "weight"))

    def correlate_heavy_pairs() -> DataFrame:
        is_heavy = ~F.col("is_plain")
        is_wanted = None if wanted is None else F.col("is_wanted")
        heavy_entries = deduplicated.filter(is_heavy)
        candidates = overlap.overlap_candidates(
            heavy_entries, min_shared, wanted=is_wanted
        )
        return _compute_pair_weights(
            candidates.unionByName(eligible_groups.own_pairs(is_heavy)),
            heavy_entries,
            min_shared,
        )

    return Matches(
        duplicates,
        union_all(
            run_concurrently(
                entries.sparkSession, correlate_single_page_pairs, correlate_heavy_pairs
            )
        ),
    )


def _flag_eligible_groups(
    duplicates: DuplicateGroups,
    entries: DataFrame,
    min_shared: int,
    wanted: DataFrame | None,
) -> DuplicateGroups:
    """Keep one member per sufficiently large group, flagged with ``is_plain`` and ``is_wanted``."""
    members = duplicates.members.filter(F.col("n_items") >= min_shared)
    popular = entries.filter(F.col("frequency") > overlap.POPULAR_ABOVE)
    flag_dfs = [popular.selectExpr("basket_id AS id", "true AS has_popular")]
    if wanted is not None:
        flag_dfs.append(wanted.selectExpr("user_id AS id", "true AS is_wanted"))
    for flag_df in flag_dfs:
        members = members.join(flag_df.distinct(), "id", "left")
    is_plain = (F.count("has_popular") == 0) & (F.col("n_items") <= overlap.PAGE_ITEMS)
    is_wanted = F.lit(True) if wanted is None else F.count("is_wanted") > 0
    groups = members.groupBy("group_id", "n_items").agg(
        is_plain.alias("is_plain"), is_wanted.alias("is_wanted")
    )
    return DuplicateGroups(materialize(groups.withColumn("id", F.col("group_id"))), 1)


def _compute_pair_weights(
    pairs: DataFrame, entries: DataFrame, min_shared: int
) -> DataFrame:
    """Compute pair weights row by row, aggregating only the pairs that span multiple pages."""
    meets_min_shared = F.col("n_shared") >= min_shared
    star_columns = ("stars_1", "stars_2")
    pages = overlap.common_item_pages(pairs, entries, value="stars")
    pages = pages.withColumn("n_shared", F.size("item").cast("long"))
    parts = F.when(~F.col("is_whole"), F.arrays_zip(*star_columns)).alias("parts")
    weighted = with_pearson(
        pages.filter(meets_min_shared | ~F.col("is_whole")), *star_columns, "weight"
    )
    weighted = materialize(weighted.select("id_1", "id_2", "n_shared", "weight", parts))
    co_ratings = weighted.select("id_1", "id_2", F.inline("parts").alias(*star_columns))
    aggregated = materialize(
        co_ratings.groupBy("id_1", "id_2")
        .agg(*_correlation_aggregates())
        .filter(meets_min_shared)
    )
    return weighted.filter("parts IS NULL").drop("parts").unionByName(aggregated)


def find_correlated_pairs(entries: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return the ``find_correlated_users`` matches as user pairs, excluding self-pairs."""
    entries, (user_codec, _) = dictionary_encode(entries, "basket_id", "item")
    return find_correlated_users(entries, min_shared).pairs(user_codec)


def find_nearest_users(
    entries: DataFrame, k: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return the ``k`` neighbours with the highest positive weight for each ``user_id``."""
    entries, (user_codec, _) = dictionary_encode(entries, "basket_id", "item")
    positive_matches = find_correlated_users(entries, min_shared).where(
        F.col("weight") > 0
    )
    nearest = positive_matches.nearest(F.round("weight", RANKING_DECIMALS), k)
    decoded = user_codec.decode(user_codec.decode(nearest, "id"), "neighbour_id")
    return decoded.withColumnRenamed("id", "user_id")


def _correlation_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_shared"),
        pearson("stars_1", "stars_2").alias("weight"),
    ]
