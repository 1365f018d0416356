"""Neighbourhood-based collaborative filtering (Resnick et al., CSCW 1994).

Each neighbour who rated the target item contributes a *vote*: a ``value`` weighted by the
neighbour's ``weight``. Votes are aggregated per *query*, a ``(group_id, item)`` pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlode.functions.stars import clamp
from starlode.operators import correlation
from starlode.operators.baskets import PAIR_KEY, basket_sizes
from starlode.operators.ids import dictionary_encode
from starlode.operators.matches import DuplicateGroups, Matches
from starlode.operators.ratings import (
    MEAN_DEFAULT_STARS,
    MODEL_DEFAULT_STARS,
    flag_cold_start_requests,
    user_means,
)
from starlode.operators.similarity import SIMILARITY_THRESHOLD, similar_baskets
from starlode.plans.branches import run_concurrently, union_all
from starlode.plans.lineage import materialize, measure
from starlode.plans.ranking import top_per_group
from starlode.plans.skew import skew_join, tiled_join

_QUESTION = ["group_id", "item"]

# Queries with at most this many neighbours always join to them first, even if the item has
# fewer raters.
FEW_LINKS = 64


def predict_user_cf(
    ratings: DataFrame,
    requests: DataFrame,
    min_weight: float = 0.0,
    default: float = MODEL_DEFAULT_STARS,
) -> DataFrame:
    """Predict the user's mean plus the weighted deviation of correlated raters of the business.

    All raters with a weight strictly above ``min_weight`` contribute, including the user;
    ``n_neighbours`` counts them. If ``min_weight >= 1``, none qualify and the prediction is the
    user's mean.
    """
    return predict_at_thresholds(ratings, requests, [min_weight], default).drop(
        "min_weight"
    )


def predict_business_cf(
    ratings: DataFrame,
    requests: DataFrame,
    min_weight: float = 0.0,
    default: float = MODEL_DEFAULT_STARS,
) -> DataFrame:
    """Predict with item-based CF by running ``predict_user_cf`` with user and business swapped."""
    return _swap_user_and_business(
        predict_user_cf(
            _swap_user_and_business(ratings),
            _swap_user_and_business(requests),
            min_weight,
            default,
        )
    )


def predict_at_thresholds(
    ratings: DataFrame,
    requests: DataFrame,
    thresholds: Sequence[float],
    default: float = MODEL_DEFAULT_STARS,
    decimals: int = 12,
) -> DataFrame:
    """Predict with user-based CF for each ``min_weight`` in ``thresholds``.

    All thresholds share one neighbour search. Weights are rounded to ``decimals`` so that
    floating-point error cannot push a weight such as 0.5 above an equal threshold.
    """
    ratings, (user_codec, business_codec) = dictionary_encode(
        ratings.select("rating_id", *PAIR_KEY, "stars"), *PAIR_KEY
    )
    encoded = requests.select(*PAIR_KEY, F.struct(*requests.columns).alias("request"))
    encoded = materialize(
        business_codec.encode(user_codec.encode(encoded, "user_id"), "business_id")
    )
    entries = materialize(correlation.rating_entries(ratings))
    matches, flagged = run_concurrently(
        ratings.sparkSession,
        lambda: correlation.find_correlated_users(entries, wanted=encoded),
        lambda: materialize(
            flag_cold_start_requests(
                ratings, encoded.select(*PAIR_KEY).dropna().distinct()
            )
        ),
    )
    weight = F.col("weight")
    rounded = replace(
        matches, links=matches.links.withColumn("weight", F.round(weight, decimals))
    )
    matches = rounded.where((weight != 0) & (weight >= min(thresholds)))
    keyed_requests = _with_lookup_keys(
        flagged.filter("NOT is_cold"), "user_id", "business_id", matches
    )

    def aggregate_votes_above(threshold: float) -> Column:
        count, weight_sum, value_sum = _vote_aggregates(weight > threshold)
        deviation = F.when(weight_sum > 0, value_sum / weight_sum)
        return F.struct(count, deviation.alias("shift"))

    def build_prediction(threshold: Column, index: Column) -> Column:
        totals = F.col("tallies")[index]
        stars = clamp(F.col("mean_stars") + F.zeroifnull(totals.shift)).alias("stars")
        count = totals.n_neighbours.alias("n_neighbours")
        return F.struct(threshold.alias("min_weight"), count, stars)

    # Keep one row per query until the final explode, regardless of the number of thresholds.
    vote_totals = (
        _aggregate_group_votes(
            keyed_requests,
            matches,
            "weight",
            _mean_center_group_ratings(ratings, entries, matches.copies),
        )
        .groupBy(*_QUESTION)
        .agg(F.array(*map(aggregate_votes_above, thresholds)).alias("tallies"))
    )
    threshold_array = F.lit([float(value) for value in thresholds])
    with_totals = skew_join(keyed_requests, vote_totals, _QUESTION, "left")
    predictions = with_totals.select(
        *PAIR_KEY, F.transform(threshold_array, build_prediction).alias("answers")
    )
    default_predictions = F.transform(
        threshold_array,
        lambda value: F.struct(
            value.alias("min_weight"),
            F.lit(0).alias("n_neighbours"),
            F.lit(default).alias("stars"),
        ),
    )
    return (
        skew_join(encoded, predictions, PAIR_KEY, "left")
        .select("request", F.inline(F.coalesce("answers", default_predictions)))
        .fillna(0, "n_neighbours")
        .select("request.*", "min_weight", "n_neighbours", "stars")
    )


def predict_from_similar_businesses(
    ratings: DataFrame,
    requests: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    default: float = MEAN_DEFAULT_STARS,
) -> DataFrame:
    """Predict from the user's own ratings of other businesses with similar sets of raters.

    Ratings are weighted by Jaccard similarity. If there are none, fall back to the user's mean.
    """
    entries = materialize(correlation.rating_entries(_swap_user_and_business(ratings)))
    matches, flagged = run_concurrently(
        ratings.sparkSession,
        lambda: similar_baskets(entries.drop("stars"), threshold),
        lambda: materialize(flag_cold_start_requests(ratings, requests)),
    )
    keyed_requests = _with_lookup_keys(flagged, "business_id", "user_id", matches)
    self_weight = F.when(F.col("group_id") == F.col("other_group"), F.col("weight"))
    vote_totals = (
        _aggregate_neighbour_votes(
            keyed_requests,
            matches,
            "similarity",
            entries.withColumnRenamed("stars", "value"),
        )
        .groupBy(*_QUESTION)
        .agg(*_vote_aggregates(), F.max(self_weight).alias("own_weight"))
    )
    with_totals = skew_join(keyed_requests, vote_totals, _QUESTION, "left").fillna(
        0, "n_neighbours"
    )

    # The duplicate group's total includes the requested business itself, so subtract its vote.
    with_self = skew_join(
        with_totals, entries.toDF("business_id", "user_id", "own"), PAIR_KEY, "left"
    )
    without_self = _add_vote(with_self, "own_weight", "own", times=-1)
    stars = F.when(F.col("is_cold"), default).otherwise(
        clamp(F.coalesce(_weighted_average(), "mean_stars"))
    )
    return without_self.select(*requests.columns, "n_neighbours", stars.alias("stars"))


def recommend_user_cf(
    ratings: DataFrame,
    k: int = 5,
    n_nearest: int = 10,
    min_shared: int = 3,
    min_votes: int = 2,
) -> DataFrame:
    """Recommend the top ``k`` businesses that each user has not rated.

    A business must have been rated by at least ``min_votes`` of the user's nearest neighbours.
    """
    ratings, (user_codec, business_codec) = dictionary_encode(
        ratings.select("rating_id", *PAIR_KEY, "stars"), *PAIR_KEY
    )
    entries = materialize(correlation.rating_entries(ratings))
    neighbours, deviations = run_concurrently(
        ratings.sparkSession,
        lambda: correlation.find_nearest_users(entries, n_nearest, min_shared),
        lambda: materialize(_mean_center_ratings(ratings, entries)),
    )
    candidates = _aggregate_candidate_votes(neighbours, deviations, min_votes)
    scored = skew_join(candidates, user_means(ratings), "user_id").withColumn(
        "stars", clamp(F.col("mean_stars") + _weighted_average())
    )
    order = [F.round("stars", correlation.RANKING_DECIMALS).desc(), "business_id"]
    top_k = top_per_group(scored, ["user_id"], order, k).select(
        "user_id", "place", "business_id", F.col("n_neighbours").cast("int"), "stars"
    )
    return business_codec.decode(user_codec.decode(top_k, "user_id"), "business_id")


def _aggregate_candidate_votes(
    neighbours: DataFrame, deviations: DataFrame, min_votes: int
) -> DataFrame:
    """Aggregate votes per user and unrated business, keeping those with at least ``min_votes``.

    If ``min_votes > 1``, no single neighbour can qualify a business, so the most active neighbour
    is excluded from candidate generation and their ratings are looked up afterwards. This avoids
    fanning out a very active user's ratings to every similar user. The other neighbours' ratings
    use a tiled join.
    """
    sizes = basket_sizes(deviations).toDF("neighbour_id", "n_items")
    neighbour = F.struct("n_items", "neighbour_id", "weight")
    most_active = F.when(
        F.lit(min_votes > 1), F.max(neighbour).over(Window.partitionBy("user_id"))
    )
    other_neighbours, stats = measure(
        skew_join(neighbours, sizes, "neighbour_id")
        .withColumn("busiest", most_active)
        .selectExpr(
            "*",
            "busiest.neighbour_id AS busiest_id",
            "busiest.weight AS busiest_weight",
        )
        .filter(~F.col("neighbour_id").eqNullSafe(F.col("busiest_id")))
        .select(
            "user_id",
            "neighbour_id",
            "weight",
            "n_items",
            "busiest_id",
            "busiest_weight",
        ),
        n_votes=F.sum("n_items"),
    )
    votes = deviations.toDF("neighbour_id", "business_id", "value")
    neighbour_votes = tiled_join(
        other_neighbours, votes, "neighbour_id", n_matches=stats["n_votes"]
    )
    # Union in the user's own ratings so the same aggregation flags already-rated businesses.
    already_rated = deviations.selectExpr(
        "basket_id AS user_id", "item AS business_id", "true AS is_rated"
    )
    candidates = (
        union_all([neighbour_votes.withColumn("n_votes", F.lit(1)), already_rated])
        .groupBy(*PAIR_KEY)
        .agg(
            F.max("busiest_id").alias("neighbour_id"),
            F.max("busiest_weight").alias("busiest_weight"),
            F.max("is_rated").alias("is_rated"),
            *_vote_aggregates(),
        )
        .filter("is_rated IS NULL")
    )
    with_most_active = skew_join(
        candidates, votes, ["neighbour_id", "business_id"], "left"
    )
    vote_totals = _add_vote(with_most_active, "busiest_weight", "value")
    return vote_totals.filter(F.col("n_neighbours") >= min_votes)


def _swap_user_and_business(rows: DataFrame) -> DataFrame:
    renames = dict(zip(PAIR_KEY, reversed(PAIR_KEY)))
    return rows.toDF(*[renames.get(name, name) for name in rows.columns])


def _mean_center_ratings(ratings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return entries with ``value`` set to the rating minus the user's mean."""
    means = user_means(ratings).withColumnRenamed("user_id", "basket_id")
    with_means = skew_join(entries, means, "basket_id")
    return with_means.selectExpr("basket_id", "item", "stars - mean_stars AS value")


def _mean_center_group_ratings(
    ratings: DataFrame, entries: DataFrame, copies: DuplicateGroups
) -> DataFrame:
    """Sum mean-centred ratings per duplicate group and item.

    Members of a group have the same stars but may have different means.
    """
    members = copies.members.selectExpr("id AS user_id", "group_id AS basket_id")
    groups = (
        members.join(user_means(ratings), "user_id")
        .groupBy("basket_id")
        .agg(F.count("*").alias("n_votes"), F.sum("mean_stars").alias("mean_sum"))
    )
    return skew_join(entries, groups, "basket_id").selectExpr(
        "basket_id AS other_group",
        "item",
        "n_votes",
        "n_votes * stars - mean_sum AS value",
    )


def _with_lookup_keys(
    requests: DataFrame, asker: str, item_col: str, matches: Matches
) -> DataFrame:
    """Add the join keys ``group_id`` (the ``asker`` column's duplicate group) and ``item``."""
    groups = matches.copies.members.select("id", "group_id").toDF(asker, "group_id")
    return skew_join(
        requests.withColumn("item", F.col(item_col)), groups, asker, "left"
    )


def _aggregate_neighbour_votes(
    keyed_requests: DataFrame, matches: Matches, weight: str, votes: DataFrame
) -> DataFrame:
    """Return each distinct query's votes, summed per duplicate group and counted in ``n_votes``."""
    groups = matches.copies.members.select("id", "group_id").toDF(
        "basket_id", "other_group"
    )
    group_votes = (
        skew_join(votes, groups, "basket_id")
        .groupBy("other_group", "item")
        .agg(F.count("*").alias("n_votes"), F.sum("value").alias("value"))
    )
    return _aggregate_group_votes(keyed_requests, matches, weight, group_votes)


def _aggregate_group_votes(
    keyed_requests: DataFrame, matches: Matches, weight: str, group_votes: DataFrame
) -> DataFrame:
    """Join each distinct query to votes already summed per ``other_group`` and ``item``.

    Votes come from the intersection of the query's neighbours and the item's raters. Each query
    joins to its neighbours first if it has at most ``FEW_LINKS``, otherwise to the smaller side,
    and then looks up the other side. This avoids per-request fan-out for popular items and
    high-degree groups. Few queries join to the raters first, and only their links and votes are
    shuffled a second time.
    """
    links = matches.directed().select(
        "group_id", "other_group", F.col(weight).alias("weight")
    )
    votes = materialize(group_votes)
    link_counts = links.groupBy("group_id").agg(F.count("*").alias("n_links"))
    rater_counts = votes.groupBy("item").agg(F.count("*").alias("n_holders"))
    with_link_counts = skew_join(
        keyed_requests.select(*_QUESTION).distinct(), link_counts, "group_id"
    )

    is_link_first = F.col("n_links") <= F.greatest("n_holders", F.lit(FEW_LINKS))
    queries, stats = measure(
        skew_join(with_link_counts, rater_counts, "item"),
        links=F.zeroifnull(F.sum(F.when(is_link_first, F.col("n_links")))),
        holders=F.zeroifnull(F.sum(F.when(~is_link_first, F.col("n_holders")))),
    )
    rater_first_queries = materialize(queries.filter(~is_link_first))
    pruned_links, pruned_votes = (
        skew_join(df, rater_first_queries.select(key).distinct(), key, "semi")
        for df, key in ((links, "group_id"), (votes, "item"))
    )
    link_first_queries = queries.filter(is_link_first)
    via_links = tiled_join(
        link_first_queries, links, "group_id", n_matches=stats["links"]
    )
    via_raters = tiled_join(
        rater_first_queries, pruned_votes, "item", n_matches=stats["holders"]
    )
    return skew_join(via_links, votes, ["other_group", "item"]).unionByName(
        skew_join(via_raters, pruned_links, ["group_id", "other_group"])
    )


def _vote_aggregates(counts: Column | None = None) -> list[Column]:
    """Build the vote sum expressions, optionally filtered by the ``counts`` predicate."""
    terms = {
        "n_neighbours": F.col("n_votes"),
        "weight_sum": F.col("weight") * F.col("n_votes"),
        "value_sum": F.col("weight") * F.col("value"),
    }
    counts = F.lit(True) if counts is None else counts
    return [F.sum(F.when(counts, term)).alias(name) for name, term in terms.items()]


def _add_vote(
    vote_totals: DataFrame, weight: str, value: str, times: int = 1
) -> DataFrame:
    """Add the vote in the ``weight`` and ``value`` columns to the totals, unless either is null."""
    count = F.when(F.isnotnull(weight) & F.isnotnull(value), times)
    deltas = {
        "n_neighbours": count,
        "weight_sum": count * F.col(weight),
        "value_sum": count * F.col(weight) * F.col(value),
    }
    return vote_totals.withColumns(
        {name: F.col(name) + F.zeroifnull(delta) for name, delta in deltas.items()}
    )


def _weighted_average() -> Column:
    """Return the weighted average of the votes; null if there are none or ``weight_sum <= 0``."""
    is_defined = (F.col("n_neighbours") > 0) & (F.col("weight_sum") > 0)
    return F.when(is_defined, F.col("value_sum") / F.col("weight_sum"))
