"""Plain Python reference implementations of selected queries, independent of the library and its SQL.

Each function in ``EXPECTED`` is named after its query and takes the ``Tables`` of a small dataset.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timezone
from fractions import Fraction
from statistics import fmean
from types import SimpleNamespace

import pyarrow.parquet as pq

EXPECTED = {}


def expected(function):
    """Register a function as the reference implementation of the query with the same name."""
    EXPECTED[function.__name__] = function
    return function


class Tables:
    """Expose a folder's Parquet tables as lazily loaded attributes, each a list of records."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def __getattr__(self, name: str) -> list[SimpleNamespace]:
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return vars(self).setdefault(name, [SimpleNamespace(**row) for row in rows])


def group_by_key(pairs, aggregate=list):
    groups = defaultdict(list)
    for key, value in pairs:
        if key is not None and value is not None:
            groups[key].append(value)
    return {key: aggregate(values) for key, values in groups.items()}


def group_into_baskets(rows, kind="user", larger_than=0):
    pairs = (
        (row.user_id, row.business_id)[:: 1 if kind == "user" else -1] for row in rows
    )
    return {
        key: items
        for key, items in group_by_key(pairs, set).items()
        if len(items) > larger_than
    }


def find_frequent_itemsets(baskets, min_support):
    baskets_by_item = group_by_key(
        ((item, key) for key, items in baskets.items() for item in items), set
    )
    frequent_items = {
        item: keys for item, keys in baskets_by_item.items() if len(keys) >= min_support
    }
    itemsets = [((item,), keys) for item, keys in frequent_items.items()]
    for items, keys in itemsets:
        candidates = (
            ((*items, item), keys & frequent_items[item])
            for item in frequent_items
            if item > items[-1]
        )
        itemsets += [
            candidate for candidate in candidates if len(candidate[1]) >= min_support
        ]
    return {frozenset(items): len(keys) for items, keys in itemsets}


def derive_rules(itemsets, min_confidence):
    splits = [
        (items - {item}, item, itemsets[items]) for items in itemsets for item in items
    ]
    rules = [
        (antecedent, item, n, n / itemsets[antecedent])
        for antecedent, item, n in splits
        if antecedent
    ]
    return [rule for rule in rules if rule[3] >= min_confidence]


def rank_top_k(scores, k):
    return list(
        enumerate(sorted(scores, key=lambda key: (-round(scores[key], 9), key))[:k], 1)
    )


def score_by_rules(basket, rules):
    matches = [
        (item, confidence)
        for antecedent, item, _, confidence in rules
        if antecedent <= basket and item not in basket
    ]
    return group_by_key(matches, max)


def jaccard(left, right):
    return len(left & right) / len(left | right)


def filter_finite_stars(rows):
    return [row for row in rows if row.stars is not None and math.isfinite(row.stars)]


def filter_valid_ratings(rows):
    valid_rows = [
        row
        for row in filter_finite_stars(rows)
        if None not in (row.user_id, row.business_id)
    ]
    return sorted(valid_rows, key=lambda row: row.rating_id)


def build_rating_matrix(ratings, row_key="user_id", col_key="business_id"):
    return group_by_key(
        ((vars(row)[row_key], (vars(row)[col_key], row.stars)) for row in ratings), dict
    )


def mean_stars_by_key(rows, key="user_id"):
    return group_by_key(
        ((vars(row)[key], row.stars) for row in filter_finite_stars(rows)), fmean
    )


def clip_stars(stars):
    return min(5.0, max(1.0, stars))


def pearson(left, right):
    common_keys = left.keys() & right.keys()
    x, y = ([Fraction(vector[key]) for key in common_keys] for vector in (left, right))
    xy, xx, yy = (
        len(common_keys) * sum(p * q for p, q in zip(a, b)) - sum(a) * sum(b)
        for a, b in ((x, y), (x, x), (y, y))
    )
    return xy / math.sqrt(xx * yy) if xy else 0.0


def group_reviews_by_state(tables, collection_type=set):
    states = group_by_key(
        ((row.business_id, row.state) for row in tables.businesses), collection_type
    )
    return group_by_key(
        (state, row)
        for row in tables.reviews
        for state in states.get(row.business_id, ())
    )


def count_by_key(rows, key):
    return Counter(vars(row)[key] for row in rows if vars(row)[key] is not None)


def review_totals(rows):
    max_text_length = max(
        (len(row.text) for row in rows if row.text is not None), default=None
    )
    n_useful = sum((row.useful or 0) > 0 for row in rows)
    return (
        n_useful,
        sum(row.stars > 4 for row in filter_finite_stars(rows)),
        max_text_length,
    )


@expected
def association_rules(tables):
    baskets = group_into_baskets(tables.interactions)
    itemsets = find_frequent_itemsets(baskets, 8)
    for antecedent, item, support, confidence in derive_rules(itemsets, 0.75):
        yield sorted(antecedent), item, support, confidence, confidence * len(
            baskets
        ) / itemsets[frozenset([item])]


@expected
def closed_business_sets(tables):
    itemsets = find_frequent_itemsets(group_into_baskets(tables.interactions), 8)
    for items, support in itemsets.items():
        superset_supports = [itemsets[other] for other in itemsets if items < other]
        if support not in superset_supports:
            yield sorted(items), support, not superset_supports


@expected
def basket_suggestions(tables):
    baskets = group_into_baskets(tables.interactions)
    rules = derive_rules(find_frequent_itemsets(baskets, 8), 0.5)
    for user, basket in baskets.items():
        scores = score_by_rules(basket, rules)
        yield from (
            (user, rank, item, scores[item]) for rank, item in rank_top_k(scores, 5)
        )


@expected
def suggestion_backtest(tables):
    train_reviews = [
        row for row in tables.reviews if f"{row.received_at:%Y-%m}" < "2024-10"
    ]
    baskets = group_into_baskets(train_reviews)
    reviewers = group_into_baskets(train_reviews, "business")
    final_baskets = group_into_baskets(tables.reviews)
    rules = derive_rules(find_frequent_itemsets(baskets, 8), 0.5)
    test_users = [user for user in baskets if baskets[user] != final_baskets[user]]
    similar_pairs = [
        (a, b, similarity)
        for a in reviewers
        for b in reviewers
        if (similarity := jaccard(reviewers[a], reviewers[b])) >= 0.5
    ]
    scorers = {
        "popular": lambda basket: {
            item: len(reviewers[item]) for item in reviewers.keys() - basket
        },
        "sets": lambda basket: score_by_rules(basket, rules),
        "similar": lambda basket: group_by_key(
            (
                (b, similarity)
                for a, b, similarity in similar_pairs
                if a in basket and b not in basket
            ),
            max,
        ),
    }
    for name, scorer in scorers.items():
        suggestions = [
            (user, item)
            for user in test_users
            for _, item in rank_top_k(scorer(baskets[user]), 5)
        ]
        n_hits = sum(item in final_baskets[user] for user, item in suggestions)
        yield name, len(test_users), len(dict(suggestions)), len(suggestions), n_hits


@expected
def support_threshold_sweep(tables):
    for size_threshold in (0, 8, 12):
        for min_support in (6, 8, 12, 16, 32):
            itemsets = find_frequent_itemsets(
                group_into_baskets(tables.interactions, larger_than=size_threshold),
                min_support,
            )
            for size, group in group_by_key(
                (len(items), items) for items in itemsets
            ).items():
                yield size_threshold, min_support, size, len(group), len(
                    set().union(*group)
                )


@expected
def frequent_sets_by_state(tables):
    for state, rows in group_reviews_by_state(tables).items():
        itemsets = find_frequent_itemsets(group_into_baskets(rows, larger_than=4), 8)
        yield from (
            (state, sorted(items), support) for items, support in itemsets.items()
        )


@expected
def top_rated_business_sets(tables):
    itemsets = find_frequent_itemsets(
        group_into_baskets(
            row for row in filter_finite_stars(tables.reviews) if row.stars > 4
        ),
        4,
    )
    return [(sorted(items), support) for items, support in itemsets.items()]


@expected
def nearest_users(tables):
    users = build_rating_matrix(filter_valid_ratings(tables.ratings))
    for user, user_ratings in users.items():
        overlaps = {
            other: len(user_ratings.keys() & users[other].keys())
            for other in users.keys() - {user}
        }
        weights = {
            other: pearson(user_ratings, users[other])
            for other, n in overlaps.items()
            if n >= 3
        }
        for rank, other in rank_top_k(
            {key: w for key, w in weights.items() if w > 0}, 10
        ):
            yield user, rank, other, overlaps[other], weights[other]


def predictions(tables, default_stars, predict):
    ratings = filter_valid_ratings(tables.ratings)
    users = build_rating_matrix(ratings)
    businesses = build_rating_matrix(ratings, "business_id", "user_id")
    for row in tables.score_requests:
        is_known = row.user_id in users and row.business_id in businesses
        prediction = (
            predict(row, users[row.user_id], businesses)
            if is_known
            else (0, default_stars)
        )
        yield row.request_id, *prediction


@expected
def predict_business_cf(tables):
    business_means = mean_stars_by_key(
        filter_valid_ratings(tables.ratings), "business_id"
    )

    def predict(request, user_ratings, by_business):
        neighbours = [
            (
                user_ratings[key] - business_means[key],
                pearson(by_business[key], by_business[request.business_id]),
            )
            for key in user_ratings
        ]
        neighbours = [neighbour for neighbour in neighbours if neighbour[1] > 0]
        return len(neighbours), clip_stars(
            business_means[request.business_id]
            + (fmean(*zip(*neighbours)) if neighbours else 0)
        )

    return predictions(tables, 3.0, predict)


@expected
def predict_from_similar_businesses(tables):
    user_means = mean_stars_by_key(filter_valid_ratings(tables.ratings))

    def predict(request, user_ratings, by_business):
        candidates = user_ratings.keys() - {request.business_id}
        target_raters = by_business[request.business_id].keys()
        neighbours = [
            (user_ratings[key], similarity)
            for key in candidates
            if (similarity := jaccard(by_business[key].keys(), target_raters)) >= 0.5
        ]
        return len(neighbours), clip_stars(
            fmean(*zip(*neighbours)) if neighbours else user_means[request.user_id]
        )

    return predictions(tables, 3.6, predict)


@expected
def user_mean_holdout_errors(tables):
    by_user = group_by_key(
        (row.user_id, row) for row in filter_valid_ratings(tables.ratings)
    )
    train_businesses = {
        row.business_id for rows in by_user.values() for row in rows[:-1]
    }
    buckets = defaultdict(list)
    for *history, holdout in by_user.values():
        is_cold_start = not history or holdout.business_id not in train_businesses
        prediction = (
            3.6 if is_cold_start else clip_stars(fmean(row.stars for row in history))
        )
        bucket = max(bound for bound in (0, 1, 5, 10, 20) if bound <= len(history))
        buckets[bucket].append((is_cold_start, abs(prediction - holdout.stars)))
    for bucket, results in buckets.items():
        cold_starts, errors = zip(*results)
        yield bucket, len(results), sum(cold_starts), math.sqrt(
            fmean(e * e for e in errors)
        ), fmean(errors)


@expected
def state_review_profile(tables):
    user_means = mean_stars_by_key(tables.reviews)
    for state, rows in group_reviews_by_state(tables).items():
        distinct_counts = [
            len(count_by_key(rows, key)) for key in ("user_id", "business_id")
        ]
        stars = [row.stars for row in filter_finite_stars(rows)]
        reviewer_means = [
            user_means[row.user_id]
            for row in filter_finite_stars(rows)
            if row.user_id is not None
        ]
        averages = [
            fmean(values) if values else None for values in (stars, reviewer_means)
        ]
        yield state, len(rows), *review_totals(rows), *distinct_counts, *averages


@expected
def top_businesses_by_state(tables):
    for state, rows in group_reviews_by_state(tables).items():
        counts, mean_stars = count_by_key(rows, "business_id"), mean_stars_by_key(
            rows, "business_id"
        )
        yield from (
            (state, rank, key, counts[key], mean_stars.get(key))
            for rank, key in rank_top_k(counts, 20)
        )


@expected
def business_match_audit(tables):
    review_counts, listing_counts = (
        count_by_key(rows, "business_id")
        for rows in (tables.reviews, tables.businesses)
    )
    states = group_by_key(
        ((row.business_id, row.state) for row in tables.businesses), set
    )
    for key in review_counts + listing_counts:
        n_states = len(states.get(key, ()))
        issues = {
            "unlisted": not listing_counts[key],
            "unreviewed": not review_counts[key],
            "conflicting": n_states > 1,
            "repeated": listing_counts[key] > 1,
        }
        if any(issues.values()):
            yield key, next(filter(issues.get, issues)), review_counts[
                key
            ], listing_counts[key], n_states


@expected
def csv_file_audit(tables):
    for source in ("interaction_lines", "rating_lines", "request_lines"):
        rows = sorted(getattr(tables, source), key=lambda row: row.line_id)
        for name, lines in group_by_key(
            (row.file_name, row.line) for row in rows
        ).items():
            records = [
                tuple(f"{line},".split(",")[:2]) for line in lines if line != lines[0]
            ]
            valid_pairs = list(filter(all, records))
            n_header = len(lines) - len(records)
            n_malformed = len(records) - len(valid_pairs)
            yield source, name, len(lines), n_header, len(
                valid_pairs
            ), n_malformed, len(set(valid_pairs))


@expected
def basket_dimensions(tables):
    for kind in ("user", "business"):
        for size_threshold in (0, 8):
            baskets = group_into_baskets(
                tables.interactions, kind, size_threshold
            ).values()
            sizes = [0, *map(len, baskets)]
            yield kind, size_threshold, len(baskets), len(set().union(*baskets)), sum(
                sizes
            ), max(sizes)


@expected
def encode_ratings(tables):
    ratings = filter_valid_ratings(tables.ratings)
    users, businesses = (
        sorted(count_by_key(ratings, key)) for key in ("user_id", "business_id")
    )
    for row in ratings:
        indexes = users.index(row.user_id), businesses.index(row.business_id)
        yield row.rating_id, *indexes, row.stars, row.user_id, row.business_id


@expected
def rating_vectors(tables):
    for kind, other_kind in (("user", "business"), ("business", "user")):
        for key, vector in build_rating_matrix(
            filter_valid_ratings(tables.ratings), f"{kind}_id", f"{other_kind}_id"
        ).items():
            yield kind, key, *zip(*sorted(vector.items()))


@expected
def stream_active_user_baskets(tables):
    active_baskets = group_into_baskets(tables.interactions, larger_than=8)
    return [(user, sorted(items), len(items)) for user, items in active_baskets.items()]


@expected
def stream_itemset_support(tables):
    baskets = group_into_baskets(tables.interactions).values()
    for row in tables.watched_sets:
        if itemset := set(row.business_ids or ()) - {None}:
            support = sum(itemset <= basket for basket in baskets)
            yield row.set_id, support, support >= 8


@expected
def stream_monthly_top_businesses(tables):
    dated_reviews = [
        (row.reviewed_at.astimezone(timezone.utc), row)
        for row in tables.reviews
        if row.reviewed_at
    ]
    for month, rows in group_by_key(
        (timestamp.date().replace(day=1), row) for timestamp, row in dated_reviews
    ).items():
        counts = count_by_key(rows, "business_id")
        yield from (
            (month, rank, key, counts[key]) for rank, key in rank_top_k(counts, 20)
        )


@expected
def stream_rating_upsert(tables):
    ratings = filter_valid_ratings(tables.ratings)
    user_means = mean_stars_by_key(ratings)
    for pair, rows in group_by_key(
        ((row.user_id, row.business_id), row) for row in ratings
    ).items():
        yield *pair, rows[-1].rating_id, rows[-1].stars, len(rows), user_means[pair[0]]


@expected
def stream_review_profile(tables):
    metrics = list(review_totals(tables.reviews))
    for counts in (
        count_by_key(tables.reviews, key) for key in ("user_id", "business_id")
    ):
        metrics += [
            len(counts),
            [(key, counts[key]) for _, key in rank_top_k(counts, 20)],
        ]
    return [metrics]


@expected
def stream_score_requests(tables):
    user_means = mean_stars_by_key(filter_valid_ratings(tables.ratings))
    results = predictions(
        tables, 3.6, lambda request, *_: (0, clip_stars(user_means[request.user_id]))
    )
    for row, (*_, stars) in zip(tables.score_requests, results):
        yield row.request_id, row.user_id, row.business_id, stars


@expected
def stream_state_stars(tables):
    by_state = {
        state: filter_finite_stars(rows)
        for state, rows in group_reviews_by_state(tables, list).items()
    }
    mean_stars = {
        state: fmean(row.stars for row in rows)
        for state, rows in by_state.items()
        if rows
    }
    return [
        (state, len(by_state[state]), mean_stars[state], rank)
        for rank, state in rank_top_k(mean_stars, len(mean_stars))
    ]
