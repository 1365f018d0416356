"""Shared SQL subqueries in the DuckDB dialect."""

from __future__ import annotations

VALID_RATINGS = """(
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars))"""

_IS_LATEST = "rating_id = max(rating_id) OVER (PARTITION BY user_id)"
TRAINING_RATINGS = f"(SELECT * FROM {VALID_RATINGS} QUALIFY NOT {_IS_LATEST})"
HOLDOUT_RATINGS = f"""(
    SELECT rating_id AS request_id, user_id, business_id, stars AS actual
    FROM {VALID_RATINGS} QUALIFY {_IS_LATEST})"""

BUSINESS_STATES = (
    "(SELECT DISTINCT business_id, state FROM businesses WHERE state IS NOT NULL)"
)


def basket_entries_sql(
    source: str,
    basket_col: str = "user_id",
    item_col: str = "business_id",
    scope: str = "0",
) -> str:
    """Build SQL for distinct (``scope``, ``basket``, ``item``) rows with the basket ``size``."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY scope, basket) AS size
        FROM (SELECT DISTINCT {scope} AS scope, {basket_col} AS basket, {item_col} AS item FROM {source})
        WHERE basket IS NOT NULL AND item IS NOT NULL)"""


def bidirectional_pairs_sql(source: str) -> str:
    """Build SQL that emits each row twice, keyed once by user and once by business.

    Adds the columns ``kind``, ``id`` and ``other_id``.
    """
    return f"""(
        SELECT 'user' AS kind, user_id AS id, business_id AS other_id, * FROM {source}
        UNION ALL SELECT 'business', business_id, user_id, * FROM {source})"""


def frequent_itemsets_sql(
    basket_entries: str, min_support: int | str, larger_than: int | str = 0
) -> str:
    """Build SQL for frequent itemsets per ``scope``, with sorted ``items`` and ``support``."""
    return f"""(
        WITH RECURSIVE kept AS (
            SELECT scope, basket, item, {min_support} AS needed
            FROM {basket_entries} WHERE size > {larger_than}
            QUALIFY count(*) OVER (PARTITION BY scope, item) >= needed),
        held(scope, basket, items) AS (
            SELECT scope, basket, [item] FROM kept
            UNION ALL
            SELECT held.scope, held.basket, list_append(items, item)
            FROM held JOIN kept
                ON held.scope = kept.scope AND held.basket = kept.basket AND item > items[-1]
            QUALIFY count(*) OVER (PARTITION BY held.scope, items, item) >= needed)
        SELECT scope, items, count(*) AS support FROM held GROUP BY ALL)"""


def supporting_baskets_sql(itemsets: str, basket_entries: str) -> str:
    """Build SQL pairing each distinct non-empty itemset with every ``basket`` that contains it."""
    return f"""(
        SELECT items, basket
        FROM (SELECT DISTINCT items, unnest(items) AS item FROM {itemsets})
        JOIN {basket_entries} USING (item)
        GROUP BY items, basket HAVING count(*) = len(items))"""


def son_candidates_sql(source: str, min_support: int) -> str:
    """Build SQL for SON candidate itemsets and their global ``support``.

    ``n_chunks`` is the number of chunks, out of two, in which the itemset is locally frequent.
    """
    chunked_entries = f"""(
        SELECT *, count(DISTINCT basket) OVER (PARTITION BY scope) AS n_chunk,
               count(DISTINCT basket) OVER () AS n_all
        FROM {basket_entries_sql(source, scope="('0x' || md5(user_id)[15])::INT % 2")})"""
    return f"""(
        WITH passed AS (
            SELECT items, count(*)::INT AS n_chunks
            FROM {frequent_itemsets_sql(chunked_entries, f"{min_support} * n_chunk / n_all")} GROUP BY items)
        SELECT items, n_chunks, count(*) AS support, support >= {min_support} AS is_frequent
        FROM passed JOIN {supporting_baskets_sql("passed", basket_entries_sql(source))} USING (items)
        GROUP BY items, n_chunks)"""


def basket_overlaps_sql(basket_entries: str) -> str:
    """Build SQL for the Jaccard similarity between baskets.

    Covers all ordered pairs that share an item, including self-pairs.
    """
    return f"""(
        SELECT one.basket AS id_1, other.basket AS id_2, count(*) AS n_shared,
               one.size + other.size - n_shared AS n_either, n_shared / n_either AS similarity
        FROM {basket_entries} one JOIN {basket_entries} other USING (item)
        GROUP BY one.basket, other.basket, one.size, other.size)"""


def rating_matrix_sql(ratings: str) -> str:
    """Build SQL for the latest ``stars`` per user-business pair.

    Includes the user's ``mean`` and each rating's ``deviation`` from it.
    """
    return f"""(
        SELECT user_id, business_id, stars,
               avg(stars) OVER (PARTITION BY user_id) AS mean, stars - mean AS deviation
        FROM {ratings}
        QUALIFY rating_id = max(rating_id) OVER (PARTITION BY user_id, business_id))"""


def weights(ratings: str) -> str:
    """Build SQL for the Pearson correlation ``weight`` between users.

    Covers all ordered pairs with a co-rated business, including self-pairs.
    """
    return f"""(
        SELECT id_1, id_2, n_shared, if(xy = 0, 0, xy / sqrt(xx * yy)) AS weight
        FROM (
            SELECT x.user_id AS id_1, y.user_id AS id_2, count(*) AS n_shared,
                   n_shared * sum(x.stars * y.stars) - sum(x.stars) * sum(y.stars) AS xy,
                   n_shared * sum(x.stars * x.stars) - sum(x.stars) * sum(x.stars) AS xx,
                   n_shared * sum(y.stars * y.stars) - sum(y.stars) * sum(y.stars) AS yy
            FROM {rating_matrix_sql(ratings)} x JOIN {rating_matrix_sql(ratings)} y USING (business_id)
            GROUP BY x.user_id, y.user_id))"""


def mean_predictions_sql(ratings: str, requests: str) -> str:
    """Build SQL for each request's user-mean ``baseline`` prediction.

    Includes the user's ``n_ratings`` and ``mean``, and the cold-start flags.
    """
    return f"""(
        SELECT asked.*, coalesce(n, 0) AS n_ratings, mean, n IS NOT NULL AS user_known,
               rated.business_id IS NOT NULL AS business_known,
               NOT (user_known AND business_known) AS is_cold,
               if(is_cold, 3.6, greatest(1, least(5, mean))) AS baseline
        FROM {requests} asked
        LEFT JOIN (SELECT user_id, count(*) AS n, avg(stars) AS mean FROM {ratings} GROUP BY ALL)
            USING (user_id)
        LEFT JOIN (SELECT DISTINCT business_id FROM {ratings}) rated
            ON rated.business_id = asked.business_id)"""


def neighbour_predictions_sql(
    ratings: str, requests: str, min_weight: float = 0
) -> str:
    """Build SQL for user-based collaborative filtering predictions.

    Adds ``n_neighbours`` and the predicted ``stars`` to requests keyed by ``request_id``.
    """
    return f"""(
        SELECT asked.*, coalesce(n, 0) AS n_neighbours,
               if(is_cold, 3.0, greatest(1, least(5, mean + coalesce(shift, 0)))) AS stars
        FROM {mean_predictions_sql(ratings, requests)} asked
        LEFT JOIN (
            SELECT request_id, count(*) AS n, sum(weight * deviation) / sum(weight) AS shift
            FROM {requests} request
            JOIN {rating_matrix_sql(ratings)} vote USING (business_id)
            JOIN {weights(ratings)} ON id_1 = request.user_id AND id_2 = vote.user_id
            WHERE round(weight, 9) > {min_weight}
            GROUP BY ALL) USING (request_id))"""


def review_profile_sql(reviews: str) -> str:
    """Build SQL for the single-row review profile."""

    def build_metrics_sql(kind: str) -> str:
        return f"""
            count(DISTINCT {kind}_id) AS n_{kind},
            (SELECT coalesce(list({{'id': id, 'count': n}} ORDER BY n DESC, id)[:20], [])
             FROM (SELECT {kind}_id AS id, count(*) AS n FROM {reviews} GROUP BY ALL)
             WHERE id IS NOT NULL) AS top20_{kind}"""

    return f"""(
        SELECT count(*) FILTER (useful > 0) AS n_review_useful,
               count(*) FILTER (isfinite(stars) AND stars > 4) AS n_review_5_star,
               max(length(text))::INT AS n_characters, {build_metrics_sql("user")}, {build_metrics_sql("business")}
        FROM {reviews})"""


def state_ranking_sql(reviews: str, businesses: str) -> str:
    """Build SQL for each state's mean ``stars``, ``n_reviews`` and rank (``place``)."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY stars DESC, state)::INT AS place
        FROM (
            SELECT state, avg(stars) AS stars, count(*) AS n_reviews
            FROM {reviews} JOIN {businesses} USING (business_id)
            WHERE isfinite(stars) AND state IS NOT NULL
            GROUP BY state))"""
