"""Jaccard similarity, MinHash LSH and clustering queries for businesses and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.jobs.summaries import store_signatures
from starlode.operators import minhash, similarity
from starlode.operators.banding import banding_sweep
from starlode.operators.baskets import business_baskets, filter_baskets, user_baskets
from starlode.operators.minhash import Banding
from starlode.plans.lineage import materialize, new_scratch_path
from starlode.queries import sql
from starlode.queries.inputs import read_pair_requests
from starlode.settings import ACTIVE_USER_THRESHOLD, PAGE_SIZE, MIN_SUPPORT
from starlode.sources.tables import read_table

NEAREST_PER_BUSINESS = 5
NEIGHBOUR_MIN_SHARED = 2
SWEPT_BANDINGS = (Banding(75, 2), Banding(50, 3), Banding(30, 5), Banding(15, 10))

_BUSINESS_ENTRIES = sql.basket_entries_sql("interactions", "business_id", "user_id")
_BUSINESS_OVERLAPS = sql.basket_overlaps_sql(_BUSINESS_ENTRIES)


def _read_business_entries(spark: SparkSession, folder: str) -> DataFrame:
    return business_baskets(read_table(spark, folder, "interactions"))


def _compute_signatures(spark: SparkSession, folder: str) -> DataFrame:
    return minhash.minhash_signatures(_read_business_entries(spark, folder))


def _rename_pair_columns(pairs: DataFrame, kind: str) -> DataFrame:
    return pairs.withColumnsRenamed({"id_1": f"{kind}_id_1", "id_2": f"{kind}_id_2"})


def _clusters_sql(links: str, member_col: str, cluster_prefix: str) -> str:
    return f"""
        WITH RECURSIVE links AS (SELECT id_1, id_2 FROM {links} AND id_1 <> id_2),
        reached(id, other) AS (
            SELECT id_1, id_1 FROM links
            UNION SELECT id_1, other FROM links JOIN reached ON id_2 = id AND other < id_1)
        SELECT id AS {member_col}, least_id AS {cluster_prefix}_id,
               count(*) OVER (PARTITION BY least_id) AS {cluster_prefix}_size, n_links
        FROM (SELECT id, min(other) AS least_id FROM reached GROUP BY id)
        JOIN (SELECT id_1 AS id, count(*) AS n_links FROM links GROUP BY id_1) USING (id)"""


def minhash_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 150-value MinHash signature of each business's users for Jaccard estimation."""
    return _compute_signatures(spark, folder).toDF(
        "business_id", "n_users", "signature"
    )


def lsh_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return LSH buckets of businesses whose signatures match on an entire band."""
    return minhash.lsh_buckets(materialize(_compute_signatures(spark, folder))).toDF(
        "band", "business_ids"
    )


def lsh_bucket_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return LSH buckets in pages of at most 100 businesses to bound row size for large buckets."""
    pages = minhash.lsh_bucket_pages(
        materialize(_compute_signatures(spark, folder)), PAGE_SIZE
    )
    return pages.withColumnRenamed("members", "business_ids")


def lsh_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return business pairs that share an LSH bucket, as candidates for exact comparison."""
    return _rename_pair_columns(
        minhash.lsh_candidate_pairs(materialize(_compute_signatures(spark, folder))),
        "business",
    )


def lsh_banding_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report recall and candidate count for four LSH banding configurations."""
    return banding_sweep(_read_business_entries(spark, folder), SWEPT_BANDINGS)


def similar_businesses_minhash(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business pairs found by MinHash LSH with Jaccard similarity of at least 0.5."""
    matches = minhash.similar_baskets_by_minhash(_read_business_entries(spark, folder))
    return _rename_pair_columns(
        matches.pairs().select("id_1", "id_2", "similarity"), "business"
    )


def estimate_jaccard_for_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate Jaccard similarity for the requested business pairs using only stored signatures."""
    interactions = read_table(spark, folder, "interactions")
    signatures = store_signatures(interactions, new_scratch_path(spark, "summaries"))
    estimates = minhash.estimate_jaccard(
        read_pair_requests(spark, folder, "business"), signatures
    )
    return estimates.select(
        "pair_id", F.isnotnull("estimate").alias("is_known"), "estimate"
    )


def jaccard_for_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact Jaccard similarity of user sets for the requested business pairs."""
    pairs = read_pair_requests(spark, folder, "business")
    scored_pairs = similarity.jaccard_similarity(
        pairs, _read_business_entries(spark, folder)
    )
    return scored_pairs.select("pair_id", "n_shared", "n_either", "similarity")


JACCARD_FOR_PAIRS_SQL = f"""
    SELECT pair_id, count(*) FILTER (in_first AND in_second) AS n_shared, count(item) AS n_either,
           n_shared / nullif(n_either, 0) AS similarity
    FROM (
        SELECT pair_id, item,
               bool_or(basket = id_1) AS in_first, bool_or(basket = id_2) AS in_second
        FROM (SELECT *, unnest([id_1, id_2]) AS id FROM pair_requests WHERE kind = 'business')
        LEFT JOIN {_BUSINESS_ENTRIES} ON basket = id GROUP BY ALL)
    GROUP BY pair_id"""


def similar_businesses_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return all business pairs whose user sets have Jaccard similarity of at least 0.5."""
    return _rename_pair_columns(
        similarity.similar_baskets(_read_business_entries(spark, folder)).pairs(),
        "business",
    )


SIMILAR_BUSINESSES_EXACT_SQL = f"""
    SELECT id_1 AS business_id_1, id_2 AS business_id_2, n_shared, n_either, similarity
    FROM {_BUSINESS_OVERLAPS} WHERE id_1 < id_2 AND similarity >= 0.5"""


def similar_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return user pairs with more than 8 businesses each and Jaccard similarity of at least 0.5."""
    active_entries = filter_baskets(
        user_baskets(read_table(spark, folder, "interactions")), ACTIVE_USER_THRESHOLD
    )
    pairs = similarity.similar_baskets(active_entries).pairs()
    return _rename_pair_columns(pairs.select("id_1", "id_2", "similarity"), "user")


SIMILAR_ACTIVE_USERS_SQL = f"""
    WITH active AS (SELECT * FROM {sql.basket_entries_sql("interactions")} WHERE size > {ACTIVE_USER_THRESHOLD})
    SELECT id_1 AS user_id_1, id_2 AS user_id_2, similarity
    FROM {sql.basket_overlaps_sql("active")} WHERE id_1 < id_2 AND similarity >= 0.5"""


def nearest_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's five most similar neighbours with at least two users in common."""
    matches = similarity.overlapping_baskets(
        _read_business_entries(spark, folder), NEIGHBOUR_MIN_SHARED
    )
    neighbours = matches.nearest(F.col("similarity"), NEAREST_PER_BUSINESS)
    return neighbours.withColumnRenamed("id", "business_id").drop("n_either")


NEAREST_BUSINESSES_SQL = f"""
    SELECT id_1 AS business_id,
           row_number() OVER (PARTITION BY id_1 ORDER BY similarity DESC, id_2)::INT AS place,
           id_2 AS neighbour_id, n_shared, similarity
    FROM {_BUSINESS_OVERLAPS} WHERE id_1 <> id_2 AND n_shared >= {NEIGHBOUR_MIN_SHARED}
    QUALIFY place <= {NEAREST_PER_BUSINESS}"""


def similar_business_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of the business similarity graph."""
    clusters = similarity.similar_baskets(
        _read_business_entries(spark, folder)
    ).clusters()
    return clusters.withColumnRenamed("id", "business_id")


SIMILAR_BUSINESS_CLUSTERS_SQL = _clusters_sql(
    f"{_BUSINESS_OVERLAPS} WHERE similarity >= 0.5", "business_id", "cluster"
)


def linked_user_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return connected components of the graph linking users who share at least 8 businesses."""
    entries = user_baskets(read_table(spark, folder, "interactions"))
    groups = similarity.overlapping_baskets(entries, MIN_SUPPORT).clusters()
    return groups.toDF("user_id", "group_id", "group_size", "n_links")


LINKED_USER_GROUPS_SQL = _clusters_sql(
    f"{sql.basket_overlaps_sql(sql.basket_entries_sql('interactions'))} WHERE n_shared >= {MIN_SUPPORT}",
    "user_id",
    "group",
)
