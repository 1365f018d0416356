"""Queries that profile the interaction table: distinct pairs, baskets, sizes and dense core."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlode.operators import baskets, core, sketches
from starlode.queries import sql
from starlode.settings import ACTIVE_USER_THRESHOLD, PAGE_SIZE
from starlode.sources.tables import read_table

SIZE_PERCENTILES = (25, 50, 75, 90, 99)
CORE_ABOVE = 4


def distinct_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct user-business pairs with their input row counts."""
    return baskets.distinct_pairs(read_table(spark, folder, "interactions"))


DISTINCT_INTERACTIONS_SQL = """
    SELECT user_id, business_id, count(*) AS n_rows FROM interactions
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY ALL"""


def build_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each user's businesses and each business's users, one basket per row."""
    entries = baskets.entries_by_kind(read_table(spark, folder, "interactions"))
    return baskets.build_baskets(entries, ["kind"])


BUILD_BASKETS_SQL = f"""
    SELECT kind, id AS basket_id, list(other_id ORDER BY other_id) AS members, count(*) AS n_members
    FROM {sql.bidirectional_pairs_sql(f"({DISTINCT_INTERACTIONS_SQL})")} GROUP BY ALL"""


def basket_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate baskets into rows of about 100 members, for exports that need bounded row sizes."""
    entries = baskets.entries_by_kind(read_table(spark, folder, "interactions"))
    return baskets.build_baskets(entries, ["kind"], PAGE_SIZE)


def basket_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return mining input sizes for user and business baskets, with and without the size filter."""
    return baskets.basket_stats(
        read_table(spark, folder, "interactions"), [0, ACTIVE_USER_THRESHOLD]
    )


BASKET_DIMENSIONS_SQL = f"""
    SELECT kinds.kind, larger_than, count(basket_id) AS n_baskets,
           len(list_distinct(flatten(list(members)))) AS n_items,
           coalesce(sum(n_members), 0)::BIGINT AS n_pairs, coalesce(max(n_members), 0) AS largest
    FROM (VALUES ('user', 0), ('user', 8), ('business', 0), ('business', 8))
        kinds(kind, larger_than)
    LEFT JOIN ({BUILD_BASKETS_SQL}) built ON built.kind = kinds.kind AND n_members > larger_than
    GROUP BY ALL"""


def approx_basket_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate user and business basket size percentiles, to choose size and support thresholds."""
    interactions = read_table(spark, folder, "interactions")
    return sketches.basket_size_quantiles(interactions, SIZE_PERCENTILES)


def dense_interaction_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the k-core of the user-business graph in which every node has degree above 4."""
    return core.dense_core(read_table(spark, folder, "interactions"), CORE_ABOVE)
