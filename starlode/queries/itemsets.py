"""Frequent itemset and association rule queries over users and businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.sets import to_sorted_set
from starlode.functions.stars import is_top_rated
from starlode.operators import containment, itemsets, rules
from starlode.operators.baskets import (
    business_baskets,
    count_baskets,
    filter_baskets,
    user_baskets,
)
from starlode.operators.states import join_review_state
from starlode.operators.suggestions import backtest_suggestions
from starlode.plans.branches import run_concurrently
from starlode.plans.lineage import materialize
from starlode.queries import sql
from starlode.queries.inputs import read_review_batches
from starlode.settings import ACTIVE_USER_THRESHOLD, MIN_SUPPORT
from starlode.sources.tables import read_table

ACTIVE_IN_STATE_ABOVE = 4
TOP_RATED_SUPPORT = 4
RULE_CONFIDENCE = 0.75
SUGGESTION_CONFIDENCE = 0.5
SUGGESTIONS_PER_USER = 5
SWEPT_SIZE_FILTERS = [0, 8, 12]
SWEPT_SUPPORTS = [6, 8, 12, 16, 32]
WIDESPREAD_SHARE = 0.0002

_ENTRIES = sql.basket_entries_sql("interactions")
_FREQUENT = sql.frequent_itemsets_sql(_ENTRIES, MIN_SUPPORT)
_RULES = f"""(
    SELECT antecedent, consequent, split.support, split.support / base.support AS confidence
    FROM (
        SELECT list_filter(items, lambda id: id <> consequent) AS antecedent, consequent, support
        FROM (SELECT items, unnest(items) AS consequent, support FROM {_FREQUENT})) split
    JOIN {_FREQUENT} base ON base.items = antecedent)"""


def _read_user_entries(spark: SparkSession, folder: str) -> DataFrame:
    return user_baskets(read_table(spark, folder, "interactions"))


def _rename_items_to_business_ids(sets: DataFrame) -> DataFrame:
    return sets.withColumnRenamed("items", "business_ids")


def frequent_business_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all business itemsets shared by at least 8 users."""
    return _rename_items_to_business_ids(
        itemsets.frequent_itemsets(_read_user_entries(spark, folder), MIN_SUPPORT)
    )


FREQUENT_BUSINESS_SETS_SQL = f"SELECT items AS business_ids, support FROM {_FREQUENT}"


def frequent_user_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sets of users with at least 8 businesses in common."""
    entries = business_baskets(read_table(spark, folder, "interactions"))
    return itemsets.frequent_itemsets(entries, MIN_SUPPORT).withColumnRenamed(
        "items", "user_ids"
    )


FREQUENT_USER_SETS_SQL = f"""
    SELECT items AS user_ids, support
    FROM {sql.frequent_itemsets_sql(sql.basket_entries_sql("interactions", "business_id", "user_id"), MIN_SUPPORT)}"""


def frequent_sets_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent business itemsets among users with more than 8 businesses."""
    active_entries = filter_baskets(
        _read_user_entries(spark, folder), ACTIVE_USER_THRESHOLD
    )
    return _rename_items_to_business_ids(
        itemsets.frequent_itemsets(active_entries, MIN_SUPPORT)
    )


FREQUENT_SETS_ACTIVE_USERS_SQL = f"""
    SELECT items AS business_ids, support FROM {sql.frequent_itemsets_sql(_ENTRIES, MIN_SUPPORT, ACTIVE_USER_THRESHOLD)}"""


def son_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return business itemsets frequent in either of two SON chunks, with their global support."""
    return _rename_items_to_business_ids(
        itemsets.son_candidates(_read_user_entries(spark, folder), MIN_SUPPORT)
    )


SON_CANDIDATES_SQL = f"""
    SELECT items AS business_ids, n_chunks, support, is_frequent
    FROM {sql.son_candidates_sql("interactions", MIN_SUPPORT)}"""


def count_itemset_support(spark: SparkSession, folder: str) -> DataFrame:
    """Count the user baskets that contain each itemset in ``watched_sets``."""
    watched_sets = read_table(spark, folder, "watched_sets")
    support_counts = containment.count_itemset_support(
        materialize(_read_user_entries(spark, folder)),
        watched_sets.select("set_id", to_sorted_set("business_ids").alias("items")),
    )
    return support_counts.select("set_id", F.size("items").alias("set_size"), "support")


COUNT_ITEMSET_SUPPORT_SQL = f"""
    WITH watched AS (
        SELECT set_id, list_sort(list_distinct(coalesce(business_ids, []))) AS items
        FROM watched_sets)
    SELECT set_id, len(items)::INT AS set_size,
           if(set_size = 0, (SELECT count(DISTINCT basket) FROM {_ENTRIES}), count(basket))
               AS support
    FROM watched LEFT JOIN {sql.supporting_baskets_sql("watched", _ENTRIES)} USING (items)
    GROUP BY set_id, items"""


def frequent_sets_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent business itemsets per state among users with more than 4 businesses there."""
    state_reviews = join_review_state(
        read_table(spark, folder, "reviews"), read_table(spark, folder, "businesses")
    )
    active_entries = filter_baskets(
        user_baskets(state_reviews, ["state"]), ACTIVE_IN_STATE_ABOVE, ["state"]
    )
    return _rename_items_to_business_ids(
        itemsets.frequent_itemsets(active_entries, MIN_SUPPORT, ["state"])
    )


_STATE_ENTRIES = sql.basket_entries_sql(
    f"reviews JOIN {sql.BUSINESS_STATES} USING (business_id)", scope="state"
)

FREQUENT_SETS_BY_STATE_SQL = f"""
    SELECT scope AS state, items AS business_ids, support
    FROM {sql.frequent_itemsets_sql(_STATE_ENTRIES, MIN_SUPPORT, ACTIVE_IN_STATE_ABOVE)}"""


def top_rated_business_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return business itemsets shared by at least 4 users, using only reviews above 4 stars."""
    top_rated_entries = user_baskets(
        read_table(spark, folder, "reviews").filter(is_top_rated())
    )
    return _rename_items_to_business_ids(
        itemsets.frequent_itemsets(top_rated_entries, TOP_RATED_SUPPORT)
    )


_PRAISED = sql.basket_entries_sql("reviews WHERE isfinite(stars) AND stars > 4")

TOP_RATED_BUSINESS_SETS_SQL = f"""
    SELECT items AS business_ids, support FROM {sql.frequent_itemsets_sql(_PRAISED, TOP_RATED_SUPPORT)}"""


def closed_business_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return closed frequent business itemsets (those with no proper superset of equal support)."""
    frequent_sets = itemsets.frequent_itemsets(
        _read_user_entries(spark, folder), MIN_SUPPORT
    )
    return _rename_items_to_business_ids(rules.closed_itemsets(frequent_sets))


CLOSED_BUSINESS_SETS_SQL = f"""
    WITH frequent AS {_FREQUENT}
    SELECT small.items AS business_ids, small.support, count(large.items) = 0 AS is_maximal
    FROM frequent small
    LEFT JOIN (SELECT *, unnest(items) AS member FROM frequent) large
        ON member = small.items[1] AND len(large.items) > len(small.items)
            AND list_has_all(large.items, small.items)
    GROUP BY small.items, small.support
    HAVING max(large.support) IS DISTINCT FROM small.support"""


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return association rules between businesses with at least 75% confidence."""
    entries = _read_user_entries(spark, folder)
    frequent_sets, n_baskets = run_concurrently(
        spark,
        lambda: itemsets.frequent_itemsets(entries, MIN_SUPPORT),
        lambda: count_baskets(entries),
    )
    return rules.association_rules(frequent_sets, n_baskets, RULE_CONFIDENCE)


ASSOCIATION_RULES_SQL = f"""
    SELECT antecedent, consequent, support, confidence,
           confidence * (SELECT count(DISTINCT basket) FROM {_ENTRIES}) / n_holders AS lift
    FROM {_RULES}
    JOIN (SELECT item, count(*) AS n_holders FROM {_ENTRIES} GROUP BY item) ON item = consequent
    WHERE confidence >= {RULE_CONFIDENCE}"""


def basket_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to five businesses per user that complete a frequent itemset in their basket."""
    entries = materialize(_read_user_entries(spark, folder))
    frequent_sets = itemsets.frequent_itemsets(entries, MIN_SUPPORT)
    suggestions = rules.suggest_items(
        entries, frequent_sets, SUGGESTION_CONFIDENCE, SUGGESTIONS_PER_USER
    )
    return suggestions.toDF("user_id", "place", "business_id", "confidence")


BASKET_SUGGESTIONS_SQL = f"""
    WITH likely AS (
        SELECT antecedent AS items, consequent AS item, confidence
        FROM {_RULES} WHERE confidence >= {SUGGESTION_CONFIDENCE})
    SELECT basket AS user_id, row_number() OVER best_first::INT AS place,
           item AS business_id, max(confidence) AS confidence
    FROM likely JOIN {sql.supporting_baskets_sql("likely", _ENTRIES)} USING (items)
    ANTI JOIN {_ENTRIES} USING (basket, item)
    GROUP BY basket, item
    WINDOW best_first AS (PARTITION BY basket ORDER BY max(confidence) DESC, item)
    QUALIFY place <= {SUGGESTIONS_PER_USER}"""


def suggestion_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest three suggestion strategies, training on earlier reviews and testing on later ones."""
    train_entries, test_entries = map(user_baskets, read_review_batches(spark, folder))
    return backtest_suggestions(
        train_entries,
        test_entries,
        MIN_SUPPORT,
        SUGGESTION_CONFIDENCE,
        SUGGESTIONS_PER_USER,
    )


def support_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count frequent business itemsets by size for each support and basket size threshold."""
    sweep_results = itemsets.support_sweep(
        _read_user_entries(spark, folder), SWEPT_SIZE_FILTERS, SWEPT_SUPPORTS
    )
    return sweep_results.withColumnRenamed("n_items", "n_businesses")


_SWEPT_ENTRIES = sql.basket_entries_sql(
    "interactions", scope=f"unnest({SWEPT_SIZE_FILTERS})"
)

SUPPORT_THRESHOLD_SWEEP_SQL = f"""
    SELECT scope AS larger_than, min_support, len(items)::INT AS set_size, count(*) AS n_sets,
           len(list_distinct(flatten(list(items)))) AS n_businesses
    FROM (
        SELECT *, unnest({SWEPT_SUPPORTS}) AS min_support
        FROM {sql.frequent_itemsets_sql(_SWEPT_ENTRIES, min(SWEPT_SUPPORTS), larger_than="scope")})
    WHERE support >= min_support GROUP BY ALL"""


def approx_frequent_business_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return only high-support business itemsets, for exploratory analysis.

    An itemset must be shared by at least 0.02% of all users and by at least 8 users.
    """
    entries = _read_user_entries(spark, folder)
    return _rename_items_to_business_ids(
        itemsets.widespread_itemsets(entries, WIDESPREAD_SHARE, MIN_SUPPORT)
    )
