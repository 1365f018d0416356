"""Derive closed itemsets, association rules and item recommendations from frequent itemsets.

``itemsets`` must be a complete result of ``frequent_itemsets``, so it is downward closed: it
contains every subset of each itemset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions.sets import set_digest
from starlode.operators.containment import baskets_containing
from starlode.plans.lineage import materialize
from starlode.plans.ranking import top_per_group
from starlode.plans.skew import skew_join


def _generate_candidate_rules(itemsets: DataFrame) -> DataFrame:
    """Return every split of an itemset into one ``consequent`` and a non-empty ``antecedent``."""
    return (
        itemsets.filter(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .select(
            F.array_remove("items", F.col("consequent")).alias("antecedent"),
            "consequent",
            "support",
        )
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no superset of equal support; ``is_maximal`` if no superset is frequent.

    Support is anti-monotone, so only supersets with one more item need to be checked.
    """
    supersets = (
        _generate_candidate_rules(itemsets)
        .groupBy(F.col("antecedent").alias("items"))
        .agg(F.max("support").alias("superset_support"))
    )
    return (
        itemsets.join(supersets, "items", "left")
        .filter(~F.col("support").eqNullSafe(F.col("superset_support")))
        .select(
            "items", "support", F.col("superset_support").isNull().alias("is_maximal")
        )
    )


def confident_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return the rules whose ``confidence`` is at least ``min_confidence``.

    Confidence is the fraction of baskets with the ``antecedent`` that also have the ``consequent``.
    """
    antecedent_supports = itemsets.select("items", "support").toDF("antecedent", "base")
    return (
        skew_join(
            _generate_candidate_rules(itemsets), antecedent_supports, "antecedent"
        )
        .withColumn("confidence", F.col("support") / F.col("base"))
        .filter(F.col("confidence") >= min_confidence)
        .drop("base")
    )


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Return ``confident_rules`` with ``lift``: confidence / the consequent's relative support."""
    relative_supports = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"),
        (F.col("support") / n_baskets).alias("share"),
    )
    return (
        skew_join(
            confident_rules(itemsets, min_confidence), relative_supports, "consequent"
        )
        .withColumn("lift", F.col("confidence") / F.col("share"))
        .select("antecedent", "consequent", "support", "confidence", "lift")
    )


def suggest_items(
    entries: DataFrame, itemsets: DataFrame, min_confidence: float, k: int
) -> DataFrame:
    """Recommend the top ``k`` missing items per basket, ranked by matching rule confidence."""
    pruned_rules = _prune_redundant_rules(confident_rules(itemsets, min_confidence))
    rules = materialize(pruned_rules.toDF("items", "item", "confidence"))
    consequents = rules.select(
        set_digest("items").alias("digest"), "item", "confidence"
    )
    predictions = (
        skew_join(baskets_containing(entries, rules), consequents, "digest")
        .groupBy("basket_id", "item")
        .agg(F.max("confidence").alias("confidence"))
    )
    missing_items = predictions.join(entries, ["basket_id", "item"], "anti")
    top_items = top_per_group(
        missing_items, ["basket_id"], [F.desc("confidence"), "item"], k
    )
    return top_items.select("basket_id", "place", "item", "confidence")


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that cannot affect recommendations; in dense data, that is nearly all of them.

    A rule with confidence 1 never matches a basket that lacks its consequent. A rule is also
    redundant if removing one antecedent item gives a rule with equal or higher confidence.
    """
    inexact_rules = rules.filter("confidence < 1").select(
        "antecedent", "consequent", "confidence"
    )
    inexact_rules = materialize(inexact_rules)
    antecedent_subsets = inexact_rules.withColumn(
        "dropped", F.explode("antecedent")
    ).withColumn("shorter", F.array_remove("antecedent", F.col("dropped")))
    parent_rules = inexact_rules.toDF("shorter", "consequent", "rival")
    return (
        skew_join(antecedent_subsets, parent_rules, ["shorter", "consequent"], "left")
        .groupBy(*inexact_rules.columns)
        .agg(F.zeroifnull(F.max("rival")).alias("rival"))
        .filter("confidence > rival")
        .drop("rival")
    )
