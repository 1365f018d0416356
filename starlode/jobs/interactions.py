"""Frequent itemset and business similarity reports from interaction CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlode.jobs.output import JobOutput
from starlode.operators import itemsets
from starlode.operators.baskets import business_baskets, filter_baskets, user_baskets
from starlode.operators.minhash import similar_baskets_by_minhash
from starlode.operators.similarity import (
    SIMILARITY_THRESHOLD,
    validate_threshold,
    similar_baskets,
)
from starlode.plans.branches import run_concurrently
from starlode.plans.lineage import frees_scratch, materialize
from starlode.sources.csv_lines import read_pair_lines
from starlode.sources.reports import write_itemset_report, write_unquoted_csv

# Case 1 mines business itemsets from user baskets; case 2 mines user itemsets from business baskets.
BASKET_CASES = {1: user_baskets, 2: business_baskets}

SEARCH_METHODS = {"exact": similar_baskets, "minhash": similar_baskets_by_minhash}


@frees_scratch
def report_frequent_sets(
    spark: SparkSession,
    case: int,
    support: int,
    input_path: str,
    output_path: str,
    larger_than: int = 0,
    chunks: int = 1,
) -> DataFrame:
    """Write the candidate and frequent itemsets as text to ``<output>/report``.

    Only baskets with more than ``larger_than`` items are included. Candidates are itemsets that are
    locally frequent in at least one of the ``chunks``. With a single chunk they equal the frequent
    itemsets; with more, their number can grow exponentially. Returns the candidates with columns
    ``itemset``, ``set_size``, ``support``, ``is_frequent`` and ``place``.
    """
    if case not in BASKET_CASES:
        raise ValueError(f"case must be one of {sorted(BASKET_CASES)}, not {case!r}")
    itemsets.validate_support(support, chunks)
    output = JobOutput(spark, output_path)
    interactions = read_pair_lines(spark, input_path)

    def write_report() -> DataFrame:
        basket_items = filter_baskets(
            BASKET_CASES[case](interactions.accepted), larger_than
        )
        candidates = materialize(itemsets.son_candidates(basket_items, support, chunks))
        frequent_itemsets = candidates.filter("is_frequent")
        sections = {"Candidates:": candidates, "Frequent Itemsets:": frequent_itemsets}
        sorted_candidates, _ = run_concurrently(
            spark,
            lambda: itemsets.sort_itemsets(candidates),
            lambda: write_itemset_report(sections, output.path("report")),
        )
        return sorted_candidates.select(
            "itemset", "set_size", "support", "is_frequent", "place"
        )

    return output.write(write_report, interactions=interactions)


def report_active_user_sets(
    spark: SparkSession,
    larger_than: int,
    support: int,
    input_path: str,
    output_path: str,
    chunks: int = 1,
) -> DataFrame:
    """Report frequent business itemsets for users with more than ``larger_than`` businesses."""
    return report_frequent_sets(
        spark, 1, support, input_path, output_path, larger_than, chunks
    )


@frees_scratch
def report_similar_businesses(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: float = SIMILARITY_THRESHOLD,
    method: str = "exact",
) -> DataFrame:
    """Write pairs of businesses with similar user sets as CSV to ``<output>/pairs``.

    ``exact`` finds every pair. ``minhash`` misses about one pair in 800 at a similarity of 0.5,
    but can be cheaper when even a business's least active users have many interactions.
    """
    if method not in SEARCH_METHODS:
        raise ValueError(
            f"method must be one of {sorted(SEARCH_METHODS)}, not {method!r}"
        )
    validate_threshold(threshold)
    output = JobOutput(spark, output_path)
    interactions = read_pair_lines(spark, input_path)

    def write_pairs() -> DataFrame:
        matches = SEARCH_METHODS[method](
            business_baskets(interactions.accepted), threshold
        )
        columns = ["business_id_1", "business_id_2", "similarity"]
        pairs = materialize(
            matches.pairs().select("id_1", "id_2", "similarity").toDF(*columns)
        )
        write_unquoted_csv(pairs, output.path("pairs"), columns, columns[:2])
        return pairs

    return output.write(write_pairs, interactions=interactions)
