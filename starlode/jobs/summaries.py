"""Write bounded-size sketches that answer approximate queries without rescanning source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starlode.jobs.output import JobOutput
from starlode.operators.baskets import business_baskets
from starlode.operators.minhash import minhash_signatures
from starlode.operators.sketches import monthly_sketches
from starlode.plans.lineage import save_table


def store_signatures(interactions: DataFrame, output_path: str) -> DataFrame:
    """Write the ``signatures`` table: a 150-value MinHash signature of each business's users.

    Use ``minhash.estimate_jaccard`` to estimate the similarity of any two businesses.
    """
    output = JobOutput(interactions.sparkSession, output_path)
    signatures = minhash_signatures(business_baskets(interactions)).drop("n_items")
    return save_table(signatures, output.path("signatures"))


def store_monthly_sketches(reviews: DataFrame, output_path: str) -> DataFrame:
    """Write the ``sketches`` table: monthly distinct-count sketches of users and businesses.

    Each month takes a few kilobytes. Use ``sketches.estimate_distinct_between`` to estimate
    distinct counts over any range of months.
    """
    output = JobOutput(reviews.sparkSession, output_path)
    return save_table(monthly_sketches(reviews), output.path("sketches"))
