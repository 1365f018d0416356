"""Detect communities of users and businesses that mostly interact with each other, as in a town.

Uses label propagation (Raghavan, Albert and Kumara, Phys. Rev. E 2007). Communities only guide
partitioning, so ids are shuffled as compact hashes and collisions are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.operators.baskets import ID_KINDS
from starlode.plans.lineage import materialize
from starlode.plans.skew import skew_join

# Each round propagates labels from businesses to users and back.
N_PROPAGATION_ROUNDS = 2


def detect_communities(pairs: DataFrame, max_pairs: int) -> dict[str, DataFrame]:
    """Return a DataFrame per id kind that maps ``key`` (the hashed id) to a community ``label``.

    Communities with more than ``max_pairs`` pairs are dropped. Businesses above that limit are
    excluded because they would merge all communities into one. ``pairs`` is read several times.
    """
    edges = pairs.select(*[F.hash(f"{kind}_id").alias(kind) for kind in ID_KINDS])
    hubs = materialize(
        edges.groupBy("business").count().filter(F.col("count") > max_pairs)
    )
    edges = skew_join(edges, hubs, "business", "anti")

    def assign_most_common_label(kind: str, labelled_edges: DataFrame) -> DataFrame:
        votes = labelled_edges.groupBy(kind, "label").count()
        top_label = F.max_by("label", F.struct("count", "label")).alias("label")
        return materialize(
            votes.groupBy(kind).agg(top_label, F.sum("count").alias("n_pairs"))
        )

    users = edges.groupBy("user").agg(F.max("business").alias("label"))
    businesses = assign_most_common_label("business", skew_join(edges, users, "user"))
    for _ in range(N_PROPAGATION_ROUNDS - 1):
        users = assign_most_common_label(
            "user", skew_join(edges, businesses, "business")
        )
        businesses = assign_most_common_label(
            "business", skew_join(edges, users, "user")
        )

    sizes = (
        users.union(businesses).groupBy("label").agg(F.sum("n_pairs").alias("n_ends"))
    )
    oversized = materialize(sizes.filter(F.col("n_ends") > 2 * max_pairs))
    return {
        kind: skew_join(labels, oversized, "label", "anti").select(
            F.col(kind).alias("key"), "label"
        )
        for kind, labels in zip(ID_KINDS, (users, businesses))
    }
