"""Compute the k-core of the interaction graph by iteratively pruning low-degree vertices.

Users and businesses share one vertex id space: users get even ids and businesses get odd ids.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions import kernels
from starlode.operators.baskets import ID_KINDS, PAIR_KEY, distinct_pairs
from starlode.operators.graph import connected_components
from starlode.operators.ids import dictionary_encode
from starlode.plans.branches import union_all
from starlode.plans.lineage import (
    IterationCheckpointer,
    frees_scratch,
    materialize,
    measure,
)
from starlode.plans.skew import skew_join

# Periodically cascade removals through vertices at most FRAGILE_UP_TO above the minimum degree.
PASSES_PER_SHORTCUT = 5
FRAGILE_UP_TO = 2

# Approximate limit on the edges one task processes when cascading removals.
MAX_PIECE_EDGES = 500_000


@frees_scratch
def dense_core(interactions: DataFrame, larger_than: int) -> DataFrame:
    """Return the users and businesses with more than ``larger_than`` neighbours within the core.

    ``n_core`` is an id's degree in the core and ``n_all`` its degree in the input. The edges are
    materialized once; each iteration rewrites only the degrees of the remaining vertices.
    """
    ids = interactions.select(*[F.col(name).cast("string") for name in PAIR_KEY])
    encoded, dictionaries = dictionary_encode(ids.dropna(), *PAIR_KEY)
    vertex_cols = [
        (2 * F.col(f"{kind}_id") + side).alias(kind)
        for side, kind in enumerate(ID_KINDS)
    ]
    edges = materialize(distinct_pairs(encoded).select(*vertex_cols))
    directed_edges = edges.select(
        F.stack(F.lit(2), *ID_KINDS, *reversed(ID_KINDS)).alias("vertex", "other")
    )
    slack = F.col("n_core") - (larger_than + 1)

    def prune_low_degree(degrees: DataFrame, cascade: bool) -> DataFrame:
        # Materialize so late iterations broadcast their few removals instead of shuffling edges.
        removed = materialize(degrees.filter(slack < 0).select("vertex"))
        remaining = degrees.filter(slack >= 0)
        if cascade:
            candidates = degrees.filter(slack <= FRAGILE_UP_TO).select(
                "vertex", slack.alias("spare")
            )
            removed = materialize(
                removed.union(_cascade_removals(directed_edges, candidates)).distinct()
            )
            remaining = degrees.join(removed, "vertex", "anti")
        removed_edges = skew_join(directed_edges, removed, "vertex", "semi")
        return (
            union_all(
                [remaining, removed_edges.selectExpr("other AS vertex", "-1 AS n_core")]
            )
            .groupBy("vertex")
            .agg(F.sum("n_core").alias("n_core"), F.max("n_all").alias("n_all"))
            .dropna(subset="n_all")
        )

    degrees = directed_edges.groupBy("vertex").agg(
        F.count("*").alias("n_core"), F.count("*").alias("n_all")
    )
    checkpointer = IterationCheckpointer(interactions.sparkSession)
    for iteration in count():
        with checkpointer.next_pass():
            if iteration:
                degrees = prune_low_degree(
                    degrees, iteration % PASSES_PER_SHORTCUT == 0
                )
            degrees, metrics = measure(degrees, sparse=F.count_if(slack < 0))
        if not metrics["sparse"]:
            break
    core = degrees.selectExpr(
        "vertex % 2 AS side", "vertex div 2 AS id", "n_core", "n_all"
    )
    return union_all(
        dictionaries[side]
        .decode(core.filter(F.col("side") == side), "id")
        .select(F.lit(kind).alias("kind"), "id", "n_core", "n_all")
        for side, kind in enumerate(ID_KINDS)
    )


def _cascade_removals(directed_edges: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find vertices guaranteed to be pruned, without running one iteration per hop.

    Connected candidates go to one task, which prunes them locally. It assumes all vertices outside
    its partition remain, so it may miss removals but never over-prunes; later iterations finish.
    """
    subgraph = skew_join(
        directed_edges, candidates.selectExpr("vertex AS other"), "other", "semi"
    )
    subgraph = materialize(skew_join(subgraph, candidates, "vertex"))
    edges = subgraph.filter("vertex < other").selectExpr(
        "vertex AS id_1", "other AS id_2"
    )
    components = connected_components(edges).toDF("vertex", "chain")
    labelled = materialize(subgraph.join(components, "vertex"))
    n_partitions = F.ceil(F.count("*") / MAX_PIECE_EDGES).alias("n_pieces")
    component_stats = labelled.groupBy("chain").agg(
        n_partitions, F.min("spare").alias("least")
    )
    return (
        skew_join(labelled, component_stats.filter("least < 0"), "chain")
        .withColumn("piece", F.pmod(F.xxhash64("vertex"), "n_pieces"))
        .groupBy("chain", "piece")
        .applyInArrow(kernels.unravel, "vertex long")
    )
