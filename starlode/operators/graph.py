"""Connected components by iterative joins, checkpointed every iteration to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.plans.lineage import (
    IterationCheckpointer,
    frees_scratch,
    materialize,
    measure,
)
from starlode.plans.skew import skew_join

# The hash is reseeded only after this many iterations. With a fixed seed a star graph contracts in
# two iterations, whereas reseeding every iteration would take about log(size).
PASSES_PER_SEED = 3


@frees_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Assign a ``component`` to every ``id`` that has an (``id_1``, ``id_2``) edge to another id.

    Each component is labelled with one of its ids. In each iteration every vertex merges into the
    vertex with the lowest hash among itself and its neighbours. That removes a constant fraction
    of the vertices, so even a long chain takes a logarithmic number of iterations (randomised
    contraction: Boegeholz, Brand and Todor, ICDE 2020). ``links`` is read several times.
    """
    edges = links.select("id_1", "id_2").filter("id_1 != id_2")
    merge_maps: list[DataFrame] = []
    checkpointer = IterationCheckpointer(links.sparkSession)
    while True:
        merge_map = materialize(
            _choose_merge_targets(edges, draw=len(merge_maps) // PASSES_PER_SEED)
        )
        merge_maps.append(merge_map)
        for side in ("id_1", "id_2"):
            edges = skew_join(edges, merge_map.toDF(side, f"new_{side}"), side)
        endpoints = ("new_id_1", "new_id_2")
        contracted = edges.select(
            F.least(*endpoints).alias("id_1"), F.greatest(*endpoints).alias("id_2")
        )
        with checkpointer.next_pass():
            edges, stats = measure(contracted.filter("id_1 != id_2").distinct())
        if not stats["rows"]:
            break

    components = merge_maps.pop().toDF("id", "component")
    for merge_map in reversed(merge_maps):
        resolved = skew_join(
            merge_map, components.toDF("target", "component"), "target", "left"
        )
        components = resolved.select(
            "id", F.coalesce("component", "target").alias("component")
        )
    return components


def _choose_merge_targets(edges: DataFrame, draw: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(draw), endpoint).alias("hash"),
            F.col(endpoint).alias("holder"),
        )
        for endpoint in ("id_1", "id_2")
    ]
    vertex_id = F.explode(F.array("id_1", "id_2")).alias("id")
    return (
        edges.select(vertex_id, F.least(*hashed_endpoints).alias("best"))
        .groupBy("id")
        .agg(F.min("best")["holder"].alias("target"))
    )
