"""Matches between ids, stored once per duplicate group.

Duplicates produce a quadratic number of pairs: a million businesses rated only by the same crawler
all match each other. Searches therefore run on one representative per duplicate group. Results are
fully expanded only when listing pairs, not when computing nearest neighbours or clusters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.functions.sets import FINGERPRINT_COLUMNS, set_fingerprint
from starlode.operators.graph import connected_components
from starlode.operators.ids import IdCodec
from starlode.plans import skew
from starlode.plans.lineage import materialize, measure
from starlode.plans.ranking import top_per_group
from starlode.plans.skew import skew_join, tiled_join


@dataclass(frozen=True)
class DuplicateGroups:
    """Groups of ids with identical content.

    ``members`` maps each ``id`` to its ``group_id`` (the group's minimum id) and group size,
    ``n_copies``.
    """

    members: DataFrame
    largest: int

    @classmethod
    def by_columns(cls, df: DataFrame, columns: Sequence[str]) -> DuplicateGroups:
        """Group the ids in ``df`` that have equal values in ``columns``. All columns are kept."""
        groups = df.groupBy(*columns).agg(
            F.min("id").alias("group_id"), F.count("*").alias("n_copies")
        )
        members, stats = measure(
            skew_join(df, groups, columns), largest=F.max("n_copies")
        )
        return cls(members, stats["largest"] or 0)

    @classmethod
    def of_baskets(cls, entries: DataFrame, content: Column) -> DuplicateGroups:
        """Group baskets with the same size (``n_items``) and non-null ``content`` values."""
        fingerprints = entries.groupBy(F.col("basket_id").alias("id")).agg(
            F.count("*").alias("n_items"), *set_fingerprint(content)
        )
        return cls.by_columns(fingerprints, ["n_items", *FINGERPRINT_COLUMNS])

    @property
    def groups(self) -> DataFrame:
        """The representative member of each group."""
        return self.members.filter(F.col("id") == F.col("group_id"))

    def condense(self, entries: DataFrame, *extra_cols: str) -> DataFrame:
        """Filter entries to the representative baskets, adding ``n_items`` and ``extra_cols``."""
        sizes = self.groups.select(
            F.col("id").alias("basket_id"), "n_items", *extra_cols
        )
        return skew_join(entries, sizes, "basket_id")

    def own_pairs(self, condition: Column) -> DataFrame:
        """Return a self-pair for each basket group that satisfies ``condition``."""
        selected = self.groups.filter(condition)
        return selected.selectExpr(
            "id AS id_1", "id AS id_2", "n_items AS n_1", "n_items AS n_2"
        )


@dataclass(frozen=True)
class Matches:
    """Symmetric matches with their measures, such as a similarity.

    ``links`` has one row per matching pair of groups, with ``id_1`` and ``id_2`` in either order.
    A self-link represents a match between any two members of that group.
    """

    copies: DuplicateGroups
    links: DataFrame

    @property
    def measures(self) -> list[str]:
        """The names of the measure (non-id) columns in ``links``."""
        return self.links.drop("id_1", "id_2").columns

    def where(self, condition: Column) -> Matches:
        """Return the matches whose measures satisfy ``condition``."""
        return replace(self, links=self.links.filter(condition))

    def directed(self) -> DataFrame:
        """Return the links in both directions as ``group_id``, ``other_group`` and the measures."""
        directions = F.array(
            F.struct(
                F.col("id_1").alias("group_id"), F.col("id_2").alias("other_group")
            ),
            F.struct(
                F.col("id_2").alias("group_id"), F.col("id_1").alias("other_group")
            ),
        )
        n_directions = F.when(F.col("id_1") == F.col("id_2"), 1).otherwise(2)
        return self.links.select(
            F.inline(F.slice(directions, 1, n_directions)), *self.measures
        )

    def pairs(self, codec: IdCodec | None = None) -> DataFrame:
        """Return every matching pair of distinct ids, with ``id_1 < id_2``.

        If the search ran on encoded ids, ``codec`` decodes them before the pairs are expanded.
        """
        members = self.copies.members.select("group_id", "id")
        if codec is not None:
            members = codec.decode(members, "id")
        join_fn = tiled_join if self.copies.largest > skew.TILE_ROWS else skew_join
        left_expanded = join_fn(self.links, members.toDF("id_1", "one"), "id_1")
        return (
            join_fn(left_expanded, members.toDF("id_2", "other"), "id_2")
            .filter((F.col("id_1") != F.col("id_2")) | (F.col("one") < F.col("other")))
            .select(
                F.least("one", "other").alias("id_1"),
                F.greatest("one", "other").alias("id_2"),
                *self.measures,
            )
        )

    def nearest(self, score: Column, k: int) -> DataFrame:
        """Return the top ``k`` matches per ``id``, by descending ``score`` then ``neighbour_id``.

        Ties are broken by id, so only the ``k + 1`` smallest ids in a group can be neighbours.
        All members of a group share one list of ``k + 1`` candidates, from which self-matches are
        then removed.
        """
        members = self.copies.members.select("group_id", "id")
        order = [score.desc(), "neighbour_id"]
        eligible = members
        if self.copies.largest > k + 1:
            eligible = top_per_group(members, ["group_id"], ["id"], k + 1).drop("place")
        neighbours = eligible.toDF("other_group", "neighbour_id")
        candidates = skew_join(self.directed(), neighbours, "other_group")
        top_candidates = top_per_group(candidates, ["group_id"], order, k + 1).drop(
            "place"
        )
        without_self = skew_join(members, top_candidates, "group_id").filter(
            "id != neighbour_id"
        )
        return top_per_group(without_self, ["id"], order, k).select(
            "id", "place", "neighbour_id", *self.measures
        )

    def clusters(self) -> DataFrame:
        """Return ``cluster_id``, ``cluster_size`` and degree (``n_links``) for each matched ``id``.

        A cluster is a connected component of the match graph, identified by its minimum id.
        """
        sizes = self.copies.groups.select("group_id", "n_copies")
        is_self_link = (F.col("group_id") == F.col("other_group")).cast("int")
        degrees = (
            skew_join(
                self.directed(), sizes.toDF("other_group", "n_others"), "other_group"
            )
            .groupBy("group_id")
            .agg(F.sum(F.col("n_others") - is_self_link).alias("n_links"))
            .filter(F.col("n_links") > 0)
        )
        components = connected_components(self.links).withColumnRenamed(
            "id", "group_id"
        )
        assignments = materialize(
            degrees.join(sizes, "group_id")
            .join(components, "group_id", "left")
            .withColumn("component", F.coalesce("component", "group_id"))
        )
        cluster_stats = assignments.groupBy("component").agg(
            F.min("group_id").alias("cluster_id"),
            F.sum("n_copies").alias("cluster_size"),
        )
        members = self.copies.members.select("group_id", "id")
        return skew_join(
            members, skew_join(assignments, cluster_stats, "component"), "group_id"
        ).select("id", "cluster_id", "cluster_size", "n_links")
