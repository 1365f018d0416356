"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Documents whose signatures match on a band are candidates. Their signatures are compared in
batches, and a pair is pruned once it is unlikely to match (see ``SimilaritySettings``). Texts are
joined in and shingle sets compared exactly only for the remaining pairs.

A component needs only enough edges to connect it, so its pairs are never fully enumerated:

1. Exact duplicates are linked to the copy with the smallest id and excluded from later steps.
2. Each document is compared with one pivot, a central member of its buckets. This connects a
   cluster of near duplicates with one comparison per member.
3. Buckets that are still oversized, e.g. from pages that share a template, are pruned of members
   with too many unique shingles to reach the threshold with any other member.
4. Where a bucket still spans several components, the cross-component pairs are compared in tiles
   of bounded size. Candidates are never truncated, so no edge between components is lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlode.llm.batches import (
    iter_text_blocks,
    map_sorted_groups,
    map_texts,
    sanitize_text,
)
from starlode.llm.signatures import HASH_TYPE, SKETCH_SCHEMA, SimilaritySettings
from starlode.llm.tables import document_key, join_document_metrics, unique_column_name
from starlode.operators.graph import connected_components
from starlode.plans.branches import run_concurrently, union_all
from starlode.plans.lineage import frees_scratch, materialize, measure
from starlode.plans.ranking import top_per_group
from starlode.plans.skew import skew_join

# Approximate bytes of text per side of a tile. Each text counts as at least _LEAST_BYTES, which
# also bounds the number of pairs in a tile.
SIDE_BYTES = 2_000_000
_LEAST_BYTES = 2_000

# With more members than this outside a bucket's largest component, counting shingles is cheaper
# than comparing signatures. This affects only the execution plan, not the result.
CROWDED_ABOVE = 64

_BUCKET = ["band", "bucket"]
_TILE = [*_BUCKET, "low", "high"]
_SURVIVORS = "band int, bucket long, low long, high long, doc_id long, component long, partners array<long>"
_SHINGLE_COUNTS = "shingle long, n_holders long, doc_id long, mark long, n long"
_LINKS = "id_1 long, id_2 long"


@frees_scratch
def find_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    A text that is null or has no words has no shingles and matches nothing. The ``n_rows`` rows
    that share an id are treated as one document: any of their texts can match, and ``n_shingles``
    is the maximum. Rows with a null id and other columns are ignored. Empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    texts = texts.filter(F.col("doc_id").isNotNull())
    sketches = materialize(
        texts.select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.greatest(F.octet_length("text"), F.lit(_LEAST_BYTES)).alias("weight"),
            map_texts("text", likeness.sketch, SKETCH_SCHEMA).alias("sketch"),
        ).select("doc_id", "digest", "weight", "sketch.*")
    )
    non_empty = sketches.filter("n_shingles > 0")
    originals = materialize(
        non_empty.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_copies"),
            *[F.any_value(name).alias(name) for name in ("weight", "signature")],
        )
    )
    canonical = originals.filter("n_copies > 1").select(
        "digest", F.col("doc_id").alias("id_2")
    )
    exact_edges = skew_join(
        non_empty.select("digest", F.col("doc_id").alias("id_1")), canonical, "digest"
    )
    edges = run_concurrently(
        docs.sparkSession,
        lambda: materialize(exact_edges.drop("digest")),
        lambda: _find_near_duplicate_edges(originals, texts, likeness),
    )

    components = materialize(connected_components(union_all(edges)))
    min_ids = components.groupBy("component").agg(F.min("id").alias("component_id"))
    labelled = skew_join(components, min_ids, "component").withColumnRenamed(
        "id", "doc_id"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return materialize(
        sketches.groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows"))
        .join(labelled, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
            "n_rows",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    A row with a null id is keyed by its text, and rows with an id take precedence over it. Among
    rows that share an id, the one with the longest text is kept.
    """
    clusters = find_near_duplicates(
        docs.select(document_key().alias("doc_id"), "text"), likeness
    )
    excluded_ids = clusters.filter("NOT kept OR n_rows > 1").select("doc_id")
    single_row_docs = join_document_metrics(
        docs, excluded_ids, "left_anti", document_key()
    )
    repeated_ids = clusters.filter("kept AND n_rows > 1").select("doc_id")
    if repeated_ids.isEmpty():
        return single_row_docs
    key = unique_column_name(docs, "key")
    rank = unique_column_name(docs, "place")
    versions = join_document_metrics(
        docs.withColumn(key, document_key()), repeated_ids, "left_semi", F.col(key)
    )
    longest = top_per_group(
        versions, [key], [F.desc(F.length("text")), "text"], 1, rank
    )
    return single_row_docs.union(longest.drop(key, rank))


@frees_scratch
def _find_near_duplicate_edges(
    originals: DataFrame, texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return enough verified edges between distinct texts to connect all near duplicates."""
    members = materialize(_find_candidate_buckets(originals, likeness))
    candidates = members.select("doc_id").distinct()
    texts, pivot_buckets = run_concurrently(
        texts.sparkSession,
        lambda: materialize(
            join_document_metrics(texts, candidates, "left_semi").distinct()
        ),
        lambda: materialize(_stars(members)),
    )
    signatures = originals.select("doc_id", "signature")

    def verify_buckets(buckets: DataFrame) -> DataFrame:
        tiles = skew_join(_tiles(buckets), signatures, "doc_id")
        pruned = map_sorted_groups(
            tiles, _TILE, ["doc_id"], partial(_prune_candidates, likeness), _SURVIVORS
        )
        with_texts = skew_join(pruned, texts, "doc_id")
        edges = map_sorted_groups(
            with_texts, _TILE, ["doc_id"], partial(_verify_candidates, likeness), _LINKS
        )
        return materialize(edges)

    pivot_edges = verify_buckets(pivot_buckets)
    components = connected_components(pivot_edges).toDF("doc_id", "component")
    buckets, metrics = measure(
        _find_multi_component_buckets(members, components),
        crowded=F.count_if("is_crowded"),
    )
    if metrics["crowded"]:
        buckets = materialize(_prune_isolated_members(buckets, texts, likeness))
    return pivot_edges.union(verify_buckets(buckets))


def _find_candidate_buckets(
    originals: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return the members of LSH buckets that have more than one, with the bucket ``size``."""
    width = likeness.band_rows * HASH_TYPE.itemsize
    band = F.explode(F.sequence(F.lit(0), F.lit(likeness.n_bands - 1))).alias("band")
    bucket = F.xxhash64(
        F.substring("signature", F.col("band") * width + 1, width)
    ).alias("bucket")
    members = originals.select("*", band).select("band", bucket, "doc_id", "weight")
    sizes = members.groupBy(*_BUCKET).agg(F.count("*").alias("size")).filter("size > 1")
    return skew_join(members, sizes, _BUCKET)


def _stars(members: DataFrame) -> DataFrame:
    """Build one bucket per pivot, holding its assigned documents and the pivot as the probe.

    A bucket's pivot is the member with the largest total bucket size, typically the original of
    many copies. Each document is assigned the most frequent pivot across its buckets.
    """
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    pivots = (
        members.withColumn("pull", centrality)
        .groupBy(*_BUCKET)
        .agg(F.max(F.struct("pull", "doc_id", "weight")).alias("pivot"))
    )
    assigned = (
        skew_join(members, pivots, _BUCKET)
        .filter(F.col("doc_id") != F.col("pivot.doc_id"))
        .groupBy("doc_id", "weight")
        .agg(F.mode("pivot", deterministic=True).alias("pivot"))
    )
    pair = F.array(
        F.struct("doc_id", "weight", F.lit(False).alias("is_probe")),
        F.struct("pivot.doc_id", "pivot.weight", F.lit(True).alias("is_probe")),
    )
    keys = [F.lit(0).alias("band"), F.col("pivot.doc_id").alias("bucket")]
    return (
        assigned.select(*keys, F.inline(pair))
        .distinct()
        .withColumn("component", F.col("doc_id"))
    )


def _find_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return buckets with multiple components, flagging members outside the largest as probes."""
    labelled = materialize(
        members.join(components, "doc_id", "left").select(
            *_BUCKET,
            "doc_id",
            "weight",
            F.coalesce("component", "doc_id").alias("component"),
        )
    )
    largest_components = (
        labelled.groupBy(*_BUCKET, "component")
        .count()
        .groupBy(*_BUCKET)
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            (F.sum("count") - F.max("count")).alias("n_probes"),
        )
        .filter("n_probes > 0")
    )
    return skew_join(labelled, largest_components, _BUCKET).select(
        *labelled.columns,
        (F.col("component") != F.col("main")).alias("is_probe"),
        (F.col("n_probes") > CROWDED_ABOVE).alias("is_crowded"),
    )


def _prune_isolated_members(
    buckets: DataFrame, texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Drop members of oversized buckets that provably cannot match any other member.

    If ``p`` of a text's ``n`` shingles occur in no other text in those buckets, its intersection
    with a text of ``m`` shingles is at most ``n - p``, and their union at least ``max(n, m + p)``.
    """
    oversized = buckets.filter("is_crowded")
    member_texts = join_document_metrics(
        texts, oversized.select("doc_id").distinct(), "left_semi"
    )
    keys = ["doc_id", "mark", "n"]
    n = F.col("n")
    p = F.col("count") - 1
    max_union_size = (n - p) / likeness.threshold + 1e-6
    size_bounds = materialize(
        member_texts.withColumn("mark", F.xxhash64("doc_id", "text"))
        .mapInArrow(partial(_count_shingles, likeness), _SHINGLE_COUNTS)
        .groupBy("shingle")
        .agg(
            F.sum("n_holders").alias("n_holders"),
            *[F.max(name).alias(name) for name in keys],
        )
        .filter("n_holders = 1")
        .groupBy(*keys)
        .count()
        .filter(n <= max_union_size)
        .groupBy("doc_id")
        .agg(F.min(n).alias("n"), F.max(max_union_size - p).alias("m"))
    )
    with_bounds = oversized.join(size_bounds, "doc_id")
    min_sizes = with_bounds.groupBy(*_BUCKET).agg(F.min("n").alias("smallest"))
    candidates = skew_join(with_bounds, min_sizes, _BUCKET).filter("smallest <= m")
    return buckets.filter("NOT is_crowded").union(candidates.select(*buckets.columns))


def _count_shingles(
    likeness: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's document frequency per block of texts, with one text containing it.

    Each text's ``mark`` is added as a sentinel shingle so texts with no unique shingles appear too.
    """
    for texts in (
        batch[block] for batch in batches for block in iter_text_blocks(batch["text"])
    ):
        hashes, sizes = likeness.hashed_sets(texts["text"].to_pylist())
        sentinels = texts["mark"].to_numpy()
        row_indices = np.arange(len(texts))
        shingles, first_idx, counts = np.unique(
            np.append(hashes.view(np.int64), sentinels),
            return_index=True,
            return_counts=True,
        )
        rows = np.append(np.repeat(row_indices, sizes), row_indices)[first_idx]
        columns = [
            shingles,
            counts,
            texts["doc_id"].take(rows),
            sentinels[rows],
            sizes[rows],
        ]
        yield pa.record_batch(columns, ["shingle", "n_holders", "doc_id", "mark", "n"])


def _tiles(buckets: DataFrame) -> DataFrame:
    """Split buckets into tiles so each probe is paired with each other member in exactly one tile.

    Probes and non-probes are hash-partitioned into separate blocks. A tile is a pair of blocks, of
    which at least the ``low`` one holds probes. ``side`` is -1 in the low block, 1 in the high
    block, and 0 if they are the same block. After isolated members are pruned, a bucket may hold
    only probes, which are still paired with each other, or no probes at all.
    """
    is_probe = F.col("is_probe")
    n_probe_blocks = F.col("n_probing")
    n_other_blocks = F.col("n_other")
    block_counts = buckets.groupBy(*_BUCKET).agg(
        *[
            F.ceil(
                F.sum(F.when(condition, F.col("weight")).otherwise(0)) / SIDE_BYTES
            ).alias(name)
            for name, condition in (("n_probing", is_probe), ("n_other", ~is_probe))
        ]
    )
    id_hash = F.xxhash64("doc_id")
    other_block = F.col("other")
    block = F.when(is_probe, F.pmod(id_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + F.pmod(id_hash, n_other_blocks)
    )
    n_paired_blocks = n_probe_blocks + F.when(is_probe, n_other_blocks).otherwise(0)
    return (
        skew_join(buckets, block_counts.filter(n_probe_blocks > 0), _BUCKET)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .select(
            *_BUCKET,
            F.least(block, other_block).alias("low"),
            F.greatest(block, other_block).alias("high"),
            F.signum(block - other_block).cast("int").alias("side"),
            "doc_id",
            "component",
        )
    )


def _prune_candidates(
    likeness: SimilaritySettings, tile: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield a tile's documents that need exact verification, each with its preceding candidates.

    A pair that matches on several bands is handled only in the first of them.
    """
    rows = list(rows)
    ids, components, sides = np.array(
        [(r.doc_id, r.component, r.side) for r in rows], np.int64
    ).T
    packed = b"".join(row.signature for row in rows)
    signatures = np.frombuffer(packed, HASH_TYPE).reshape(len(rows), -1)
    candidate_ids = []
    needs_verification = np.zeros(len(rows), bool)
    for i, signature in enumerate(signatures):
        candidates = np.flatnonzero(
            (sides[:i] == -sides[i]) & (components[:i] != components[i])
        )
        candidates = likeness.survivors(signature, signatures, candidates)
        if len(candidates):
            candidates = candidates[
                ~likeness.met_before(signature, signatures[candidates], tile[0])
            ]
        candidate_ids.append(ids[candidates])
        needs_verification[candidates], needs_verification[i] = (
            True,
            len(candidates) > 0,
        )
    for i in np.flatnonzero(needs_verification):
        yield *tile, rows[i].doc_id, rows[i].component, candidate_ids[i]


def _verify_candidates(
    likeness: SimilaritySettings, tile: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield a tile's verified edges, using union-find to skip pairs that are already connected.

    Each shingle set is stored as its symmetric difference from the tile's first set, which is
    small for near duplicates.
    """
    base_shingles = None
    versions = defaultdict(list)
    parents = {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component, component)) != component:
            parents[component] = component = parents.get(parent, parent)
        return component

    for row in rows:
        shingles = likeness.shingles(row.text)
        base_shingles = base_shingles or shingles
        size = len(shingles)
        difference = shingles ^ base_shingles
        for candidate_id in row.partners:
            for component, other_size, other_difference in versions[candidate_id]:
                if find_root(component) == find_root(row.component):
                    continue
                n_unshared = len(difference ^ other_difference)
                n_shared = (size + other_size - n_unshared) // 2
                if likeness.is_link(n_shared, n_shared + n_unshared):
                    parents[find_root(row.component)] = find_root(component)
                    yield candidate_id, row.doc_id
        versions[row.doc_id].append((row.component, size, difference))
