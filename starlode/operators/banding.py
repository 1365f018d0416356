"""Compare LSH banding configurations by recall and number of candidate pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.operators.ids import dictionary_encode
from starlode.operators.matches import DuplicateGroups
from starlode.operators.minhash import (
    Banding,
    minhash_signatures,
    filter_shared_buckets,
)
from starlode.operators.similarity import SIMILARITY_THRESHOLD, similar_baskets
from starlode.plans.branches import (
    run_concurrently,
    map_concurrently,
    create_param_grid,
    union_all,
)
from starlode.plans.lineage import materialize, measure
from starlode.plans.ranking import top_per_group
from starlode.plans.skew import repartition_for_fan_out, skew_join, tiled_join

_COUNT_COLUMNS = ("n_true", "n_candidates", "n_found")

# In buckets with more members than this, pairs are counted without being enumerated.
MAX_SMALL_BUCKET_SIZE = 16


def banding_sweep(
    entries: DataFrame,
    bandings: Sequence[Banding],
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Count true pairs, candidates and true positives for each banding, and compute its recall.

    All bandings must use the same signature length.
    """
    spark = entries.sparkSession
    entries, _ = dictionary_encode(entries, "basket_id")
    duplicates = DuplicateGroups.of_baskets(entries, F.col("item"))
    deduplicated = materialize(duplicates.condense(entries).drop("n_items"))
    (small_bucket_pairs, large_buckets), true_pairs = run_concurrently(
        spark,
        lambda: _build_lsh_buckets(
            minhash_signatures(deduplicated, bandings[0].length), bandings
        ),
        lambda: similar_baskets(
            dictionary_encode(deduplicated, "item")[0], threshold
        ).pairs(),
    )
    small_bucket_only_pairs = _with_pair_count(
        _with_large_bucket_flag(small_bucket_pairs, large_buckets).filter(
            "NOT in_crowd"
        ),
        duplicates,
    )
    partial_counts = [
        small_bucket_only_pairs.selectExpr("n_bands", "n_pairs AS n_candidates"),
        _count_large_bucket_pairs(large_buckets, duplicates),
        _count_true_and_found_pairs(
            true_pairs, duplicates, small_bucket_pairs, large_buckets, bandings
        ),
    ]
    return (
        union_all(
            [create_param_grid(spark, Banding._fields, bandings), *partial_counts]
        )
        .groupBy("n_bands")
        .agg(
            F.max("band_size").alias("band_size"),
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        )
        .fillna(0)
        .withColumn("recall", F.try_divide("n_found", "n_true"))
    )


def _explode_bandings(
    bandings: Sequence[Banding], column_name: str, value_fn: Callable[[Banding], Column]
) -> Column:
    """Build a generator column emitting ``n_bands`` and the named value, one row per banding."""
    structs = [
        F.struct(
            F.lit(banding.n_bands).alias("n_bands"),
            value_fn(banding).alias(column_name),
        )
        for banding in bandings
    ]
    return F.inline(F.array(*structs))


def _build_lsh_buckets(
    signatures: DataFrame, bandings: Sequence[Banding]
) -> list[DataFrame]:
    """Return the distinct small-bucket pairs and each basket's large buckets, per banding.

    Large buckets are stored in ``places`` as (``n_members``, ``bucket``) structs, largest first.
    """
    signatures, signature_metrics = measure(signatures)
    n_bucket_rows = signature_metrics["rows"] * sum(
        banding.n_bands for banding in bandings
    )

    def explode_buckets(df: DataFrame) -> DataFrame:
        banded = df.select(
            "basket_id", _explode_bandings(bandings, "buckets", Banding.buckets)
        )
        return banded.select(
            "basket_id", "n_bands", F.explode("buckets").alias("bucket")
        )

    bucket_rows = explode_buckets(
        repartition_for_fan_out(signatures, ["basket_id"], n_bucket_rows)
    )
    is_large = F.size("members") > MAX_SMALL_BUCKET_SIZE
    shared_buckets, bucket_metrics = measure(
        top_per_group(
            bucket_rows, ["bucket", "n_bands"], ["basket_id"], MAX_SMALL_BUCKET_SIZE + 1
        )
        .groupBy("bucket", "n_bands")
        .agg(F.collect_list("basket_id").alias("members"))
        .filter(F.size("members") > 1),
        n_crowds=F.count_if(is_large),
    )
    small_bucket_pairs = (
        shared_buckets.filter(~is_large)
        .withColumn("id_1", F.explode("members"))
        .select("id_1", F.explode("members").alias("id_2"), "n_bands")
        .filter("id_1 < id_2")
        .distinct()
    )
    large_bucket_ids = materialize(shared_buckets.filter(is_large).select("bucket"))
    large_bucket_rows = skew_join(
        explode_buckets(signatures), large_bucket_ids, "bucket", "semi"
    )
    largest_first = F.sort_array(
        F.collect_list(F.struct("n_members", "bucket")), asc=False
    )
    large_buckets = (
        filter_shared_buckets(
            materialize(large_bucket_rows.filter(F.lit(bucket_metrics["n_crowds"] > 0)))
        )
        .groupBy("basket_id", "n_bands")
        .agg(largest_first.alias("places"))
    )
    return map_concurrently(
        signatures.sparkSession, materialize, [small_bucket_pairs, large_buckets]
    )


def _with_large_bucket_flag(pairs: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Add ``in_crowd``: whether the pair shares a large bucket under the ``n_bands`` banding."""
    for side in (1, 2):
        join_keys = [f"id_{side}", "n_bands"]
        side_buckets = large_buckets.select(
            "basket_id", "n_bands", "places.bucket"
        ).toDF(*join_keys, f"crowds_{side}")
        pairs = skew_join(pairs, side_buckets, join_keys, "left")
    shares_large_bucket = F.coalesce(
        F.arrays_overlap("crowds_1", "crowds_2"), F.lit(False)
    )
    return pairs.withColumn("in_crowd", shares_large_bucket).drop(
        "crowds_1", "crowds_2"
    )


def _with_pair_count(pairs: DataFrame, duplicates: DuplicateGroups) -> DataFrame:
    """Add ``n_pairs``, the number of basket pairs represented by each pair of duplicate groups."""
    sizes = duplicates.groups.filter("n_copies > 1").select("id", "n_copies")
    for side in (1, 2):
        pairs = skew_join(
            pairs, sizes.toDF(f"id_{side}", f"copies_{side}"), f"id_{side}", "left"
        )
    n_pairs = F.expr(
        "if(id_1 = id_2, copies_1 * (copies_1 - 1) div 2, copies_1 * copies_2)"
    )
    return pairs.fillna(1, ["copies_1", "copies_2"]).withColumn("n_pairs", n_pairs)


def _count_large_bucket_pairs(
    large_buckets: DataFrame, duplicates: DuplicateGroups
) -> DataFrame:
    """Return partial counts of pairs from different duplicate groups that share a large bucket.

    Each pair is counted in the largest bucket it shares. Members of a bucket that belong to the
    same larger buckets are equivalent for this purpose, so they are aggregated before the
    self-join. This shrinks a popular item's buckets the most, the largest to a single row.
    """
    larger_buckets = F.slice("places.bucket", 1, F.col("rank")).alias("larger")
    member_classes, metrics = measure(
        large_buckets.join(
            duplicates.groups.selectExpr("id AS basket_id", "n_copies"), "basket_id"
        )
        .select("*", F.posexplode("places").alias("rank", "place"))
        .groupBy("n_bands", "place.bucket", "place.n_members", larger_buckets)
        .agg(
            F.expr("sum(n_copies) AS count"),
            F.expr("sum(n_copies * n_copies) AS squares"),
        ),
        most_per_key=F.zeroifnull(F.max("n_members")),
    )

    left = member_classes.selectExpr(
        "bucket", "larger AS larger_1", "count AS count_1", "n_bands"
    )
    right = member_classes.selectExpr(
        "bucket", "larger AS larger_2", "count AS count_2"
    )
    cross_class_counts = (
        tiled_join(left, right, "bucket", **metrics)
        .filter("larger_1 < larger_2 AND NOT arrays_overlap(larger_1, larger_2)")
        .selectExpr("n_bands", "count_1 * count_2 AS n_candidates")
    )
    largest_bucket_classes = member_classes.filter("size(larger) = 0")
    return cross_class_counts.union(
        largest_bucket_classes.selectExpr("n_bands", "(count * count - squares) div 2")
    )


def _count_true_and_found_pairs(
    true_pairs: DataFrame,
    duplicates: DuplicateGroups,
    small_bucket_pairs: DataFrame,
    large_buckets: DataFrame,
    bandings: Sequence[Banding],
) -> DataFrame:
    """Return partial ``n_true`` and ``n_found`` counts from the true pairs of duplicate groups.

    Duplicates match on every band, so pairs within a group also count as candidates.
    """
    pairs = union_all([true_pairs, duplicates.own_pairs(F.col("n_copies") > 1)])
    n_bands = F.explode(F.lit([banding.n_bands for banding in bandings])).alias(
        "n_bands"
    )
    pairs_by_banding = _with_pair_count(pairs, duplicates).select(
        "id_1", "id_2", "n_pairs", n_bands
    )
    return (
        _with_large_bucket_flag(pairs_by_banding, large_buckets)
        .join(
            small_bucket_pairs.withColumn("is_listed", F.lit(True)),
            small_bucket_pairs.columns,
            "left",
        )
        .selectExpr(
            "n_bands",
            "n_pairs AS n_true",
            "if(id_1 = id_2, n_pairs, 0) AS n_candidates",
            "if(id_1 = id_2 OR in_crowd OR is_listed, n_pairs, 0) AS n_found",
        )
    )
