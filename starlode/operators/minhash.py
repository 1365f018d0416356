"""MinHash signatures (Broder, 1997) and banded locality-sensitive hashing.

Two signatures match at a position with a probability equal to the Jaccard similarity ``J`` of
their baskets. Split into ``b`` bands of ``r`` values, they match on at least one band with
probability ``1 - (1 - J^r)^b``: 99.87% at ``J = 0.5`` for the default of 50 bands of 3.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.functions.sets import FINGERPRINT_COLUMNS
from starlode.operators import overlap, similarity
from starlode.operators.matches import DuplicateGroups, Matches
from starlode.plans.lineage import materialize, measure
from starlode.plans.ranking import collect_sorted, collect_sorted_pages
from starlode.plans.skew import skew_join, tiled_join

SIGNATURE_LENGTH = 150

# Similarity search uses prefix filtering instead of a self-join for buckets larger than this.
CROWDED_ABOVE = 100


class Banding(NamedTuple):
    """LSH banding configuration for signatures of ``n_bands * band_size`` values."""

    n_bands: int = 50
    band_size: int = 3

    @property
    def length(self) -> int:
        """The required signature length."""
        return self.n_bands * self.band_size

    def buckets(self, signature_col: str = "signature") -> Column:
        """Return an array of the signature's bucket hashes, one per band."""
        bands = F.when(
            F.size(signature_col) == self.length,
            F.sequence(F.lit(0), F.lit(self.n_bands - 1)),
        ).otherwise(F.raise_error(f"{self} needs signatures of {self.length} values"))

        def hash_band(band: Column) -> Column:
            positions = [
                band * self.band_size + offset for offset in range(self.band_size)
            ]
            return F.xxhash64(
                band, *[F.col(signature_col)[position] for position in positions]
            )

        return F.transform(bands, hash_band)


DEFAULT_BANDING = Banding()


def minhash_signatures(
    entries: DataFrame, length: int = SIGNATURE_LENGTH, seed: int = 0
) -> DataFrame:
    """Compute each basket's ``n_items`` and ``signature`` (minimum item hash per hash function).

    A partial signature is far larger than an entry, so entries are range-partitioned before
    aggregation. That keeps a typical basket in one task and still spreads a huge one over many.
    """
    min_hashes = ", ".join(
        f"min(xxhash64({position}, hashed))" for position in range(length)
    )
    return (
        entries.select("basket_id", F.xxhash64(F.lit(seed), "item").alias("hashed"))
        .repartitionByRange("basket_id", "hashed")
        .groupBy("basket_id")
        .agg(
            F.count("*").alias("n_items"),
            F.expr(f"array({min_hashes})").alias("signature"),
        )
    )


def estimate_jaccard(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add ``estimate``, the fraction of matching positions; null if either signature is missing."""
    position_matches = F.zip_with(
        "signature_1", "signature_2", lambda left, right: left == right
    )
    estimate = F.array_size(F.array_remove(position_matches, False)) / F.array_size(
        "signature_1"
    )
    return _with_signatures(pairs, signatures).select(
        *pairs.columns, estimate.alias("estimate")
    )


def _with_signatures(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    for side in (1, 2):
        lookup = signatures.select("basket_id", "signature").toDF(
            f"id_{side}", f"signature_{side}"
        )
        pairs = skew_join(pairs, lookup, f"id_{side}", "left")
    return pairs


def assign_band_buckets(
    signatures: DataFrame, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Return one row per basket and ``band``; ``bucket`` is a hash of the band and its values."""
    return signatures.select(
        "basket_id", F.posexplode(banding.buckets()).alias("band", "bucket")
    )


def lsh_buckets(signatures: DataFrame, banding: Banding = DEFAULT_BANDING) -> DataFrame:
    """Return the ``band`` and sorted ``members`` of each bucket with two or more baskets.

    Each bucket is collected into one row. Use ``lsh_bucket_pages`` if a bucket may be too large
    for a single task. ``signatures`` is read twice.
    """
    shared = filter_shared_buckets(assign_band_buckets(signatures, banding))
    return collect_sorted(shared, ["band", "bucket"], "basket_id", "members").drop(
        "bucket"
    )


def lsh_bucket_pages(
    signatures: DataFrame, page_size: int, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Return ``lsh_buckets`` paginated by ``page_size``; ``bucket_id`` is the minimum member id."""
    shared = filter_shared_buckets(assign_band_buckets(signatures, banding))
    return collect_sorted_pages(
        shared, ["band", "bucket"], "basket_id", page_size
    ).selectExpr(
        "band",
        "least AS bucket_id",
        "page",
        "values AS members",
        "n_values AS n_members",
    )


def lsh_candidate_pairs(
    signatures: DataFrame, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Return pairs ``id_1 < id_2`` that share a bucket; ``n_bands`` counts their matching bands.

    Identical signatures are paired once, not once per band. ``signatures`` is read several times.
    """
    fingerprints = [
        F.xxhash64(F.lit(seed), "signature").alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]
    duplicates = DuplicateGroups.by_columns(
        signatures.select(F.col("basket_id").alias("id"), *fingerprints),
        FINGERPRINT_COLUMNS,
    )
    deduped = signatures.join(
        duplicates.groups.selectExpr("id AS basket_id"), "basket_id", "semi"
    )
    cross_group_links = (
        _generate_bucket_pairs(*_shared_buckets_with_stats(deduped, banding))
        .groupBy("id_1", "id_2")
        .agg(F.count("*").cast("int").alias("n_bands"))
    )
    self_links = duplicates.groups.filter("n_copies > 1").select(
        "id", "group_id", F.lit(banding.n_bands)
    )
    return Matches(duplicates, cross_group_links.union(self_links)).pairs()


def similar_baskets_by_minhash(
    entries: DataFrame,
    threshold: float = similarity.SIMILARITY_THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
    seed: int = 0,
) -> Matches:
    """Find basket pairs that share an LSH bucket and have at least ``threshold`` similarity.

    Similarities are exact, but there is a small false-negative rate (see the module docstring).
    A popular item with low hashes can put unrelated baskets in one oversized bucket, whose members
    go through the exact prefix filter instead of a self-join. This affects only the query plan:
    the result is all similar pairs that share a bucket, regardless of its size.
    """
    similarity.validate_threshold(threshold)
    entries = materialize(entries)
    duplicates = DuplicateGroups.of_baskets(entries, F.col("item"))
    deduped = duplicates.condense(entries)
    signatures = materialize(minhash_signatures(deduped, banding.length, seed))
    shared, stats = _shared_buckets_with_stats(signatures, banding)

    is_oversized = F.col("n_members") > CROWDED_ABOVE
    bucket_pairs = _generate_bucket_pairs(
        shared.filter(~is_oversized), {**stats, "most_per_key": CROWDED_ABOVE}
    )
    candidates = overlap.with_pair_sizes(
        bucket_pairs.select("id_1", "id_2").distinct(), signatures
    )
    if stats["most_per_key"] > CROWDED_ABOVE:
        oversized_entries = skew_join(
            deduped, shared.filter(is_oversized), "basket_id", "semi"
        )
        prefix_pairs = overlap.jaccard_candidates(
            materialize(overlap.with_item_frequency(oversized_entries)), threshold
        )
        shares_bucket = F.arrays_overlap(
            banding.buckets("signature_1"), banding.buckets("signature_2")
        )
        lsh_pairs = (
            _with_signatures(prefix_pairs, signatures)
            .filter(shares_bucket)
            .select(*prefix_pairs.columns)
        )
        candidates = candidates.unionByName(lsh_pairs).distinct()
    return similarity.verify_candidates(
        duplicates, deduped, candidates, F.col("similarity") >= threshold
    )


def filter_shared_buckets(buckets: DataFrame) -> DataFrame:
    """Keep rows in buckets with more than one member, adding the bucket size as ``n_members``."""
    sizes = (
        buckets.groupBy("bucket")
        .agg(F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return skew_join(buckets, sizes, "bucket")


def _shared_buckets_with_stats(
    signatures: DataFrame, banding: Banding
) -> tuple[DataFrame, dict[str, int]]:
    shared = filter_shared_buckets(assign_band_buckets(signatures, banding)).drop(
        "band"
    )
    return measure(shared, most_per_key=F.zeroifnull(F.max("n_members")))


def _generate_bucket_pairs(buckets: DataFrame, stats: dict[str, int]) -> DataFrame:
    """Self-join on ``bucket`` to return one row per bucket and member pair, ``id_1 < id_2``."""
    left, right = (
        buckets.selectExpr("bucket", f"basket_id AS id_{side}") for side in (1, 2)
    )
    return tiled_join(left, right, "bucket", **stats).filter("id_1 < id_2")
