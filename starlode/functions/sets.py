"""Column expressions for sets of ids, represented as sorted, deduplicated arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names for the two 64-bit halves of a fingerprint.
FINGERPRINT_COLUMNS = ("print_1", "print_2")


def to_sorted_set(ids: Column | str) -> Column:
    """Return an array's distinct non-null elements in ascending order, or an empty set if null."""
    return F.coalesce(F.sort_array(F.array_distinct(F.array_compact(ids))), F.array())


def set_digest(items: Column | str) -> Column:
    """Hash a set to a fixed-size key, so exploded rows do not need to carry the whole set."""
    return F.unhex(F.sha2(F.to_json(items), 256))


def set_fingerprint(member: Column) -> list[Column]:
    """Return aggregates that fingerprint a set stored as one row per member, ignoring nulls.

    The aggregates are aliased to ``FINGERPRINT_COLUMNS``. They are combined map-side, so sets of
    any size can be compared without collecting their members.
    """
    hashes = [
        F.when(member.isNotNull(), F.xxhash64(F.lit(name), member))
        for name in FINGERPRINT_COLUMNS
    ]
    return [
        F.bit_xor(F.zeroifnull(value)).alias(name)
        for name, value in zip(FINGERPRINT_COLUMNS, hashes)
    ]


def format_itemset(items: Column | str) -> Column:
    """Format a set for reports as ``('a')`` or ``('a', 'b')``. Ids are not escaped."""
    return F.concat(F.lit("('"), F.array_join(items, "', '"), F.lit("')"))
