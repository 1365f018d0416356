"""Joins that keep tasks balanced when the join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.plans.lineage import measure

# Target number of input rows per task in a fan-out step.
FAN_OUT_ROWS = 8_000

TILE_ROWS = 500
TILE_KEYS = ("_tile_row", "_tile_column")


def _normalize_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join only if both inputs come directly from the join's own shuffles
    and no later step reuses their partitioning. Joining to an aggregate on the same key, or
    aggregating by it afterwards, silently disables this. An extra join key, derived from the
    others, gives the join its own partitioning. It is nearly constant, so it takes no space in
    a compressed shuffle. Small inputs are still broadcast as usual.
    """
    keys = _normalize_keys(on)
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    if any(row_types[key] != lookup_types[key] for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or their hashes differ"
        )
    synthetic_key = (F.xxhash64(*keys) == 0).alias("_route")
    joined = rows.select("*", synthetic_key).join(
        lookup.select("*", synthetic_key), [*keys, "_route"], how
    )
    return joined.drop("_route")


def repartition_for_fan_out(
    table: DataFrame, keys: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Repartition a table across the shuffle partitions before a step that multiplies its rows.

    AQE sizes tasks by their input, so it would give such a step too few tasks. If the row count
    (``rows``) is known and small, fewer partitions are used.
    """
    n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if rows is not None:
        n_partitions = max(1, min(n_partitions, math.ceil(rows / FAN_OUT_ROWS)))
    return table.repartition(n_partitions, *keys)


def tile_skewed_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    left_tile_size: int,
    right_tile_size: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of a many-to-many join, returning both inputs and the join keys.

    Each key's matches form a grid of tiles of about ``left_tile_size`` by ``right_tile_size`` rows,
    and every matching pair of rows falls in exactly one tile. Nearly all keys fit in one tile and
    are not replicated. ``TILE_KEYS`` are added only if some key needs more than one tile. Both
    inputs are read twice.
    """
    keys = _normalize_keys(on)
    tile_row, tile_column = TILE_KEYS
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    grid_sizes, metrics = measure(
        tagged_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("is_left") / left_tile_size).alias(tile_row),
            F.ceil(F.count_if(~F.col("is_left")) / right_tile_size).alias(tile_column),
        )
        .filter(F.col(tile_row) * F.col(tile_column) > 1)
    )
    # Avoid constant tile keys: Spark would drop them from the join only, and reshuffle both sides.
    if not metrics["rows"]:
        return left, right, keys

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid_sizes = skew_join(df, grid_sizes, keys, "left").fillna(
            1, list(TILE_KEYS)
        )
        return with_grid_sizes.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), F.col(salt_col))
        ).withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )

    return (
        assign_tiles(left, tile_row, tile_column),
        assign_tiles(right, tile_column, tile_row),
        [*keys, *TILE_KEYS],
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    rows: int | None = None,
    most_per_key: int | None = None,
    n_matches: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, distributing each hot key's tiles across tasks.

    A key's output grows with the product of its row counts while its input stays small, so AQE
    does not detect the skew. Known upper bounds on either side's row count, in total (``rows``)
    and per key (``most_per_key``), can avoid a counting pass. Tiling is skipped if the output
    size (``n_matches``) is known to fit in a few tiles.
    """
    keys = _normalize_keys(on)
    if n_matches is not None and n_matches <= 4 * TILE_ROWS**2:
        return skew_join(left, right, keys)
    if most_per_key is None or most_per_key > TILE_ROWS:
        left, right, keys = tile_skewed_join(left, right, keys, TILE_ROWS, TILE_ROWS)
        rows = None
    left, right = (repartition_for_fan_out(df, keys, rows) for df in (left, right))
    return left.join(right.hint("merge"), keys).drop(*TILE_KEYS)
