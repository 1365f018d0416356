"""Ranks, row numbers and sorted arrays without sorting a whole table or hot key in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlode.plans.lineage import measure
from starlode.plans.skew import skew_join

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row number in this many low bits and the partition id
# in the upper bits.
_ROW_BITS = 33


def is_first_of_partition() -> Column:
    """Return a column that is true for the first row of each partition."""
    return F.monotonically_increasing_id() % (1 << _ROW_BITS) == 0


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark also applies the limit on the map side (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group shuffles at most ``k``
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str = "place", start: int = 1
) -> DataFrame:
    """Number all rows consecutively in the given order, using a distributed sort.

    Each range partition numbers its own rows. Only one count per partition is collected, to
    convert the local row numbers to global ones.
    """
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    numbered, metrics = measure(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id()),
        last=F.max(partition_id),
    )
    partition_sizes = (
        dict(numbered.groupBy(partition_id).count().collect())
        if metrics["last"]
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(metrics["last"] or 0)),
        initial=start,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return numbered.withColumn(
        output_col, partition_offset + F.col(output_col) % (1 << _ROW_BITS)
    )


def number_rows_by_slice(
    df: DataFrame,
    group_col: str,
    slice_key: Column,
    order_by: SortOrder,
    output_col: str,
) -> DataFrame:
    """Number the rows of each group from 1, sorting each slice of a large group separately.

    ``slice_key`` must be null for all rows of a small group. In a large group it must have bounded
    cardinality and be non-decreasing in ``order_by`` order. The input is read twice.
    """
    sliced = df.withColumn("_slice", slice_key)
    preceding_slices = (
        Window.partitionBy(group_col)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.filter(F.col("_slice").isNotNull())
        .groupBy(group_col, "_slice")
        .count()
        .select(
            group_col, "_slice", F.sum("count").over(preceding_slices).alias("_offset")
        )
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_slice").orderBy(*order_by)
    )
    return (
        skew_join(
            sliced.withColumn(output_col, slice_row_number),
            offsets,
            [group_col, "_slice"],
            "left",
        )
        .withColumn(output_col, F.col(output_col) + F.coalesce("_offset", F.lit(0)))
        .drop("_slice", "_offset")
    )


def collect_sorted(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each group's values, which must already be distinct, into an ascending array.

    Range partitioning splits a skewed group into chunks that are collected and sorted in parallel.
    Only the final concatenation runs in one task, so the array must fit in that task's memory.
    """
    chunks = (
        df.repartitionByRange(*group_cols, value_col)
        .groupBy(*group_cols, F.spark_partition_id())
        .agg(F.sort_array(F.collect_list(value_col)).alias("piece"))
    )
    return chunks.groupBy(*group_cols).agg(
        F.flatten(F.sort_array(F.collect_list("piece"))).alias(output_col)
    )


def collect_sorted_pages(
    df: DataFrame, group_cols: Sequence[str], value_col: str, page_size: int
) -> DataFrame:
    """Paginate each group's ascending ``values`` into arrays of up to ``page_size`` elements.

    Each row has a zero-based ``page`` index, plus its group's count (``n_values``) and minimum
    (``least``). No task has to hold an entire group in memory.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, not {page_size}")
    numbered = number_rows(
        df.select(*group_cols, value_col), [*group_cols, value_col], "_place"
    )
    group_stats = numbered.groupBy(*group_cols).agg(
        F.min("_place").alias("_first"),
        F.count("*").alias("n_values"),
        F.min(value_col).alias("least"),
    )
    page = F.expr(f"(_place - _first) div {page_size:d}").alias("page")
    return (
        skew_join(numbered, group_stats, group_cols)
        .groupBy(*group_cols, "least", "n_values", page)
        .agg(F.sort_array(F.collect_list(value_col)).alias("values"))
    )
