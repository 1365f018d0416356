"""Run independent branches of a job concurrently and combine their results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_BRANCHES = 12

Argument = TypeVar("Argument")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *branches: Callable[[], Any]) -> list[Any]:
    """Call the branches concurrently, so that their Spark jobs share the cluster.

    Each branch inherits the caller's job group, scheduler pool and scratch scope. Results are
    returned in input order.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_BRANCHES) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(branch))
            for branch in branches
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Call ``func`` concurrently for each argument."""
    return run_concurrently(spark, *[partial(func, argument) for argument in arguments])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_param_grid(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Create one row per parameter combination, to union with the data and retain empty groups."""
    records = [F.struct(*[F.lit(value) for value in row]) for row in rows]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*records)))
        .toDF(*columns)
    )
