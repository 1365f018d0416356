"""Test memory usage, factor routing and error metrics of the factor model's blocks."""

from __future__ import annotations

import pickle
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starlode.functions import blocks
from starlode.functions.stars import clamp
from starlode.functions.statistics import rmse
from starlode.functions.vectors import dot
from starlode.operators import factors
from starlode.operators.factors import FactorSettings, FactorTrainer
from tests.compare import assert_rows_equal


def create_clustered_ratings(spark, n_clusters: int, size: int):
    """Create ratings where each cluster's ``size`` users rate all of its ``size`` businesses."""
    return spark.range(n_clusters * size**2).selectExpr(
        f"string(id div {size}) AS user_id",
        f"concat(id div {size**2}, '-', id % {size}) AS business_id",
        "1D + pmod(hash(id), 5) AS stars",
    )


def test_step_uses_less_memory_than_one_vector_per_pair(spark):
    with FactorTrainer(create_clustered_ratings(spark, 1, 2)) as trainer:
        trainer._n_blocks = 1
        pairs_df = create_clustered_ratings(spark, 40, 100).selectExpr(
            "*", "1L AS n", "stars AS star_sum"
        )
        block_dfs = trainer._lay_out(pairs_df, 400_000)
        arrow_tables = {kind: df.toArrow() for kind, df in block_dfs.items()}
        for df in block_dfs.values():
            df.unpersist()
    input_messages = blocks.start(arrow_tables["user"], 8, 0, 1)
    tracemalloc.start()
    try:
        output_messages = blocks.step(arrow_tables["business"], input_messages, 0.1, 1)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pickle.loads(output_messages["message"][0].as_py())[0].shape == (4_000, 8)
    assert peak_bytes < 400_000 * 8 * 8


def test_block_layout_is_independent_of_batch_boundaries():
    pairs = pa.Table.from_pylist(
        [
            {"block": n // 12, "id": str(n // 4), "hash": n // 4, "is_split": n < 4}
            | {
                "other_block": n % 2,
                "column": n % 4,
                "split_other": None if n % 4 else "hub",
            }
            | {"n": 1 + 20 * n, "star_sum": float(n)}
            for n in range(24)
        ]
    )

    def summarize_layout(batch_size: int) -> list[tuple]:
        rows = blocks.lay_out(iter(pairs.to_batches(batch_size)))
        return [
            (
                block.ids.to_pylist(),
                block.starts.tolist(),
                block.n_ratings.sum(),
                block.routes[1].tolist(),
            )
            for block in (pickle.loads(row["content"][0].as_py()) for row in rows)
        ]

    starts = [0, 4, 8, 12]
    expected = [
        (list("012"), starts, 1_332, [1, 2]),
        (list("345"), starts, 4_212, [0, 1, 2]),
    ]
    assert (
        summarize_layout(1) == summarize_layout(5) == summarize_layout(24) == expected
    )


def test_cluster_factors_are_routed_to_one_block(spark, monkeypatch):
    monkeypatch.setattr(factors, "MAX_PAIRS_PER_BLOCK", 900)
    with FactorTrainer(create_clustered_ratings(spark, 200, 6)) as trainer:
        user_blocks = [
            pickle.loads(row.content) for row in trainer._blocks["user"].collect()
        ]
    assert len(user_blocks) == 8
    assert (
        sum(len(rows) for block in user_blocks for rows in block.routes.values())
        == 200 * 6
    )


def test_single_large_cluster_is_balanced_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(factors, "MAX_PAIRS_PER_BLOCK", 5_000)
    with FactorTrainer(create_clustered_ratings(spark, 1, 200)) as trainer:
        rows = [row for df in trainer._blocks.values() for row in df.collect()]
    assert max(len(pickle.loads(row.content).columns) for row in rows) < 2 * 5_000


def test_block_error_metrics_handle_repeated_ratings_and_split_ids(spark, monkeypatch):
    monkeypatch.setattr(factors, "MAX_PAIRS_PER_BLOCK", 150)
    monkeypatch.setattr(blocks, "PAIRS_PER_CHUNK", 7)
    clustered_df = create_clustered_ratings(spark, 20, 4)
    ratings_df = clustered_df.union(clustered_df.withColumn("stars", F.lit(9.0)))
    for column in ("user_id", "business_id"):
        ratings_df = ratings_df.union(ratings_df.withColumn(column, F.lit("hub")))
    settings = FactorSettings(iterations=2)
    with FactorTrainer(ratings_df) as trainer:
        model, metrics = trainer.fit_and_measure(settings)
        assert_rows_equal(trainer.progress(settings, [1, 2])[2], metrics)
    error = F.col("score") - F.col("stars")
    squared_norm = dot("user_factors", "user_factors") + dot(
        "business_factors", "business_factors"
    )
    metric_exprs = (
        rmse(error),
        rmse(clamp("score") - F.col("stars")),
        F.avg(error * error + 0.01 * squared_norm),
    )
    assert_rows_equal(metrics, model.score(ratings_df).agg(F.count("*"), *metric_exprs))
