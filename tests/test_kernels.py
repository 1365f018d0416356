"""Tests that vector search kernels use bounded memory regardless of the number of vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from starlode.functions import kernels


def random_unit_vectors(count: int) -> np.ndarray:
    vectors = np.random.default_rng(count).normal(size=(count, 4))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run_with_peak_memory_mb(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_page_pruning_uses_bounded_memory():
    axes = random_unit_vectors(1_000)
    queries = random_unit_vectors(5_000)
    page_ids = 1 + np.arange(1_000)
    constant_stats = dict.fromkeys(
        ["cosine", "shortest", "longest", "n_items"], np.ones(1_000)
    )
    summary = pa.table({"page": page_ids, "cone": page_ids, **constant_stats})
    page_stats = kernels.PageStats(summary, kernels.ConePartitioner(axes, 2.0), 5)
    query_args = pa.array(queries.tolist()), pa.array([0.98] * 5_000)
    candidate_pages, peak_mb = run_with_peak_memory_mb(
        page_stats.able_to_beat, *query_args
    )
    assert candidate_pages.to_pylist() == [
        page_ids[axes @ query > 0.98].tolist() for query in queries
    ]
    assert peak_mb < 12


def test_page_scoring_uses_bounded_memory():
    item_vecs = random_unit_vectors(1_000)
    query_vecs = random_unit_vectors(5_000)
    slots = np.arange(1_000)
    ranked = np.argsort(-query_vecs @ item_vecs.T)
    items = pa.table({"item_id": -slots, "slot": slots, "vector": item_vecs.tolist()})
    queries = pa.table(
        {
            "query_id": np.arange(5_000),
            "vector": query_vecs.tolist(),
            "floor": [-np.inf] * 5_000,
        }
        | {"skipped": ranked[:, :1].tolist()}
    )
    top_k, peak_mb = run_with_peak_memory_mb(kernels.best_on_page, queries, items, 3)
    top_k = top_k.sort_by([("query_id", "ascending"), ("score", "descending")])
    assert top_k["item_id"].to_pylist() == (-ranked[:, 1:4]).ravel().tolist()
    assert peak_mb < 4
