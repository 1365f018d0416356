"""Kernels on Arrow batches for operations that are a poor fit for SQL expressions.

This module is pickled by value and shipped with each task, so the package does not need to be
installed on executors. NumPy, pandas and PyArrow are still required there.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of cells in a score matrix held by a task.
MAX_CELLS = 2_000_000

# Maximum number of rows in a score matrix. Larger blocks only increase memory usage.
ROWS_PER_BLOCK = 256

# A page is scanned only if its upper bound exceeds the current scores by more than this relative
# margin. Otherwise, a large group of identical vectors would trigger an all-pairs comparison.
TIE_TOLERANCE = 1e-9


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length numeric lists to a matrix, one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype("int32"), values
    )


def _blocks(n_rows: int, n_cols: int) -> Iterator[slice]:
    block_size = max(1, min(ROWS_PER_BLOCK, MAX_CELLS // n_cols))
    return (slice(start, start + block_size) for start in range(0, n_rows, block_size))


def _norms_and_unit_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return norms, matrix / np.where(norms > 0, norms, 1)


def solve(matrices: pa.Array, targets: pa.Array) -> pa.Array:
    """Solve one linear system per row, given flattened coefficient matrices."""
    rhs = to_matrix(targets)
    n_rows, rank = rhs.shape
    solutions = np.linalg.solve(
        to_matrix(matrices).reshape(n_rows, rank, rank), rhs[..., None]
    )
    return _to_list_array(np.full(n_rows, rank), solutions.ravel())


def leaders(
    batches: Iterator[pa.RecordBatch], capacity: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Estimate the ``k`` most frequent ``id`` values and counts using ``capacity`` counters."""
    top_counts: list[pa.Table] = []
    for batch in batches:
        occurrences = pa.table({"id": batch["id"], "n": np.ones(len(batch), np.int64)})
        counts = (
            pa.concat_tables([*top_counts, occurrences])
            .group_by("id")
            .aggregate([("n", "sum")])
        )
        ranked = counts.sort_by([("n_sum", "descending"), ("id", "ascending")])
        top_counts = [ranked.rename_columns({"n_sum": "n"})[:capacity]]
    for table in top_counts:
        yield from table[:k].to_batches()


def unravel(ends: pa.Table) -> pa.Table:
    """Run k-core peeling on the given edge endpoints and return each removed ``vertex``.

    A vertex is removed when its ``spare`` degree is negative. Each removal decrements the spare
    degree of its neighbours (``other``), which can cascade.
    """
    spare_degree, neighbours = {}, defaultdict(list)
    for endpoint in ends.to_pylist():
        spare_degree[endpoint["vertex"]] = endpoint["spare"]
        neighbours[endpoint["vertex"]].append(endpoint["other"])
    removed = [vertex for vertex, count in spare_degree.items() if count < 0]
    for vertex in removed:
        for neighbour in spare_degree.keys() & neighbours[vertex]:
            spare_degree[neighbour] -= 1
            if spare_degree[neighbour] == -1:
                removed.append(neighbour)
    return pa.table({"vertex": pa.array(removed, ends["vertex"].type)})


class ConePartitioner:
    """Partition vectors by direction into cones around the unit vectors in ``axes``.

    Vectors with a norm above ``long_above`` are assigned to cone 0 regardless of direction. They
    yield the top scores for most queries and would otherwise inflate every cone's upper bound.
    """

    def __init__(self, axes: np.ndarray, long_above: float) -> None:
        self.axes = np.vstack([axes[:1], axes])
        self.long_above = long_above

    def assign(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's ``cone``, ``cosine`` to the cone axis, and norm (``length``)."""
        norms, unit_vectors = _norms_and_unit_vectors(to_matrix(vectors))
        norms = norms[:, 0]
        nearest_cones = [
            1 + (unit_vectors[block] @ self.axes[1:].T).argmax(1)
            for block in _blocks(len(unit_vectors), len(self.axes))
        ]
        cones = np.where(norms > self.long_above, 0, np.concatenate(nearest_cones))
        cosines = np.where(norms > 0, (unit_vectors * self.axes[cones]).sum(1), 1.0)
        return pa.StructArray.from_arrays(
            [cones, cosines, norms], ["cone", "cosine", "length"]
        )


class PageStats:
    """Pruning statistics for each page of vectors: its cone and its minimum and maximum norm."""

    def __init__(self, summary: pa.Table, partitioner: ConePartitioner, k: int) -> None:
        self.numbers = summary["page"].to_numpy()
        self.axes = partitioner.axes[summary["cone"].to_numpy()]
        self.half_angles = np.arccos(summary["cosine"].to_numpy().clip(-1, 1))
        self.shortest = summary["shortest"].to_numpy()
        self.longest = summary["longest"].to_numpy()
        self.is_long = summary["cone"].to_numpy() == 0
        self.is_sparse = summary["n_items"].to_numpy() <= 2 * k

    def most_promising(self, vectors: pa.Array) -> pa.Array:
        """Return each query's initial pages: the high-norm page and the best non-sparse match."""
        queries = to_matrix(vectors)
        scaled_axes = self.axes * self.longest[:, None]
        best_indices = [
            np.where(
                self.is_sparse | self.is_long, -np.inf, queries[block] @ scaled_axes.T
            ).argmax(1)
            for block in _blocks(len(queries), len(scaled_axes))
        ]
        high_norm_pages = np.tile(self.numbers[self.is_long], (len(queries), 1))
        pages = np.column_stack(
            [high_norm_pages, self.numbers[np.concatenate(best_indices)]]
        )
        return _to_list_array(np.full(len(pages), pages.shape[1]), pages.ravel())

    def able_to_beat(self, vectors: pa.Array, scores: pa.Array) -> pa.Array:
        """Return, for each query, all pages whose upper bound exceeds the given score."""
        norms, unit_vectors = _norms_and_unit_vectors(to_matrix(vectors))
        thresholds = scores.to_numpy()[:, None]
        counts, pages = [], []
        for block in _blocks(len(unit_vectors), len(self.axes)):
            is_candidate = (
                self._bounds(norms[block], unit_vectors[block]) > thresholds[block]
            )
            counts.append(is_candidate.sum(1))
            pages.append(self.numbers[is_candidate.nonzero()[1]])
        return _to_list_array(np.concatenate(counts), np.concatenate(pages))

    def _bounds(self, norms: np.ndarray, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the score upper bound for each query and page, in place in a single matrix."""
        bounds = unit_vectors @ self.axes.T
        np.arccos(bounds.clip(-1, 1, out=bounds), out=bounds)
        bounds -= self.half_angles
        np.cos(np.maximum(bounds, 0, out=bounds), out=bounds)
        bounds -= TIE_TOLERANCE
        is_positive = bounds > 0
        bounds *= norms
        np.multiply(bounds, self.longest, out=bounds, where=is_positive)
        return np.multiply(bounds, self.shortest, out=bounds, where=~is_positive)


def best_on_page(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` items on one page as ``query_id``, ``item_id`` and ``score``.

    Excludes scores below the query's ``floor`` and slots listed in its ``skipped`` column.
    """
    rows = [np.empty(0, int)]
    columns = [np.empty(0, int)]
    scores = [np.empty(0)]
    items = items.sort_by("item_id")
    for block, score_matrix in _iter_score_blocks(queries, items):
        row_indices = np.arange(len(score_matrix))
        thresholds = queries[block]["floor"].to_numpy()
        for _ in range(k):
            best_columns = score_matrix.argmax(1)
            best_scores = score_matrix[row_indices, best_columns]
            is_valid = (best_scores >= thresholds) & (best_scores > -np.inf)
            if not is_valid.any():
                break
            rows.append(block.start + row_indices[is_valid])
            columns.append(best_columns[is_valid])
            scores.append(best_scores[is_valid])
            score_matrix[row_indices, best_columns] = -np.inf
    return pa.table(
        {
            "query_id": queries["query_id"].take(np.concatenate(rows)),
            "item_id": items["item_id"].take(np.concatenate(columns)),
            "score": np.concatenate(scores),
        }
    )


def _iter_score_blocks(
    queries: pa.Table, items: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield query slices with their score matrices. Each matrix overwrites the previous one."""
    item_vectors = to_matrix(items["vector"]).T
    slots = items["slot"].to_numpy()
    slot_to_column, buffer = slots.argsort(), None
    for block in _blocks(len(queries), len(items)):
        query_block = queries[block]
        buffer = np.empty((len(query_block), len(items))) if buffer is None else buffer
        score_matrix = np.matmul(
            to_matrix(query_block["vector"]),
            item_vectors,
            out=buffer[: len(query_block)],
        )
        skipped = query_block["skipped"].combine_chunks()
        masked_columns = slot_to_column[skipped.flatten().to_numpy() - slots.min()]
        score_matrix[skipped.value_parent_indices().to_numpy(), masked_columns] = (
            -np.inf
        )
        yield block, score_matrix
