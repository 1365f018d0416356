"""Executor-side kernels for block-partitioned alternating least squares (ALS) training.

A block holds the ratings for a subset of ids on one side (users or businesses). It receives the
opposite side's factors, one message per source block, and sends back its own. Factors are sent
without ids because sender and receiver list their shared ids in the same order. A skewed id is
split across several blocks, which send partial normal equations instead of factors; the receivers
sum and solve them.

Blocks and messages are serialized as opaque bytes, so the JVM only has to copy them. Like
``kernels``, this module is pickled by value and shipped with each task.
"""

from __future__ import annotations

import pickle
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "block long, content binary"
MESSAGE_SCHEMA = "receiver long, sender long, message binary"
RESULT_SCHEMA = (
    "id string, n_ratings long, factors array<double>, equations array<double>"
)
ERROR_SCHEMA = "squared_error double, clamped_error double, squared_size double"

# Approximate number of rated pairs per chunk when building and solving the normal equations.
PAIRS_PER_CHUNK = 16_384


def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build ``BLOCK_SCHEMA`` rows from rated pairs sorted by ``block`` and ``id``.

    The input is streamed: only each pair's numeric fields and one copy of each id are retained.
    """
    for number, slices in groupby(
        _split_batches_by_block(batches), lambda batch: batch["block"][0].as_py()
    ):
        content = pa.array([pickle.dumps(_assemble_block(number, slices), protocol=5)])
        yield pa.record_batch({"block": [number], "content": content})


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(batch["block"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[begin:end] for begin, end in pairwise(boundaries))


def _assemble_block(number: int, batches: Iterable[pa.RecordBatch]) -> SimpleNamespace:
    buffers = defaultdict(list)
    routes = defaultdict(list)
    split_others = set()
    last_id, n_ids = None, 0
    for batch in batches:
        ids, counts = batch["id"], batch["n"].to_numpy()
        is_first = np.append(ids[0].as_py() != last_id, pc.not_equal(ids[1:], ids[:-1]))
        rows = (n_ids - 1 + np.cumsum(is_first)).astype(np.int32)
        last_id, n_ids = ids[-1].as_py(), rows[-1] + 1
        buffers["heads"].append(
            batch.select(["id", "hash", "is_split"]).take(is_first.nonzero()[0])
        )
        buffers["is_first"].append(is_first)
        buffers["counts"].append(counts.astype(np.min_scalar_type(counts.max())))
        for name in ("column", "star_sum"):
            buffers[name].append(batch[name].to_numpy().copy())
        split_others.update(batch["split_other"].drop_null().unique().to_pylist())

        receivers = batch["other_block"].to_numpy()
        order = np.argsort(receivers, kind="stable")
        order = order[~np.asarray(batch["is_split"])[order]]
        boundaries = np.flatnonzero(np.diff(receivers[order], prepend=-1, append=-1))
        for begin, end in pairwise(boundaries):
            routes[int(receivers[order[begin]])].append(rows[order[begin:end]])

    for receiver, row_chunks in routes.items():
        rows = np.concatenate(row_chunks)
        routes[receiver] = rows[np.diff(rows, prepend=-1) > 0]
    id_metadata = pa.concat_batches(buffers.pop("heads"))
    offsets = np.flatnonzero(np.concatenate(buffers.pop("is_first")))
    counts = np.concatenate(buffers.pop("counts"))
    return SimpleNamespace(
        number=number,
        ids=id_metadata["id"],
        hashes=id_metadata["hash"].to_numpy().view(np.uint64),
        n_ratings=np.add.reduceat(counts, offsets, dtype=np.int64),
        split_rows=np.flatnonzero(id_metadata["is_split"]),
        split_others=sorted(split_others),
        routes=dict(routes),
        starts=np.append(offsets, len(counts)),
        columns=np.concatenate(buffers.pop("column")),
        counts=counts,
        star_sums=np.concatenate(buffers.pop("star_sum")),
    )


def start(stored: pa.Table, rank: int, seed: int, n_blocks: int) -> pa.Table:
    """Build the initial messages, with factors in [0, 1] that depend only on the id and seed."""
    block = pickle.loads(stored["content"][0].as_buffer())
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=rank, dtype=np.uint64) | 1
    )
    factors = (block.hashes[:, None] * multipliers) / 2.0**64
    partials = {
        block.ids[row].as_py(): np.vstack([np.eye(rank), factors[row]])
        for row in block.split_rows
    }
    return _build_factor_messages(block, factors, partials, n_blocks)


def step(
    stored: pa.Table, received: pa.Table, regularisation: float, n_blocks: int
) -> pa.Table:
    """Solve for the block's factors and build messages for the blocks that depend on them."""
    block = pickle.loads(stored["content"][0].as_buffer())
    return _build_factor_messages(
        block,
        *_fit_block_factors(block, _unpack_factors(block, received), regularisation),
        n_blocks,
    )


def finish(stored: pa.Table, received: pa.Table, regularisation: float) -> pa.Table:
    """Solve for the block's final factors and return them as ``RESULT_SCHEMA`` rows.

    ``equations`` is set only for split ids, whose partial equations still need to be summed.
    """
    block = pickle.loads(stored["content"][0].as_buffer())
    factors, partials = _fit_block_factors(
        block, _unpack_factors(block, received), regularisation
    )
    equations = [None] * len(factors)
    for row, partial_equations in zip(block.split_rows, partials.values()):
        equations[row] = partial_equations.ravel()
    vector_type = pa.list_(pa.float64())
    vectors = pa.FixedSizeListArray.from_arrays(factors.ravel(), factors.shape[1]).cast(
        vector_type
    )
    columns = [block.ids, block.n_ratings, vectors, pa.array(equations, vector_type)]
    return pa.table(columns, ["id", "n_ratings", "factors", "equations"])


def report(
    stored: pa.Table,
    received: pa.Table,
    regularisation: float,
    n_blocks: int,
    scale: tuple[float, float],
) -> pa.Table:
    """Solve for the block's factors and build error messages for ``aggregate_block_errors``.

    Errors for split ids are deferred to that step, where all their partial equations are available.
    Messages are addressed to receiver ``-1 - block`` to distinguish them from factor messages.
    """
    block = pickle.loads(stored["content"][0].as_buffer())
    fixed_factors = _unpack_factors(block, received)
    factors, partials = _fit_block_factors(block, fixed_factors, regularisation)

    def get_pair_data(pairs: np.ndarray | slice) -> tuple[np.ndarray, ...]:
        return (
            fixed_factors[block.columns[pairs]],
            block.counts[pairs],
            block.star_sums[pairs],
        )

    totals = np.zeros(3)
    for begin, end in _iter_chunk_ranges(block):
        rows = np.repeat(np.arange(begin, end), np.diff(block.starts[begin : end + 1]))
        unsplit = np.flatnonzero(~np.isin(rows, block.split_rows))
        totals += _compute_error_sums(
            factors[rows[unsplit]], *get_pair_data(block.starts[begin] + unsplit), scale
        )
    deferred = {
        block.ids[row].as_py(): get_pair_data(slice(*block.starts[row : row + 2]))
        for row in block.split_rows
    }
    payloads = {
        -1 - dest: (np.zeros(3), {}, partials) for dest in range(n_blocks) if partials
    }
    return _serialize_messages(
        block, (payloads | {-1 - block.number: (totals, deferred, partials)}).items()
    )


def aggregate_block_errors(reports: pa.Table, scale: tuple[float, float]) -> pa.Table:
    """Aggregate a block's error reports into one ``ERROR_SCHEMA`` row of sums over its ratings."""
    payloads = [
        pickle.loads(message.as_buffer())
        for message in reports.sort_by("sender")["message"]
    ]
    totals = sum(error_sums for error_sums, _, _ in payloads)
    for _, deferred, _ in payloads:
        for split_id, pair_data in deferred.items():
            factors = _solve_normal_equations(
                sum(partials.get(split_id, 0) for _, _, partials in payloads)
            )
            totals += _compute_error_sums(factors, *pair_data, scale)
    return pa.table(
        list(totals[:, None]), ["squared_error", "clamped_error", "squared_size"]
    )


def _compute_error_sums(
    factors: np.ndarray,
    fixed_factors: np.ndarray,
    counts: np.ndarray,
    star_sums: np.ndarray,
    scale: tuple[float, float],
) -> np.ndarray:
    """Compute the ``ERROR_SCHEMA`` sums, replacing each rating with the mean rating of its pair."""
    scores = (factors * fixed_factors).sum(1)
    means = star_sums / counts
    squared_norms = (factors * factors + fixed_factors * fixed_factors).sum(1)
    terms = np.stack(
        [(scores - means) ** 2, (scores.clip(*scale) - means) ** 2, squared_norms]
    )
    return (terms * counts).sum(1)


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    return np.linalg.solve(equations[..., :-1, :], equations[..., -1, :, None])[..., 0]


def _unpack_factors(block: SimpleNamespace, received: pa.Table) -> np.ndarray:
    """Assemble the opposite side's factor matrix: split ids first, then the rest by sender."""
    fixed_factors = None
    split_equations = defaultdict(float)
    offset = len(block.split_others)
    for position in np.argsort(received["sender"].to_numpy()):
        factors, partials = pickle.loads(received["message"][position].as_buffer())
        if fixed_factors is None:
            fixed_factors = np.empty((block.columns.max() + 1, factors.shape[1]))
        fixed_factors[offset : offset + len(factors)] = factors
        offset += len(factors)
        for split_id, partial_equations in partials.items():
            split_equations[split_id] += partial_equations
    for row, split_id in enumerate(block.split_others):
        fixed_factors[row] = _solve_normal_equations(split_equations[split_id])
    return fixed_factors


def _iter_chunk_ranges(block: SimpleNamespace) -> Iterator[tuple[int, int]]:
    """Return index ranges over the block's ids, each covering about ``PAIRS_PER_CHUNK`` pairs."""
    chunk_ids = block.starts[:-1] // PAIRS_PER_CHUNK
    return pairwise(np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1)))


def _fit_block_factors(
    block: SimpleNamespace, fixed_factors: np.ndarray, regularisation: float
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the block's factors and the partial normal equations for its split ids.

    Each system is stored as the rows of the regularised Gram matrix followed by the right-hand side.
    """
    factors = np.empty((len(block.ids), fixed_factors.shape[1]))
    partials = {}
    diagonal = np.arange(fixed_factors.shape[1])
    for begin, end in _iter_chunk_ranges(block):
        pairs = slice(block.starts[begin], block.starts[end])
        pair_factors, offsets = (
            fixed_factors[block.columns[pairs]],
            block.starts[begin:end] - pairs.start,
        )
        weights = [*(pair_factors.T * block.counts[pairs]), block.star_sums[pairs]]
        equations = np.stack(
            [np.add.reduceat(pair_factors * w[:, None], offsets) for w in weights], 1
        )
        equations[:, diagonal, diagonal] += (
            regularisation * block.n_ratings[begin:end, None]
        )
        factors[begin:end] = _solve_normal_equations(equations)
        for row in block.split_rows[
            (block.split_rows >= begin) & (block.split_rows < end)
        ]:
            partials[block.ids[row].as_py()] = equations[row - begin].copy()
    return factors, partials


def _build_factor_messages(
    block: SimpleNamespace,
    factors: np.ndarray,
    partials: dict[str, np.ndarray],
    n_blocks: int,
) -> pa.Table:
    receivers = range(n_blocks) if partials else block.routes
    return _serialize_messages(
        block,
        ((dest, (factors[block.routes.get(dest, [])], partials)) for dest in receivers),
    )


def _serialize_messages(
    block: SimpleNamespace, payloads: Iterable[tuple[int, tuple]]
) -> pa.Table:
    """Serialize payloads to ``MESSAGE_SCHEMA`` rows one at a time to avoid a second full copy."""
    return pa.concat_tables(
        pa.table(
            {
                "receiver": [dest],
                "sender": [block.number],
                "message": [pickle.dumps(payload)],
            }
        )
        for dest, payload in payloads
    )
