"""Bounded-memory Arrow helpers for text UDFs, feature aggregation and row-wise processing."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from starlode.plans.skew import repartition_for_fan_out

# Process texts in blocks of about this size so that the arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 17

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64

_ROWS_PER_RESULT = 256

# Spark's default 64 MB batches are costly, as several copies are held off-heap and in Python.
ARROW_BATCH_BYTES = 2 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size() -> None:
    """Lower the session's Arrow batch size unless it is explicitly configured."""
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each under ``block_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def map_texts(
    text: Column | str,
    func: Callable[[list[str]], pa.Array],
    return_type: DataType | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF, passing nulls as empty strings."""

    def map_blocks(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[block].to_pylist())
            for block in iter_text_blocks(texts, block_bytes)
        ]
        return pa.concat_arrays(results)

    _limit_arrow_batch_size()
    # Marked nondeterministic only so the optimizer does not copy it into filters and run it twice.
    return F.arrow_udf(map_blocks, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def sum_features_by_class(
    texts: DataFrame,
    extract_features: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]],
    n_classes: int,
    n_buckets: int,
) -> np.ndarray:
    """Sum the hashed features of ``class_index, text`` rows into a class-by-bucket matrix.

    ``extract_features`` returns the row index, bucket and count of each feature in a block. Each
    task pre-aggregates its own rows, and the result size is independent of the input size.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_classes * n_buckets, np.int64)
        for batch in batches:
            offsets = batch["class_index"].to_numpy().astype(np.int64) * n_buckets
            for block in iter_text_blocks(batch["text"]):
                row_indices, buckets, counts = extract_features(
                    batch["text"][block].to_pylist()
                )
                np.add.at(totals, offsets[block][row_indices] + buckets, counts)
        cells = np.flatnonzero(totals)
        yield from pa.table({"cell": cells, "n": totals[cells]}).to_batches(1 << 16)

    _limit_arrow_batch_size()
    sums = (
        texts.select("class_index", sanitize_text("text").alias("text"))
        .mapInArrow(aggregate_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    matrix = np.zeros((n_classes, n_buckets), np.int64)
    matrix.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return matrix


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as named tuples through ``func``, which yields output rows."""
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        record_type = namedtuple("Record", column_names)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_RESULT):
                columns = batch.slice(start, _ROWS_PER_RESULT).columns
                yield from map(record_type, *[column.to_pylist() for column in columns])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(func(iter_records(batches)))
        while chunk := list(islice(results, _ROWS_PER_RESULT)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    _limit_arrow_batch_size()
    return df.mapInArrow(process_partition, schema)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each group's key and an iterator over its rows, sorted by ``order_by``.

    Spark performs the sort and can spill to disk, so a group never has to fit in memory. Cost
    scales with the row count, even with millions of small groups.
    """
    n_keys = len(keys)

    def process_groups(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(records, lambda record: record[:n_keys]):
            yield from func(key, group)

    keys_first = df.select(*keys, *[name for name in df.columns if name not in keys])
    sorted_rows = repartition_for_fan_out(keys_first, keys).sortWithinPartitions(
        *keys, *order_by
    )
    return map_partition_rows(sorted_rows, process_groups, schema)
