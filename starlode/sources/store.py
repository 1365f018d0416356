"""Incrementally updated result tables, stored as plain Parquet folders.

Each batch writes its tables to a hidden staging folder, which is then renamed to
``batch=<number>``. Commits are therefore atomic, and a replayed batch is detected by its number.
A committed batch is never overwritten or deleted. Like Spark's streaming checkpoints, this
requires a file system with atomic renames and a single writer at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.plans.branches import union_all
from starlode.sources.filesystem import Folder, TemporaryFolder

# Number of layers at one level that are compacted into one layer at the next. Reads open few
# layers, and a row is written only once per level: at most five times in a million batches.
LAYERS_PER_COMPACTION = 20

_BATCH_PREFIX = "batch="


class Layer(NamedTuple):
    """A table's changes from batch ``first`` through ``last``, stored under batch ``last``."""

    level: int
    first: int
    last: int

    def name(self, table: str) -> str:
        """Return the layer's folder name."""
        return f"{table}.{self.level}.from{self.first}" if self.level else table


class ResultStore:
    """A folder of numbered batches, each containing the same set of tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        names = (name for name in self.folder.names() if name.startswith(_BATCH_PREFIX))
        return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)

    def snapshot(self, table: str, batch: int | None = None) -> DataFrame:
        """Read a table written by ``Batch.replace`` as of ``batch`` (default: the latest)."""
        return self._read(table, self._committed()[-1] if batch is None else batch)

    def merged(self, table: str, merge_key: Sequence[str] = ()) -> DataFrame:
        """Read a table written by ``Batch.merge``: all rows, or the latest per ``merge_key``."""
        return _merge_layers(self.read_layers(table, self.layers(table)), merge_key)

    def layers(self, table: str) -> list[Layer]:
        """Return the layers that make up a merged table, oldest first."""
        batches, layers = self._committed(), []
        while batches:
            names = (self.folder / f"{_BATCH_PREFIX}{batches[-1]}").names()
            matches = (
                re.fullmatch(rf"{re.escape(table)}\.(\d+)\.from(-?\d+)", name)
                for name in names
            )
            level, first_batch = next(
                (map(int, m.groups()) for m in matches if m), (0, batches[-1])
            )
            layers.insert(0, Layer(level, first_batch, batches[-1]))
            batches = batches[: bisect_left(batches, first_batch)]
        return layers

    def read_layers(self, table: str, layers: Sequence[Layer]) -> list[DataFrame]:
        """Read each of the given layers as a DataFrame."""
        return [self._read(layer.name(table), layer.last) for layer in layers]

    def expired(self, merged_tables: Sequence[str], keep_last: int = 1) -> list[int]:
        """Return unreferenced batches older than the latest ``keep_last``, for a retention job."""
        referenced = {
            layer.last for table in merged_tables for layer in self.layers(table)
        }
        return [
            batch
            for batch in self.batches()[: -max(keep_last, 1)]
            if batch not in referenced
        ]

    @contextmanager
    def commit(self, number: int) -> Iterator[Batch]:
        """Atomically commit the tables written in the block, or discard them if it raises."""
        committed = self.batches()
        if committed and number <= committed[-1]:
            raise ValueError(f"batch {number} does not follow batch {committed[-1]}")
        staging_dir = TemporaryFolder(self.spark, self.folder.path, "_draft")
        try:
            yield Batch(self, staging_dir, number, is_first=not committed)
            staging_dir.rename(self.folder / f"{_BATCH_PREFIX}{number}")
        finally:
            staging_dir.remove()

    def _committed(self) -> list[int]:
        batches = self.batches()
        if not batches:
            raise FileNotFoundError(f"{self.folder.path} holds no batch yet")
        return batches

    def _read(self, table: str, batch: int) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.folder.path}/{_BATCH_PREFIX}{batch}/{table}"
        )


class Batch:
    """An in-progress batch. Its writes are not visible through ``store`` until it is committed."""

    def __init__(
        self, store: ResultStore, staging_dir: Folder, number: int, is_first: bool
    ) -> None:
        self.store = store
        self.number = number
        self.is_first = is_first
        self._draft = staging_dir

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write a full snapshot of a table.

        The returned DataFrame reads the staged snapshot and is valid only until the batch ends.
        """
        path = f"{self._draft.path}/{table}"
        df.write.parquet(path)
        return self.store.spark.read.schema(df.schema).parquet(path)

    def merge(
        self, table: str, changes_df: DataFrame, merge_key: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table, or upsert them if ``merge_key`` is given.

        The returned DataFrame reads the staged changes and is valid only until the batch ends.
        """
        staged_df = self.replace(table, changes_df)
        existing_layers = [] if self.is_first else self.store.layers(table)
        level = 0
        while (
            sum(layer.level == level for layer in existing_layers) + 1
            >= LAYERS_PER_COMPACTION
        ):
            level += 1
        if level:
            to_compact = [layer for layer in existing_layers if layer.level < level]
            compacted_df = _merge_layers(
                [*self.store.read_layers(table, to_compact), staged_df], merge_key
            )
            self.replace(
                Layer(level, to_compact[0].first, self.number).name(table), compacted_df
            )
        return staged_df


def _merge_layers(layers: Sequence[DataFrame], merge_key: Sequence[str]) -> DataFrame:
    """Union layers ordered oldest first, keeping the latest row per ``merge_key`` if given."""
    if not merge_key or len(layers) == 1:
        return union_all(layers)
    latest_row = F.max_by(F.struct(*layers[0].columns), "_layer").alias("newest")
    union_df = union_all(
        layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)
    )
    return union_df.groupBy(*merge_key).agg(latest_row).select("newest.*")
