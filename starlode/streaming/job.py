"""Base classes for streaming jobs: startup, backlog processing and exactly-once commits."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starlode.plans.lineage import scratch_scope
from starlode.sources.store import Batch, ResultStore


class StreamJob(ABC):
    """A streaming job that writes its checkpoint and results under ``path``."""

    def __init__(self, rows: DataFrame, path: str) -> None:
        self.spark = rows.sparkSession
        self.rows = rows
        self.path = path

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the latest committed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer for the query and its sink."""

    def start(self, **trigger_kwargs: Any) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self._writer().option("checkpointLocation", f"{self.path}/checkpoint")
        return (writer.trigger(**trigger_kwargs) if trigger_kwargs else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


class StoredStreamJob(StreamJob):
    """A job that updates its results in a ``ResultStore``, one commit per micro-batch."""

    def __init__(self, rows: DataFrame, path: str) -> None:
        super().__init__(rows, path)
        self.store = ResultStore(self.spark, f"{path}/results")

    @abstractmethod
    def _changes(self) -> DataFrame:
        """Build the streaming DataFrame to run in update output mode."""

    @abstractmethod
    def _publish(self, changes_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch's updates. ``changes_df`` must be fully consumed exactly once."""

    def _writer(self) -> DataStreamWriter:
        return (
            self._changes().writeStream.outputMode("update").foreachBatch(self._commit)
        )

    def _commit(self, changes_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.store.batches():
            # Replay after a restart: already committed, but Spark's state store must still advance.
            changes_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark), self.store.commit(batch_id) as batch:
            self._publish(changes_df, batch)
