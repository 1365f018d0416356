"""SparkSession factory with defaults tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The jobs run many small plans, often repeating them across iterations.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state has one row per user or business, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_local_settings(cores: int, memory: str) -> dict[str, str]:
    """Return local-mode settings for small datasets, where per-task overhead dominates."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
    }


def get_submitted_settings() -> dict[str, str]:
    """Return overrides of ``DEFAULT_SETTINGS`` from ``spark-submit`` or the cluster defaults."""
    properties = {key: SparkContext.getSystemProperty(key) for key in DEFAULT_SETTINGS}
    return {key: value for key, value in properties.items() if value is not None}


def get_session(
    app_name: str = "starlode", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``DEFAULT_SETTINGS``, overridden by ``settings``.

    The master, memory and ``spark.checkpoint.dir`` are left to the cluster configuration. All
    operators also work with an externally created session.
    """
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
