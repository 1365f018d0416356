"""Helpers for reading corpus tables and joining metrics to documents without shuffling text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.plans.lineage import measure
from starlode.sources.tables import get_table_path

# With a few numeric columns, this many rows use well under 100 MB of executor memory.
MAX_BROADCAST_ROWS = 1_000_000

# The typical size of a Parquet row group, which is read by a single task, and the minimum on-disk
# text size that justifies a separate task.
_ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 1 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(get_table_path(folder, name))


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a text table, repartitioning it if needed to use the available cores.

    Text processing costs far more than a shuffle, so the table is repartitioned when it has so few
    row groups that most cores would be idle. Larger tables keep their existing partitioning.
    """
    table = read_corpus_table(spark, folder, name)
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * len(table.inputFiles()) >= n_cores:
        return table
    files = spark.read.format("binaryFile").load(get_table_path(folder, name))
    file_sizes = [file["length"] for file in files.select("length").collect()]
    estimated_row_groups = sum(1 + size // _ROW_GROUP_BYTES for size in file_sizes)
    n_partitions = min(n_cores, sum(file_sizes) // MIN_TASK_BYTES)
    return (
        table.repartition(n_partitions)
        if n_partitions > 2 * estimated_row_groups
        else table
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic one-third holdout used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_key() -> Column:
    """Return ``doc_id`` or, if it is null, a hash of the text mapped above the normal id range."""
    return F.coalesce(
        "doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    )


def unique_column_name(table: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``table``."""
    while name in {column.lower() for column in table.columns}:
        name += "_"
    return name


def join_document_metrics(
    docs: DataFrame, metrics: DataFrame, how: str = "inner", key: Column | None = None
) -> DataFrame:
    """Join documents on ``key`` (default ``doc_id``) to a narrow metrics table keyed by ``doc_id``.

    The metrics are counted first and broadcast if they have at most ``MAX_BROADCAST_ROWS`` rows,
    which avoids shuffling the text. Larger tables use a regular join, with the same result.
    """
    metrics, stats = measure(metrics)
    metrics_id_col = unique_column_name(docs, "fact_id")
    metrics = metrics.withColumnRenamed("doc_id", metrics_id_col)
    if stats["rows"] <= MAX_BROADCAST_ROWS:
        metrics = F.broadcast(metrics)
    join_key = F.col("doc_id") if key is None else key
    return docs.join(metrics, join_key == F.col(metrics_id_col), how).drop(
        metrics_id_col
    )
