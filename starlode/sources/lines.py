"""Read raw lines, parse them once, and separate valid records from rejected ones.

The input is either text files or a Parquet archive of text files with one row per line.
In both cases a line is identified by its ``file_name`` and a ``line_id`` that increases in read
order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlode.plans.lineage import materialize, measure
from starlode.plans.skew import skew_join

ARCHIVE_SCHEMA = "line_id bigint, file_name string, line string"

STATUS_OK = "ok"
STATUS_HEADER = "header"

Parser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ParsedLines:
    """All input lines with their parse ``status`` and, for ``ok`` lines, the parsed values."""

    rows: DataFrame
    value_columns: Sequence[str]
    n_rejected: int

    @property
    def statuses(self) -> DataFrame:
        """All lines: ``line_id``, ``status`` and the value columns (null unless accepted)."""
        return self.rows.select("line_id", "status", *self.value_columns)

    @property
    def accepted(self) -> DataFrame:
        """Valid lines: ``line_id`` and the typed value columns."""
        return self.statuses.filter(F.col("status") == STATUS_OK).drop("status")

    @property
    def rejected(self) -> DataFrame:
        """Invalid lines with their source file, raw text and rejection reason."""
        rejected_df = self.rows.filter(~F.col("status").isin(STATUS_OK, STATUS_HEADER))
        return rejected_df.select("line_id", "file_name", "line", "status")

    def quarantine(self, path: str) -> None:
        """Write the rejected lines as a Parquet table, for inspection and repair."""
        self.rejected.write.parquet(path)


def is_archive(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet archive of lines rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder, glob or archive as ``line_id``, ``file_name`` and ``line``.

    For text files ``line_id`` is a provisional position that only orders lines within a file.
    """
    if is_archive(path):
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    position = F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return spark.read.text(path).select(
        position.alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def scan_first_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read the first input split of each text file, or all lines of an archive.

    Within each file, the first line has the lowest ``line_id``.
    """
    if is_archive(path):
        return scan_lines(spark, path)
    return (
        spark.read.text(path)
        .filter("_metadata.file_block_start = 0")
        .select(F.monotonically_increasing_id(), "_metadata.file_path", "value")
        .toDF("line_id", "file_name", "line")
    )


def read_lines(
    spark: SparkSession, path: str, parser: Parser, table_path: str | None = None
) -> ParsedLines:
    """Parse all lines under ``path``. ``parser`` adds ``status`` and the value columns.

    The parsed lines are written once: permanently to ``table_path``, partitioned by status, or
    to scratch space if no ``table_path`` is given.
    """
    lines = scan_lines(spark, path)
    parsed_df = parser(lines)
    value_columns = parsed_df.drop("line_id", "file_name", "line", "status").columns
    is_rejected = ~F.col("status").isin(STATUS_OK, STATUS_HEADER)
    valid_values = {
        name: F.when(F.col("status") == STATUS_OK, F.col(name))
        for name in value_columns
    }
    df = parsed_df.withColumns(
        {"line": F.when(is_rejected, F.col("line")), **valid_values}
    )
    if table_path is None:
        df, metrics = measure(df, rejected=F.count_if(is_rejected))
        numbered_df = df if is_archive(path) else _assign_line_ids(df, df)
        return ParsedLines(numbered_df, value_columns, metrics["rejected"])
    numbered_df = df if is_archive(path) else _assign_line_ids(df, lines)
    numbered_df.write.partitionBy("status").parquet(table_path)
    stored_df = spark.read.schema(numbered_df.schema).parquet(table_path)
    return ParsedLines(stored_df, value_columns, stored_df.filter(is_rejected).count())


def _assign_line_ids(df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Replace provisional positions with consecutive IDs from 1, across files in name order.

    The lines themselves are not sorted. Offsets come from a running total with one row per input
    split, computed from ``positions_df``, the cheapest DataFrame that contains the same lines.
    """
    flattened_df = df.select("*", "line_id.block", "line_id.serial")
    running_total = F.sum("n_lines").over(Window.orderBy("file_name", "block"))
    offsets_df = (
        positions_df.groupBy("file_name", "line_id.block")
        .agg(F.count("*").alias("n_lines"), F.max("line_id.serial").alias("last"))
        .select("file_name", "block", (running_total - F.col("last")).alias("shift"))
    )
    return (
        skew_join(flattened_df, materialize(offsets_df), ["file_name", "block"])
        .withColumn("line_id", F.col("serial") + F.col("shift"))
        .select(*df.columns)
    )
