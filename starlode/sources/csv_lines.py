"""Positional parsing of ``user,business[,stars]`` lines.

Lines are split on every comma. Quotes and spaces are treated literally and extra fields are
ignored. Files are often concatenated exports, so any line that matches its file's first line
is treated as a header, regardless of position.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.sets import FINGERPRINT_COLUMNS
from starlode.functions.stars import is_finite
from starlode.plans.lineage import materialize
from starlode.plans.skew import skew_join
from starlode.sources.lines import (
    STATUS_HEADER,
    STATUS_OK,
    ParsedLines,
    read_lines,
    scan_first_splits,
)

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _get_field(index: int) -> Column:
    return F.get(F.split("line", ",", 4), index)


def mark_headers(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Add ``is_header``, looking up each file's first line in ``heads`` (default: ``lines``).

    Lines are compared by a 128-bit fingerprint, because aggregating strings would make Spark sort
    all lines. The fingerprints are materialized so that Spark knows their size and can broadcast
    them instead of shuffling every raw line.
    """
    fingerprints = {
        name: F.xxhash64(F.lit(name), "line") for name in FINGERPRINT_COLUMNS
    }
    heads = lines if heads is None else heads
    headers_df = heads.groupBy("file_name").agg(
        *[F.min_by(expr, "line_id").alias(name) for name, expr in fingerprints.items()]
    )
    is_header = (
        F.array(*fingerprints.values())
        .eqNullSafe(F.array(*FINGERPRINT_COLUMNS))
        .alias("is_header")
    )
    joined_df = skew_join(lines, materialize(headers_df), "file_name", "left")
    return joined_df.select(*lines.columns, is_header)


def parse_pairs(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Add ``status`` (``header``, ``bad_id`` or ``ok``), ``user_id`` and ``business_id``."""
    user_id = _get_field(0)
    business_id = _get_field(1)
    status = (
        F.when(F.col("is_header"), STATUS_HEADER)
        .when((user_id != "") & (business_id != ""), STATUS_OK)
        .otherwise("bad_id")
    )
    return mark_headers(lines, heads).select(
        *lines.columns,
        status.alias("status"),
        user_id.alias("user_id"),
        business_id.alias("business_id"),
    )


def parse_ratings(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Extend ``parse_pairs`` with ``stars``, flagged ``bad_stars`` unless a finite decimal."""
    stars = F.when(
        _get_field(2).rlike(_DECIMAL_PATTERN), _get_field(2).try_cast("double")
    )
    status = F.when(
        (F.col("status") != STATUS_OK) | is_finite("stars"), F.col("status")
    )
    return (
        parse_pairs(lines, heads)
        .withColumn("stars", stars)
        .withColumn("status", status.otherwise("bad_stars"))
    )


def read_pair_lines(spark: SparkSession, path: str) -> ParsedLines:
    """Read interaction or request files."""
    return read_lines(
        spark, path, partial(parse_pairs, heads=scan_first_splits(spark, path))
    )


def read_rating_lines(
    spark: SparkSession, path: str, table_path: str | None = None
) -> ParsedLines:
    """Read rating files."""
    parser = partial(parse_ratings, heads=scan_first_splits(spark, path))
    return read_lines(spark, path, parser, table_path)


def audit_files(lines: DataFrame) -> DataFrame:
    """Count lines, headers, lines with and without both IDs, and distinct pairs per file."""
    has_ids = F.col("status") == STATUS_OK
    pair = F.when(has_ids, F.struct("user_id", "business_id"))
    return (
        parse_pairs(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("status") == STATUS_HEADER).alias("n_header"),
            F.count_if(has_ids).alias("n_with_ids"),
            F.count_if(~F.col("status").isin(STATUS_HEADER, STATUS_OK)).alias(
                "n_without_ids"
            ),
            F.count_distinct(pair).alias("n_pairs"),
        )
    )
