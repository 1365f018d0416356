"""Parse raw lines into typed Parquet tables, retaining invalid lines alongside them.

Each table is partitioned by ``status``, with valid rows in the ``status=ok`` partition.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starlode.jobs.output import JobOutput
from starlode.sources.csv_lines import read_rating_lines
from starlode.sources.json_lines import BUSINESS_FIELDS, REVIEW_FIELDS, read_json_lines
from starlode.sources.lines import ParsedLines


def load_reviews(spark: SparkSession, input_path: str, output_path: str) -> ParsedLines:
    """Load review JSON lines into ``<output>/reviews``."""
    output = JobOutput(spark, output_path)
    lines = read_json_lines(spark, input_path, REVIEW_FIELDS, output.path("reviews"))
    return output.write(lambda: lines, reviews=lines)


def load_businesses(
    spark: SparkSession, input_path: str, output_path: str
) -> ParsedLines:
    """Load business JSON lines into ``<output>/businesses``."""
    output = JobOutput(spark, output_path)
    lines = read_json_lines(
        spark, input_path, BUSINESS_FIELDS, output.path("businesses")
    )
    return output.write(lambda: lines, businesses=lines)


def load_ratings(spark: SparkSession, input_path: str, output_path: str) -> ParsedLines:
    """Load rating CSV lines into ``<output>/ratings``, recording input order in ``line_id``."""
    output = JobOutput(spark, output_path)
    lines = read_rating_lines(spark, input_path, output.path("ratings"))
    return output.write(lambda: lines, ratings=lines)
