"""Read the Parquet tables in a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "reviews": (
        "review_id string, user_id string, business_id string, stars double, useful bigint, "
        "text string, reviewed_at timestamp, received_at timestamp"
    ),
    "businesses": "business_id string, name string, city string, state string",
    "interactions": "user_id string, business_id string",
    "ratings": "rating_id bigint, user_id string, business_id string, stars double",
    "score_requests": "request_id bigint, user_id string, business_id string",
    "watched_sets": "set_id bigint, business_ids array<string>",
    "pair_requests": "pair_id bigint, kind string, id_1 string, id_2 string",
}


def get_table_path(folder: str, name: str) -> str:
    """Return ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file but accepts a glob matching it.
    return reader.parquet(get_table_path(folder, f"{{{name}}}"))
