"""Jobs that report on JSON Lines reviews and export them as rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.stars import is_finite
from starlode.jobs.output import JobOutput
from starlode.operators.baskets import PAIR_KEY
from starlode.operators.profile import review_profile, with_text_length
from starlode.operators.states import avg_stars_by_state, join_review_state, rank_states
from starlode.plans.branches import run_concurrently
from starlode.plans.lineage import frees_scratch, materialize
from starlode.sources import json_lines
from starlode.sources.json_lines import read_json_lines
from starlode.sources.lines import STATUS_OK, read_lines
from starlode.sources.reports import (
    write_csv,
    write_json,
    write_partitioned_unquoted_csv,
)


@frees_scratch
def report_profile(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the review profile as one JSON object to ``<output>/profile``.

    The returned row also includes ``n_rejected``, the number of rejected input lines.
    """
    output = JobOutput(spark, output_path)
    reviews = read_lines(spark, input_path, _parse_without_text)

    def write_profile() -> DataFrame:
        profile = materialize(review_profile(reviews.accepted))
        write_json(profile, output.path("profile"))
        return profile.withColumn("n_rejected", F.lit(reviews.n_rejected).cast("long"))

    return output.write(write_profile, reviews=reviews)


def _parse_without_text(lines: DataFrame) -> DataFrame:
    """Parse reviews, replacing each text with its length because text dominates the input size."""
    return with_text_length(
        json_lines.parse_json(lines, json_lines.REVIEW_PROFILE_FIELDS)
    )


@frees_scratch
def report_state_stars(
    spark: SparkSession, review_path: str, business_path: str, output_path: str
) -> DataFrame:
    """Write states ranked by descending average stars as CSV to ``<output>/ranking``."""
    output = JobOutput(spark, output_path)
    reviews, businesses = run_concurrently(
        spark,
        lambda: read_json_lines(spark, review_path, json_lines.REVIEW_STARS_FIELDS),
        lambda: read_json_lines(spark, business_path, json_lines.BUSINESS_FIELDS),
    )

    def write_ranking() -> DataFrame:
        ranking = rank_states(avg_stars_by_state(reviews.accepted, businesses.accepted))
        write_csv(ranking, output.path("ranking"), ["state", "stars"], ["place"])
        return ranking

    return output.write(write_ranking, reviews=reviews, businesses=businesses)


@frees_scratch
def export_state_ratings(
    spark: SparkSession, review_path: str, business_path: str, output_path: str
) -> DataFrame:
    """Export ratings as CSV partitioned by state for the mining, similarity and prediction jobs.

    Files are written to ``<output>/ratings/folder=<name>``. The name is the state code if it has
    1 to 16 uppercase letters or digits, and its SHA-256 hash otherwise; the ``<output>/states``
    table records the mapping. Reviews whose ids are not valid in unquoted CSV are rejected.
    Returns the exported rows.
    """
    output = JobOutput(spark, output_path)
    reviews, businesses = run_concurrently(
        spark,
        lambda: read_lines(spark, review_path, _parse_exportable),
        lambda: read_json_lines(spark, business_path, json_lines.BUSINESS_FIELDS),
    )
    columns = list(json_lines.REVIEW_RATING_FIELDS)
    state = F.col("state")
    folder = F.when(state.rlike(r"\A[A-Z0-9]{1,16}\z"), state).otherwise(
        F.sha2(state, 256)
    )

    def write_ratings() -> DataFrame:
        business_states = materialize(businesses.accepted.drop("line_id").distinct())
        state_ratings = join_review_state(reviews.accepted, business_states).select(
            "state", *columns
        )
        export_rows = state_ratings.withColumn("folder", folder)
        state_counts = export_rows.groupBy("state", "folder").agg(
            F.count("*").alias("n_ratings")
        )
        run_concurrently(
            spark,
            lambda: write_partitioned_unquoted_csv(
                export_rows, output.path("ratings"), columns, "folder"
            ),
            lambda: state_counts.write.parquet(output.path("states")),
        )
        return state_ratings

    return output.write(write_ratings, reviews=reviews, businesses=businesses)


def _parse_exportable(lines: DataFrame) -> DataFrame:
    user_id_valid, business_id_valid = (
        F.col(name).rlike(r"\A[^,\r\n]+\z") for name in PAIR_KEY
    )
    status = (
        F.when(F.col("status") != STATUS_OK, F.col("status"))
        .when(~(user_id_valid & business_id_valid), "bad_id")
        .when(~is_finite("stars"), "bad_stars")
        .otherwise(STATUS_OK)
    )
    parsed = json_lines.parse_json(lines, json_lines.REVIEW_RATING_FIELDS)
    return parsed.withColumn("status", status)
