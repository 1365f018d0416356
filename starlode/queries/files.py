"""Queries that run end-to-end jobs on a data folder's archives of raw lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.jobs import interactions, load, predictions, reviews
from starlode.plans.branches import map_concurrently, union_all
from starlode.plans.lineage import new_scratch_path
from starlode.queries import sql
from starlode.settings import ACTIVE_USER_THRESHOLD, MIN_SUPPORT
from starlode.sources import json_lines
from starlode.sources.csv_lines import audit_files
from starlode.sources.lines import scan_lines
from starlode.sources.tables import get_table_path

CSV_ARCHIVES = ("interaction_lines", "rating_lines", "request_lines")

# The DuckDB JSON types accepted for each column type.
_JSON_TYPES = {
    "string": "'VARCHAR'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _json_lines_sql(table: str, fields: Mapping[str, str]) -> str:
    type_checks = " AND ".join(
        f"json_type(record, '$.{name}') IN ({_JSON_TYPES[dtype]})"
        for name, dtype in fields.items()
    )
    select_exprs = ", ".join(
        f"if(status = 'ok', try_cast(record ->> '$.{name}' AS {dtype}), NULL) AS {name}"
        for name, dtype in fields.items()
    )
    return f"""(
        SELECT line_id,
               CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                    WHEN {type_checks} THEN 'ok' ELSE 'bad_field' END AS status, {select_exprs}
        FROM (SELECT line_id, if(json_valid(line), line, NULL) AS record FROM {table}))"""


def _csv_lines_sql(table: str, needs_stars: bool = False) -> str:
    return rf"""(
        SELECT line_id, line_id AS rating_id, line_id AS request_id, file_name,
               split_part(line, ',', 1) AS user_id, split_part(line, ',', 2) AS business_id,
               try_cast(regexp_extract(split_part(line, ',', 3),
                   '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS number,
               CASE WHEN line = arg_min(line, line_id) OVER (PARTITION BY file_name) THEN 'header'
                    WHEN user_id = '' OR business_id = '' THEN 'bad_id'
                    WHEN NOT {needs_stars} OR isfinite(number) THEN 'ok'
                    ELSE 'bad_stars' END AS status
        FROM {table})"""


def _valid_lines_sql(lines_sql: str, columns: str = "*") -> str:
    return f"(SELECT {columns} FROM {lines_sql} WHERE status = 'ok')"


_LABEL = """
    '(''' || array_to_string(items, ''', ''') || ''')' AS itemset, len(items)::INT AS set_size"""
_PLACE = "row_number() OVER (ORDER BY len(items), items) AS place"


def _itemset_report_sql(entries_sql: str, larger_than: int = 0) -> str:
    itemsets_sql = sql.frequent_itemsets_sql(entries_sql, MIN_SUPPORT, larger_than)
    return f"SELECT {_LABEL}, support, {_PLACE} FROM {itemsets_sql}"


_REVIEW_LINES = _json_lines_sql("review_lines", json_lines.REVIEW_FIELDS)
_BUSINESS_LINES = _json_lines_sql("business_lines", json_lines.BUSINESS_FIELDS)
_INTERACTIONS = _valid_lines_sql(_csv_lines_sql("interaction_lines"))
_RATINGS = _valid_lines_sql(
    _csv_lines_sql("rating_lines", needs_stars=True), "*, number AS stars"
)
_REQUESTS = _valid_lines_sql(
    _csv_lines_sql("request_lines"), "request_id, user_id, business_id"
)


def review_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report seven summary metrics for the raw review lines, plus the rejected line count."""
    input_path = get_table_path(folder, "review_lines")
    return reviews.report_profile(spark, input_path, new_scratch_path(spark, "profile"))


REVIEW_PROFILE_REPORT_SQL = f"""
    SELECT *, (SELECT count(*) FROM {_REVIEW_LINES} WHERE status <> 'ok') AS n_rejected
    FROM {sql.review_profile_sql(_valid_lines_sql(_REVIEW_LINES))}"""


def state_stars_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all states by mean star rating in the raw review lines."""
    return reviews.report_state_stars(
        spark,
        get_table_path(folder, "review_lines"),
        get_table_path(folder, "business_lines"),
        new_scratch_path(spark, "state-stars"),
    )


STATE_STARS_REPORT_SQL = "SELECT * FROM " + sql.state_ranking_sql(
    _valid_lines_sql(_json_lines_sql("review_lines", json_lines.REVIEW_STARS_FIELDS)),
    _valid_lines_sql(_BUSINESS_LINES),
)


def export_state_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Export each rating in the raw review lines once per state in which its business is listed."""
    return reviews.export_state_ratings(
        spark,
        get_table_path(folder, "review_lines"),
        get_table_path(folder, "business_lines"),
        new_scratch_path(spark, "state-ratings"),
    )


EXPORT_STATE_RATINGS_SQL = rf"""
    SELECT state, user_id, business_id, stars
    FROM {_valid_lines_sql(_json_lines_sql("review_lines", json_lines.REVIEW_RATING_FIELDS))}
    JOIN {_valid_lines_sql(_BUSINESS_LINES, "DISTINCT business_id, state")} USING (business_id)
    WHERE isfinite(stars)
        AND regexp_full_match(user_id || ',' || business_id, '[^,\r\n]+,[^,\r\n]+')"""


def _mine(spark: SparkSession, folder: str, case: int, **options: int) -> DataFrame:
    input_path = get_table_path(folder, "interaction_lines")
    output_path = new_scratch_path(spark, "sets")
    return interactions.report_frequent_sets(
        spark, case, MIN_SUPPORT, input_path, output_path, **options
    )


def frequent_business_sets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business itemsets shared by at least 8 users, in report order."""
    return _mine(spark, folder, case=1).drop("is_frequent")


FREQUENT_BUSINESS_SETS_REPORT_SQL = _itemset_report_sql(
    sql.basket_entries_sql(_INTERACTIONS)
)


def frequent_user_sets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user itemsets shared by at least 8 businesses, in report order."""
    return _mine(spark, folder, case=2).drop("is_frequent")


FREQUENT_USER_SETS_REPORT_SQL = _itemset_report_sql(
    sql.basket_entries_sql(_INTERACTIONS, "business_id", "user_id")
)


def active_user_business_sets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent business itemsets for users with more than 8 businesses, in report order."""
    input_path = get_table_path(folder, "interaction_lines")
    output_path = new_scratch_path(spark, "sets")
    itemsets = interactions.report_active_user_sets(
        spark, ACTIVE_USER_THRESHOLD, MIN_SUPPORT, input_path, output_path
    )
    return itemsets.drop("is_frequent")


ACTIVE_USER_BUSINESS_SETS_REPORT_SQL = _itemset_report_sql(
    sql.basket_entries_sql(_INTERACTIONS), ACTIVE_USER_THRESHOLD
)


def son_business_sets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return business itemsets locally frequent in either of two user chunks, in report order."""
    return _mine(spark, folder, case=1, chunks=2)


SON_BUSINESS_SETS_REPORT_SQL = f"""
    SELECT {_LABEL}, support, is_frequent, {_PLACE}
    FROM {sql.son_candidates_sql(_INTERACTIONS, MIN_SUPPORT)}"""


def similar_businesses_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find business pairs in the raw interaction lines whose user sets have similarity >= 0.5."""
    input_path = get_table_path(folder, "interaction_lines")
    return interactions.report_similar_businesses(
        spark, input_path, new_scratch_path(spark, "similar")
    )


SIMILAR_BUSINESSES_REPORT_SQL = f"""
    SELECT id_1 AS business_id_1, id_2 AS business_id_2, similarity
    FROM {sql.basket_overlaps_sql(sql.basket_entries_sql(_INTERACTIONS, "business_id", "user_id"))}
    WHERE id_1 < id_2 AND similarity >= 0.5"""


def _run_prediction_report(spark: SparkSession, folder: str, case: int) -> DataFrame:
    training_path = get_table_path(folder, "rating_lines")
    requests_path = get_table_path(folder, "request_lines")
    output_path = new_scratch_path(spark, "predictions")
    return predictions.report_predictions(
        spark, training_path, requests_path, case, output_path
    )


def predict_ratings_user_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Score each raw request line with its user's mean rating, or 3.6 on cold start."""
    return _run_prediction_report(spark, folder, predictions.USER_MEAN)


PREDICT_RATINGS_USER_MEAN_SQL = f"""
    SELECT user_id, business_id, baseline AS stars
    FROM {sql.mean_predictions_sql(_RATINGS, _REQUESTS)}"""


def predict_ratings_user_cf(spark: SparkSession, folder: str) -> DataFrame:
    """Score each raw request line with user-based collaborative filtering, or 3.0 on cold start."""
    return _run_prediction_report(spark, folder, predictions.NEIGHBOURS).drop(
        "n_neighbours"
    )


PREDICT_RATINGS_USER_CF_SQL = f"""
    SELECT user_id, business_id, stars FROM {sql.neighbour_predictions_sql(_RATINGS, _REQUESTS)}"""


def predict_ratings_als(spark: SparkSession, folder: str) -> DataFrame:
    """Score each raw request line with the default ALS model, or 3.0 on cold start."""
    return _run_prediction_report(spark, folder, predictions.FACTOR_MODEL)


def load_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw review line's parse status, with its typed values if it is valid."""
    input_path = get_table_path(folder, "review_lines")
    return load.load_reviews(
        spark, input_path, new_scratch_path(spark, "reviews")
    ).statuses


LOAD_REVIEW_LINES_SQL = f"SELECT * FROM {_REVIEW_LINES}"


def load_business_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw business line's parse status, with its id and state if it is valid."""
    input_path = get_table_path(folder, "business_lines")
    return load.load_businesses(
        spark, input_path, new_scratch_path(spark, "businesses")
    ).statuses


LOAD_BUSINESS_LINES_SQL = f"SELECT * FROM {_BUSINESS_LINES}"


def load_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw rating line's parse status, with its ids and stars if it is valid."""
    input_path = get_table_path(folder, "rating_lines")
    return load.load_ratings(
        spark, input_path, new_scratch_path(spark, "ratings")
    ).statuses


LOAD_RATING_LINES_SQL = f"""
    SELECT line_id, status, if(status = 'ok', user_id, NULL) AS user_id,
           if(status = 'ok', business_id, NULL) AS business_id,
           if(status = 'ok', number, NULL) AS stars
    FROM {_csv_lines_sql("rating_lines", needs_stars=True)}"""


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the headers, valid and invalid lines, and distinct pairs in each input CSV file."""

    def audit_source(source: str) -> DataFrame:
        file_stats = audit_files(scan_lines(spark, get_table_path(folder, source)))
        return file_stats.select(F.lit(source).alias("source"), "*")

    return union_all(map_concurrently(spark, audit_source, CSV_ARCHIVES))


CSV_FILE_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{source}' AS source, file_name, count(*) AS n_lines,
           count(*) FILTER (status = 'header') AS n_header,
           count(*) FILTER (status = 'ok') AS n_with_ids,
           count(*) FILTER (status = 'bad_id') AS n_without_ids,
           count(DISTINCT (user_id, business_id)) FILTER (status = 'ok') AS n_pairs
    FROM {_csv_lines_sql(source)} GROUP BY file_name""" for source in CSV_ARCHIVES)
