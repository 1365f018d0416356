"""Predict ratings for the pairs in request CSV files, using rating CSV files as training data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starlode.jobs.output import JobOutput
from starlode.operators.factors import fit_als
from starlode.operators.neighbours import predict_user_cf
from starlode.operators.ratings import predict_user_mean
from starlode.plans.branches import run_concurrently
from starlode.plans.lineage import frees_scratch, materialize
from starlode.sources.csv_lines import read_pair_lines, read_rating_lines
from starlode.sources.reports import write_unquoted_csv

FACTOR_MODEL, NEIGHBOURS, USER_MEAN = 1, 2, 3


@frees_scratch
def report_predictions(
    spark: SparkSession,
    training_path: str,
    request_path: str,
    case: int,
    output_path: str,
    min_weight: float = 0.0,
) -> DataFrame:
    """Write one prediction per usable request, in request order, to ``<output>/predictions``.

    Case 1 is the factor model, case 2 like-minded users whose correlation is above
    ``min_weight``, and case 3 the user's mean. Of two ratings of a pair, the later line is the
    later rating.
    """
    predictors: dict[int, Callable[[DataFrame, DataFrame], DataFrame]] = {
        FACTOR_MODEL: lambda train_df, requests_df: fit_als(train_df).predict(
            requests_df
        ),
        NEIGHBOURS: partial(predict_user_cf, min_weight=min_weight),
        USER_MEAN: predict_user_mean,
    }
    if case not in predictors:
        raise ValueError(f"case must be one of {sorted(predictors)}, not {case!r}")
    output = JobOutput(spark, output_path)
    ratings, requests = run_concurrently(
        spark,
        lambda: read_rating_lines(spark, training_path),
        lambda: read_pair_lines(spark, request_path),
    )

    def write_predictions() -> DataFrame:
        train_df = ratings.accepted.withColumnRenamed("line_id", "rating_id")
        predictions = materialize(predictors[case](train_df, requests.accepted))
        columns = ["user_id", "business_id", "stars"]
        write_unquoted_csv(
            predictions, output.path("predictions"), columns, ["line_id"]
        )
        return predictions.drop("line_id")

    return output.write(write_predictions, ratings=ratings, requests=requests)
