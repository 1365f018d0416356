"""Jobs that write encoded ratings, model factors and recommendations for downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlode.jobs.output import JobOutput
from starlode.operators.baskets import ID_KINDS
from starlode.operators.factors import STANDARD, FactorModel, FactorSettings, fit_als
from starlode.operators.ids import Dictionaries, encode_ids, build_id_dictionary
from starlode.operators.ratings import filter_valid_ratings
from starlode.plans.branches import map_concurrently
from starlode.plans.lineage import frees_scratch, materialize, save_table, scratch_scope
from starlode.plans.skew import skew_join


def store_encoded_ratings(
    ratings: DataFrame, output_path: str
) -> tuple[DataFrame, Dictionaries]:
    """Write dictionary-encoded ``ratings`` and the ``user_ids`` and ``business_ids`` dictionaries.

    Returns DataFrames backed by the written ratings and dictionaries.
    """
    output = JobOutput(ratings.sparkSession, output_path)
    ratings = filter_valid_ratings(ratings)

    def store_dictionary(kind: str) -> DataFrame:
        dictionary = build_id_dictionary(ratings, f"{kind}_id").select("id", "idx")
        return save_table(dictionary, output.path(f"{kind}_ids"))

    dictionaries = dict(
        zip(
            ID_KINDS, map_concurrently(ratings.sparkSession, store_dictionary, ID_KINDS)
        )
    )
    return (
        save_table(encode_ids(ratings, dictionaries), output.path("ratings")),
        dictionaries,
    )


def store_model(
    ratings: DataFrame, model_path: str, settings: FactorSettings = STANDARD
) -> FactorModel:
    """Train the ALS model on the valid ratings and save it with its ids."""
    with scratch_scope(ratings.sparkSession):
        return fit_als(filter_valid_ratings(ratings), settings).save(model_path)


def score_requests(
    spark: SparkSession, model_path: str, request_path: str, output_path: str
) -> DataFrame:
    """Score a Parquet table of requests using only a saved model, and write ``predictions``.

    Rows are sorted by ``request_id`` and include the user and business factor vectors.
    """
    output = JobOutput(spark, output_path)
    predictions = FactorModel.load(spark, model_path).explain(
        spark.read.parquet(request_path)
    )
    return save_table(predictions.orderBy("request_id"), output.path("predictions"))


@frees_scratch
def store_recommendations(
    ratings: DataFrame,
    output_path: str,
    k: int = 10,
    settings: FactorSettings = STANDARD,
) -> DataFrame:
    """Write ``factors`` and the top-k ``recommendations`` with their user and business vectors."""
    output = JobOutput(ratings.sparkSession, output_path)
    model = store_model(ratings, output.path("factors"), settings)
    recommendations = model.recommend(filter_valid_ratings(ratings), k)
    with_factors = recommendations
    for kind in ID_KINDS:
        with_factors = skew_join(with_factors, model.vectors(kind), f"{kind}_id")
    columns = [*recommendations.columns, "user_factors", "business_factors"]
    return save_table(with_factors.select(*columns), output.path("recommendations"))


@frees_scratch
def store_nearest_businesses(
    ratings: DataFrame,
    output_path: str,
    k: int = 5,
    settings: FactorSettings = STANDARD,
) -> DataFrame:
    """Write ``factors`` and each business's k nearest ``neighbours`` in the latent factor space."""
    output = JobOutput(ratings.sparkSession, output_path)
    model = store_model(ratings, output.path("factors"), settings)
    business_factors = model.vectors("business").toDF("business_id", "factors")
    neighbours = model.nearest_businesses(k).join(business_factors, "business_id")
    return save_table(neighbours, output.path("neighbours"))


def add_new_users(
    ratings: DataFrame, model_path: str, settings: FactorSettings = STANDARD
) -> FactorModel:
    """Append factors for users missing from a saved model, and return the updated model.

    Existing factors are left unchanged, so rerunning with the same ratings is idempotent.
    """
    spark = ratings.sparkSession
    new_user_factors = FactorModel.load(spark, model_path).fold_in(
        filter_valid_ratings(ratings), settings
    )
    with scratch_scope(spark):
        materialize(new_user_factors).write.mode("append").parquet(model_path)
    return FactorModel.load(spark, model_path)
