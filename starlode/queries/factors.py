"""ALS model queries: training, tuning, backtesting and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.jobs import models
from starlode.operators import blend, evaluation
from starlode.operators.factors import FactorSettings
from starlode.plans.lineage import new_scratch_path
from starlode.queries.inputs import read_review_batches, read_ratings
from starlode.sources.tables import read_table, get_table_path

SEARCH_GRID = [
    FactorSettings(rank=rank, regularisation=regularisation)
    for rank in (2, 4, 8)
    for regularisation in (0.01, 0.1, 0.3)
]
WATCHED_ITERATIONS = (1, 2, 5, 10, 20)


def als_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the default model, returning four latent factors per user and business."""
    return models.store_model(
        read_ratings(spark, folder), new_scratch_path(spark, "model")
    ).factors


def als_score_from_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the default model in one job, then load it in a second job to score every request."""
    model_path = new_scratch_path(spark, "model")
    output_path = new_scratch_path(spark, "scores")
    models.store_model(read_ratings(spark, folder), model_path)
    scored = models.score_requests(
        spark, model_path, get_table_path(folder, "score_requests"), output_path
    )
    return scored.select(
        "request_id", "is_cold", "stars", "user_factors", "business_factors"
    )


def als_parameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout errors on each user's latest rating for a 3x3 rank and regularisation grid."""
    search_results = evaluation.factor_grid_search(
        read_ratings(spark, folder), SEARCH_GRID
    )
    reg_pct = F.round(F.col("regularisation") * 100).cast("int")
    return search_results.withColumn("regularisation", reg_pct).withColumnsRenamed(
        {"rank": "n_factors", "regularisation": "reg_pct"}
    )


def als_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's latest rating with the tuned model's prediction and user-mean baseline."""
    predictions = evaluation.factor_backtest(read_ratings(spark, folder))
    return predictions.select("rating_id", "actual", "is_cold", "baseline", "predicted")


def als_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default model's training error and loss after 1, 2, 5, 10 and 20 iterations."""
    history = evaluation.factor_convergence(
        read_ratings(spark, folder), WATCHED_ITERATIONS
    )
    return history.withColumnRenamed("iterations", "n_rounds")


def als_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top ten unrated businesses for each user, using the default model."""
    output_path = new_scratch_path(spark, "recommendations")
    return models.store_recommendations(read_ratings(spark, folder), output_path)


def als_nearest_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Find each business's five nearest neighbours in factor space, even without shared users."""
    output_path = new_scratch_path(spark, "neighbours")
    return models.store_nearest_businesses(read_ratings(spark, folder), output_path)


def als_fold_in_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the earlier review batch, then fold in new users from the later batch."""
    earlier, later = read_review_batches(spark, folder)
    model_path = new_scratch_path(spark, "model")
    models.store_model(earlier, model_path)
    return models.add_new_users(later, model_path).factors


def blend_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score every request with a learned blend of three predictors, and include their weights."""
    requests = read_table(spark, folder, "score_requests")
    return blend.predict_blend(read_ratings(spark, folder), requests)
