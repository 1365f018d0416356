"""Backtests: hold out each user's latest rating, train on the rest, and measure the error."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlode.functions.stars import clamp
from starlode.functions.statistics import mae, rmse
from starlode.operators.baskets import PAIR_KEY
from starlode.operators.factors import (
    STANDARD,
    TUNED,
    FactorSettings,
    FactorTrainer,
    fit_als,
)
from starlode.operators.ids import dictionary_encode
from starlode.operators.neighbours import predict_at_thresholds
from starlode.operators.ratings import (
    flag_cold_start_requests,
    predict_user_mean,
    user_means,
)
from starlode.plans.branches import (
    run_concurrently,
    map_concurrently,
    create_param_grid,
    union_all,
)
from starlode.plans.lineage import materialize


class HoldoutSplit(NamedTuple):
    """Training ratings (``history``) and holdout requests (``held``) labelled with ``actual``."""

    history: DataFrame
    held: DataFrame


def hold_out_latest(ratings: DataFrame) -> HoldoutSplit:
    """Hold out each user's rating with the highest ``rating_id``."""
    latest = ratings.groupBy("user_id").agg(
        F.max("rating_id").alias("rating_id"), F.lit(True).alias("is_held")
    )
    flagged = materialize(ratings.join(latest, ["user_id", "rating_id"], "left"))
    return HoldoutSplit(
        flagged.filter("is_held IS NULL").drop("is_held"),
        flagged.filter("is_held").drop("is_held").withColumnRenamed("stars", "actual"),
    )


def user_mean_errors(ratings: DataFrame, history_bounds: Sequence[int]) -> DataFrame:
    """Compute user-mean errors per history-length bucket, with ``min_history`` as lower bound."""
    train, holdout = hold_out_latest(ratings)
    lower_bounds = F.filter(
        F.lit(list(history_bounds)), lambda bound: bound <= F.col("n_ratings")
    )
    error = F.col("baseline") - F.col("actual")
    return (
        flag_cold_start_requests(train, holdout)
        .groupBy(F.array_max(lower_bounds).alias("min_history"))
        .agg(
            F.count("*").alias("n_held"),
            F.count_if("is_cold").alias("n_cold"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
        )
    )


def neighbour_threshold_sweep(
    ratings: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute the user-based predictor's neighbour coverage and RMSE for each ``min_weight``."""
    encoded, _ = dictionary_encode(
        ratings.select("rating_id", *PAIR_KEY, "stars"), *PAIR_KEY
    )
    train, holdout = hold_out_latest(encoded)
    predictions = predict_at_thresholds(train, holdout, thresholds, decimals=9)
    threshold_grid = create_param_grid(
        ratings.sparkSession, ["min_weight"], zip(thresholds)
    )
    return (
        union_all([predictions, threshold_grid])
        .groupBy("min_weight")
        .agg(
            F.count("actual").alias("n_held"),
            F.count_if(F.col("n_neighbours") > 0).alias("n_with_neighbours"),
            rmse(F.col("stars") - F.col("actual")).alias("rmse"),
        )
    )


def factor_backtest(ratings: DataFrame, settings: FactorSettings = TUNED) -> DataFrame:
    """Return each holdout rating with the user-mean ``baseline`` and ALS ``predicted`` stars."""
    train, holdout = hold_out_latest(ratings)
    with_baseline = predict_user_mean(train, holdout).withColumnRenamed(
        "stars", "baseline"
    )
    predictions = fit_als(train, settings).predict(with_baseline)
    return predictions.withColumnRenamed("stars", "predicted")


def factor_grid_search(ratings: DataFrame, grid: Sequence[FactorSettings]) -> DataFrame:
    """Compute training and holdout RMSE for each setting, excluding cold-start requests.

    ``is_best`` flags the lowest holdout RMSE; ties are broken by lower rank, then lower
    regularisation. The models share one block layout of the training set and train concurrently.
    """
    spark = ratings.sparkSession
    train, holdout = hold_out_latest(ratings)
    warm_holdout = flag_cold_start_requests(train, holdout).filter("NOT is_cold")
    trainer, warm_holdout = run_concurrently(
        spark,
        lambda: FactorTrainer(train),
        lambda: materialize(
            warm_holdout.select("user_id", "business_id", "actual", "mean_stars")
        ),
    )

    def evaluate_settings(settings: FactorSettings) -> DataFrame:
        model, train_metrics = trainer.fit_and_measure(settings)
        return union_all([model.score(warm_holdout), train_metrics]).agg(
            F.lit(settings.rank).alias("rank"),
            F.lit(settings.regularisation).alias("regularisation"),
            F.count("actual").alias("n_held"),
            rmse(clamp("mean_stars") - F.col("actual")).alias("baseline_rmse"),
            F.max("clamped_rmse").alias("train_rmse"),
            rmse(clamp("score") - F.col("actual")).alias("holdout_rmse"),
        )

    with trainer:
        results = union_all(map_concurrently(spark, evaluate_settings, grid))
    row_number = F.row_number().over(
        Window.orderBy("holdout_rmse", "rank", "regularisation")
    )
    return results.withColumn("is_best", row_number == 1)


def factor_convergence(
    ratings: DataFrame, iterations: Sequence[int], settings: FactorSettings = STANDARD
) -> DataFrame:
    """Return one run's training metrics at each of ``iterations``, with the user-mean baseline.

    ``loss`` is the training objective: the mean squared error plus the regularisation penalty.
    """
    user_stats = ratings.groupBy("user_id").agg(
        F.count("*").alias("n"), F.var_pop("stars").alias("variance")
    )
    pooled_stddev = user_stats.agg(
        F.sqrt(F.sum(F.col("n") * F.col("variance")) / F.sum("n"))
    )
    spark = ratings.sparkSession
    trainer, (baseline_rmse,) = run_concurrently(
        spark, lambda: FactorTrainer(ratings), pooled_stddev.first
    )
    with trainer:
        metrics = trainer.progress(settings, iterations)
    return union_all(
        metrics[iteration].select(
            F.lit(iteration).alias("iterations"),
            "n_ratings",
            F.lit(baseline_rmse).cast("double").alias("baseline_rmse"),
            F.col("rmse").alias("train_rmse"),
            "loss",
        )
        for iteration in iterations
    )
