"""A weighted ensemble of the user mean, the neighbour predictor and the factor model.

The weights are fitted on ratings held out from all three components (stacking: Breiman, Machine
Learning 1996). They are non-negative and sum to 1, so the blend stays on the rating scale and
performs at least as well as its best component on the held-out ratings.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions.stars import clamp
from starlode.operators.evaluation import hold_out_latest
from starlode.operators.factors import TUNED, FactorSettings, fit_als
from starlode.operators.neighbours import predict_user_cf
from starlode.operators.ratings import MEAN_DEFAULT_STARS, predict_user_mean
from starlode.plans.branches import run_concurrently

BLEND_COMPONENTS = ("user_mean", "neighbour", "factor")

Weights = dict[str, float]


def predict_components(
    ratings: DataFrame, requests: DataFrame, settings: FactorSettings = TUNED
) -> DataFrame:
    """Add ``is_cold`` and each ``<component>_stars`` prediction, using the same default for all."""

    def predict_mean_and_neighbour() -> DataFrame:
        means = predict_user_mean(ratings, requests).withColumnRenamed(
            "stars", "user_mean_stars"
        )
        predicted = predict_user_cf(ratings, means, default=MEAN_DEFAULT_STARS)
        return predicted.drop("n_neighbours").withColumnRenamed(
            "stars", "neighbour_stars"
        )

    model, predictions = run_concurrently(
        ratings.sparkSession,
        lambda: fit_als(ratings, settings),
        predict_mean_and_neighbour,
    )
    return model.predict(predictions, MEAN_DEFAULT_STARS).withColumnRenamed(
        "stars", "factor_stars"
    )


def fit_weights(predictions: DataFrame) -> Weights:
    """Fit weights minimising squared error against ``actual``; uniform if there is no usable data.

    Spark aggregates the predictions into a 3x3 second-moment matrix of the component errors.
    """
    errors = [
        F.col(f"{component}_stars") - F.col("actual") for component in BLEND_COMPONENTS
    ]
    products = [
        F.zeroifnull(F.avg(left * right)) for left in errors for right in errors
    ]
    moments = np.reshape(
        predictions.filter("NOT is_cold").agg(*products).first(),
        (len(BLEND_COMPONENTS), -1),
    )
    # The ridge term splits weight evenly between components with identical errors.
    moments = moments + 1e-9 * max(1.0, moments.max()) * np.eye(len(BLEND_COMPONENTS))

    # The optimum is the unconstrained solution for some subset of components, so try all seven.
    candidates = []
    for size in range(1, len(BLEND_COMPONENTS) + 1):
        for subset in map(list, combinations(range(len(BLEND_COMPONENTS)), size)):
            weights = np.zeros(len(BLEND_COMPONENTS))
            weights[subset] = np.linalg.solve(
                moments[np.ix_(subset, subset)], np.ones(size)
            )
            if (weights >= 0).all():
                candidates.append(weights / weights.sum())
    return dict(
        zip(BLEND_COMPONENTS, min(candidates, key=lambda w: w @ moments @ w).tolist())
    )


def predict_blend(
    ratings: DataFrame, requests: DataFrame, settings: FactorSettings = TUNED
) -> DataFrame:
    """Add component predictions from all ratings, ``<component>_weight`` and blended ``stars``."""
    weights, predictions = run_concurrently(
        ratings.sparkSession,
        lambda: fit_weights(predict_components(*hold_out_latest(ratings), settings)),
        lambda: predict_components(ratings, requests, settings),
    )
    blended = sum(
        F.col(f"{component}_stars") * weight for component, weight in weights.items()
    )
    stars = F.when(F.col("is_cold"), MEAN_DEFAULT_STARS).otherwise(clamp(blended))
    weight_cols = {
        f"{component}_weight": F.lit(weight) for component, weight in weights.items()
    }
    return predictions.withColumns({**weight_cols, "stars": stars})
