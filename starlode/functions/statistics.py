"""Aggregate expressions for correlation and prediction error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.functions.stars import clamp

_ROUNDING_TOLERANCE = 1e-14


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation, or exactly 0 if the covariance is zero or undefined.

    A covariance within the rounding error of its inputs is treated as zero. Otherwise,
    floating-point noise would determine whether two uncorrelated users are neighbours.
    """
    max_abs = F.max(F.abs(x)), F.max(F.abs(y))
    return _safe_correlation(
        F.covar_pop(x, y), F.stddev_pop(x), F.stddev_pop(y), *max_abs
    )


def with_pearson(df: DataFrame, x: str, y: str, output_col: str) -> DataFrame:
    """Add a column with the ``pearson`` correlation of two non-empty, equal-length array columns."""

    def mean(values: Column | str) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value) / F.size(
            values
        )

    def covariance(left: str, right: str) -> Column:
        means = F.col(f"_mean_{left}"), F.col(f"_mean_{right}")
        return mean(
            F.zip_with(left, right, lambda a, b: (a - means[0]) * (b - means[1]))
        )

    moments = {
        f"_spread_{column}": F.sqrt(covariance(column, column)) for column in (x, y)
    }
    moments = {"_covariance": covariance(x, y), **moments}
    max_abs = [
        F.greatest(F.array_max(column), -F.array_min(column)) for column in (x, y)
    ]
    return (
        df.withColumns({f"_mean_{column}": mean(column) for column in (x, y)})
        .withColumns(moments)
        .select(
            *df.columns,
            _safe_correlation(*map(F.col, moments), *max_abs).alias(output_col),
        )
    )


def _safe_correlation(
    covariance: Column,
    stddev_x: Column,
    stddev_y: Column,
    max_abs_x: Column,
    max_abs_y: Column,
) -> Column:
    tolerance = _ROUNDING_TOLERANCE * (max_abs_x * stddev_y + max_abs_y * stddev_x)
    correlation = clamp(F.try_divide(covariance, stddev_x * stddev_y), -1.0, 1.0)
    return F.coalesce(F.when(F.abs(covariance) > tolerance, correlation), F.lit(0.0))


def rmse(error: Column) -> Column:
    """Return the root mean squared error, ignoring nulls."""
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    """Return the mean absolute error, ignoring nulls."""
    return F.avg(F.abs(error))
