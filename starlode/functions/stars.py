"""Column expressions for star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating scale bounds and the exclusive threshold for a top rating (so 4.5 qualifies).
MIN_STARS = 1.0
MAX_STARS = 5.0
TOP_RATED_THRESHOLD = 4.0


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def is_top_rated(stars: str = "stars", above: float = TOP_RATED_THRESHOLD) -> Column:
    """Check whether a rating exceeds ``above``. Excludes NaN, which Spark sorts above all numbers."""
    return is_finite(stars) & (F.col(stars) > above)


def clamp(
    value: Column | str, low: float = MIN_STARS, high: float = MAX_STARS
) -> Column:
    """Clamp a value to a range without rounding. Null and NaN return null rather than a bound."""
    is_number = F.isnotnull(value) & ~F.isnan(value)
    return F.when(is_number, F.greatest(F.lit(low), F.least(F.lit(high), value)))
