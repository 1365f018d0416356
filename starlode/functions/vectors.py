"""Column expressions for vectors stored as arrays of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product, or null if either vector is null."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit L2 norm. The zero vector is returned unchanged."""
    norm = F.sqrt(dot(vector, vector))
    return F.transform(vector, lambda x: F.coalesce(F.try_divide(x, norm), F.lit(0.0)))
