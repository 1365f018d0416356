"""Lower the library's size limits, so that a few hundred rows behave like a large input."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from starlode.operators import (
    factors,
    itemsets,
    minhash,
    neighbours,
    overlap,
    vector_search,
)
from starlode.plans import skew

_LIMIT_OVERRIDES = [
    (skew, "TILE_ROWS", 4),
    (skew, "FAN_OUT_ROWS", 10),
    (overlap, "POPULAR_ABOVE", 5),
    (overlap, "MAX_LISTED", 4),
    (overlap, "SLICED_ABOVE", 6),
    (overlap, "PAGE_ITEMS", 4),
    (neighbours, "FEW_LINKS", 2),
    (itemsets, "MAX_FOLDED_ENTRIES", 30),
    (itemsets, "LEVELS_PER_PASS", 2),
    (factors, "MAX_PAIRS_PER_BLOCK", 1_500),
    (minhash, "CROWDED_ABOVE", 2),
    (vector_search, "MIN_PAGE_SIZE", 25),
    (vector_search, "QUERIES_PER_TASK", 40),
]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def lowered_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits and disable automatic broadcast joins and AQE partition coalescing."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, conf_overrides):
        for module, name, value in _LIMIT_OVERRIDES:
            patch.setattr(module, name, value)
        yield
