"""Shared fixtures: a local SparkSession, test datasets and lowered size limits."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starlode.session import get_session, get_local_settings
from tests import odd_tables
from tests.limits import lowered_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch"))}
    session = get_session(
        "starlode-tests", get_local_settings(cores=8, memory="6g") | checkpoint_conf
    )
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return a folder of realistic tables with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Return a folder of small edge-case tables: nulls, duplicates, skewed keys and unusual text."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Return a folder in which every table is empty."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force small inputs through the code paths for large inputs."""
    with lowered_limits(spark):
        yield
