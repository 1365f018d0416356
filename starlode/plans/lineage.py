"""Truncate lineage by writing intermediate tables to the cluster's shared checkpoint folder.

A materialized table survives the loss of any executor. Unlike ``DataFrame.checkpoint``, it also
gives the optimizer accurate size statistics, so Spark broadcasts it only when it really is small,
and size estimates do not compound across loop iterations.
"""

from __future__ import annotations

import inspect
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starlode.sources.filesystem import TemporaryFolder

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the session's warehouse."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/starlode.scratch"
        if folder.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    return folder


def _get_run_folder(spark: SparkSession) -> str:
    with _run_folders_lock:
        checkpoint_root = get_checkpoint_root(spark)
        run_key = (spark.sparkContext.applicationId, checkpoint_root)
        if run_key not in _run_folders:
            _run_folders[run_key] = TemporaryFolder(spark, checkpoint_root).path
        return _run_folders[run_key]


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path, valid until the ``scratch_scope`` (if any) or the application ends."""
    return (
        f"{_scoped_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def _use_scratch_folder(folder: TemporaryFolder) -> Iterator[None]:
    token = _scoped_folder.set(folder.path)
    try:
        yield
    except BaseException:
        folder.remove()
        raise
    finally:
        _scoped_folder.reset(token)


def _create_scratch_subfolder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, _scoped_folder.get() or _get_run_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate tables on exit. Required in long-running applications.

    Results must be written elsewhere or collected inside the block.
    """
    folder = _create_scratch_subfolder(spark)
    with _use_scratch_folder(folder):
        yield
    folder.remove()


def save_table(table: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame) -> DataFrame:
    """Write ``table`` to scratch space so that downstream steps reuse it without recomputation."""
    return save_table(table, new_scratch_path(table.sparkSession))


def measure(table: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``table``, observing its row count (``rows``) and ``aggregates`` in one pass."""
    observation = Observation()
    metric_cols = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **aggregates}.items()
    ]
    return materialize(table.observe(observation, *metric_cols)), observation.get


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to delete its intermediate tables, except those that its result reads.

    The function's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(operator)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        first_arg = inspect.signature(operator).bind(*args, **kwargs).args[0]
        folder = _create_scratch_subfolder(
            first_arg.sparkSession if isinstance(first_arg, DataFrame) else first_arg
        )
        with _use_scratch_folder(folder):
            result = operator(*args, **kwargs)
        folder.remove_all_but(
            {name for file in result.inputFiles() for name in file.split("/")}
        )
        return result

    return wrapper


class IterationCheckpointer:
    """Manage scratch space for a loop where each iteration reads only the previous one's tables."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._latest: TemporaryFolder | None = None

    @contextmanager
    def next_pass(self) -> Iterator[None]:
        """Keep the tables written in the block, and delete the previous iteration's on exit."""
        folder = _create_scratch_subfolder(self._spark)
        with _use_scratch_folder(folder):
            yield
        self.clear()
        self._latest = folder

    def clear(self) -> None:
        """Delete the latest iteration's tables."""
        if self._latest is not None:
            self._latest.remove()
