"""Output directory handling for jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import SparkSession

from starlode.plans.branches import run_concurrently
from starlode.sources.filesystem import Folder
from starlode.sources.lines import ParsedLines

Result = TypeVar("Result")


class JobOutput:
    """A job's output directory, validated to be new or empty before the job starts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.require_empty()

    def path(self, name: str) -> str:
        """Return the path of the named subdirectory."""
        return f"{self._folder.path}/{name}"

    def write(self, write_fn: Callable[[], Result], **inputs: ParsedLines) -> Result:
        """Run ``write_fn`` while concurrently quarantining each named input's rejected lines."""
        quarantine_tasks = [
            partial(lines.quarantine, self.path(f"rejected/{name}"))
            for name, lines in inputs.items()
        ]
        return run_concurrently(self._spark, write_fn, *quarantine_tasks)[0]
