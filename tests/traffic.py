"""Measure the shuffle write, disk spill and output bytes of Spark jobs from the event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from starlode.plans.branches import run_concurrently, map_concurrently

_EVENT_PREFIXES = (
    '{"Event":"SparkListenerStageSubmitted',
    '{"Event":"SparkListenerTaskEnd',
)


def measure_io_bytes(
    spark: SparkSession, jobs: Mapping[str, Callable], log_dir: Path
) -> Counter:
    """Run the jobs concurrently and return I/O bytes by job name. `log_dir` must be empty."""
    scala_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = scala_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )

    def run_job(name: str) -> None:
        spark.sparkContext.setJobGroup(name, name)
        jobs[name]()

    listener.start()
    scala_context.addSparkListener(listener)
    try:
        # Callables submitted together share a job group, so each job needs its own call.
        map_concurrently(
            spark, lambda name: run_concurrently(spark, lambda: run_job(name)), jobs
        )
        scala_context.listenerBus().waitUntilEmpty(60_000)
    finally:
        scala_context.removeSparkListener(listener)
        listener.stop()

    job_by_stage, bytes_by_job = {}, Counter()
    with (log_dir / "events").open() as log_file:
        events = [
            json.loads(line) for line in log_file if line.startswith(_EVENT_PREFIXES)
        ]
    for event in events:
        if event["Event"] == "SparkListenerStageSubmitted":
            job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "spark.jobGroup.id"
            )
        elif metrics := event.get("Task Metrics"):
            bytes_by_job[job_by_stage.get(event["Stage ID"])] += (
                metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                + metrics["Disk Bytes Spilled"]
                + metrics["Output Metrics"]["Bytes Written"]
            )
    return bytes_by_job
