"""Helpers for reading a job's task metrics from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from tierwell.jobs.catalog import Job

# The first metric excludes the fallback sort that a task runs when it has too many open files.
PEAK_MEMORY_METRICS = ("Peak Execution Memory", "Peak On Heap Execution Memory")


def capture_events(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run ``action`` with event logging temporarily enabled and return the logged events."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    spark_conf = sc.getConf()
    spark_conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, spark_conf, hadoop_conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "events", encoding="utf-8") as log_file:
        return [json.loads(line) for line in log_file]


def measure_peak_write_memory(
    spark: SparkSession, job: Job, data_dir: Path, log_dir: Path
) -> int:
    """Return the peak per-task execution memory, in bytes, across a job's partitioned writes."""
    events = capture_events(spark, lambda: job(spark, str(data_dir)).count(), log_dir)
    write_execution_ids = {
        str(event["executionId"])
        for event in events
        if "__partition_columns" in event.get("physicalPlanDescription", "")
    }
    stage_ids = {
        event["Stage Info"]["Stage ID"]
        for event in events
        if event["Event"] == "SparkListenerStageSubmitted"
        and event["Properties"].get("spark.sql.execution.id") in write_execution_ids
    }
    task_metrics = (
        event["Task Metrics"]
        for event in events
        if "Task Metrics" in event and event["Stage ID"] in stage_ids
    )
    write_metrics = (
        metrics
        for metrics in task_metrics
        if metrics["Output Metrics"]["Records Written"]
    )
    return max(
        metrics[name] for metrics in write_metrics for name in PEAK_MEMORY_METRICS
    )
