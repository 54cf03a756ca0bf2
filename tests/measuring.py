"""Collect aggregate execution metrics from the Spark event log."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class QueryMetrics:
    """Metrics summed over all queries. `scans` counts the scans of each source table in their physical plans.

    `most_rows_fetched` is the maximum number of shuffle records read by a single task, not a total.
    """

    jobs: int = 0
    shuffles: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    bytes_collected: int = 0
    most_rows_fetched: int = 0
    broadcasts: int = 0
    scans: Counter = field(default_factory=Counter)


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[QueryMetrics]:
    """Log Spark events under `folder` while the block runs. The yielded metrics are populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = QueryMetrics()
    (log_dir := folder / "events").mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    for event in map(json.loads, (log_dir / "log").read_text().splitlines()):
        event_type = event["Event"].rpartition("SparkListener")[2]
        metrics.jobs += event_type == "JobStart"
        if event_type == "SQLExecutionStart":
            metrics.scans.update(
                re.findall(
                    r"Location: .*/(\w+)\.parquet", event["physicalPlanDescription"]
                )
            )
        elif event_type == "TaskEnd" and (task_metrics := event.get("Task Metrics")):
            metrics.bytes_collected += task_metrics["Result Size"]
            metrics.most_rows_fetched = max(
                metrics.most_rows_fetched,
                task_metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
        elif event_type == "JobStart":
            metrics.broadcasts += "broadcast exchange" in event["Properties"].get(
                "spark.job.tags", ""
            )
        elif event_type == "StageCompleted":
            stage_metrics = {
                accumulator["Name"]: accumulator["Value"]
                for accumulator in event["Stage Info"]["Accumulables"]
            }
            rows_shuffled = stage_metrics.get(
                "internal.metrics.shuffle.write.recordsWritten", 0
            )
            metrics.shuffles += rows_shuffled > 0
            metrics.rows_shuffled += rows_shuffled
            metrics.rows_written += stage_metrics.get(
                "internal.metrics.output.recordsWritten", 0
            )
