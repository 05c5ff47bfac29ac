"""Collect per-task memory, shuffle and I/O metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    peak_memory: int
    rows_received: int
    rows_sent: int
    bytes_sent: int
    rows_written: int
    rows_read: int


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Record metrics for tasks run inside the block. The yielded list is populated on exit."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    tasks = []
    try:
        yield tasks
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_text().splitlines())
    tasks += [
        _parse_task_metrics(event["Task Metrics"])
        for event in events
        if "Task Metrics" in event
    ]


def _parse_task_metrics(metrics: dict) -> Task:
    shuffle_write = metrics["Shuffle Write Metrics"]
    return Task(
        metrics["Peak Execution Memory"],
        metrics["Shuffle Read Metrics"]["Total Records Read"],
        shuffle_write["Shuffle Records Written"],
        shuffle_write["Shuffle Bytes Written"],
        metrics["Output Metrics"]["Records Written"],
        metrics["Input Metrics"]["Records Read"],
    )
