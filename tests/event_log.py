"""Helpers for capturing a Spark event log and aggregating metrics across its jobs."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def logging_events(spark: SparkSession, folder: Path) -> Iterator[Path]:
    """Enable event logging within a ``with`` block, so that other tests can run without it."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield folder / "events"
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


def rows_scanned(log_path: Path, column: str) -> int:
    """Return the total output row count of the file scans that read ``column``."""
    return _sum_output_rows(
        log_path, lambda node: f"{column}:" in node["metadata"].get("ReadSchema", "")
    )


def rows_joined(log_path: Path) -> int:
    """Return the total output row count of all joins."""
    return _sum_output_rows(log_path, lambda node: "Join" in node["nodeName"])


def rows_shuffled(log_path: Path) -> int:
    """Return the number of shuffle records written by all tasks."""
    task_metrics = (
        event["Task Metrics"]
        for event in _read_events(log_path)
        if "Task Metrics" in event
    )
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def bytes_moved(log_path: Path) -> int:
    """Return the total bytes shuffled, spilled to disk or written to files by all tasks."""
    task_metrics = (
        event["Task Metrics"]
        for event in _read_events(log_path)
        if "Task Metrics" in event
    )
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + task["Disk Bytes Spilled"]
        + task["Output Metrics"]["Bytes Written"]
        for task in task_metrics
    )


def max_rows_written_per_task(log_path: Path) -> int:
    """Return the maximum number of rows written to files by a single task."""
    task_metrics = (
        event["Task Metrics"]
        for event in _read_events(log_path)
        if "Task Metrics" in event
    )
    return max(task["Output Metrics"]["Records Written"] for task in task_metrics)


def _sum_output_rows(log_path: Path, predicate: Callable[[dict], bool]) -> int:
    def iter_accumulator_ids(node: dict) -> Iterator[int]:
        if predicate(node):
            row_metrics = (
                metric
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            )
            yield from (metric["accumulatorId"] for metric in row_metrics)
        for child in node["children"]:
            yield from iter_accumulator_ids(child)

    events = _read_events(log_path)
    plans = (event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event)
    accumulator_ids = {
        acc_id for plan in plans for acc_id in iter_accumulator_ids(plan)
    }
    tasks = (
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    )
    updates = (update for task in tasks for update in task["Accumulables"])
    return sum(
        int(update["Update"]) for update in updates if update["ID"] in accumulator_ids
    )


def _read_events(log_path: Path) -> list[dict]:
    return list(map(json.loads, log_path.read_bytes().splitlines()))
