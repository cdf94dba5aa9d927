"""Helpers to run test code as a separate Spark application and read its event log metrics."""

import json
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

from tidewatch.session import LOCAL_SPARK_CONF, build_session

LABEL_PROPERTY = "tests.label"


def run_in_subprocess(work: Callable, folder: Path, *arguments):
    """Run ``work(spark, folder, *arguments)`` in a new process and JVM, and return its result."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(_run_with_session, work, folder, *arguments).result()


def get_shuffle_bytes(folder: Path) -> Counter:
    """Sum the shuffle bytes written by the applications logged in ``folder``.

    Totals are grouped by each stage's :data:`LABEL_PROPERTY` local property.
    """
    return _sum_metric_by_label(
        folder, "Shuffle Write Metrics", "Shuffle Bytes Written"
    )


def get_rows_read(folder: Path) -> Counter:
    """Sum the rows read by the applications logged in ``folder``, by :data:`LABEL_PROPERTY`."""
    return _sum_metric_by_label(folder, "Input Metrics", "Records Read")


def _sum_metric_by_label(folder: Path, metric_group: str, metric: str) -> Counter:
    totals = Counter()
    for event_log in (folder / "log").glob("local-*"):
        stage_labels = {}
        for entry in map(json.loads, event_log.read_bytes().splitlines()):
            if entry["Event"] == "SparkListenerStageSubmitted":
                stage_labels[entry["Stage Info"]["Stage ID"]] = entry["Properties"].get(
                    LABEL_PROPERTY
                )
            elif entry["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in entry:
                totals[stage_labels[entry["Stage ID"]]] += entry["Task Metrics"][
                    metric_group
                ][metric]
    return totals


def _run_with_session(work: Callable, folder: Path, *arguments):
    (folder / "log").mkdir(parents=True, exist_ok=True)
    conf = {
        **LOCAL_SPARK_CONF,
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.sql.shuffle.partitions": "2",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder / "log"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    # The application is too short-lived to benefit from the optimizing JIT compiler.
    conf["spark.driver.extraJavaOptions"] += " -XX:TieredStopAtLevel=1"
    with build_session("local[2]", conf) as spark:
        return work(spark, folder, *arguments)
