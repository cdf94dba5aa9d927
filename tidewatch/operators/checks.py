"""Evaluate measurements against thresholds and report on data quality check history."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    grouping_id,
    isnan,
    lit,
    struct,
    unix_micros,
    when,
)

from tidewatch.functions.json import json_object
from tidewatch.functions.text import stable_id
from tidewatch.functions.times import seconds_between
from tidewatch.plans.frames import first_per_key
from tidewatch.plans.ordering import runs
from tidewatch.plans.scratch import materialize
from tidewatch.schemas import FAILED, PASSED, WARNING

MONITOR_KEY = ["table_name", "check_type"]


@dataclass(frozen=True)
class Thresholds:
    """Check thresholds: a measurement warns above ``warn`` and fails above ``fail``."""

    warn: float
    fail: float

    def grade(self, value: Column) -> Column:
        """Return a measurement's status. NaN passes, although Spark sorts it above every number."""
        return (
            when(isnan(value), PASSED)
            .when(value > self.fail, FAILED)
            .when(value > self.warn, WARNING)
            .otherwise(PASSED)
        )


def with_check_status(measurements: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the ``status`` of each ``actual_value`` and the failure ``threshold``."""
    return measurements.withColumns(
        {
            "threshold": lit(float(thresholds.fail)),
            "status": thresholds.grade(col("actual_value")),
        }
    )


def build_check_records(
    results: DataFrame,
    check_type: str,
    subject: str,
    details: Mapping[str, str],
    position: Column | int = 0,
) -> DataFrame:
    """Build check records from evaluated measurements.

    ``subject`` is the column that distinguishes checks with the same table, type and timestamp,
    and ``position`` orders them. ``details`` maps keys of the details JSON to source columns.
    """
    checked_at_micros = unix_micros("checked_at")
    return results.withColumns(
        {
            "check_seq": checked_at_micros + position,
            "check_id": stable_id(
                col("table_name"), lit(check_type), checked_at_micros, col(subject)
            ),
            "check_type": lit(check_type),
            "details": json_object(
                {name: col(column) for name, column in details.items()}
            ),
        }
    )


def failure_episodes(checks: DataFrame) -> DataFrame:
    """Return each run of consecutive failures per table and check type, with its recovery time."""
    order_by = ["checked_at", "check_seq"]
    history = _deduplicate_checks(checks, [*MONITOR_KEY, "checked_at", "status"])
    history = history.select(
        *MONITOR_KEY, *order_by, (col("status") == FAILED).alias("failing")
    )
    status_runs = runs(
        materialize(history), MONITOR_KEY, order_by, ["failing"], "checked_at"
    )
    return status_runs.where("failing").select(
        *MONITOR_KEY,
        # Failing and healthy runs alternate, so every second run is an episode.
        expr("(run_no + 1) div 2").alias("episode_no"),
        col("first_time").alias("started_at"),
        col("last_time").alias("last_failed_at"),
        col("row_count").alias("failures"),
        col("next_time").alias("recovered_at"),
        seconds_between("first_time", "next_time").alias("seconds_to_recover"),
    )


def quality_scorecard(checks: DataFrame) -> DataFrame:
    """Roll up status counts and the latest status per table and check type, per table and overall."""
    statuses = {"passed": PASSED, "warned": WARNING, "failed": FAILED}
    per_monitor = (
        _deduplicate_checks(checks, [*MONITOR_KEY, "checked_at", "status"])
        .groupBy(*MONITOR_KEY)
        .agg(
            count("*").alias("checks"),
            *[
                count_if(col("status") == value).alias(name)
                for name, value in statuses.items()
            ],
            F.max(struct("checked_at", "check_seq", "status")).alias("latest"),
        )
    )
    level = when(grouping_id() == 0, "check").when(grouping_id() == 1, "table")
    return (
        per_monitor.rollup(*MONITOR_KEY)
        .agg(
            level.otherwise("all").alias("level"),
            *[F.sum(name).alias(name) for name in ["checks", *statuses]],
            F.max("latest").alias("latest"),
        )
        .selectExpr(
            "level",
            *MONITOR_KEY,
            "checks",
            *statuses,
            "passed / checks AS pass_rate",
            "latest.checked_at AS last_checked_at",
            "latest.status AS last_status",
        )
    )


def _deduplicate_checks(checks: DataFrame, columns: Sequence[str]) -> DataFrame:
    projected = checks.select("check_id", "check_seq", *columns)
    return first_per_key(projected, ["check_id"], ["check_seq"])
