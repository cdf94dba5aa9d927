"""Jobs that run data quality checks, record every result and publish warnings and failures."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_date

from tidewatch.functions.times import DAY, instant, period_start, utc_date
from tidewatch.operators import quality, row_counts
from tidewatch.operators.events import events_as_of, filter_recent_events
from tidewatch.operators.messages import encode_checks
from tidewatch.operators.quality import CheckSchedule
from tidewatch.plans.concurrency import run_concurrently
from tidewatch.plans.scratch import cached, materialize_and_count, scratch_scope
from tidewatch.sources.footers import FooterRowCounter
from tidewatch.sources.tables import AppendTable, UpsertTable
from tidewatch.sources.warehouse import Warehouse

# Checks with the same table, type and time are numbered consecutively from that time, so the
# step leaves a gap for their sequence numbers.
_REVISION_STEP = 1000

log = logging.getLogger(__name__)


def monitor_row_counts(
    warehouse: Warehouse,
    run_at: datetime,
    tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Check the row counts of the given tables, by default the event table and the marts.

    Row counts for the default tables are read from their file footers.
    """
    if tables:
        readings = row_counts.table_row_counts(tables, run_at)
    else:
        counts = FooterRowCounter(warehouse.spark).table_counts(
            warehouse.monitored_tables()
        )
        readings = counts.withColumn("observed_at", instant(run_at))
    grade_row_counts(readings, warehouse)


def check_date_partition_sizes(warehouse: Warehouse) -> DataFrame:
    """Compare each date partition's row count with earlier dates, reading only file footers.

    This detects a lost or double-loaded partition, which the table's total row count would hide.
    """
    counts = FooterRowCounter(warehouse.spark).partition_counts(
        warehouse.events, "event_date"
    )
    readings = counts.where("event_date IS NOT NULL").select(
        lit("raw_events").alias("table_name"),
        period_start(unix_date("event_date"), DAY).alias("observed_at"),
        "row_count",
    )
    checks = row_counts.rolling_row_count_anomalies(readings)
    result_columns = ["current_count", "baseline_count", "change_percent", "status"]
    return checks.select(utc_date("observed_at").alias("event_date"), *result_columns)


@scratch_scope()
def grade_row_counts(readings: DataFrame, warehouse: Warehouse) -> None:
    """Check row counts against stored baselines. A table's first reading becomes its baseline."""
    with cached(readings):
        warehouse.baselines.insert_new(row_counts.get_initial_baselines(readings))
        checks = row_counts.row_count_anomalies(readings, warehouse.baselines.read())
        record_checks(checks, warehouse.row_count_checks, warehouse)


def monitor_null_rates(
    warehouse: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
    cadence: CheckSchedule = quality.NULL_RATE_SCHEDULE,
) -> None:
    """Check null rates at each scheduled time from ``start`` to ``end``, inclusive.

    Either bound may be omitted. If they are equal, only that time is checked, even if it is off
    schedule. Rerunning a check after more events arrive updates the stored result.
    """
    checks = _run_checks_between(quality.null_rates, warehouse, start, end, cadence)
    revise_checks(checks, warehouse.null_rate_checks, warehouse)


def monitor_schema_drift(
    warehouse: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
    cadence: CheckSchedule = quality.SCHEMA_DRIFT_SCHEDULE,
) -> None:
    """Check for unexpected schema versions, scheduled as in :func:`monitor_null_rates`."""
    checks = _run_checks_between(quality.schema_drift, warehouse, start, end, cadence)
    revise_checks(checks, warehouse.schema_drift_checks, warehouse)


def record_checks(checks: DataFrame, table: AppendTable, warehouse: Warehouse) -> None:
    """Insert checks whose ID determines their result, and publish each warning or failure once."""
    with cached(checks):
        check_count, min_seq = checks.agg(count("*"), F.min("check_seq")).first()
        if check_count:
            inserted_count, _ = run_concurrently(
                warehouse.spark,
                lambda: table.insert_new(checks, min_seq),
                lambda: publish_checks(checks, warehouse),
            )
            log.info("Recorded %d new checks in %s", inserted_count, table.folder.path)


@scratch_scope()
def revise_checks(checks: DataFrame, table: UpsertTable, warehouse: Warehouse) -> None:
    """Upsert the latest result of each check, and publish it if it is a new warning or failure.

    A status change increases the stored ``check_seq``, so its message is treated as new. This
    keeps the topic in sync with the table, and a rerun publishes no duplicates.
    """
    existing = table.matching(checks).selectExpr(
        "check_id", "status was", "check_seq last_seq"
    )
    check_seq_sql = (
        f"coalesce(last_seq + IF(status = was, 0, {_REVISION_STEP}), check_seq)"
    )
    revised = checks.join(existing, "check_id", "left").withColumn(
        "check_seq", expr(check_seq_sql)
    )
    revised, check_count = materialize_and_count(revised)
    if check_count:
        table.upsert(revised)
        publish_checks(revised, warehouse)
        log.info("Recorded %d checks in %s", check_count, table.folder.path)


def publish_checks(checks: DataFrame, warehouse: Warehouse) -> None:
    """Publish the checks that did not pass to the check topic, ordered by ``check_seq``."""
    warehouse.check_topic.publish(encode_checks(checks))


def _run_checks_between(
    check_fn: Callable[[DataFrame, CheckSchedule | Column], DataFrame],
    warehouse: Warehouse,
    start: datetime | None,
    end: datetime | None,
    cadence: CheckSchedule,
) -> DataFrame:
    events = warehouse.events.read()
    if start and start == end:
        return check_fn(
            filter_recent_events(events, start, cadence.span), instant(start)
        )
    in_range = lit(True)
    if start:
        events = events.where(col("ingested_at") > instant(start - cadence.span))
        in_range &= col("checked_at") >= instant(start)
    if end:
        events = events_as_of(events, end)
        in_range &= col("checked_at") <= instant(end)
    return check_fn(events, cadence).where(in_range)
