"""Streaming data quality checks that publish warnings and failures."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.text import stable_id
from tidewatch.functions.times import floor_div, micros
from tidewatch.jobs.monitoring import grade_row_counts, revise_checks
from tidewatch.operators import quality
from tidewatch.operators.quality import CheckSchedule, CountingCheck
from tidewatch.sources.tables import AppendTable, UpsertTable
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming.runner import Heartbeat, start_foreach_batch, get_time_range

NULL_RATES = "null_rates"
SCHEMA_DRIFT = "schema_drift"
_PANES_PER_FOLDER = 4096


def start_row_count_checks(
    readings: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Check row counts against each table's first reading. Readings must arrive in time order."""
    folder = warehouse.stream_folder("row_counts")
    return start_foreach_batch(
        readings, lambda batch, _: grade_row_counts(batch, warehouse), folder, every
    )


def start_null_rate_checks(
    events: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    cadence: CheckSchedule = quality.NULL_RATE_SCHEDULE,
) -> StreamingQuery:
    """Check null rates over sliding ingestion-time windows as each window closes."""
    check = quality.null_rate_check()
    table = warehouse.null_rate_checks
    return _start_windowed_check(
        NULL_RATES, check, table, events, warehouse, every, cadence
    )


def start_schema_drift_checks(
    events: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    cadence: CheckSchedule = quality.SCHEMA_DRIFT_SCHEDULE,
) -> StreamingQuery:
    """Warn about unexpected schema versions over sliding ingestion-time windows."""
    check = quality.schema_drift_check()
    table = warehouse.schema_drift_checks
    return _start_windowed_check(
        SCHEMA_DRIFT, check, table, events, warehouse, every, cadence
    )


def _start_windowed_check(
    name: str,
    check: CountingCheck,
    table: UpsertTable,
    events: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None,
    cadence: CheckSchedule,
) -> StreamingQuery:
    """Store each batch's counts per pane, and evaluate the windows it closes or updates.

    State does not grow with event volume and is never evicted, so late rows are never dropped.
    Counts are append-only and partitioned by time, so a batch reads only recent partitions.
    """
    folder = warehouse.stream_folder(name)
    heartbeat = Heartbeat(folder)
    slide_micros = micros(cadence.every)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if (time_range := get_time_range(batch, "ingested_at")) is None:
            return
        prev_watermark, watermark = (
            ts - micros(cadence.lateness)
            for ts in heartbeat.read(batch_id, time_range[1])
        )
        counts = check.panes(batch.where("NOT is_tick"), cadence)
        counts = counts.withColumn("batch", lit(batch_id).cast("long"))
        counts = counts.withColumn(
            "id", stable_id(*map(col, ["batch", "pane", *check.keys]))
        )
        counts = counts.withColumn("span", floor_div(col("pane"), _PANES_PER_FOLDER))
        panes = AppendTable(
            folder.child("pane_counts"),
            counts.schema,
            ["id"],
            partition_by=["span"],
            rising="span",
        )
        panes.insert_new(counts)

        cutoff_pane = min(prev_watermark, time_range[0]) // slide_micros - cadence.panes
        recent = panes.read().where(
            f"span >= {cutoff_pane // _PANES_PER_FOLDER} AND pane > {cutoff_pane}"
        )
        windows = check.windows(
            recent, cadence, expr(f"max(batch) = {batch_id} AS is_touched")
        )
        window_end = unix_micros("checked_at")
        due_windows = windows.where(
            (window_end <= watermark)
            & (col("is_touched") | (window_end > prev_watermark))
        )
        revise_checks(check.grade(due_windows), table, warehouse)

    return start_foreach_batch(heartbeat.join(events), process_batch, folder, every)
