"""Streaming queries whose keyed state is scoped to a period and managed by Spark's state store.

A period is a fixed UTC window aligned to the epoch. Rows are pre-aggregated in each task before
they reach the state store, which limits the load from hot keys. The state for a micro-batch's keys
is emitted alongside its rows, and the two are joined with the same skew-safe plans as the batch
jobs. Spark evicts the state once its period expires, even after a restart in another process, so
the library deletes nothing itself.
"""

import logging
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewatch.analysis.analyzers import RULE_ANALYZER, Analyzer
from tidewatch.functions.json import json_object
from tidewatch.functions.times import DAY, HOUR, MILLISECOND, period_index, period_start
from tidewatch.jobs.incidents import open_incidents, read_checks, upsert_incidents
from tidewatch.jobs.monitoring import record_checks
from tidewatch.operators import correlation
from tidewatch.operators.correlation import FAILURES_PER_INCIDENT
from tidewatch.operators.messages import decode_checks, parse_events
from tidewatch.operators.row_counts import row_count_anomalies
from tidewatch.plans.scratch import materialize
from tidewatch.plans.skew import salted_join
from tidewatch.schemas import FAILED, GROUPED_CHECK
from tidewatch.sources.folders import Folder
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming import waiting_failures
from tidewatch.streaming.runner import format_interval, start_foreach_batch

WEEK = 7 * DAY

log = logging.getLogger(__name__)


def start_period_dedup(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    period: timedelta = DAY,
    lateness: timedelta = HOUR,
) -> StreamingQuery:
    """Deduplicate messages by key and period, and write them to ``first_messages``.

    Messages after the first valid one for their key and period are dropped. A message that arrives
    more than ``lateness`` after the end of its period may not be deduplicated.
    """
    first_valid_offset = expr(
        "min(IF(error_message IS NULL, msg_offset, NULL)) AS first_valid_offset"
    )
    keyed_events = parse_events(messages.where("msg_key IS NOT NULL"))
    first_offsets = _aggregate_by_period(
        keyed_events, "msg_key", "arrived_at", first_valid_offset, period, lateness
    )

    def process_batch(batch_df: DataFrame, state_df: DataFrame) -> None:
        batch_df = batch_df.withColumn("period", period_index("arrived_at", period))
        joined = salted_join(
            batch_df, state_df, ["msg_key", "period"], "left", by=["msg_offset"]
        )
        deduplicated = joined.where(
            "first_valid_offset IS NULL OR msg_offset <= first_valid_offset"
        )
        warehouse.first_messages.insert_new(deduplicated)

    return _start_batches_with_state(
        messages,
        first_offsets,
        process_batch,
        warehouse.stream_folder("period_dedup"),
        every,
    )


def start_period_baselines(
    readings: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    period: timedelta = WEEK,
    lateness: timedelta = DAY,
) -> StreamingQuery:
    """Compare readings with their table's first reading of the period and publish any anomalies.

    The baseline resets every period, so steady table growth does not eventually fail the check. A
    reading that arrives after its baseline has expired is written to ``late_readings``, and a
    warning is logged.
    """
    first_reading = expr(
        "min(struct(observed_at AS baseline_at, row_count AS baseline_count)) AS first"
    )
    baselines = _aggregate_by_period(
        readings, "table_name", "observed_at", first_reading, period, lateness
    )

    def process_batch(batch_df: DataFrame, state_df: DataFrame) -> None:
        batch_df = batch_df.withColumn("period", period_index("observed_at", period))
        state_df = state_df.select("table_name", "period", "first.*")
        record_checks(
            row_count_anomalies(batch_df, state_df),
            warehouse.row_count_checks,
            warehouse,
        )
        late_readings = salted_join(
            batch_df, state_df, ["table_name", "period"], "left_anti"
        ).distinct()
        if late_count := warehouse.late_readings.insert_new(late_readings):
            log.warning("%d readings came too late for their baselines", late_count)

    folder = warehouse.stream_folder("period_baselines")
    return _start_batches_with_state(readings, baselines, process_batch, folder, every)


def start_period_incidents(
    check_messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    period: timedelta = DAY,
    analyzer: Analyzer = RULE_ANALYZER,
) -> StreamingQuery:
    """Open and upsert an incident for every three failures per table, check type and period.

    Grouping by period stops sporadic failures from accumulating into an incident. Leftover failures
    stay pending until a failure arrives two periods later, when an event-time timeout moves them to
    ``lapsed_failures``. Failures that arrive after that are grouped only within their micro-batch.
    """

    def process_batch(batch_df: DataFrame, state_df: DataFrame) -> None:
        key_columns = waiting_failures.KEY_COLUMNS
        parsed_checks = transform(
            "waiting", lambda check: from_json(check, GROUPED_CHECK)
        )
        pending = state_df.select(
            *key_columns,
            "has_lapsed",
            lit(FAILED).alias("status"),
            inline(parsed_checks),
        )
        unexpired = pending.where("NOT has_lapsed").drop("has_lapsed")
        batch_df = batch_df.withColumn("period", period_index("arrived_at", period))
        failures = unexpired.unionByName(
            read_checks(batch_df, warehouse).select(*unexpired.columns)
        )
        groups = materialize(
            correlation.correlate_failures(failures, within=["period"])
        )
        incidents = open_incidents(
            correlation.filter_complete_groups(groups), warehouse, analyzer
        )
        upsert_incidents(incidents, warehouse)

        late_failures = groups.join(
            state_df.where("NOT has_lapsed"), key_columns, "left_anti"
        )
        late_failures = late_failures.where("NOT complete").select(
            *key_columns, inline("checks")
        )
        expired = (
            pending.where("has_lapsed")
            .select(*late_failures.columns)
            .unionByName(late_failures)
        )
        warehouse.lapsed_failures.insert_new(expired)

    folder = warehouse.stream_folder("period_incidents")
    return _start_batches_with_state(
        check_messages,
        _track_pending_failures(check_messages, period),
        process_batch,
        folder,
        every,
    )


def _start_batches_with_state(
    stream_df: DataFrame,
    state_df: DataFrame,
    process_batch: Callable[[DataFrame, DataFrame], None],
    folder: Folder,
    every: timedelta | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's input rows and stateful query output."""

    def split_and_process(batch_df: DataFrame, _: int) -> None:
        # Evaluating the batch commits the state store, so materialize it to evaluate it only once.
        materialized = materialize(batch_df)
        process_batch(
            *(
                materialized.where(isnotnull(name)).select(f"{name}.*")
                for name in materialized.columns
            )
        )

    combined = stream_df.select(struct("*").alias("row")).unionByName(
        state_df.select(struct("*").alias("state")), allowMissingColumns=True
    )
    return start_foreach_batch(
        combined, split_and_process, folder, every, output_mode="update"
    )


def _aggregate_by_period(
    df: DataFrame,
    key_column: str,
    time_column: str,
    aggregate: Column,
    period: timedelta,
    lateness: timedelta,
) -> DataFrame:
    """Compute a running aggregate per key and ``period``, with state evicted by the watermark."""
    return (
        df.withWatermark(time_column, format_interval(lateness))
        .groupBy(key_column, window(time_column, format_interval(period)))
        .agg(aggregate)
        .withColumn("period", period_index("window.start", period))
        .drop("window")
    )


def _track_pending_failures(check_messages: DataFrame, period: timedelta) -> DataFrame:
    """Emit the previously pending failures for each key that is in the batch or has timed out."""
    checks = decode_checks(check_messages).withColumn("check_seq", col("msg_offset"))
    failures = correlation.filter_failed_checks(checks).select(
        "table_name",
        "check_type",
        period_index("arrived_at", period).alias("period"),
        col("check_seq").alias("seq"),
        json_object({name: col(name) for name in GROUPED_CHECK.names}).alias("check"),
    )
    summarize = partial(waiting_failures.summarize, FAILURES_PER_INCIDENT)
    update_state = partial(
        waiting_failures.advance, FAILURES_PER_INCIDENT, period // MILLISECOND
    )
    schemas = waiting_failures.OUTPUT_SCHEMA, waiting_failures.STATE_SCHEMA
    # Use the period start as the event time so that all rows for a key become late together.
    return (
        failures.mapInPandas(summarize, waiting_failures.SUMMARY_SCHEMA)
        .withColumn("started_at", period_start(col("period"), period))
        .withWatermark("started_at", format_interval(1.5 * period))
        .groupBy(*waiting_failures.KEY_COLUMNS)
        .applyInPandasWithState(
            update_state, *schemas, "update", GroupStateTimeout.EventTimeTimeout
        )
    )
