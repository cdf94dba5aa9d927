"""Queries that check data quality and report on past checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewatch.functions.json import member, with_json_object
from tidewatch.functions.times import MINUTE
from tidewatch.jobs import monitoring as jobs
from tidewatch.jobs.incidents import read_checks
from tidewatch.jobs.ingest import insert_new_events
from tidewatch.jobs.marts import COHORT_DAYS, refresh_marts
from tidewatch.learning.ingest_volume import forecast_ingest_volume
from tidewatch.operators import checks, messages, quality, row_counts, sketches
from tidewatch.operators.events import events_as_of
from tidewatch.plans.frames import empty_frame
from tidewatch.queries.marts import NIGHTLY_RUNS
from tidewatch.sources.inputs import scan_table, stream_table
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming import monitoring as streams
from tidewatch.streaming.periods import start_period_baselines
from tidewatch.streaming.runner import Heartbeat

# All times are in UTC.
ROW_COUNT_RUNS = (
    datetime(2024, 1, 31),
    datetime(2024, 2, 5),
    datetime(2024, 2, 12),
    datetime(2024, 3, 1),
)
FORECAST_START = datetime(2024, 2, 23)


def monitor_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check event table and mart row counts over several runs, using the first as the baseline."""
    warehouse = Warehouse.temporary(spark)
    count_history = row_counts.historical_row_counts(
        _events(spark, data_dir), ROW_COUNT_RUNS
    )
    jobs.grade_row_counts(count_history, warehouse)
    id_cols = ["table_name", "checked_at", "check_type"]
    count_cols = ["baseline_count", "current_count", "change_percent"]
    check_results = warehouse.row_count_checks.read()
    return check_results.select(
        *id_cols, *count_cols, "actual_value", "threshold", "status"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the event table and the three marts after a full refresh."""
    warehouse = Warehouse.temporary(spark, event_history=_events(spark, data_dir))
    refresh_marts(warehouse, ROW_COUNT_RUNS[-1])
    tables = {
        name: table.read() for name, table in warehouse.monitored_tables().items()
    }
    tables["raw_events"] = events_as_of(tables["raw_events"], ROW_COUNT_RUNS[-1])
    return row_counts.table_row_counts(tables, ROW_COUNT_RUNS[-1])


def monitor_written_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check table row counts after each of two nightly loads, and again after truncating a mart."""
    warehouse = Warehouse.temporary(spark)
    events = _events(spark, data_dir)
    for run_at in NIGHTLY_RUNS:
        insert_new_events(events_as_of(events, run_at), warehouse)
        refresh_marts(warehouse, run_at, COHORT_DAYS)
        jobs.monitor_row_counts(warehouse, run_at)
    warehouse.daily_revenue.replace(empty_frame(spark, warehouse.daily_revenue.schema))
    jobs.monitor_row_counts(warehouse, NIGHTLY_RUNS[-1] + MINUTE)
    count_cols = ["baseline_count", "current_count", "change_percent"]
    return warehouse.row_count_checks.read().select(
        "table_name", "checked_at", *count_cols, "status"
    )


def date_folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each date partition's row count, read from file footers, against the previous week."""
    warehouse = Warehouse.temporary(spark)
    insert_new_events(_events(spark, data_dir), warehouse)
    return jobs.check_date_partition_sizes(warehouse)


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each row count against the table's baseline, its first recorded count."""
    check_results = row_counts.row_count_anomalies(
        scan_table(spark, data_dir, "row_counts")
    )
    count_cols = ["current_count", "baseline_count", "change_percent"]
    return check_results.select(
        "table_name", "observed_at", *count_cols, "actual_value", "status"
    )


def rolling_row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each row count against the rolling median of the table's previous seven counts."""
    return row_counts.rolling_row_count_anomalies(
        scan_table(spark, data_dir, "row_counts")
    )


def stream_row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming row count checks and read the published results back from the topic."""
    warehouse = Warehouse.temporary(spark)
    row_count_stream = stream_table(spark, data_dir, "row_counts")
    streams.start_row_count_checks(row_count_stream, warehouse).awaitTermination()
    count_cols = ["current_count", "baseline_count"]
    published = messages.decode_published_checks(warehouse.check_topic.read())
    return with_json_object(published, "details", "details", count_cols).select(
        "table_name",
        col("checked_at").alias("observed_at"),
        *[member("details", name).number("bigint").alias(name) for name in count_cols],
        "actual_value",
        "status",
    )


def stream_weekly_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each streamed row count against the table's first count of the same week."""
    warehouse = Warehouse.temporary(spark)
    row_count_stream = stream_table(spark, data_dir, "row_counts")
    start_period_baselines(row_count_stream, warehouse).awaitTermination()
    result_cols = [
        "current_count",
        "baseline_count",
        "change_percent",
        "actual_value",
        "status",
    ]
    return warehouse.row_count_checks.read().select(
        "table_name", "checked_at", *result_cols
    )


def monitor_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null rates of each hour's ingested events."""
    warehouse = Warehouse.temporary(spark, event_history=_events(spark, data_dir))
    jobs.monitor_null_rates(warehouse, cadence=quality.HOURLY)
    id_cols = ["checked_at", "column_name", "check_id", "table_name", "check_type"]
    result_cols = ["total_rows", "null_rows", "actual_value", "threshold", "status"]
    return warehouse.null_rate_checks.read().select(*id_cols, *result_cols)


def stream_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the event stream's null rates over a one-hour window sliding every two minutes."""
    warehouse = Warehouse.temporary(spark)
    Heartbeat(warehouse.stream_folder(streams.NULL_RATES)).close()
    events = stream_table(spark, data_dir, "raw_events")
    streams.start_null_rate_checks(events, warehouse).awaitTermination()
    result_cols = ["total_rows", "null_rows", "actual_value", "status"]
    return warehouse.null_rate_checks.read().select(
        "checked_at", "column_name", *result_cols
    )


def monitor_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each unexpected schema version in each hour's ingested events."""
    warehouse = Warehouse.temporary(spark, event_history=_events(spark, data_dir))
    jobs.monitor_schema_drift(warehouse, cadence=quality.HOURLY)
    id_cols = [
        "checked_at",
        "unexpected_schema_version",
        "check_id",
        "table_name",
        "check_type",
    ]
    return warehouse.schema_drift_checks.read().select(
        *id_cols, "occurrence_count", "status"
    )


def stream_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unexpected schema versions over a one-hour window sliding every five minutes."""
    warehouse = Warehouse.temporary(spark)
    Heartbeat(warehouse.stream_folder(streams.SCHEMA_DRIFT)).close()
    events = stream_table(spark, data_dir, "raw_events")
    streams.start_schema_drift_checks(events, warehouse).awaitTermination()
    warnings = warehouse.schema_drift_checks.read()
    return warnings.select(
        "checked_at", "unexpected_schema_version", "occurrence_count", "status"
    )


def property_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the properties observed for each event type and schema version."""
    return quality.property_drift(_events(spark, data_dir))


def missing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive hours in which no events of a given type arrived."""
    return quality.missing_partitions(_events(spark, data_dir))


def value_distribution_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each day's order amount distribution relative to the previous week."""
    return quality.value_distribution_checks(_events(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag quantiles per date and event type."""
    return sketches.approx_ingest_lag(_events(spark, data_dir))


def approx_hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users with more than roughly 1% of a day's ingested events."""
    return sketches.approx_hot_users(_events(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate daily profile of the event table's string columns."""
    return sketches.approx_column_profile(_events(spark, data_dir))


def learn_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a week of hourly ingestion volume with a forecast based on earlier weeks."""
    return forecast_ingest_volume(_events(spark, data_dir), FORECAST_START)


def decode_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid check messages into typed rows."""
    check_messages = scan_table(spark, data_dir, "check_messages")
    return read_checks(check_messages, Warehouse.temporary(spark)).select(
        "msg_offset", *messages.CHECK_FORMAT
    )


def publish_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logged checks that did not pass and return each message with its decoded fields."""
    warehouse = Warehouse.temporary(spark)
    jobs.publish_checks(scan_table(spark, data_dir, "check_log"), warehouse)
    check_cols = [
        "table_name",
        "check_type",
        "status",
        "checked_at",
        "threshold",
        "actual_value",
    ]
    published = messages.decode_published_checks(warehouse.check_topic.read())
    return published.selectExpr(
        "producer_seq AS check_seq", "msg_key", "payload", *check_cols
    )


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive check failures into episodes, each with its time to recovery."""
    return checks.failure_episodes(scan_table(spark, data_dir, "check_log"))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pass rates and the latest status per table and check type, per table, and overall."""
    return checks.quality_scorecard(scan_table(spark, data_dir, "check_log"))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "raw_events")
