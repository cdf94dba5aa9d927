"""Test data quality checks at their threshold boundaries and the results monitors publish."""

import json

import pytest

from tests.rows import at, event, frame, values
from tidewatch.functions.times import MINUTE, instant
from tidewatch.jobs import monitoring
from tidewatch.jobs.incidents import resolve_incidents
from tidewatch.jobs.ingest import ingest_events, insert_new_events
from tidewatch.operators.quality import CheckSchedule, null_rates
from tidewatch.operators.row_counts import row_count_anomalies
from tidewatch.schemas import EVENTS, MESSAGES, RESOLUTION_REQUESTS, ROW_COUNTS
from tidewatch.sources.warehouse import Warehouse


def read_published_payloads(warehouse):
    messages = values(warehouse.check_topic.read(), "msg_offset", "msg_key", "payload")
    assert all(key == json.loads(payload)["check_id"] for _, key, payload in messages)
    return [json.loads(payload) for _, _, payload in messages]


def test_row_count_thresholds(spark):
    row_counts = {"a": [100, 125, 126, 150, 151, 49], "b": [0, 0, 1]}
    snapshots = [
        (name, n, at(days=i))
        for name in row_counts
        for i, n in enumerate(row_counts[name])
    ]
    checks_df = row_count_anomalies(frame(spark, snapshots, ROW_COUNTS))
    statuses = [
        row[2] for row in values(checks_df, "table_name", "checked_at", "status")
    ]
    assert statuses == [
        "PASSED",
        "WARNING",
        "WARNING",
        "FAILED",
        "FAILED",
        "PASSED",
        "FAILED",
    ]


@pytest.mark.parametrize(
    ("nulls", "status"), [(5, "PASSED"), (10, "WARNING"), (11, "FAILED")]
)
def test_null_rate_thresholds(spark, nulls, status):
    events_df = frame(
        spark, [event(user_id=None if n < nulls else "") for n in range(100)], EVENTS
    )
    assert values(null_rates(events_df, instant(at()), ["user_id"]), "status") == [
        status
    ]


def test_schedule_rejects_interval_that_does_not_divide_window():
    with pytest.raises(ValueError):
        CheckSchedule(7 * MINUTE)


def test_check_covers_trailing_hour_and_is_published_once(spark, warehouse):
    now = at(hours=1, seconds=7)
    ingest_times = [at(seconds=7), now, at(hours=2)]
    events = [
        event(user_id=None, schema_version=None, ingested_at=time)
        for time in ingest_times
    ]
    insert_new_events(frame(spark, events, EVENTS), warehouse)
    for time in (now, now, at(days=9)):
        monitoring.monitor_null_rates(warehouse, time, time)
    monitoring.monitor_schema_drift(warehouse, now, now)
    assert [
        (check["details"], check["threshold"])
        for check in read_published_payloads(warehouse)
    ] == [
        ({"column_name": "user_id", "null_rate_percent": 100}, 10),
        ({"unexpected_schema_version": None, "occurrence_count": 1}, None),
    ]


def test_time_range_is_checked_at_scheduled_intervals(spark, warehouse):
    insert_new_events(frame(spark, [event(schema_version="2.0")], EVENTS), warehouse)
    monitoring.monitor_schema_drift(warehouse, at(minutes=44), at(minutes=50))
    check_times = values(warehouse.schema_drift_checks.read(), "checked_at")
    assert check_times == [at(minutes=45), at(minutes=50)]


def test_baselines_persist_across_runs(spark, warehouse):
    for day in (0, 1):
        insert_new_events(frame(spark, [event()], EVENTS), warehouse)
        monitoring.monitor_row_counts(
            Warehouse(spark, warehouse.root.path), at(days=day)
        )
    [check] = read_published_payloads(warehouse)
    assert (check["table_name"], check["status"]) == ("raw_events", "FAILED")
    assert check["details"] == {
        "baseline_count": 1,
        "current_count": 2,
        "change_percent": 100,
    }


def test_check_is_republished_when_late_events_change_status(spark, warehouse):
    for users in (["ann"] * 9 + [None], [None], [None]):
        insert_new_events(
            frame(spark, [event(user_id=user) for user in users], EVENTS), warehouse
        )
        monitoring.monitor_null_rates(warehouse, at(), at())
    checks_df = warehouse.null_rate_checks.read().where("column_name = 'user_id'")
    assert values(checks_df, "status", "null_rows") == [("FAILED", 3)]
    assert [check["status"] for check in read_published_payloads(warehouse)] == [
        "WARNING",
        "FAILED",
    ]
