"""Test raising incidents from failed checks, then storing, resolving and republishing them."""

import json

from tests.odd_data import EdgeCaseDataGenerator
from tests.rows import at, check, frame, message, records, values
from tidewatch import schemas
from tidewatch.jobs import incidents as jobs
from tidewatch.operators.correlation import correlate_failures
from tidewatch.operators.incident_store import similar_incidents
from tidewatch.sources.warehouse import Warehouse


def failure(offset):
    return message(
        offset, {"table_name": "orders", "check_type": "NULL_RATE", "status": "FAILED"}
    )


def test_critical_severity_requires_value_above_fifty(spark):
    actual_values = [
        11,
        20,
        50,
        11,
        20,
        50.01,
        None,
        float("nan"),
        None,
        0,
        0,
        float("inf"),
        99,
    ]
    checks = [check(n, actual_value=value) for n, value in enumerate(actual_values)]
    groups_df = correlate_failures(frame(spark, checks, schemas.CHECKS))
    severities = [severity for _, severity in values(groups_df, "group_no", "severity")]
    assert severities == ["HIGH", "CRITICAL", "HIGH", "CRITICAL", None]


def test_reprocessing_appended_log_raises_each_incident_once(
    spark, warehouse, at_any_size
):
    # The first payload is deliberately corrupted.
    messages = [message(0, "{broken"), *map(failure, range(1, 8))]
    for length in (5, 8):
        jobs.raise_incidents(
            frame(spark, messages[:length], schemas.MESSAGES), warehouse
        )
    assert values(warehouse.raised_incidents.read(), "last_seq") == [3, 6]
    assert values(warehouse.dropped_checks.read(), "payload") == ["{broken"]
    first, second = map(json.loads, values(warehouse.incident_topic.read(), "payload"))
    assert first["incident_id"] != second["incident_id"]
    assert first["root_cause_explanation"] == (
        "Root cause analysis indicates elevated null rate violations in table 'orders'. This "
        "typically indicates schema validation failures or data transformation errors."
    )
    assert first["metadata"] == {
        "check_count": 3,
        "first_check_time": None,
        "last_check_time": None,
        "ai_provider": "rules",
    }


def test_only_new_message_reopens_incident_preserving_notes_and_detected_at(
    spark, warehouse, at_any_size
):
    def store_message(offset):
        payload = {
            "incident_id": "i",
            "status": "OPEN",
            "detected_at": at(days=offset).isoformat(),
        }
        jobs.store_incidents(
            frame(spark, [message(offset, payload)], schemas.MESSAGES), warehouse
        )

    def read_state():
        columns = [
            "status",
            "detected_at",
            "resolved_at",
            "resolution_notes",
            "updated_at",
        ]
        return values(warehouse.incidents.read(), *columns)

    store_message(1)
    requests = [("i", None, at(days=5)), ("unknown", "x", at(days=5))]
    jobs.resolve_incidents(
        frame(spark, requests, schemas.RESOLUTION_REQUESTS), warehouse
    )
    store_message(1)
    assert read_state() == [("RESOLVED", at(days=1), at(days=5), "", at(seconds=1))]
    store_message(2)
    store_message(1)
    assert read_state() == [("OPEN", at(days=1), None, "", at(seconds=2))]


def test_published_incidents_rebuild_table_in_another_warehouse(
    spark, tmp_path, warehouse
):
    incidents_df = frame(
        spark, EdgeCaseDataGenerator(seed=4).incidents(), schemas.INCIDENTS
    )
    source = Warehouse(spark, str(tmp_path / "source"), incident_history=incidents_df)
    jobs.publish_incidents(source)
    jobs.publish_incidents(source)
    assert source.incident_topic.read().count() == incidents_df.count()
    jobs.store_incidents(source.incident_topic.read(), warehouse)
    columns = [name for name in schemas.INCIDENT_FIELDS.names if name != "metadata"]
    assert values(warehouse.incidents.read(), *columns) == values(
        incidents_df, *columns
    )


def test_similar_incidents_filter_by_class_and_sort_null_dates_first(spark):
    rows = [
        {
            "incident_id": f"i{n}",
            "classification": label,
            "detected_at": at(days=n) if n else None,
        }
        for n, label in enumerate(["X"] * 12 + ["x"])
    ]
    similar_df = similar_incidents(frame(spark, rows, schemas.INCIDENTS), "X")
    actual = records(similar_df.orderBy("position"))
    assert [row["incident_id"] for row in actual] == [
        "i0",
        *[f"i{n}" for n in range(11, 2, -1)],
    ]
