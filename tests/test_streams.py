"""Each stream matches its reference SQL after incremental batches, restarts and a crash."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pytest

from tests.comparison import assert_matches_sql
from tests.odd_data import EdgeCaseDataGenerator
from tests.rows import (
    at,
    event,
    event_payload,
    frame,
    message,
    order,
    values,
    write_tables,
)
from tests.sweeps import run_cases_concurrently
from tidewatch.functions.times import SECOND
from tidewatch.jobs.housekeeping import reclaimable_folders
from tidewatch.jobs.incidents import resolve_incidents, store_incidents
from tidewatch.operators.marts import daily_overview
from tidewatch.operators.messages import decode_checks
from tidewatch.queries import (
    incidents_sql,
    ingestion_sql,
    marts_sql,
    monitoring_sql,
    shop_sql,
)
from tidewatch.schemas import EVENTS, LONG, RESOLUTION_REQUESTS, schema
from tidewatch.sources.inputs import stream_table
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming import incidents, ingest, marts, monitoring, shop, state
from tidewatch.streaming.runner import Heartbeat
from tidewatch.streaming.state import ExpiringState, SnapshotState

ARRIVAL_ORDER = {
    "raw_events": ["ingested_at"],
    "event_messages": ["msg_offset"],
    "check_messages": ["msg_offset"],
    "incident_messages": ["msg_offset"],
    "row_counts": ["observed_at", "row_count"],
    "resolution_requests": ["requested_at"],
}


@dataclass(frozen=True)
class StreamCase:
    start: Callable
    inputs: list[str]
    result: Callable
    sql: str
    clock: str | None = None


def overview(warehouse):
    tables = [warehouse.daily_revenue, warehouse.user_funnel, warehouse.user_retention]
    return daily_overview(*[table.read() for table in tables])


STREAM_CASES = {
    "ingest": StreamCase(
        ingest.start_ingest,
        ["event_messages"],
        lambda w: w.events.read().select(*EVENTS.names),
        ingestion_sql.INGEST_EVENTS,
    ),
    "dedup": StreamCase(
        ingest.start_dedup_messages,
        ["event_messages"],
        lambda w: w.distinct_messages.read().drop("payload"),
        ingestion_sql.STREAM_DEDUP_MESSAGES,
    ),
    "marts": StreamCase(
        marts.start_refresh_marts,
        ["raw_events"],
        overview,
        marts_sql.STREAM_REFRESH_MARTS,
    ),
    "row_counts": StreamCase(
        monitoring.start_row_count_checks,
        ["row_counts"],
        lambda w: decode_checks(w.check_topic.read()).selectExpr(
            "table_name", "checked_at AS observed_at", "actual_value", "status"
        ),
        monitoring_sql.STREAM_ROW_COUNT_ANOMALIES,
    ),
    "null_rates": StreamCase(
        monitoring.start_null_rate_checks,
        ["raw_events"],
        lambda w: decode_checks(w.check_topic.read()).select(
            "checked_at", "actual_value", "status"
        ),
        f"SELECT * FROM ({monitoring_sql.STREAM_NULL_RATES}) WHERE status <> 'PASSED'",
        monitoring.NULL_RATES,
    ),
    "schema_drift": StreamCase(
        monitoring.start_schema_drift_checks,
        ["raw_events"],
        lambda w: w.schema_drift_checks.read().select(
            "checked_at", "unexpected_schema_version", "occurrence_count"
        ),
        monitoring_sql.STREAM_SCHEMA_DRIFT,
        monitoring.SCHEMA_DRIFT,
    ),
    "incidents": StreamCase(
        incidents.start_incidents,
        ["check_messages"],
        lambda w: w.incidents.read().select(
            "incident_id", "severity", "detected_at", "created_at"
        ),
        incidents_sql.STREAM_INCIDENTS,
    ),
    "incident_store": StreamCase(
        incidents.start_incident_store,
        ["incident_messages", "resolution_requests"],
        lambda w: w.incidents.read()
        .drop("applied_offset")
        .drop(
            "affected_components",
            "root_cause_explanation",
            "recommended_remediations",
            "metadata",
        ),
        incidents_sql.STREAM_INCIDENT_STORE,
    ),
    "unpaid_orders": StreamCase(
        shop.start_unpaid_orders,
        ["raw_events"],
        lambda w: w.unpaid_orders.read(),
        shop_sql.STREAM_UNPAID_ORDERS,
        shop.UNPAID_ORDERS,
    ),
    "sessions": StreamCase(
        shop.start_user_sessions,
        ["raw_events"],
        lambda w: w.user_sessions.read(),
        shop_sql.STREAM_USER_SESSIONS,
        shop.USER_SESSIONS,
    ),
}


def delete_last_commit(root):
    """Simulate a crash after a batch's output is written but before its checkpoint commit."""
    latest_commit = max(
        root.glob("streams/*/progress/commits/[0-9]*"), key=lambda file: int(file.name)
    )
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def split_into_thirds(rows, name):
    sorted_rows = sorted(
        rows, key=lambda row: [row[column] for column in ARRIVAL_ORDER[name]]
    )
    batches = [
        sorted_rows[len(rows) * n // 3 : len(rows) * (n + 1) // 3] for n in range(3)
    ]
    # Reverse the request batches so they arrive ahead of their messages first and behind them last.
    return batches[::-1] if name == "resolution_requests" else batches


def feed_in_pieces(spark, folder, name):
    case_dir = folder / name
    warehouse = Warehouse(spark, str(case_dir / "warehouse"))
    case = STREAM_CASES[name]
    tables = EdgeCaseDataGenerator(seed=2).tables()
    data_dir = write_tables(case_dir, raw_events=[], incidents=tables["incidents"])
    if name == "incident_store":
        warehouse.incidents.replace(
            frame(spark, tables["incidents"], warehouse.incidents.schema)
        )

    def run_stream():
        inputs = [stream_table(spark, data_dir, table) for table in case.inputs]
        case.start(*inputs, warehouse).awaitTermination()

    for batch_index in range(3):
        write_tables(
            case_dir,
            **{t: split_into_thirds(tables[t], t)[batch_index] for t in case.inputs},
        )
        if batch_index == 1:
            run_stream()
            delete_last_commit(case_dir / "warehouse")
        if batch_index == 2 and case.clock:
            Heartbeat(warehouse.stream_folder(case.clock)).close()
        run_stream()

    result_df = case.result(warehouse)
    columns = ", ".join(f'"{column}"' for column in result_df.columns)
    assert result_df.count() > 0
    assert_matches_sql(result_df, f"SELECT {columns} FROM ({case.sql})", data_dir)
    if name == "ingest":
        assert_matches_sql(
            warehouse.dead_letters.read(), ingestion_sql.DEAD_LETTERS, data_dir
        )
    if name == "incidents":
        assert values(warehouse.incident_topic.read(), "msg_key") == values(
            result_df, "incident_id"
        )


class TestBatchesRestartsAndACrashChangeNothing:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, tmp_path_factory):
        folder = tmp_path_factory.mktemp("streams")
        yield from run_cases_concurrently(
            request, partial(feed_in_pieces, spark, folder)
        )

    @pytest.mark.parametrize("name", STREAM_CASES)
    def test_stream(self, outcomes, name):
        outcomes[name].result()


def test_late_order_updates_only_its_event_date(
    spark, tmp_path, warehouse, as_if_large
):
    def process_events(*events):
        stream_df = stream_table(
            spark, write_tables(tmp_path, raw_events=events), "raw_events"
        )
        marts.start_refresh_marts(stream_df, warehouse).awaitTermination()

    process_events(
        event("USER_CREATED", time=at(days=-7)),
        order(10, "bob"),
        order(1, "bob", at(days=1)),
    )
    process_events(order(5, ingested_at=at(days=2)))
    assert values(
        warehouse.daily_revenue.read(), "total_revenue", "created_at", "updated_at"
    ) == [
        (1, at(days=1), at(days=1)),
        (15, at(days=1), at(days=2)),
    ]
    assert values(warehouse.user_retention.read(), "day_1_active", "day_7_active") == [
        (0, 1)
    ]


def test_heartbeat_closes_windows_while_source_is_idle(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path, raw_events=[event(schema_version="2.0")])
    stream_df = stream_table(spark, data_dir, "raw_events")
    query = monitoring.start_schema_drift_checks(
        stream_df, warehouse, every=SECOND / 10
    )
    try:
        query.processAllAvailable()
        assert warehouse.schema_drift_checks.read().isEmpty()
        Heartbeat(warehouse.stream_folder(monitoring.SCHEMA_DRIFT)).advance(
            at(minutes=8)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.schema_drift_checks.read(), "checked_at") == [
        at(),
        at(minutes=5),
    ]


def test_deduplicates_hot_key_that_needs_multiple_passes(spark, tmp_path, warehouse):
    messages = [
        message(n, event_payload(n), "kiosk", at(minutes=n)) for n in range(3000)
    ]
    stream_df = stream_table(
        spark, write_tables(tmp_path, event_messages=messages), "event_messages"
    )
    ingest.start_dedup_messages(stream_df, warehouse).awaitTermination()
    assert values(warehouse.distinct_messages.read(), "msg_offset") == [0, 1440, 2880]


def test_obsolete_state_is_evicted(spark, warehouse):
    state_schema = schema(id=LONG)
    snapshot_state = SnapshotState(warehouse.stream_folder("snapshots"), state_schema)
    expiring_state = ExpiringState(warehouse.stream_folder("additions"), state_schema)
    for batch_id in range(4):
        batch_df = spark.range(batch_id, batch_id + 1)
        snapshot_state.save(batch_df, batch_id)
        expiring_state.add(
            batch_df, batch_id, expires_at=10 * batch_id, now=3 * batch_id
        )
    assert values(snapshot_state.before(3)) == [2]
    assert values(expiring_state.live(3, now=10)) == [1, 2]
    assert [
        commit.number for commit in warehouse.stream_folder("snapshots").commits()
    ] == [3, 2]
    assert [
        commit.number for commit in warehouse.stream_folder("additions").commits()
    ] == [3, 2, 1]


def test_state_stays_bounded_across_restarts_and_replayed_batches(spark, warehouse):
    folder = warehouse.stream_folder("stream")
    state_schema = schema(id=LONG)

    def restart_and_run_batch(batch_id):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        SnapshotState(folder.child("snapshots"), state_schema).save(batch_df, batch_id)
        ExpiringState(folder.child("marks"), state_schema).add(
            batch_df, batch_id, batch_id, now=batch_id
        )

    for batch_id in [*range(6), *range(5, 10)]:
        restart_and_run_batch(batch_id)
    assert [commit.number for commit in folder.child("snapshots").commits()] == [9, 8]
    assert [commit.number for commit in folder.child("marks").commits()] == [9]
    assert not list(reclaimable_folders(warehouse))

    # Simulate a new process: it must not delete folders it did not write, so it reports them.
    state._written.clear()
    restart_and_run_batch(10)
    reclaimable_paths = [
        path.removeprefix(folder.path) for path in reclaimable_folders(warehouse)
    ]
    assert sorted(path.partition("_")[0] for path in reclaimable_paths) == [
        "/marks/000000000009",
        "/snapshots/000000000008",
    ]


def test_late_row_updates_earlier_null_rate_checks(spark, tmp_path, warehouse):
    for minutes, user_id in [(0, "ann"), (60, "ann"), (10, None)]:
        if user_id is None:
            Heartbeat(warehouse.stream_folder(monitoring.NULL_RATES)).close()
        data_dir = write_tables(
            tmp_path, raw_events=[event("X", user_id, at(minutes=minutes))]
        )
        stream_df = stream_table(spark, data_dir, "raw_events")
        monitoring.start_null_rate_checks(stream_df, warehouse).awaitTermination()
    checks_df = warehouse.null_rate_checks.read().where("column_name = 'user_id'")
    assert sum(values(checks_df, "total_rows")) == 90
    published_df = decode_checks(warehouse.check_topic.read())
    expected_failures = [
        (at(minutes=minutes), "FAILED") for minutes in range(10, 70, 2)
    ]
    assert values(published_df, "checked_at", "status") == expected_failures


def test_late_session_event_is_routed_to_late_events_table(spark, tmp_path, warehouse):
    late_event = event(time=at(minutes=10), event_id="late")
    for events in [
        [event(), event(time=at(hours=5))],
        [late_event, event(time=at(hours=4, minutes=30))],
    ]:
        if late_event in events:
            Heartbeat(warehouse.stream_folder(shop.USER_SESSIONS)).close()
        stream_df = stream_table(
            spark, write_tables(tmp_path, raw_events=events), "raw_events"
        )
        shop.start_user_sessions(stream_df, warehouse).awaitTermination()
    assert values(warehouse.user_sessions.read(), "event_count") == [1, 2]
    assert values(warehouse.late_session_events.read(), "event_id") == ["late"]


def test_backlog_ingest_resumes_after_last_completed_load(
    spark, tmp_path, warehouse, monkeypatch
):
    messages = EdgeCaseDataGenerator(seed=3).tables()["event_messages"]
    data_dir = write_tables(tmp_path, raw_events=[], event_messages=messages)
    original_ingest_events = ingest.ingest_events
    load_sizes = []

    def crash_on_second_load(load_df, target):
        load_sizes.append(load_df.count())
        if len(load_sizes) == 2:
            raise OSError("made-up crash")
        original_ingest_events(load_df, target)

    def run_stream():
        stream_df = stream_table(spark, data_dir, "event_messages")
        ingest.start_ingest(
            stream_df, warehouse, load_size=len(messages) // 3 + 1
        ).awaitTermination()

    monkeypatch.setattr(ingest, "ingest_events", crash_on_second_load)
    with pytest.raises(Exception, match="made-up crash"):
        run_stream()
    run_stream()
    assert (
        sum(load_sizes) - load_sizes[1] == len(messages)
        and max(load_sizes) < len(messages) / 2
    )
    stored_df = warehouse.events.read().select(*EVENTS.names)
    assert_matches_sql(stored_df, ingestion_sql.INGEST_EVENTS, data_dir)
    assert_matches_sql(
        warehouse.dead_letters.read(), ingestion_sql.DEAD_LETTERS, data_dir
    )


def test_streamed_incident_is_not_reopened_by_its_own_message(
    spark, tmp_path, warehouse
):
    failure = {"table_name": "orders", "check_type": "NULL_RATE", "status": "FAILED"}
    data_dir = write_tables(
        tmp_path, check_messages=[message(n, failure) for n in range(3)]
    )
    stream_df = stream_table(spark, data_dir, "check_messages")
    incidents.start_incidents(stream_df, warehouse).awaitTermination()
    [incident_id] = values(warehouse.incidents.read(), "incident_id")
    resolve_incidents(
        frame(spark, [(incident_id, "", at(days=1))], RESOLUTION_REQUESTS), warehouse
    )
    store_incidents(warehouse.incident_topic.read(), warehouse)
    assert values(warehouse.incidents.read(), "status") == ["RESOLVED"]


def test_late_payment_is_routed_to_late_events_table(spark, tmp_path, warehouse):
    late_payment = event(
        "PAYMENT_PROCESSED", properties={"payment_amount": 5}, event_id="late"
    )
    for events in [[order(5), event(time=at(days=2))], [late_payment, event()]]:
        stream_df = stream_table(
            spark, write_tables(tmp_path, raw_events=events), "raw_events"
        )
        shop.start_unpaid_orders(stream_df, warehouse).awaitTermination()
    assert values(warehouse.late_sales_events.read(), "event_id") == ["late"]
