"""Tests for check and incident delivery with duplicate messages, partition lag and outages."""

import json
import re

import pytest

from tests.rows import at, frame, message, get_executed_plan, values, write_tables
from tidewatch import schemas
from tidewatch.functions.times import END_OF_TIME
from tidewatch.jobs import incidents as jobs
from tidewatch.sources.consumers import Consumer, TableMessageLog
from tidewatch.sources.folders import Folder
from tidewatch.sources.inputs import scan_table, stream_table
from tidewatch.sources.topics import (
    MAX_KAFKA_PARTITIONS,
    FolderTopic,
    Outbox,
    open_topic,
)
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming.incidents import start_incident_store

PARTITIONED_MESSAGES_SCHEMA = schemas.schema(schemas.MESSAGES, partition_no=schemas.INT)
FAILED_CHECK = {"table_name": "orders", "check_type": "NULL_RATE", "status": "FAILED"}


class FakeBroker(FolderTopic):
    """A topic that appends messages without deduplication and supports fault injection.

    Each entry in ``faults`` fails one publish call, either before or after the write.
    """

    def __init__(self, spark, path, *faults):
        super().__init__(Folder(spark, str(path)), keeps_repeats=True)
        self.faults = list(faults)

    def publish(self, messages):
        fault = self.faults.pop(0) if self.faults else None
        if fault != "before":
            super().publish(messages)
        if fault:
            raise ConnectionError("made-up outage")


def create_partitioned_log(spark, rows, num_partitions=2):
    """Build a message log of failed checks from ``(offset, partition, arrival minute)`` tuples."""
    messages = [
        {**message(n, FAILED_CHECK, time=at(minutes=m)), "partition_no": p}
        for n, p, m in rows
    ]
    return TableMessageLog(
        frame(spark, messages, PARTITIONED_MESSAGES_SCHEMA), num_partitions
    )


def resolve_all_incidents(warehouse):
    requests = [
        (incident_id, "fixed", at(days=9))
        for incident_id in values(warehouse.incidents.read(), "incident_id")
    ]
    jobs.resolve_incidents(
        frame(warehouse.spark, requests, schemas.RESOLUTION_REQUESTS), warehouse
    )


@pytest.fixture
def poll(spark, tmp_path):
    """Return a function that polls a log and returns the offsets in each batch.

    Each call creates a new consumer to simulate a restart.
    """

    def poll_once(log, **options):
        batches = []
        consumer = Consumer(Folder(spark, str(tmp_path / "consumer")))
        consumer.poll(
            log,
            lambda batch_df, _: batches.append(values(batch_df, "msg_offset")),
            **options
        )
        return batches

    return poll_once


def test_outbox_relays_pending_messages_in_order_after_outage(spark, tmp_path):
    broker = FakeBroker(spark, tmp_path / "topic", "before", "before")
    outbox = Outbox(broker, Folder(spark, str(tmp_path / "outbox")))
    schema_ddl = (
        "msg_key string, payload string, arrived_at timestamp, producer_seq long"
    )
    for row in [("a", "first", at(), 9), ("b", "second", at(), 1)]:
        with pytest.raises(ConnectionError):
            outbox.publish(frame(spark, [row], schema_ddl))
    outbox.relay()
    outbox.relay()
    assert values(broker.read(), "msg_offset", "payload") == [
        (0, "first"),
        (1, "second"),
    ]


def test_messages_are_held_until_all_partition_watermarks_pass(spark, poll):
    rows = [(0, 0, 5), (2, 0, 1), (4, 0, 8), (1, 1, 5), (3, 1, 7), (6, 0, 2), (5, 1, 9)]
    assert poll(create_partitioned_log(spark, rows[:3])) == [[]]
    assert poll(create_partitioned_log(spark, rows[:4])) == [[]]
    assert poll(create_partitioned_log(spark, rows[:6])) == [[0, 1, 2]]
    assert poll(create_partitioned_log(spark, rows[:6])) == []
    assert poll(create_partitioned_log(spark, rows)) == [[3]]
    assert poll(create_partitioned_log(spark, rows), complete_until=at(minutes=9)) == [
        [4, 6]
    ]
    assert poll(create_partitioned_log(spark, rows), complete_until=END_OF_TIME) == [
        [5]
    ]
    assert poll(create_partitioned_log(spark, rows), complete_until=END_OF_TIME) == []


def test_failed_batch_is_replayed_with_same_offsets_after_log_grows(
    spark, tmp_path, poll
):
    def failing_handler(batch_df, batch_id):
        raise OSError("made-up crash")

    rows = [(n, 0, n) for n in range(4)]
    consumer = Consumer(Folder(spark, str(tmp_path / "consumer")))
    with pytest.raises(OSError):
        consumer.poll(create_partitioned_log(spark, rows[:2], 1), failing_handler)
    assert poll(create_partitioned_log(spark, rows, 1)) == [[0, 1], [2, 3]]


def test_offset_filter_is_pushed_down_to_scan(spark, tmp_path):
    consumer = Consumer(Folder(spark, str(tmp_path / "consumer")))
    plans = []
    for offset in (7, 8, 9):
        data_dir = write_tables(
            tmp_path, check_messages=[message(offset, FAILED_CHECK)]
        )
        log = TableMessageLog(scan_table(spark, data_dir, "check_messages"))
        consumer.poll(
            log, lambda batch_df, _: plans.append(get_executed_plan(batch_df))
        )
    assert re.search(r"PushedFilters: .*GreaterThan\(msg_offset,8\)", plans[-1])
    assert (consumer.positions(), len(consumer.superseded())) == ({0: 9}, 1)


def test_incidents_are_independent_of_batching_with_lagging_partition(spark, tmp_path):
    rows = [(n, 0, n) for n in range(10)] + [(100 + n, 1, 4 * n) for n in range(3)]
    for num_batches in (1, 5):
        warehouse = Warehouse(spark, str(tmp_path / str(num_batches)))
        for now in range(3, 3 * num_batches, 3):
            available_rows = [row for row in rows if row[2] + 3 * row[1] < now]
            jobs.consume_checks(
                create_partitioned_log(spark, available_rows), warehouse
            )
        jobs.consume_checks(
            create_partitioned_log(spark, rows), warehouse, complete_until=END_OF_TIME
        )
        groups = values(warehouse.raised_incidents.read().select("checks.check_seq"))
        assert groups == [[0, 100, 1], [2, 3, 4], [7, 8, 102], [101, 5, 6]]
        assert warehouse.incident_topic.read().count() == 4


def test_kafka_starting_offsets_resume_after_committed_offsets(spark):
    topic = open_topic(spark, "kafka://broker:1/checks?partitions=3")
    starting_offsets = topic.starting_offsets({1: 41 * MAX_KAFKA_PARTITIONS + 1})
    assert json.loads(starting_offsets) == {"checks": {"0": -2, "1": 42, "2": -2}}


def test_incident_store_stream_skips_processed_and_duplicate_messages(
    spark, tmp_path, warehouse
):
    def write_message(offset, **fields):
        payload = {"incident_id": "i", "status": "OPEN", **fields}
        tables = {
            "incident_messages": [message(offset, payload)],
            "resolution_requests": [],
        }
        return write_tables(tmp_path, **tables)

    def run_stream_and_get_statuses(data_dir):
        table_names = ("incident_messages", "resolution_requests")
        streams = [stream_table(spark, data_dir, name) for name in table_names]
        start_incident_store(*streams, warehouse, skip_repeats=True).awaitTermination()
        return values(warehouse.incidents.read(), "status")

    data_dir = write_message(1)
    jobs.store_incidents(scan_table(spark, data_dir, "incident_messages"), warehouse)
    resolve_all_incidents(warehouse)
    assert run_stream_and_get_statuses(data_dir) == ["RESOLVED"]
    assert run_stream_and_get_statuses(write_message(2)) == ["RESOLVED"]
    assert run_stream_and_get_statuses(write_message(3, severity="HIGH")) == ["OPEN"]
