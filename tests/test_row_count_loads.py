"""Tests for scan volume and edge cases in the pipeline from row-count loads to incidents."""

import pytest

from tests.processes import LABEL_PROPERTY, run_in_subprocess, get_rows_read
from tests.rows import START, at, frame, get_executed_plan, values
from tidewatch.jobs.incidents import consume_checks
from tidewatch.jobs.monitoring import grade_row_counts
from tidewatch.schemas import LONG, ROW_COUNTS, schema
from tidewatch.sources.folders import Folder
from tidewatch.sources.tables import AppendTable
from tidewatch.sources.warehouse import Warehouse

NUM_ROWS = 600


def run_two_loads(spark, folder):
    def make_readings(load_index):
        minutes = range(load_index * NUM_ROWS, (load_index + 1) * NUM_ROWS)
        rows = [
            dict(table_name="orders", observed_at=at(minutes=n), row_count=n)
            for n in minutes
        ]
        return frame(spark, rows, ROW_COUNTS)

    warehouse = Warehouse(spark, str(folder / "warehouse"))
    grade_row_counts(make_readings(0), warehouse)
    spark.sparkContext.setLocalProperty(LABEL_PROPERTY, "later load")
    grade_row_counts(make_readings(1), warehouse)
    spark.sparkContext.setLocalProperty(LABEL_PROPERTY, "consume")
    consume_checks(warehouse.check_topic, warehouse)


@pytest.fixture(scope="module")
def scanned(tmp_path_factory):
    folder = tmp_path_factory.mktemp("loads")
    run_in_subprocess(run_two_loads, folder)
    return get_rows_read(folder)


def test_incremental_load_does_not_scan_older_keys(scanned):
    """Expect one scan for the deduplicated readings and one to find the topic's end offset."""
    assert 2 * NUM_ROWS <= scanned["later load"] < 2.5 * NUM_ROWS


def test_counting_failures_needs_no_extra_scan(scanned):
    """Expect five scans of both loads' messages and three of their three-failure groups."""
    assert 5 * 2 * NUM_ROWS <= scanned["consume"] < 6.5 * 2 * NUM_ROWS


def test_join_is_skipped_unless_batch_overlaps_stored_rows(spark, tmp_path):
    table = AppendTable(
        Folder(spark, str(tmp_path / "log")), schema(id=LONG), ["id"], rising="id"
    )
    table.append(spark.range(3))
    assert "Join" not in get_executed_plan(table.absent(spark.range(3, 6), lowest=3))
    assert table.insert_new(spark.range(2, 6), lowest=2) == 3
    assert values(table.read()) == [*range(6)]


def test_publish_handles_empty_batches_overlaps_and_null_sequence_numbers(
    spark, warehouse
):
    ddl = "msg_key string, payload string, arrived_at timestamp, producer_seq long"
    first_row = ("a", "first", START, 5)
    null_seq_row = ("b", "unnumbered", START, None)
    for rows in (
        [first_row],
        [],
        [null_seq_row],
        [first_row, null_seq_row, (None, "no key", START, 5)],
    ):
        warehouse.check_topic.publish(frame(spark, rows, ddl))
    published = values(warehouse.check_topic.read(), "msg_offset", "payload")
    assert published == [*enumerate(["first", "unnumbered", "unnumbered", "no key"])]


def test_duplicate_overlapping_and_empty_loads_record_each_check_once(spark, warehouse):
    ddl = "table_name string, observed_at timestamp, row_count long"
    readings = [("orders", at(hours=n), 10**n) for n in range(4)]
    for rows in (readings[:3] * 2, [], [*readings[2:], (None, at(hours=9), 1)]):
        grade_row_counts(frame(spark, rows, ddl), warehouse)
    assert values(warehouse.row_count_checks.read(), "current_count") == [10, 100, 1000]
    assert values(warehouse.check_topic.read(), "msg_offset") == [0, 1, 2]
