"""Test that I/O and streaming state stay bounded as history, batches and restarts accumulate."""

import pytest
from pyspark.sql.functions import col

from tests.processes import LABEL_PROPERTY, run_in_subprocess, get_shuffle_bytes
from tests.rows import at, event_payload, message, values, write_tables
from tests.sweeps import run_cases_concurrently
from tests.test_catalog import NOTES_SCHEMA, notes, parquet_file_sizes
from tests.test_streams import delete_last_commit
from tidewatch.sources.catalog import CatalogUpsertTable
from tidewatch.sources.folders import Folder
from tidewatch.sources.inputs import stream_table
from tidewatch.sources.warehouse import CatalogWarehouse, Warehouse, to_stored_events
from tidewatch.streaming.ingest import start_ingest
from tidewatch.streaming.periods import start_period_dedup

HISTORY_SIZES = (20_000, 200_000)
NUM_PROCESSES = 10
NUM_UPSERTS = 100


def ingest_after_each_history(spark, folder):
    """Ingest the messages in `folder` and return (events added, bytes added) per history size."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    results = []
    for size in HISTORY_SIZES:
        warehouse = CatalogWarehouse(
            spark, str(folder / str(size)), f"history_{size}", buckets=4
        )
        history_df = spark.range(size).selectExpr(
            *(f"string(id) AS {name}" for name in ("event_id", "msg_key", "user_id")),
            *(
                f"timestamp_seconds(id % 100) AS {name}"
                for name in ("event_time", "ingested_at")
            ),
            "'PRODUCT_VIEWED' AS event_type",
            "'1.0' AS schema_version",
            "'{}' AS properties_json",
            "-1L AS first_valid_offset",
        )
        warehouse.events.replace(to_stored_events(history_df))
        warehouse.seen_keys.replace(history_df)
        bytes_before = sum(parquet_file_sizes(warehouse.root).values())
        spark.sparkContext.setLocalProperty(LABEL_PROPERTY, str(size))
        stream_df = stream_table(spark, str(folder), "event_messages")
        start_ingest(stream_df, warehouse, compact_every=1).awaitTermination()
        spark.sparkContext.setLocalProperty(LABEL_PROPERTY, None)
        bytes_written = sum(parquet_file_sizes(warehouse.root).values()) - bytes_before
        results.append((warehouse.events.read().count() - size, bytes_written))
    return results


def a_batch_costs_the_same_after_ten_times_the_history(spark, folder):
    ids = [*map(str, range(500)), *(f"new-{n}" for n in range(1500))]
    messages = [
        message(offset, event_payload(event_id), f"key-{event_id}")
        for offset, event_id in enumerate(ids)
    ]
    write_tables(folder, event_messages=messages)
    event_counts, bytes_written = zip(
        *run_in_subprocess(ingest_after_each_history, folder)
    )
    shuffle_bytes = [get_shuffle_bytes(folder)[str(size)] for size in HISTORY_SIZES]
    assert event_counts == (1500, 1500)
    for small_history_bytes, large_history_bytes in (bytes_written, shuffle_bytes):
        assert 0 < large_history_bytes < 1.1 * small_history_bytes


def state_stays_bounded_over_separate_processes(spark, folder):
    state_row_counts = []
    for run in range(NUM_PROCESSES):
        time, offsets = at(hours=12 * run + 2), (2 * run, 2 * run + 1)
        messages = [
            message(offset, event_payload("a"), "kiosk", time) for offset in offsets
        ]
        write_tables(folder, event_messages=messages)
        state_row_counts.append(run_in_subprocess(filter_new_messages, folder))
    assert state_row_counts == [1] * NUM_PROCESSES
    deduplicated_df = Warehouse(spark, str(folder / "warehouse")).first_messages.read()
    assert values(deduplicated_df, "msg_offset") == [*range(0, 2 * NUM_PROCESSES, 4)]


def filter_new_messages(spark, folder):
    """Resume the daily deduplication stream and return its final state row count."""
    stream_df = stream_table(spark, str(folder), "event_messages")
    query = start_period_dedup(stream_df, Warehouse(spark, str(folder / "warehouse")))
    query.awaitTermination()
    return query.lastProgress.stateOperators[0].numRowsTotal


def every_upsert_writes_only_the_day_that_it_changes(spark, folder):
    table_dir = Folder(spark, str(folder))
    table = CatalogUpsertTable(
        table_dir, NOTES_SCHEMA, ["id"], "often_upserted", col("day")
    )
    table.upsert(notes(spark, 0, 2000))
    partition_bytes = max(parquet_file_sizes(table_dir).values())
    upsert_keys = range(0, 23 * NUM_UPSERTS, 23)
    for key in upsert_keys:
        sizes_before = parquet_file_sizes(table_dir)
        table.upsert(notes(spark, key, key + 1, "'changed'").coalesce(1))
        [(_, size)] = parquet_file_sizes(table_dir).items() - sizes_before.items()
        assert size < 1.1 * partition_bytes
    assert values(table.read().where("note = 'changed'"), "id") == [*upsert_keys]
    assert values(table.read(), "id") == sorted({*range(2000), *upsert_keys})


def a_compacting_stream_repeats_its_last_batch_without_harm(spark, folder):
    warehouse = CatalogWarehouse(
        spark, str(folder / "warehouse"), "compacting", buckets=2
    )

    def resume_stream():
        stream_df = stream_table(spark, str(folder), "event_messages")
        start_ingest(stream_df, warehouse, compact_every=2).awaitTermination()

    for batch_id in range(2):
        # Half of the second batch duplicates the first. The last payload is deliberately corrupted.
        payloads = [
            *(event_payload(f"e{5 * batch_id + n:02}") for n in range(10)),
            "{broken",
        ]
        messages = [
            message(n, payload, f"k{n}")
            for n, payload in enumerate(payloads, 100 * batch_id)
        ]
        write_tables(folder, event_messages=messages)
        resume_stream()
    files = set(warehouse.events.read().inputFiles())
    delete_last_commit(folder / "warehouse")
    resume_stream()
    assert len(files) == 2 and set(warehouse.events.read().inputFiles()) == files
    assert values(warehouse.events.read(), "event_id") == [
        f"e{n:02}" for n in range(15)
    ]
    assert values(warehouse.dead_letters.read(), "msg_offset") == [10, 110]


CASES = {
    "history": a_batch_costs_the_same_after_ten_times_the_history,
    "compaction": a_compacting_stream_repeats_its_last_batch_without_harm,
    "upserts": every_upsert_writes_only_the_day_that_it_changes,
    "processes": state_stays_bounded_over_separate_processes,
}


class TestLongRuns:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, tmp_path_factory):
        root = tmp_path_factory.mktemp("long_runs")
        yield from run_cases_concurrently(
            request, lambda name: CASES[name](spark, root / name)
        )

    @pytest.mark.parametrize("name", CASES)
    def test_case(self, outcomes, name):
        outcomes[name].result()
