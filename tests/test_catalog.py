"""Tests for catalog tables: overwrites, bucketing, compaction and upserts."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id

from tests.rows import (
    at,
    event,
    event_payload,
    frame,
    incident,
    message,
    order,
    get_executed_plan,
    values,
)
from tidewatch.cli import main
from tidewatch.jobs.ingest import ingest_events, insert_new_events
from tidewatch.jobs.upgrade import UpgradeInputs, upgrade_warehouse
from tidewatch.schemas import DATE, EVENTS, INCIDENTS, LONG, MESSAGES, TEXT, schema
from tidewatch.sources.catalog import (
    CatalogAppendTable,
    CatalogUpsertTable,
    PartitionedView,
    estimate_bucket_count,
)
from tidewatch.sources.folders import Folder
from tidewatch.sources.warehouse import to_stored_events

NOTES_SCHEMA = schema(id=LONG, day=DATE, note=TEXT)
HIDDEN_REVENUE_EVENT = event(
    "ORDER_PLACED", properties={"total": {"minor_units": 250}}, schema_version="2.0"
)
NEW_ORDER = event_payload(
    "new", event_type="ORDER_PLACED", properties={"order_amount": 1}
)
# The last payload is deliberately malformed.
MESSAGE_LOG = [
    message(1, event_payload(HIDDEN_REVENUE_EVENT["event_id"])),
    message(2, NEW_ORDER),
    message(3, "{broken"),
]


def notes(spark, start, stop, note_expr="md5(string(id))"):
    """Build a DataFrame of notes with IDs in ``[start, stop)``, 100 rows per day."""
    day_expr = "date_from_unix_date(int(id div 100)) AS day"
    return spark.range(start, stop).selectExpr("id", day_expr, f"{note_expr} AS note")


def parquet_file_sizes(folder: Folder) -> dict[Path, int]:
    return {file: file.stat().st_size for file in Path(folder.path).rglob("*.parquet")}


@pytest.fixture
def place(spark, tmp_path):
    """Return the constructor arguments for a new table: folder, schema, key and name."""
    folder = Folder(spark, str(tmp_path / "it's a table"))
    return {
        "folder": folder,
        "schema": NOTES_SCHEMA,
        "key": ["id"],
        "name": tmp_path.name,
    }


def test_stream_resumes_after_successful_and_failed_overwrites(spark, any_warehouse):
    table, streamed_ids = any_warehouse.events, []

    def make_event_df(event_id):
        return to_stored_events(frame(spark, [event(event_id=event_id)], EVENTS))

    def append_and_run_stream(event_id):
        table.append(make_event_df(event_id))
        writer = table.read_stream().writeStream.trigger(availableNow=True)
        writer = writer.foreachBatch(
            lambda batch_df, _: streamed_ids.extend(values(batch_df, "event_id"))
        )
        writer.start(
            checkpointLocation=any_warehouse.stream_folder("any").path
        ).awaitTermination()

    append_and_run_stream("before")
    table.replace(make_event_df("rewritten"))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            make_event_df("lost").withColumn("user_id", raise_error("made-up failure"))
        )
    append_and_run_stream("later")
    assert (streamed_ids, values(table.read(), "event_id")) == (
        ["before", "later"],
        ["later", "rewritten"],
    )


def test_upgrade_exposes_tables_to_other_sessions_and_is_idempotent(
    spark, named_warehouse
):
    warehouse = named_warehouse
    other_session = spark.newSession()
    inputs = UpgradeInputs(
        frame(spark, [HIDDEN_REVENUE_EVENT], EVENTS),
        frame(spark, [incident("old", status="OPEN")], INCIDENTS),
        frame(spark, MESSAGE_LOG, MESSAGES),
        frame(
            spark, [message(1, {"incident_id": "old", "status": "RESOLVED"})], MESSAGES
        ),
    )
    upgrade_warehouse(inputs, warehouse, at(days=1))
    other_session.catalog.setCurrentDatabase(warehouse.database)
    query = """SELECT (SELECT count(*) FROM raw_events) a, (SELECT raw_json FROM dead_letters) b,
        (SELECT total_revenue FROM analytics_daily_revenue) c, (SELECT status FROM incidents) d"""
    assert values(other_session.sql(query)) == [(2, "{broken", 3.5, "RESOLVED")]

    tables = [table for table in warehouse.tables().values() if hasattr(table, "name")]
    files_before = [parquet_file_sizes(table.folder) for table in tables]
    upgrade_warehouse(inputs, warehouse, at(days=2))
    assert [parquet_file_sizes(table.folder) for table in tables] == files_before


def test_anti_join_does_not_shuffle_bucketed_table(spark, place):
    table = CatalogAppendTable(**place, buckets=4)
    table.append(notes(spark, 0, 1000))
    for size in (2, 500_000):
        new_df = table.absent(notes(spark, 999, 999 + size).dropDuplicates(["id"]))
        assert new_df.count() == size - 1
        table_side_plan = re.search(
            r"(?s)SortMergeJoin.*?\n +\+- (.*)", get_executed_plan(new_df)
        )[1]
        assert "Bucketed: true" in table_side_plan and "Exchange" not in table_side_plan


@pytest.mark.parametrize(
    "history, backlog", [(300, 0), (2800, 1700), (1, 5000), (10**6, 10**5)]
)
def test_estimated_bucket_count_limits_bucket_size(spark, history, backlog):
    def make_df(size_mb):
        return spark.range((size_mb << 20) // 8)

    assert history / estimate_bucket_count(make_df(history)) <= 128
    assert (
        64
        < (history + backlog)
        / estimate_bucket_count(make_df(history), make_df(backlog))
        <= 128
    )


def test_initial_load_parallelism_is_not_limited_by_bucket_count(spark, place):
    table = CatalogAppendTable(**place, buckets=2)
    df = notes(spark, 0, 1000).repartition(10)
    partition_counts = table.absent(df).groupBy(spark_partition_id()).count()
    assert len(values(partition_counts, "count")) == 10
    assert [table.insert_new(df), table.insert_new(notes(spark, 0, 1001))] == [1000, 1]
    assert values(table.read()) == values(notes(spark, 0, 1001))


@pytest.mark.parametrize("buckets", [None, 4])
def test_compaction_rewrites_only_newly_appended_files(spark, place, buckets):
    table = CatalogAppendTable(**place, buckets=buckets)
    assert table.compact() == 0
    table.replace(notes(spark, 0, 1000))
    for first_id in (1000, 1300):
        files_before = set(table.read().inputFiles())
        for start in range(first_id, first_id + 300, 100):
            table.append(notes(spark, start, start + 100))
        assert [table.compact(), table.compact()] == [300, 0]
        files_after = set(table.read().inputFiles())
        assert files_before < files_after and len(files_after - files_before) == (
            buckets or 1
        )
    assert table.insert_new(notes(spark, 1500, 1601)) == 1
    assert values(table.read()) == values(notes(spark, 0, 1601))
    assert len(table.superseded()) == 2


def test_stream_reads_rows_exactly_once_across_failed_and_successful_compactions(
    spark, place, tmp_path, monkeypatch
):
    table = CatalogAppendTable(**place, buckets=2)
    streamed_ids = []

    def run_stream():
        writer = table.read_stream().writeStream.trigger(availableNow=True)
        writer = writer.foreachBatch(
            lambda batch_df, _: streamed_ids.extend(values(batch_df, "id"))
        )
        writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()

    table.append(notes(spark, 0, 2))
    run_stream()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionedView, "show", lambda *_: 1 / 0)
        table.compact()
    table.append(notes(spark, 2, 4))
    assert table.compact() == 4
    table.append(notes(spark, 4, 6))
    run_stream()
    assert streamed_ids == values(table.read(), "id") == [*range(6)]


def test_orphaned_task_output_from_killed_insert_is_not_committed(spark, place):
    table = CatalogAppendTable(**place)
    table.append(notes(spark, 0, 1))
    [partition] = table.view.parts()
    orphaned_task_dir = table.folder.child(
        f"_temporary/0/task_20240201_0001_m_000000/part={partition}"
    )
    notes(spark, 1, 2).write.parquet(orphaned_task_dir.path)
    assert table.insert_new(notes(spark, 0, 2)) == 1
    assert values(table.read(), "id") == [0, 1]


def test_upsert_rewrites_only_changed_partitions(spark, place):
    table = CatalogUpsertTable(**place, period=col("day"))
    table.upsert(notes(spark, 0, 5000))
    max_partition_bytes = max(parquet_file_sizes(table.folder).values())
    for first_id in (7, 4321, 5000):
        files_before = parquet_file_sizes(table.folder)
        table.upsert(
            notes(spark, first_id, first_id + 2, "'changed'").union(
                notes(spark, 900, 1100)
            )
        )
        [(_, bytes_written)] = (
            parquet_file_sizes(table.folder).items() - files_before.items()
        )
        assert bytes_written < 1.1 * max_partition_bytes
    assert table.read().count() == 5002 and len(table.superseded()) == 2
    assert values(table.read().where("note = 'changed'"), "id") == [
        7,
        8,
        4321,
        4322,
        5000,
        5001,
    ]
    table.replace(notes(spark, 150, 151))
    assert values(table.read(), "id") == [150]


def test_unregistered_table_with_existing_data_is_rejected(spark, place):
    CatalogAppendTable(**place).append(notes(spark, 0, 1))
    with pytest.raises(ValueError, match="holds data"):
        CatalogAppendTable(**{**place, "name": "unknown_to_the_catalog"})


def test_cli_uses_configured_database_and_table_names(spark, tmp_path, capsys):
    frame(spark, MESSAGE_LOG, MESSAGES).write.parquet(str(tmp_path / "log"))
    catalog_args = [
        "--database",
        "commands",
        "--table-name",
        "raw_events=clicks",
        "--buckets",
        "2",
    ]
    main(
        [
            "ingest",
            "--messages",
            f"{tmp_path}/log",
            "--warehouse",
            f"{tmp_path}/w",
            *catalog_args,
        ],
        spark,
    )
    assert spark.table("commands.clicks").count() == 2
    main(["compact", "--warehouse", f"{tmp_path}/w", *catalog_args], spark)
    assert "events: 2 rows packed" in capsys.readouterr().out
    assert spark.table("commands.clicks").count() == 2


def test_upsert_handles_empty_input_null_dates_and_unchanged_rows(spark, place):
    table = CatalogUpsertTable(**place, period=col("day"))
    first_batch = [(1, None, None), (2, at().date(), "old")]
    second_batch = [(3, at(days=1).date(), "new")]
    table.upsert(frame(spark, [], NOTES_SCHEMA))
    assert table.view.parts() == []
    for rows in (first_batch, second_batch, []):
        table.upsert(frame(spark, rows, NOTES_SCHEMA))
    partitions = table.view.parts()
    table.upsert(frame(spark, first_batch + second_batch, NOTES_SCHEMA))
    assert (values(table.read()), table.view.parts()) == (
        first_batch + second_batch,
        partitions,
    )
