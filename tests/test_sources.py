"""Tables and topics stay consistent after repeated and failed writes."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameReader

from tests.rows import START, frame, get_executed_plan, values
from tidewatch.schemas import INT, ROW_COUNTS, TEXT, schema
from tidewatch.sources.folders import Folder
from tidewatch.sources.inputs import read_files, read_jdbc
from tidewatch.sources.tables import AppendTable, VersionedTable
from tidewatch.sources.topics import (
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)

KEY_VALUE_SCHEMA = schema(key=TEXT, value=INT)
OUTGOING_SCHEMA = (
    "msg_key string, payload string, arrived_at timestamp, producer_seq long"
)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


def pairs(spark, **rows):
    return frame(spark, list(rows.items()), KEY_VALUE_SCHEMA)


def test_insert_new_skips_keys_already_in_table_or_history(spark, folder, at_any_size):
    table = AppendTable(folder, KEY_VALUE_SCHEMA, ["key"], history=pairs(spark, a=0))
    assert table.insert_new(pairs(spark, a=1, b=1)) == 1
    assert table.insert_new(pairs(spark, b=2, c=2)) == 1
    assert values(table.read()) == [("a", 0), ("b", 1), ("c", 2)]


def test_orphaned_task_output_from_killed_write_is_not_committed(spark, folder):
    orphaned_task_dir = folder.child("_temporary/0/task_20240201_0001_m_000000")
    pairs(spark, a=1).write.parquet(orphaned_task_dir.path)
    table = AppendTable(folder, KEY_VALUE_SCHEMA, ["key"])
    assert table.insert_new(pairs(spark, a=1)) == 1
    assert values(table.read()) == [("a", 1)]


def test_key_lookup_pushes_down_batch_minimum_of_monotonic_column(
    spark, folder, as_if_large
):
    table = AppendTable(folder, KEY_VALUE_SCHEMA, ["key"], rising="value")
    table.append(pairs(spark, a=1, b=2))
    new_df = table.absent(pairs(spark, b=2, c=3))
    assert values(new_df) == [("c", 3)]
    assert re.search(r"DataFilters: \[.*value#\d+ >= ", get_executed_plan(new_df))


def test_last_write_wins_across_compaction(spark, folder):
    table = VersionedTable(
        folder, KEY_VALUE_SCHEMA, ["key"], pairs(spark, a=0, z=0), max_changes=3
    )
    table.upsert(pairs(spark, a=1, b=1))
    table.upsert(pairs(spark, b=None))
    assert values(table.read()) == [("a", 1), ("b", None), ("z", 0)]
    assert table.superseded() == []
    table.upsert(pairs(spark, c=3))
    table.upsert(pairs(spark, a=4))
    assert len(table.superseded()) == 3
    compacted_df = replace(table, history=None).read()
    assert values(compacted_df) == [("a", 4), ("b", None), ("c", 3), ("z", 0)]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = VersionedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    table.replace(pairs(spark, a=1))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            pairs(spark, a=2).selectExpr("key", "raise_error('made-up failure') value")
        )

    def write_and_crash(path):
        pairs(spark, a=3).write.parquet(path)
        raise OSError("made-up crash")

    with pytest.raises(OSError):
        folder.commit_with(write_and_crash, folder.next_number(), "whole")
    assert values(table.read()) == [("a", 1)]
    table.upsert(pairs(spark, b=4))
    assert values(table.read()) == [("a", 1), ("b", 4)]


def test_topic_preserves_order_and_deduplicates_messages(spark, folder, at_any_size):
    topic = open_topic(spark, folder.path)
    topic.publish(
        frame(
            spark,
            [("a", "second", START, 9), ("b", "first", START, 1)],
            OUTGOING_SCHEMA,
        )
    )
    topic.publish(
        frame(
            spark,
            [("a", "second", START, 9), ("a", "third", START, 2)],
            OUTGOING_SCHEMA,
        )
    )
    payloads = [payload for _, payload in values(topic.read(), "msg_offset", "payload")]
    assert payloads == ["first", "second", "third"]


def test_kafka_records_round_trip(spark):
    assert open_topic(spark, "kafka://a:1,b:2/checks") == KafkaTopic(
        spark, "a:1,b:2", "checks"
    )
    ddl = "key binary, value binary, partition int, offset long, timestamp timestamp"
    kafka_records = [(b"k", "é".encode(), 0, 5, START), (None, b"x", 1, 5, START)]
    messages_df = from_kafka_records(frame(spark, kafka_records, ddl))
    assert len(set(values(messages_df, "msg_offset"))) == 2
    outgoing_df = to_kafka_records(
        messages_df.withColumnRenamed("msg_offset", "producer_seq")
    )
    assert values(outgoing_df) == [(None, "x"), ("k", "é")]


@pytest.mark.parametrize("file_format", ["json", "csv", "orc"])
def test_reads_non_parquet_file_formats(spark, folder, file_format):
    readings_df = frame(spark, [("orders", 7, START)], ROW_COUNTS)
    readings_df.write.format(file_format).save(folder.path)
    assert values(read_files(spark, folder.path, ROW_COUNTS, file_format)) == values(
        readings_df
    )


def test_jdbc_table_is_cast_to_schema(spark, monkeypatch):
    source_df = frame(
        spark, [(7, "unwanted", "a")], "value long, extra string, key string"
    )
    monkeypatch.setattr(DataFrameReader, "load", lambda reader: source_df)
    result_df = read_jdbc(spark, "jdbc:made-up", "pairs", KEY_VALUE_SCHEMA)
    assert (result_df.schema, values(result_df)) == (KEY_VALUE_SCHEMA, [("a", 7)])


def test_small_batch_lookup_skips_files_without_matching_keys(
    spark, folder, as_if_large
):
    table = AppendTable(folder, KEY_VALUE_SCHEMA, ["key"], indexed=True)
    table.append(
        spark.range(8000, numPartitions=8).selectExpr("md5(string(id)) key", "id value")
    )
    batch_df = spark.range(7998, 8100).selectExpr("md5(string(id)) key")
    matched_df = table.matching(batch_df)
    assert sorted(row.value for row in matched_df.collect()) == [7998, 7999]

    # The plan's first leaf is the table scan, whose metrics report the number of rows read.
    plan = matched_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    assert plan.collectLeaves().head().metrics().apply("numOutputRows").value() == 1000
