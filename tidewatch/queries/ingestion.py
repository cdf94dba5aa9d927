"""Queries for parsing, deduplicating and storing event messages."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidewatch import schemas
from tidewatch.jobs import ingest as jobs
from tidewatch.operators import dead_letters as letters
from tidewatch.operators import events, ingest, messages
from tidewatch.plans.frames import union_all
from tidewatch.plans.scratch import materialize
from tidewatch.sources.catalog import estimate_bucket_count
from tidewatch.sources.inputs import scan_table, stream_table
from tidewatch.sources.warehouse import Warehouse, to_stored_events, temporary_database
from tidewatch.streaming.ingest import start_dedup_messages, start_ingest
from tidewatch.streaming.periods import start_period_dedup

SLICE_DAY = date(2024, 2, 29)
FIRST_OPEN_COHORT = date(2024, 1, 31)
RECENT_AS_OF = datetime(2024, 3, 1)
BACKLOG_LOADS = 3


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event message into typed fields, or an error message if it is invalid."""
    parsed = messages.parse_events(scan_table(spark, data_dir, "event_messages"))
    return parsed.select("msg_offset", "error_message", *messages.EVENT_FORMAT)


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate event messages, dropping any that follow a valid message with the same key."""
    parsed = _load_parsed_events(
        spark, data_dir, "msg_offset", "msg_key", "arrived_at", "error_message"
    )
    return ingest.dedup_messages(parsed)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message backlog and return the resulting event table."""
    warehouse = _create_event_warehouse(spark, data_dir)
    jobs.ingest_events(scan_table(spark, data_dir, "event_messages"), warehouse)
    return warehouse.events.read().select(*schemas.EVENTS.names)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return each message stored as an event or a dead letter."""
    warehouse = _create_event_warehouse(spark, data_dir)
    start_ingest(
        stream_table(spark, data_dir, "event_messages"), warehouse
    ).awaitTermination()
    stored_events = warehouse.events.read().where("msg_offset IS NOT NULL")
    quarantined = warehouse.dead_letters.read().withColumn("target", lit("dead_letter"))
    routed = stored_events.withColumn("target", lit("event")).unionByName(
        quarantined, True
    )
    event_cols = ["event_id", "event_type", "event_time", "user_id"]
    return routed.select(
        "msg_offset", "target", *event_cols, "error_message", "ingested_at"
    )


def stream_named_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucketed event table from the catalog after streaming ingestion and compaction."""
    history = to_stored_events(scan_table(spark, data_dir, "raw_events"))
    backlog = scan_table(spark, data_dir, "event_messages")
    batch_size = backlog.count() // BACKLOG_LOADS + 1
    message_stream = stream_table(spark, data_dir, "event_messages")
    with temporary_database(
        spark, buckets=estimate_bucket_count(history, backlog)
    ) as warehouse:
        warehouse.events.replace(history)
        start_ingest(
            message_stream, warehouse, load_size=batch_size, compact_every=2
        ).awaitTermination()
        return materialize(warehouse.events.read().select(*schemas.EVENTS.names))


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream, suppressing each key for 24 hours after a valid event."""
    warehouse = Warehouse.temporary(spark)
    message_stream = stream_table(spark, data_dir, "event_messages")
    start_dedup_messages(message_stream, warehouse).awaitTermination()
    return warehouse.distinct_messages.read().drop("payload")


def stream_daily_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream, suppressing each key until midnight after a valid event."""
    warehouse = Warehouse.temporary(spark)
    message_stream = stream_table(spark, data_dir, "event_messages")
    start_period_dedup(message_stream, warehouse).awaitTermination()
    return warehouse.first_messages.read().drop("payload")


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table: each rejected raw payload with its error message."""
    warehouse = Warehouse.temporary(spark)
    jobs.store_dead_letters(scan_table(spark, data_dir, "event_messages"), warehouse)
    return warehouse.dead_letters.read()


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and re-ingest the dead letters, and return the outcome for each."""
    warehouse = _create_event_warehouse(spark, data_dir)
    jobs.ingest_events(scan_table(spark, data_dir, "event_messages"), warehouse)
    return jobs.replay_dead_letters(warehouse)


def cluster_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dead letters by failure pattern to help identify faulty producers."""
    parsed = jobs.parse_and_materialize(scan_table(spark, data_dir, "event_messages"))
    return letters.cluster_dead_letters(ingest.dead_letters(parsed))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored, skipped and rejected messages per arrival hour, broken down by reason."""
    columns = ["msg_offset", "msg_key", "arrived_at", "error_message", "event_id"]
    stored_events = scan_table(spark, data_dir, "raw_events")
    return ingest.ingest_reconciliation(
        _load_parsed_events(spark, data_dir, *columns), stored_events
    )


def conflicting_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs whose stored or incoming records conflict on type, time or user."""
    columns = ["error_message", "event_id", "event_type", "event_time", "user_id"]
    stored_events = scan_table(spark, data_dir, "raw_events")
    return ingest.conflicting_event_ids(
        _load_parsed_events(spark, data_dir, *columns), stored_events
    )


def slice_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mart's input events for one daily run, read from a date-partitioned copy."""
    warehouse = Warehouse.temporary(spark)
    jobs.insert_new_events(scan_table(spark, data_dir, "raw_events"), warehouse)
    stored_events = warehouse.events.read()
    events_by_mart = {
        "revenue": events.filter_events(
            stored_events, schemas.ORDER_PLACED, SLICE_DAY, SLICE_DAY
        ),
        "funnel": events.filter_events(stored_events, None, SLICE_DAY, SLICE_DAY),
        "retention": events.filter_events(
            stored_events, schemas.USER_CREATED, FIRST_OPEN_COHORT
        ),
    }
    event_cols = [
        "event_id",
        "event_date",
        "event_type",
        "event_time",
        "user_id",
        "properties_json",
    ]
    return union_all(
        df.select(lit(mart).alias("slice"), *event_cols)
        for mart, df in events_by_mart.items()
    )


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events ingested in the hour up to RECENT_AS_OF, the input to checks run at that time."""
    return events.filter_recent_events(
        scan_table(spark, data_dir, "raw_events"), RECENT_AS_OF
    )


def _create_event_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.temporary(
        spark, event_history=scan_table(spark, data_dir, "raw_events")
    )


def _load_parsed_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return jobs.parse_and_materialize(
        scan_table(spark, data_dir, "event_messages"), columns
    )
