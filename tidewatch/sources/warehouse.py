"""Names, keys and storage layouts of the tables and topics that the jobs write."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from tidewatch import schemas
from tidewatch.functions.times import utc_date
from tidewatch.plans.scratch import create_scratch_folder
from tidewatch.sources.catalog import CatalogAppendTable, CatalogUpsertTable, quoted
from tidewatch.sources.folders import Folder
from tidewatch.sources.tables import (
    AppendTable,
    UpsertTable,
    RewritableTable,
    Table,
    VersionedTable,
)
from tidewatch.sources.topics import FolderTopic, Outbox, Topic


class Warehouse:
    """The tables and topics under one root folder. Each is created on first write.

    ``event_history`` and ``incident_history`` register existing tables without copying them: their
    rows are treated as already stored, and only inserts and updates are written under the root.
    Publishing to an external topic goes through an :class:`Outbox`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        event_history: DataFrame | None = None,
        incident_history: DataFrame | None = None,
        check_topic: Topic | None = None,
        incident_topic: Topic | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, str(root))

        history = None if event_history is None else to_stored_events(event_history)
        self.events = self._events("raw_events", schemas.STORED_EVENTS, history)
        self.typed_events = self._events("typed_events", schemas.TYPED_EVENTS)
        self.dead_letters = self._log(
            "dead_letters", schemas.DEAD_LETTERS, ["id"], "msg_offset"
        )
        self.seen_keys = AppendTable(
            self.root.child("seen_message_keys"),
            schemas.SEEN_KEYS,
            ["msg_key"],
            indexed=True,
        )
        self.distinct_messages = self._messages(
            "distinct_messages", schemas.DISTINCT_MESSAGES
        )
        self.first_messages = self._messages("first_messages", schemas.MESSAGES)
        self.migrated_events = self._log(
            "migration_log", schemas.MIGRATED_EVENTS, ["event_id"]
        )
        self.held_events = self._versioned("held_events", schemas.QUARANTINED_EVENTS)

        self.daily_revenue = self._versioned(
            schemas.REVENUE_MART, schemas.DAILY_REVENUE
        )
        self.user_funnel = self._versioned(schemas.FUNNEL_MART, schemas.USER_FUNNEL)
        self.user_retention = self._versioned(
            schemas.RETENTION_MART, schemas.USER_RETENTION
        )
        self.mart_audits = self._log(
            "mart_audits",
            schemas.MART_AUDITS,
            ["audited_at", "table_name", "date", "measure"],
        )
        self.user_sketches = self._versioned("user_sketches", schemas.USER_SKETCHES)
        self.unpaid_orders = self._log(
            "unpaid_orders", schemas.UNPAID_ORDERS, ["event_id"]
        )
        self.late_sales_events = self._log(
            "late_sales_events", schemas.EVENTS, ["event_id"]
        )
        self.user_sessions = self._log(
            "user_sessions", schemas.USER_SESSIONS, ["user_id", "session_start"]
        )
        self.late_session_events = self._log(
            "late_session_events", schemas.EVENTS, ["event_id"]
        )

        self.baselines = self._log(
            "row_count_baselines", schemas.BASELINES, ["table_name"]
        )
        self.late_readings = self._log(
            "late_readings", schemas.ROW_COUNTS, schemas.ROW_COUNTS.names
        )
        self.row_count_checks = self._log(
            "row_count_checks", schemas.ROW_COUNT_CHECKS, ["check_id"], "check_seq"
        )
        self.null_rate_checks = self._checks(
            "null_rate_checks", schemas.NULL_RATE_CHECKS
        )
        self.schema_drift_checks = self._checks(
            "schema_drift_checks", schemas.SCHEMA_DRIFT_CHECKS
        )
        self.check_topic = self._topic("check_messages", check_topic)
        self.check_receipts = self._messages("check_receipts", schemas.RECEIPTS)
        self.dropped_checks = self._messages("dropped_checks", schemas.DROPPED_MESSAGES)

        self.raised_incidents = self._log(
            "raised_incidents", schemas.RAISED_INCIDENTS, ["incident_id"], "last_seq"
        )
        self.lapsed_failures = self._log(
            "lapsed_failures", schemas.FAILURES, ["check_seq"], "check_seq"
        )
        self.model_answers = AppendTable(
            self.root.child("model_answers"),
            schemas.MODEL_ANSWERS,
            ["prompt_id"],
            indexed=True,
        )
        self.model_calls = self._log(
            "model_calls", schemas.MODEL_CALLS, ["incident_id", "task"], "last_seq"
        )
        self.incident_topic = self._topic("incident_messages", incident_topic)
        self.dropped_incidents = self._messages(
            "dropped_incidents", schemas.DROPPED_MESSAGES
        )
        if incident_history is not None:
            incident_history = to_stored_incidents(incident_history)
        self.incidents = self._versioned(
            "incidents", schemas.STORED_INCIDENTS, incident_history
        )
        self.flat_incidents = self._versioned("flat_incidents", schemas.FLAT_INCIDENTS)

        self.lineage_nodes = self._declarations("lineage_nodes", schemas.NODES)
        self.lineage_edges = self._declarations("lineage_edges", schemas.EDGES)

    @classmethod
    def temporary(cls, spark: SparkSession, **options) -> "Warehouse":
        """Create an empty warehouse on shared storage that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark), **options)

    def tables(self) -> dict[str, Table]:
        """Return all tables, keyed by attribute name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def marts(self) -> dict[str, UpsertTable]:
        """Return the three daily marts, keyed by table name."""
        return {
            schemas.REVENUE_MART: self.daily_revenue,
            schemas.FUNNEL_MART: self.user_funnel,
            schemas.RETENTION_MART: self.user_retention,
        }

    def monitored_tables(self) -> dict[str, Table]:
        """Return the tables whose row counts are monitored by default."""
        return {"raw_events": self.events, **self.marts()}

    def stream_folder(self, name: str) -> Folder:
        """Return the checkpoint and state folder for the named stream or consumer."""
        return self.root.child(f"streams/{name}")

    def _topic(self, name: str, external_topic: Topic | None) -> Topic:
        if external_topic is None:
            return FolderTopic(self.root.child(name))
        return Outbox(external_topic, self.stream_folder(f"{name}_outbox"))

    def _events(
        self, name: str, schema: StructType, history: DataFrame | None = None
    ) -> RewritableTable:
        # Sorting within each date lets the monitors skip row groups by ingestion time.
        return RewritableTable(
            self.root.child(name),
            schema,
            ["event_id"],
            partition_by=["event_date"],
            sort_by=["event_date", "ingested_at", "event_id"],
            indexed=True,
            history=history,
        )

    def _log(
        self,
        name: str,
        schema: StructType,
        key: list[str],
        monotonic_column: str | None = None,
    ) -> AppendTable:
        return AppendTable(self.root.child(name), schema, key, rising=monotonic_column)

    def _checks(self, name: str, schema: StructType) -> VersionedTable:
        return VersionedTable(self.root.child(name), schema, ["check_id"])

    def _messages(self, name: str, schema: StructType) -> AppendTable:
        return self._log(name, schema, ["msg_offset"], "msg_offset")

    def _declarations(self, name: str, key_schema: StructType) -> AppendTable:
        return self._log(
            name, schemas.schema(key_schema, first_load=schemas.INT), key_schema.names
        )

    def _versioned(
        self, name: str, schema: StructType, history: DataFrame | None = None
    ) -> VersionedTable:
        """Return a versioned table keyed by its first column."""
        return VersionedTable(self.root.child(name), schema, schema.names[:1], history)


class CatalogWarehouse(Warehouse):
    """A warehouse that exposes events, dead letters, marts, checks and incidents as catalog tables.

    Tables are created in ``database`` and named after their folders unless overridden in ``names``.
    The catalog must persist across applications, as a metastore does. ``buckets`` is the bucket
    count for events and message keys, and should not change once the tables are created.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str,
        *,
        names: Mapping[str, str] | None = None,
        buckets: int = 64,
        check_topic: Topic | None = None,
        incident_topic: Topic | None = None,
    ):
        super().__init__(
            spark, root, check_topic=check_topic, incident_topic=incident_topic
        )
        self.database, self._names = database, names or {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")

        self.events = self._named_log(self.events, buckets)
        self.typed_events = self._named_log(self.typed_events, buckets)
        self.seen_keys = self._named_log(self.seen_keys, buckets)
        self.dead_letters = self._named_log(self.dead_letters)
        self.daily_revenue = self._named(self.daily_revenue, trunc("date", "month"))
        self.user_funnel = self._named(self.user_funnel, trunc("date", "month"))
        self.user_retention = self._named(
            self.user_retention, trunc("cohort_date", "month")
        )
        self.null_rate_checks = self._named(
            self.null_rate_checks, utc_date("checked_at")
        )
        self.schema_drift_checks = self._named(
            self.schema_drift_checks, utc_date("checked_at")
        )
        self.incidents = self._named(self.incidents, utc_date("created_at"))

    def _name_of(self, table: Table) -> str:
        default_name = table.folder.path.rpartition("/")[2]
        return f"{self.database}.{self._names.get(default_name, default_name)}"

    def _named_log(
        self, table: AppendTable, buckets: int | None = None
    ) -> CatalogAppendTable:
        return CatalogAppendTable(
            **vars(table), name=self._name_of(table), buckets=buckets
        )

    def _named(self, table: UpsertTable, period: Column) -> CatalogUpsertTable:
        return CatalogUpsertTable(
            table.folder, table.schema, table.key, self._name_of(table), period
        )


@contextmanager
def temporary_database(spark: SparkSession, **options) -> Iterator[CatalogWarehouse]:
    """Yield an empty warehouse in a new database, which is dropped from the catalog on exit."""
    database = f"tidewatch_{uuid.uuid4().hex}"
    try:
        yield CatalogWarehouse(spark, create_scratch_folder(spark), database, **options)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def to_stored_incidents(incidents: DataFrame) -> DataFrame:
    """Add a null ``applied_offset`` to external incidents, as no topic message was applied yet."""
    null_offset = lit(None).cast("long").alias("applied_offset")
    return incidents.select(*schemas.INCIDENTS.names, null_offset)


def to_stored_events(events: DataFrame) -> DataFrame:
    """Return events with their partition date and source message offset (null if absent)."""
    offset = (
        col("msg_offset") if "msg_offset" in events.columns else lit(None).cast("long")
    )
    return events.select(
        *schemas.EVENTS.names,
        offset.alias("msg_offset"),
        utc_date("event_time").alias("event_date"),
    )
