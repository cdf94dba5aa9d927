"""Command-line interface: ``python -m tidewatch <command> --help``."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewatch import schemas
from tidewatch.analysis.analyzers import (
    RULE_ANALYZER,
    Analyzer,
    CachedAnalyzer,
    HostedAnalyzer,
    choose_analyzer,
)
from tidewatch.analysis.clients import CallPolicy, HttpClient
from tidewatch.functions.times import DAY, as_utc
from tidewatch.jobs import (
    end_to_end,
    incidents,
    ingest,
    learning,
    marts,
    migration,
    monitoring,
)
from tidewatch.jobs.housekeeping import compact_tables, reclaimable_folders
from tidewatch.jobs.lineage import merge_lineage, build_builtin_lineage
from tidewatch.jobs.upgrade import UpgradeInputs, upgrade_warehouse
from tidewatch.operators import incident_lineage, incident_store, lineage
from tidewatch.queries.catalog import all_queries
from tidewatch.session import build_session
from tidewatch.sources.inputs import read_files, stream_files
from tidewatch.sources.topics import FolderTopic, Topic, open_topic
from tidewatch.sources.warehouse import CatalogWarehouse, Warehouse
from tidewatch.streaming import incidents as incident_streams
from tidewatch.streaming import ingest as ingest_streams
from tidewatch.streaming import monitoring as check_streams
from tidewatch.streaming import periods
from tidewatch.streaming import shop as shop_streams
from tidewatch.streaming.marts import start_refresh_marts
from tidewatch.streaming.runner import Heartbeat

Option = tuple[str, dict]


class CommandContext:
    """The Spark session, parsed options and configured resources for one CLI invocation."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @cached_property
    def warehouse(self) -> Warehouse:
        opts = self.options
        topics = {
            name: self.topic(vars(opts)[name])
            for name in ("check_topic", "incident_topic")
        }
        if opts.database:
            if opts.event_history or opts.incident_history:
                raise SystemExit(
                    "Named tables adopt nothing in place; load them with `upgrade`"
                )
            layout = {"names": dict(opts.table_name), "buckets": opts.buckets}
            return CatalogWarehouse(
                self.spark, opts.warehouse, opts.database, **layout, **topics
            )
        return Warehouse(
            self.spark,
            opts.warehouse,
            event_history=self.files(opts.event_history, schemas.EVENTS),
            incident_history=self.files(opts.incident_history, schemas.INCIDENTS),
            **topics,
        )

    @property
    def analyzer(self) -> Analyzer:
        opts = self.options
        headers = {
            name: os.environ.get(env_var, "") for name, env_var in opts.model_header
        }
        client = HttpClient(opts.model_url, opts.model, headers, opts.separate_system)
        is_configured = bool(
            opts.model_url and opts.model and all(map(str.strip, headers.values()))
        )
        policy = CallPolicy(calls_per_second=opts.calls_per_second)
        hosted = HostedAnalyzer(opts.model, lambda: client, is_configured, policy)
        if vars(opts).get("reuse_answers"):
            hosted = CachedAnalyzer(hosted, self.warehouse.model_answers)
        return choose_analyzer([hosted], opts.model)

    @property
    def model(self) -> Analyzer:
        if (analyzer := self.analyzer) is RULE_ANALYZER:
            raise SystemExit(
                "Give --model-url and --model, and set the variable of each header"
            )
        return analyzer

    def topic(self, location: str | None) -> Topic | None:
        return open_topic(self.spark, location) if location else None

    def event_messages(self) -> Topic:
        topic = open_topic(self.spark, self.options.messages)
        if isinstance(topic, FolderTopic) and not topic.folder.exists():
            raise SystemExit(f"No messages at {self.options.messages}")
        return topic

    def files(self, path: str | None, schema: StructType) -> DataFrame | None:
        return (
            read_files(self.spark, path, schema, self.options.format) if path else None
        )

    def file_stream(self, path: str, schema: StructType) -> DataFrame:
        return stream_files(self.spark, path, schema, self.options.format)

    def event_stream(self) -> DataFrame:
        if self.options.events:
            return self.file_stream(self.options.events, schemas.EVENTS)
        return self.warehouse.events.read_stream().select(*schemas.EVENTS.names)

    def names(self, node_names: Sequence[str]) -> DataFrame:
        return self.spark.createDataFrame(
            [(name,) for name in node_names], "name string"
        )

    def start_names(self) -> DataFrame | None:
        return self.names(self.options.start) if self.options.start else None


_COMMANDS: dict[str, tuple[Callable[[CommandContext], object], Sequence[Option]]] = {}


def _option(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {"help": help_text, **kwargs}


def iso_time(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_KEY_VALUE_SETTINGS = {"type": name_and_value, "action": "append", "default": []}
_LOCATION_OPTIONS = [
    _option("--warehouse", "root folder of the tables", required=True),
    _option("--database", "keep the main tables under names in this catalog database"),
    _option(
        "--table-name",
        "USUAL=OTHER, to name such a table differently",
        **_KEY_VALUE_SETTINGS,
    ),
    _option(
        "--buckets",
        "buckets of the named event table (default: 64)",
        type=int,
        default=64,
    ),
    _option("--event-history", "existing event table to adopt in place"),
    _option("--incident-history", "existing incident table to adopt in place"),
    _option(
        "--check-topic",
        "folder or kafka://servers/topic?partitions=N (default: built in)",
    ),
    _option(
        "--incident-topic",
        "folder or kafka://servers/topic?partitions=N (default: built in)",
    ),
    _option(
        "--format", "file format of input tables (default: parquet)", default="parquet"
    ),
]
_ENDPOINT_OPTIONS = [
    _option(
        "--model-url",
        "chat endpoint to analyze incidents with (default: use the rules)",
    ),
    _option("--model", "name of the model at that endpoint"),
    _option("--model-header", "HEADER=ENV_VARIABLE", **_KEY_VALUE_SETTINGS),
    _option(
        "--separate-system",
        "send the system message as its own field",
        action="store_true",
    ),
    _option(
        "--calls-per-second",
        "quota for all calls together, retries included",
        type=float,
    ),
]
_MODEL_OPTIONS = [
    *_ENDPOINT_OPTIONS,
    _option("--reuse-answers", "keep answers by prompt", action="store_true"),
]
_PERIOD_OPTIONS = [
    _option("--first", "time of the first check (default: the last)", type=iso_time),
    _option(
        "--last", "time of the last check (default: now)", type=iso_time, default="now"
    ),
]
_MESSAGES_OPTION = _option(
    "--messages", "event messages: folder or kafka://servers/topic", required=True
)
_RUN_AT_OPTION = _option(
    "--run-at", "time, UTC unless zoned (default: now)", type=iso_time, default="now"
)
_REQUESTS_OPTION = _option(
    "--requests", "file or folder of resolution requests", required=True
)
_CHECKS_OPTION = _option("--checks", "file or folder of typed checks", required=True)
_READINGS_OPTION = _option("--readings", "file or folder of table sizes", required=True)
_CUTOFF_OPTION = _option(
    "--cutoff", "train on what came before this time", type=iso_time, required=True
)
_DAY_OPTION = _option("--day", "refresh only this date", type=date.fromisoformat)
_START_OPTION = _option(
    "--start", "names to start from (default: all)", nargs="+", default=[]
)
_MAX_DEPTH_OPTION = _option("--max-depth", "steps to follow", type=int, default=6)
_OUTPUT_OPTION = _option(
    "--output", "new folder for the whole result (default: print its first rows)"
)
_EVERY_OPTION = _option(
    "--every", "keep running, polling at this many seconds", type=seconds
)
_CHECK_DEDUP_KEYS = {
    "status": incidents.CHECK_STATUS_DEDUP_KEY,
    "check": incidents.CHECK_DEDUP_KEY,
    "message": incidents.NO_DEDUP_KEY,
}
_COUNT_OPTION = _option(
    "--count",
    "what counts once (default: status)",
    choices=_CHECK_DEDUP_KEYS,
    default="status",
)
_APPLY_REPEATS_OPTION = _option(
    "--apply-repeats", "let a repeated message reopen", action="store_true"
)
_EVENTS_OPTION = _option(
    "--events", "folder of arriving events (default: the warehouse's own)"
)


def _command(
    name: str, *options: Option, locations: Sequence[Option] = tuple(_LOCATION_OPTIONS)
):
    def register(handler: Callable[[CommandContext], object]):
        _COMMANDS[name] = handler, [*options, *locations]
        return handler

    return register


@_command("ingest", _MESSAGES_OPTION)
def _ingest(run: CommandContext):
    """Ingest event messages into the event and dead-letter tables."""
    ingest.ingest_events(run.event_messages().read(), run.warehouse)


@_command("replay-dead-letters", _OUTPUT_OPTION)
def _replay_dead_letters(run: CommandContext):
    """Repair dead-letter records and store the recovered events."""
    return ingest.replay_dead_letters(run.warehouse)


@_command("migrate-events", _RUN_AT_OPTION)
def _migrate_events(run: CommandContext):
    """Migrate events to the expected schema version and backfill their missing revenue."""
    migration.migrate_event_versions(run.warehouse, run.options.run_at)


@_command(
    "upgrade",
    _option("--events", "event table to load", required=True),
    _option("--incidents", "incident table to load", required=True),
    _MESSAGES_OPTION,
    _RUN_AT_OPTION,
)
def _upgrade(run: CommandContext):
    """Load existing tables, migrate the events, and apply event and incident messages."""
    opts, warehouse = run.options, run.warehouse
    tables = run.files(opts.events, schemas.EVENTS), run.files(
        opts.incidents, schemas.INCIDENTS
    )
    message_dfs = run.event_messages().read(), warehouse.incident_topic.read()
    upgrade_warehouse(UpgradeInputs(*tables, *message_dfs), warehouse, opts.run_at)


@_command("type-events", _RUN_AT_OPTION)
def _type_events(run: CommandContext):
    """Store new events with typed properties and upsert the revenue mart from typed events."""
    ingest.insert_new_typed_events(run.warehouse)
    marts.refresh_typed_revenue(run.warehouse, run.options.run_at)


@_command(
    "audit-marts",
    _RUN_AT_OPTION,
    _option("--repair", "upsert what is wrong", action="store_true"),
)
def _audit_marts(run: CommandContext):
    """Reconcile the marts against the event table and record every discrepancy."""
    marts.audit_marts(run.warehouse, run.options.run_at, run.options.repair)


@_command("refresh-revenue", _RUN_AT_OPTION, _DAY_OPTION)
def _refresh_revenue(run: CommandContext):
    """Upsert the revenue mart."""
    marts.refresh_daily_revenue(run.warehouse, run.options.run_at, run.options.day)


@_command("refresh-funnel", _RUN_AT_OPTION, _DAY_OPTION)
def _refresh_funnel(run: CommandContext):
    """Upsert the funnel mart."""
    marts.refresh_user_funnel(run.warehouse, run.options.run_at, run.options.day)


@_command("refresh-retention", _RUN_AT_OPTION)
def _refresh_retention(run: CommandContext):
    """Upsert the recent cohorts of the retention mart."""
    marts.refresh_user_retention(run.warehouse, run.options.run_at)


@_command(
    "refresh-sketches",
    _option("--since", "first date to redo", type=date.fromisoformat),
)
def _refresh_sketches(run: CommandContext):
    """Upsert the daily sketches of active users."""
    marts.refresh_user_sketches(run.warehouse, run.options.since)


@_command("messages-to-marts", _MESSAGES_OPTION)
def _messages_to_marts(run: CommandContext):
    """Ingest event messages, then refresh all three marts."""
    end_to_end.messages_to_marts(run.event_messages().read(), run.warehouse)


@_command(
    "check-row-counts",
    _RUN_AT_OPTION,
    _option("--table", "NAME=PATH (default: events and marts)", **_KEY_VALUE_SETTINGS),
)
def _check_row_counts(run: CommandContext):
    """Check each table's row count against its baseline, the first recorded count."""
    reader = run.spark.read.format(run.options.format)
    tables = {name: reader.load(path) for name, path in run.options.table or []}
    monitoring.monitor_row_counts(run.warehouse, run.options.run_at, tables)


@_command("check-date-sizes", _OUTPUT_OPTION)
def _check_date_sizes(run: CommandContext):
    """Check the event count of each date partition against the preceding dates."""
    return monitoring.check_date_partition_sizes(run.warehouse).orderBy(
        "event_date", ascending=False
    )


@_command("check-null-rates", *_PERIOD_OPTIONS)
def _check_null_rates(run: CommandContext):
    """Check null rates in the trailing hour, at a single time or over a time range."""
    end_time = run.options.last
    monitoring.monitor_null_rates(
        run.warehouse, run.options.first or end_time, end_time
    )


@_command("check-schema-drift", *_PERIOD_OPTIONS)
def _check_schema_drift(run: CommandContext):
    """Warn of schema drift in the trailing hour, at a single time or over a time range."""
    end_time = run.options.last
    monitoring.monitor_schema_drift(
        run.warehouse, run.options.first or end_time, end_time
    )


@_command("publish-checks", _CHECKS_OPTION)
def _publish_checks(run: CommandContext):
    """Publish the non-passing results in a table of checks to the check topic."""
    monitoring.publish_checks(
        run.files(run.options.checks, schemas.CHECKS), run.warehouse
    )


@_command(
    "raise-incidents",
    _COUNT_OPTION,
    _option("--complete-until", "wait for no message before this time", type=iso_time),
    _option("--load", "number to record in the check receipts", type=int),
    *_MODEL_OPTIONS,
)
def _raise_incidents(run: CommandContext):
    """Create and publish incidents from new failures in the check topic."""
    warehouse, opts = run.warehouse, run.options
    consumer_args = _CHECK_DEDUP_KEYS[opts.count], opts.complete_until, opts.load
    incidents.consume_checks(
        warehouse.check_topic, warehouse, run.analyzer, *consumer_args
    )


@_command("analyze-failures", _CHECKS_OPTION, *_MODEL_OPTIONS)
def _analyze_failures(run: CommandContext):
    """Create and publish incidents from the failures in a table of checks."""
    checks_df = run.files(run.options.checks, schemas.CHECKS)
    incidents.analyze_failures(checks_df, run.warehouse, run.analyzer)


@_command("enrich", _CHECKS_OPTION, *_MODEL_OPTIONS)
def _enrich(run: CommandContext):
    """Enrich the failures in a table of checks using a model, storing each call once."""
    checks_df = run.files(run.options.checks, schemas.CHECKS)
    incidents.enrich_with_model(checks_df, run.warehouse, run.model)


@_command("answer-prompts", _CHECKS_OPTION, *_ENDPOINT_OPTIONS, _OUTPUT_OPTION)
def _answer_prompts(run: CommandContext):
    """Get model responses for the failures in a table of checks, reusing cached responses."""
    checks_df = run.files(run.options.checks, schemas.CHECKS)
    return incidents.answer_prompts(checks_df, run.warehouse.model_answers, run.model)


@_command("store-incidents", _APPLY_REPEATS_OPTION)
def _store_incidents(run: CommandContext):
    """Upsert new messages from the incident topic into the incident table."""
    incidents.consume_incidents(run.warehouse, not run.options.apply_repeats)


@_command("checks-to-incidents", _CHECKS_OPTION, *_MODEL_OPTIONS)
def _checks_to_incidents(run: CommandContext):
    """Publish a table of checks and store the resulting incidents without duplicates."""
    checks_df = run.files(run.options.checks, schemas.CHECKS)
    end_to_end.checks_to_incidents(checks_df, run.warehouse, run.analyzer)


@_command("messages-to-incidents", _MESSAGES_OPTION, _RUN_AT_OPTION, *_MODEL_OPTIONS)
def _messages_to_incidents(run: CommandContext):
    """Ingest event messages, check null rates, and store the resulting incidents."""
    messages_df = run.event_messages().read()
    end_to_end.messages_to_incidents(
        messages_df, run.warehouse, run.options.run_at, run.analyzer
    )


@_command("row-counts-to-incidents", _READINGS_OPTION, *_MODEL_OPTIONS)
def _row_counts_to_incidents(run: CommandContext):
    """Check table row counts for anomalies and store the resulting incidents."""
    row_counts_df = run.files(run.options.readings, schemas.ROW_COUNTS)
    end_to_end.row_counts_to_incidents(row_counts_df, run.warehouse, run.analyzer)


@_command("resolve-incidents", _REQUESTS_OPTION)
def _resolve_incidents(run: CommandContext):
    """Apply a table of resolution requests."""
    requests_df = run.files(run.options.requests, schemas.RESOLUTION_REQUESTS)
    incidents.resolve_incidents(requests_df, run.warehouse)


@_command(
    "resolve",
    _option("id", "incident id"),
    _option("--notes", "what fixed it"),
    _RUN_AT_OPTION,
)
def _resolve(run: CommandContext):
    """Resolve one incident."""
    request = (run.options.id, run.options.notes, run.options.run_at)
    requests_df = run.spark.createDataFrame([request], schemas.RESOLUTION_REQUESTS)
    incidents.resolve_incidents(requests_df, run.warehouse)


@_command(
    "similar-incidents",
    _option("--classification", "one class (default: all)"),
    _OUTPUT_OPTION,
)
def _similar_incidents(run: CommandContext):
    """List the ten most recent incidents for a classification."""
    incidents_df = run.warehouse.incidents.read()
    return incident_store.similar_incidents(incidents_df, run.options.classification)


@_command("publish-incidents")
def _publish_incidents(run: CommandContext):
    """Publish the incident table to the incident topic."""
    incidents.publish_incidents(run.warehouse)


@_command("export-incidents")
def _export_incidents(run: CommandContext):
    """Export the incident table with a flattened schema."""
    incidents.export_flat_incidents(run.warehouse)


@_command("learn-classes", _CUTOFF_OPTION, _OUTPUT_OPTION)
def _learn_classes(run: CommandContext):
    """Train and save an incident classifier, then classify incidents after the cutoff."""
    return learning.learn_incident_classes(run.warehouse, run.options.cutoff)


@_command("learn-false-alarms", _CUTOFF_OPTION, _OUTPUT_OPTION)
def _learn_false_alarms(run: CommandContext):
    """Train and save a false alarm model, then score incidents after the cutoff."""
    return learning.learn_false_alarms(run.warehouse, run.options.cutoff)


@_command("learn-user-return", _CUTOFF_OPTION, _OUTPUT_OPTION)
def _learn_user_return(run: CommandContext):
    """Train and save a user retention model, then score sign-ups after the training period."""
    return learning.learn_user_return(run.warehouse, run.options.cutoff.date() - DAY)


@_command(
    "merge-lineage",
    _option(
        "--declarations", "NODES EDGES tables (default: the platform's own)", nargs=2
    ),
    _option("--load", "number to stamp on what is new", type=int, default=1),
)
def _merge_lineage(run: CommandContext):
    """Merge declared nodes and edges into the lineage graph."""
    if run.options.declarations:
        nodes_and_edges = map(
            run.files, run.options.declarations, [schemas.NODES, schemas.EDGES]
        )
    else:
        nodes_and_edges = build_builtin_lineage(run.spark)
    merge_lineage(*nodes_and_edges, run.warehouse, run.options.load)


@_command(
    "upstream",
    _START_OPTION,
    _option("--max-hops", "jobs to pass", type=int, default=1),
    _OUTPUT_OPTION,
)
def _upstream(run: CommandContext):
    """List the upstream dependencies of the given tables."""
    edges_df = run.warehouse.lineage_edges.read()
    upstream_df = lineage.find_upstream_tables(
        edges_df, run.start_names(), run.options.max_hops
    )
    return upstream_df.orderBy("source", "depth", "affected_table")


@_command("downstream", _START_OPTION, _OUTPUT_OPTION)
def _downstream(run: CommandContext):
    """List the downstream consumers of the tables written by the given jobs."""
    return lineage.downstream_dependencies(
        run.warehouse.lineage_edges.read(), run.start_names()
    )


@_command("impact", _START_OPTION, _MAX_DEPTH_OPTION, _OUTPUT_OPTION)
def _impact(run: CommandContext):
    """List the jobs and tables downstream of the given tables."""
    edges_df = run.warehouse.lineage_edges.read()
    impact_df = lineage.analyze_impact(
        edges_df, run.start_names(), run.options.max_depth
    )
    return impact_df.orderBy("source", "distance", "name")


@_command("exposure", _OUTPUT_OPTION)
def _exposure(run: CommandContext):
    """List each table's upstream dependency count and its exposure to incidents."""
    tables = run.warehouse.incidents, run.warehouse.lineage_edges
    return incident_lineage.table_exposure(*(table.read() for table in tables))


@_command(
    "look-up-lineage",
    _option(
        "--tables", "tables whose inputs and impact to list", nargs="+", default=[]
    ),
    _option("--jobs", "jobs whose dependents to list", nargs="+", default=[]),
    _MAX_DEPTH_OPTION,
    _OUTPUT_OPTION,
)
def _look_up_lineage(run: CommandContext):
    """Run the upstream, downstream and impact lookups for the given tables and jobs."""
    opts = run.options
    tables_df = run.names(opts.tables)
    jobs_df = run.names(opts.jobs)
    edges_df = run.warehouse.lineage_edges.read()
    return lineage.lineage_lookups(edges_df, tables_df, jobs_df, opts.max_depth)


@_command(
    "stream-ingest",
    _MESSAGES_OPTION,
    _EVERY_OPTION,
    _option("--load-size", "save progress after about this many messages", type=int),
    _option(
        "--compact-every",
        "pack the files of named tables after this many loads, or 0 (default: %(default)s)",
        type=int,
        default=ingest_streams.COMPACT_EVERY,
    ),
)
def _stream_ingest(run: CommandContext):
    """Start or resume streaming ingestion."""
    messages_df = run.event_messages().read_stream()
    opts = run.options
    return ingest_streams.start_ingest(
        messages_df, run.warehouse, opts.every, opts.load_size, opts.compact_every
    )


@_command("stream-dedup", _MESSAGES_OPTION, _EVERY_OPTION)
def _stream_dedup(run: CommandContext):
    """Start or resume deduplication by message key."""
    messages_df = run.event_messages().read_stream()
    return ingest_streams.start_dedup_messages(
        messages_df, run.warehouse, run.options.every
    )


@_command("stream-marts", _EVENTS_OPTION, _EVERY_OPTION)
def _stream_marts(run: CommandContext):
    """Start or resume the streaming refresh of the marts."""
    return start_refresh_marts(run.event_stream(), run.warehouse, run.options.every)


@_command("stream-unpaid-orders", _EVENTS_OPTION, _EVERY_OPTION)
def _stream_unpaid_orders(run: CommandContext):
    """Start or resume flagging unpaid orders."""
    return shop_streams.start_unpaid_orders(
        run.event_stream(), run.warehouse, run.options.every
    )


@_command("stream-sessions", _EVENTS_OPTION, _EVERY_OPTION)
def _stream_sessions(run: CommandContext):
    """Start or resume event sessionization."""
    return shop_streams.start_user_sessions(
        run.event_stream(), run.warehouse, run.options.every
    )


@_command("stream-null-rates", _EVENTS_OPTION, _EVERY_OPTION)
def _stream_null_rates(run: CommandContext):
    """Start or resume null rate checks."""
    events_df = run.event_stream()
    return check_streams.start_null_rate_checks(
        events_df, run.warehouse, run.options.every
    )


@_command("stream-schema-drift", _EVENTS_OPTION, _EVERY_OPTION)
def _stream_schema_drift(run: CommandContext):
    """Start or resume schema drift checks."""
    events_df = run.event_stream()
    return check_streams.start_schema_drift_checks(
        events_df, run.warehouse, run.options.every
    )


@_command("stream-row-counts", _READINGS_OPTION, _EVERY_OPTION)
def _stream_row_counts(run: CommandContext):
    """Start or resume row count checks."""
    row_counts_df = run.file_stream(run.options.readings, schemas.ROW_COUNTS)
    return check_streams.start_row_count_checks(
        row_counts_df, run.warehouse, run.options.every
    )


@_command("stream-incidents", _EVERY_OPTION, _COUNT_OPTION, *_MODEL_OPTIONS)
def _stream_incidents(run: CommandContext):
    """Start or resume raising and storing incidents from the check topic."""
    checks_df = run.warehouse.check_topic.read_stream()
    opts = run.options
    stream_args = run.analyzer, _CHECK_DEDUP_KEYS[opts.count]
    return incident_streams.start_incidents(
        checks_df, run.warehouse, opts.every, *stream_args
    )


@_command(
    "stream-incident-store", _REQUESTS_OPTION, _EVERY_OPTION, _APPLY_REPEATS_OPTION
)
def _stream_incident_store(run: CommandContext):
    """Start or resume applying incident messages and resolution requests."""
    messages_df = run.warehouse.incident_topic.read_stream()
    requests_df = run.file_stream(run.options.requests, schemas.RESOLUTION_REQUESTS)
    stream_args = run.options.every, not run.options.apply_repeats
    return incident_streams.start_incident_store(
        messages_df, requests_df, run.warehouse, *stream_args
    )


@_command("stream-daily-dedup", _MESSAGES_OPTION, _EVERY_OPTION)
def _stream_daily_dedup(run: CommandContext):
    """Start or resume deduplication by message key, with state that resets at midnight."""
    messages_df = run.event_messages().read_stream()
    return periods.start_period_dedup(messages_df, run.warehouse, run.options.every)


@_command("stream-weekly-baselines", _READINGS_OPTION, _EVERY_OPTION)
def _stream_weekly_baselines(run: CommandContext):
    """Start or resume row count checks that use each week's first count as the baseline."""
    row_counts_df = run.file_stream(run.options.readings, schemas.ROW_COUNTS)
    return periods.start_period_baselines(
        row_counts_df, run.warehouse, run.options.every
    )


@_command("stream-daily-incidents", _EVERY_OPTION, *_MODEL_OPTIONS)
def _stream_daily_incidents(run: CommandContext):
    """Start or resume raising incidents only when three failures occur on the same day."""
    checks_df = run.warehouse.check_topic.read_stream()
    trigger_interval = run.options.every
    return periods.start_period_incidents(
        checks_df, run.warehouse, trigger_interval, analyzer=run.analyzer
    )


_CLOCKED_STREAMS = [
    check_streams.NULL_RATES,
    check_streams.SCHEMA_DRIFT,
    shop_streams.UNPAID_ORDERS,
    shop_streams.USER_SESSIONS,
]


@_command(
    "advance-clock",
    _option("stream", "the stream that waits", choices=_CLOCKED_STREAMS),
    _option(
        "--to",
        "time up to which all events are delivered",
        type=iso_time,
        required=True,
    ),
)
def _advance_clock(run: CommandContext):
    """Advance an idle stream's event time so that it can emit its pending results."""
    Heartbeat(run.warehouse.stream_folder(run.options.stream)).advance(run.options.to)


@_command("compact")
def _compact(run: CommandContext):
    """Compact the small files appended to catalog tables. Run only while no load is active."""
    if not run.options.database:
        raise SystemExit("Only named tables can be compacted; give --database")
    for name, row_count in compact_tables(run.warehouse).items():
        print(f"{name}: {row_count} rows packed")


@_command("list-released")
def _list_reclaimable_folders(run: CommandContext):
    """Print the folders of old table versions and stream state, which are safe to delete."""
    for path in reclaimable_folders(run.warehouse):
        print(path)


@_command(
    "show",
    _option("table", "for example events, daily_revenue or incidents"),
    _OUTPUT_OPTION,
)
def _show(run: CommandContext):
    """Read a warehouse table."""
    tables = run.warehouse.tables()
    if run.options.table not in tables:
        raise SystemExit(
            f"No table {run.options.table!r}; choose from {', '.join(tables)}"
        )
    return tables[run.options.table].read()


@_command(
    "query",
    _option("name", "one of: %(choices)s", choices=all_queries(), metavar="name"),
    _option("--data-dir", "folder of the input tables", required=True),
    _OUTPUT_OPTION,
    locations=(),
)
def _query(run: CommandContext):
    """Run a predefined query over a folder of input tables."""
    return all_queries()[run.options.name](run.spark, run.options.data_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="tidewatch")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = options.action(CommandContext(spark or build_session(), options))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=False)
