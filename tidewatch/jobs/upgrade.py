"""The job that imports existing events and incidents into a warehouse and brings it up to date."""

from collections.abc import Callable
from contextvars import copy_context
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tidewatch.jobs.incidents import insert_new_incidents, store_incidents
from tidewatch.jobs.ingest import ingest_events, insert_new_events
from tidewatch.jobs.marts import refresh_changed_dates, sum_settled_events
from tidewatch.jobs.migration import migrate_event_versions
from tidewatch.plans.concurrency import run_concurrently
from tidewatch.plans.scratch import scratch_scope
from tidewatch.sources.warehouse import Warehouse

LOADED = "loaded"
MIGRATED = "migrated"
INGESTED = "ingested"


@dataclass(frozen=True)
class UpgradeInputs:
    """The legacy tables and the messages that have not yet been applied to them."""

    raw_events: DataFrame
    incidents: DataFrame
    event_messages: DataFrame
    incident_messages: DataFrame


def upgrade_warehouse(
    inputs: UpgradeInputs,
    warehouse: Warehouse,
    run_at: datetime,
    after_stage: Callable[[str], object] = lambda stage: None,
) -> None:
    """Load the legacy tables, migrate events to the current schema version, and apply the messages.

    After each stage, the marts are refreshed to match the event table and ``after_stage`` is
    called with the stage name. Every stage is idempotent. Events ingested from the messages keep
    their schema version until the next migration.
    """
    stages = {
        LOADED: [
            lambda: insert_new_events(inputs.raw_events, warehouse),
            lambda: insert_new_incidents(inputs.incidents, warehouse),
        ],
        MIGRATED: [lambda: migrate_event_versions(warehouse, run_at)],
        INGESTED: [
            lambda: ingest_events(inputs.event_messages, warehouse),
            lambda: store_incidents(inputs.incident_messages, warehouse),
        ],
    }
    # Run ``after_stage`` in the caller's scratch scope, so what it materializes outlives this one.
    caller_context = copy_context()
    settled_totals = None
    with scratch_scope():
        for stage, jobs in stages.items():
            run_concurrently(warehouse.spark, *jobs)
            if stage == MIGRATED:
                # The event table is append-only from here, so aggregate the migrated events once.
                settled_totals = sum_settled_events(warehouse)
            refresh_changed_dates(warehouse, run_at, settled_totals)
            caller_context.run(after_stage, stage)
