"""The job that repairs schema drift in the stored events."""

import logging
from datetime import datetime

from pyspark.sql.functions import broadcast, col

from tidewatch.jobs.marts import upsert
from tidewatch.operators import marts, migration
from tidewatch.operators.properties import type_properties
from tidewatch.plans.concurrency import run_concurrently
from tidewatch.plans.scratch import materialize_and_count, scratch_scope
from tidewatch.schemas import CURRENT_SCHEMA_VERSION
from tidewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@scratch_scope()
def migrate_event_versions(warehouse: Warehouse, run_at: datetime) -> None:
    """Rewrite the event table in the current schema version and backfill the recovered revenue.

    The event table is replaced last, so a failed run leaves it unchanged. Converted events are
    recorded in ``migrated_events``. Events that cannot be converted are kept as is and listed in
    ``held_events`` with the reason. Ingestion must be paused while this runs.
    """
    events = warehouse.events.read()
    is_current = col("schema_version").eqNullSafe(CURRENT_SCHEMA_VERSION)
    is_migrated = col("outcome") == migration.MIGRATED
    converted = migration.migrate_event_versions(events.where(~is_current))
    converted, migrated_count = materialize_and_count(converted, is_migrated)
    warehouse.held_events.replace(converted.where(~is_migrated))
    if not migrated_count:
        return

    all_events = events.where(is_current).unionByName(converted.select(*events.columns))
    affected_dates = (
        converted.where("recovered_amount IS NOT NULL").select("event_date").distinct()
    )
    # Small enough to broadcast: at most one row per calendar date.
    revenue = marts.daily_revenue(
        all_events.join(broadcast(affected_dates), "event_date", "left_semi")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.migrated_events.insert_new(converted.where(is_migrated)),
        lambda: upsert(warehouse.daily_revenue, revenue, run_at),
    )
    if not warehouse.typed_events.is_new():
        warehouse.typed_events.replace(type_properties(all_events))
    warehouse.events.replace(all_events)
    log.info("Migrated %d events", migrated_count)
