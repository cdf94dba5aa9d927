"""Jobs that load event messages into the event and dead-letter tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if, expr, isnull, lit

from tidewatch.operators import ingest
from tidewatch.operators.dead_letters import repair_dead_letters, with_replay_outcome
from tidewatch.operators.messages import filter_valid, parse_events, drop_valid_payloads
from tidewatch.operators.properties import type_properties
from tidewatch.plans.concurrency import run_concurrently
from tidewatch.plans.scratch import materialize, scratch_scope
from tidewatch.sources.warehouse import Warehouse, to_stored_events

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """The number of rows a load inserted into each table."""

    events: int
    dead_letters: int


def parse_and_materialize(
    messages: DataFrame,
    columns: Sequence[str] = ("*",),
    counts: Observation | None = None,
) -> DataFrame:
    """Parse messages and materialize them so later steps can rescan only the columns they need.

    If given, ``counts`` collects the ``valid`` and ``rejected`` counts in the same pass.
    """
    parsed = drop_valid_payloads(parse_events(messages))
    if counts is not None:
        valid_count = count_if(isnull("error_message")).alias("valid")
        parsed = parsed.observe(
            counts, valid_count, count("error_message").alias("rejected")
        )
    return materialize(parsed.select(*columns))


@scratch_scope()
def ingest_events(messages: DataFrame, warehouse: Warehouse) -> IngestReport:
    """Insert new events from the messages and quarantine the rejected payloads.

    Loads must run in log order and may cover overlapping offsets. Each deduplication key is stored
    with its first valid offset, so rerunning a load makes the same decisions and inserts nothing.
    """
    counts = Observation()
    parsed = parse_and_materialize(messages, counts=counts)
    valid_count = counts.get["valid"]
    rejected_count = counts.get["rejected"]
    claimed_keys = _claim_dedup_keys(parsed, warehouse)
    events = ingest.deduplicate_events(
        ingest.dedup_messages(filter_valid(parsed), claimed_keys, valid_count)
    )
    new_events = to_stored_events(
        warehouse.events.absent(events, parsed, valid_count + rejected_count)
    )
    inserted_counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.events.append(new_events),
        lambda: warehouse.dead_letters.insert_new(
            ingest.dead_letters(parsed, claimed_keys, rejected_count)
        ),
    )
    report = IngestReport(*inserted_counts)
    log.info("Stored %d events and %d dead letters", report.events, report.dead_letters)
    return report


def insert_new_events(events: DataFrame, warehouse: Warehouse) -> int:
    """Insert parsed events into their date partitions if absent. Input IDs must be unique."""
    return warehouse.events.insert_new(to_stored_events(events))


def insert_new_typed_events(warehouse: Warehouse) -> int:
    """Insert the events missing from ``typed_events``, parsing properties only for those rows."""
    new_events = warehouse.typed_events.absent(warehouse.events.read())
    return warehouse.typed_events.append(type_properties(new_events))


@scratch_scope()
def store_dead_letters(messages: DataFrame, warehouse: Warehouse) -> int:
    """Build the dead-letter table from a full message log, without modifying the event table."""
    return warehouse.dead_letters.insert_new(
        ingest.dead_letters(parse_and_materialize(messages))
    )


def replay_dead_letters(warehouse: Warehouse) -> DataFrame:
    """Repair dead letters, store the recovered events, and return each dead letter's outcome.

    The dead-letter table is not modified, so a second replay finds only duplicates.
    """
    repaired = materialize(
        repair_dead_letters(warehouse.dead_letters.read()).drop("payload")
    )
    outcomes = materialize(with_replay_outcome(repaired, warehouse.events.read()))
    recovered = ingest.normalize_events(outcomes.where("outcome = 'recovered'"))
    log.info(
        "Recovered %d events", warehouse.events.append(to_stored_events(recovered))
    )
    return outcomes.select(
        "msg_offset", "outcome", "error_message", "event_id", "event_time"
    )


def _claim_dedup_keys(parsed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store this load's new deduplication keys and return them with its previously seen keys."""
    seen_keys = warehouse.seen_keys
    batch_keys = ingest.first_valid_offset_by_key(parsed)
    if seen_keys.is_new():
        seen_keys.append(batch_keys)
        return seen_keys.read()
    existing_keys = seen_keys.matching(parsed).withColumn("is_new", lit(False))
    merged = materialize(
        existing_keys.unionByName(batch_keys.withColumn("is_new", lit(True)))
        .groupBy("msg_key")
        .agg(
            expr("min(first_valid_offset) first_valid_offset"),
            expr("every(is_new) is_new"),
        )
    )
    seen_keys.append(merged.where("is_new"))
    return merged.drop("is_new")
