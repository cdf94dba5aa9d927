"""Jobs that raise incidents from checks and maintain the incident table."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count_if,
    element_at,
    isnotnull,
    isnull,
    lit,
    posexplode,
    xxhash64,
)

from tidewatch.analysis import rules
from tidewatch.analysis.analyzers import (
    CALLS_PER_CHUNK,
    RULE_ANALYZER,
    Analyzer,
    CachedAnalyzer,
    LoggedAnalyzer,
)
from tidewatch.analysis.diagnosis import analyze_with_fallback, build_incidents
from tidewatch.analysis.replies import extract_replies
from tidewatch.analysis.tasks import TASKS
from tidewatch.functions.json import json_object
from tidewatch.functions.text import stable_id
from tidewatch.functions.times import instant
from tidewatch.operators import incident_store, messages
from tidewatch.operators.checks import MONITOR_KEY
from tidewatch.operators.correlation import (
    FAILURES_PER_INCIDENT,
    filter_complete_groups,
    correlate_failures,
)
from tidewatch.plans.concurrency import run_concurrently
from tidewatch.plans.frames import first_per_key, union_all
from tidewatch.plans.scratch import materialize, materialize_and_count, scratch_scope
from tidewatch.schemas import APPLIED_MESSAGES, FAILED, PENDING_FAILURES
from tidewatch.sources.consumers import LOG_ORDER, Consumer, MessageLog, TableMessageLog
from tidewatch.sources.folders import Folder
from tidewatch.sources.tables import AppendTable
from tidewatch.sources.warehouse import Warehouse, to_stored_incidents
from tidewatch.streaming.state import SnapshotState

# Deduplication keys for check messages: none, the check ID, or the check ID and status.
# Including the status lets a monitor correct a warning to a failure.
NO_DEDUP_KEY = ()
CHECK_DEDUP_KEY = ("check_id",)
CHECK_STATUS_DEDUP_KEY = ("check_id", "status")

log = logging.getLogger(__name__)


def read_checks(
    check_messages: DataFrame, warehouse: Warehouse, counts: Observation | None = None
) -> DataFrame:
    """Decode check messages, using the offset as ``check_seq``, and quarantine invalid ones.

    If given, ``counts`` collects the number of ``failed`` checks in the same pass.
    """
    decoded = messages.decode_checks(check_messages)
    if counts is not None:
        decoded = decoded.observe(
            counts, count_if(col("status") == FAILED).alias("failed")
        )
    checks = _quarantine_rejects(decoded, warehouse.dropped_checks)
    return checks.withColumn("check_seq", col("msg_offset"))


def read_incidents(incident_messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Decode incident messages and quarantine invalid ones."""
    decoded = messages.decode_incidents(incident_messages)
    return _quarantine_rejects(decoded, warehouse.dropped_incidents)


def raise_incidents(
    check_messages: DataFrame, warehouse: Warehouse, analyzer: Analyzer = RULE_ANALYZER
) -> None:
    """Run :func:`consume_checks` on a table of messages, without deduplication."""
    consume_checks(TableMessageLog(check_messages), warehouse, analyzer, NO_DEDUP_KEY)


def consume_checks(
    check_log: MessageLog,
    warehouse: Warehouse,
    analyzer: Analyzer = RULE_ANALYZER,
    dedup_key: Sequence[str] = CHECK_STATUS_DEDUP_KEY,
    complete_until: datetime | None = None,
    load_id: int | None = None,
) -> None:
    """Open and publish an incident for every three failures of the same table and check type.

    Only messages after the committed offsets are read, and leftover failures carry over to the
    next call. The incidents do not depend on batch boundaries or partition lag; see
    :meth:`.Consumer.poll`. If ``load_id`` is given, ``check_receipts`` records when each message
    was fetched and applied.
    """
    state_folder = warehouse.stream_folder("check_consumer")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = Observation()
        checks = deduplicate_messages(
            read_checks(batch, warehouse, counts), dedup_key, state_folder, LOG_ORDER
        )
        failed_count = counts.get["failed"]
        open_incidents_for_batch(
            checks, batch_id, state_folder, warehouse, analyzer, LOG_ORDER, failed_count
        )
        if load_id is not None:
            warehouse.check_receipts.insert_new(batch)

    Consumer(state_folder).poll(check_log, process_batch, complete_until, load_id)


def consume_incidents(warehouse: Warehouse, deduplicate: bool = True) -> None:
    """Upsert the incident topic's messages after the committed offsets.

    With ``deduplicate``, a message with the same content as one already applied is ignored, even
    at a new offset, so it cannot reopen an incident.
    """
    state_folder = warehouse.stream_folder("incident_consumer")
    dedup_key = list(messages.INCIDENT_FORMAT) if deduplicate else NO_DEDUP_KEY

    def process_batch(batch: DataFrame, _: int) -> None:
        decoded = deduplicate_messages(
            read_incidents(batch, warehouse), dedup_key, state_folder
        )
        upsert_incidents(decoded, warehouse)

    Consumer(state_folder, merges=False).poll(warehouse.incident_topic, process_batch)


def deduplicate_messages(
    decoded: DataFrame,
    dedup_key: Sequence[str],
    state_folder: Folder,
    order_by: Sequence[str] = ("msg_offset",),
) -> DataFrame:
    """Deduplicate messages on ``dedup_key`` across batches, keeping state in ``state_folder``.

    Each key is stored with the offset of its first message, so a retried batch gives the same
    result. Messages whose first key column is null are always kept. An empty key disables
    deduplication.
    """
    if not dedup_key:
        return decoded
    applied = AppendTable(
        state_folder.child("applied"), APPLIED_MESSAGES, ["message_id"], indexed=True
    )
    keyed = decoded.where(isnotnull(dedup_key[0])).withColumn(
        "message_id", _hash_columns(dedup_key)
    )
    seen_keys = applied.matching(keyed).withColumnRenamed("msg_offset", "applied_at")
    deduplicated = materialize(
        first_per_key(keyed, ["message_id"], order_by)
        .join(seen_keys, "message_id", "left")
        .where("applied_at IS NULL OR applied_at = msg_offset")
    )
    applied.append(deduplicated.where("applied_at IS NULL"))
    return decoded.where(isnull(dedup_key[0])).unionByName(
        deduplicated.select(*decoded.columns)
    )


def open_incidents_for_batch(
    checks: DataFrame,
    batch_id: int,
    state_folder: Folder,
    warehouse: Warehouse,
    analyzer: Analyzer,
    order_by: Sequence[str] = ("check_seq",),
    max_failures: int | None = None,
) -> DataFrame:
    """Run :func:`open_incidents` on the pending failures in ``state_folder``, then the new checks.

    ``max_failures`` is an upper bound on the batch's failed checks and saves a scan during hot key
    detection. No key has enough pending failures to make it hot.
    """
    pending_state = SnapshotState(state_folder.child("waiting"), PENDING_FAILURES)
    pending_failures = pending_state.before(batch_id).withColumn("status", lit(FAILED))
    new_checks = checks.withColumn("place", lit(FAILURES_PER_INCIDENT))
    combined = pending_failures.unionByName(new_checks, allowMissingColumns=True)
    groups = materialize(
        correlate_failures(combined, order=["place", *order_by], rows=max_failures)
    )
    exploded_checks = posexplode("checks").alias("place", "check")
    still_pending = (
        groups.where("NOT complete")
        .select(*MONITOR_KEY, exploded_checks)
        .select("*", "check.*")
    )
    raised, _ = run_concurrently(
        warehouse.spark,
        lambda: open_incidents(filter_complete_groups(groups), warehouse, analyzer),
        lambda: pending_state.save(still_pending, batch_id),
    )
    return raised


@scratch_scope()
def analyze_failures(
    checks: DataFrame, warehouse: Warehouse, analyzer: Analyzer = RULE_ANALYZER
) -> None:
    """Raise incidents like :func:`raise_incidents`, from a full history of decoded checks."""
    if "arrived_at" not in checks.columns:
        checks = checks.withColumn("arrived_at", col("checked_at"))
    open_incidents(
        materialize(filter_complete_groups(correlate_failures(checks))),
        warehouse,
        analyzer,
    )


def open_incidents(
    groups: DataFrame, warehouse: Warehouse, analyzer: Analyzer
) -> DataFrame:
    """Store and publish incidents for materialized failure groups, and return them as messages.

    Each group is analyzed only once, and published incidents always match the stored ones.
    """
    table = warehouse.raised_incidents
    is_first_run = table.is_new()
    opened_count = table.append(build_incidents(table.absent(groups), analyzer))
    log.info("Opened %d incidents", opened_count)
    if is_first_run:
        raised = table.read()
    else:
        raised = table.matching(groups).join(groups, "incident_id", "left_semi")
    sent_at = element_at("checks", -1)["arrived_at"]
    sequence = col("last_seq")
    warehouse.incident_topic.publish(
        messages.encode_incidents(raised, sent_at, sequence)
    )
    direct_write_offset = lit(incident_store.DIRECT_WRITE_OFFSET)
    return raised.withColumns(
        {"arrived_at": sent_at, "msg_offset": direct_write_offset}
    )


@scratch_scope()
def enrich_with_model(
    checks: DataFrame,
    warehouse: Warehouse,
    analyzer: Analyzer,
    chunk_size: int = CALLS_PER_CHUNK,
) -> None:
    """Send each failure group's three prompts to a model, and log each call once."""
    groups = filter_complete_groups(correlate_failures(checks))
    analyze_with_fallback(
        groups, LoggedAnalyzer(analyzer, warehouse.model_calls, chunk_size)
    )


def answer_prompts(
    checks: DataFrame,
    cache_table: AppendTable,
    analyzer: Analyzer,
    since: datetime = datetime.min,
    before: datetime = datetime.max,
) -> DataFrame:
    """Answer the three prompts of each failure group whose last check is in ``[since, before)``.

    Only prompts missing from ``cache_table`` are sent, once each and within the quota of the
    analyzer's policy. Prompts include the rule-based diagnosis, so they are deterministic.
    Returns one row per group and task, with its ``prompt_id``, ``reply_text`` and ``sent`` flag.
    """
    last_check_time = col("last_check_time")
    cached_analyzer = CachedAnalyzer(analyzer, cache_table)
    groups = filter_complete_groups(correlate_failures(checks))
    groups = groups.where(
        (last_check_time >= instant(since)) & (last_check_time < instant(before))
    )
    explained = materialize(rules.explain_incidents(rules.classify_incidents(groups)))
    columns = ["last_seq", "task", *MONITOR_KEY, "prompt_id", "sent"]
    calls = union_all(
        cached_analyzer.answer(explained, task)
        .withColumn("task", lit(task.name))
        .select(*columns, "reply")
        for task in TASKS
    )
    return extract_replies(calls).drop("reply")


@scratch_scope()
def store_incidents(incident_messages: DataFrame, warehouse: Warehouse) -> None:
    """Upsert incident messages, skipping those already applied. All must come from one log."""
    upsert_incidents(read_incidents(incident_messages, warehouse), warehouse)


def insert_new_incidents(incidents: DataFrame, warehouse: Warehouse) -> None:
    """Insert the rows of another incident table, skipping IDs that already exist."""
    new_incidents = incidents.join(
        warehouse.incidents.matching(incidents), "incident_id", "left_anti"
    )
    warehouse.incidents.upsert(to_stored_incidents(new_incidents))


def upsert_incidents(decoded_messages: DataFrame, warehouse: Warehouse) -> None:
    """Upsert decoded incident messages, writing only the affected incidents."""
    existing = warehouse.incidents.matching(decoded_messages)
    warehouse.incidents.upsert(
        incident_store.upsert_incidents(existing, decoded_messages)
    )


def resolve_incidents(requests: DataFrame, warehouse: Warehouse) -> None:
    """Mark the requested incidents as resolved. Unknown IDs are ignored."""
    existing = warehouse.incidents.matching(requests)
    warehouse.incidents.upsert(incident_store.resolve_incidents(existing, requests))


def publish_incidents(warehouse: Warehouse) -> None:
    """Publish each incident to the incident topic, unless an identical version was already sent."""
    incidents = warehouse.incidents.read().drop("applied_offset")
    row_hash = xxhash64(*incidents.columns)
    encoded = messages.encode_incidents(incidents, col("updated_at"), row_hash)
    warehouse.incident_topic.publish(encoded)


def export_flat_incidents(warehouse: Warehouse) -> None:
    """Export the incident table with its array columns flattened to delimited strings."""
    warehouse.flat_incidents.replace(
        incident_store.flatten_incidents(warehouse.incidents.read())
    )


def _hash_columns(columns: Sequence[str]) -> Column:
    return stable_id(json_object({name: col(name) for name in columns}))


def _quarantine_rejects(decoded: DataFrame, quarantine_table: AppendTable) -> DataFrame:
    pruned = messages.drop_valid_payloads(decoded)
    materialized, reject_count = materialize_and_count(
        pruned, isnotnull("error_message")
    )
    if reject_count:
        quarantine_table.insert_new(messages.rejected(materialized))
        log.warning(
            "Dropped %d bad messages; see %s",
            reject_count,
            quarantine_table.folder.path,
        )
    return messages.filter_valid(materialized).drop(
        "payload", "error_message", "error_field"
    )
