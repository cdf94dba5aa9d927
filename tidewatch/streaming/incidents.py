"""Streaming jobs that open incidents and keep the incident table up to date."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tidewatch import schemas
from tidewatch.analysis.analyzers import RULE_ANALYZER, Analyzer
from tidewatch.jobs.incidents import (
    NO_DEDUP_KEY,
    deduplicate_messages,
    open_incidents_for_batch,
    read_checks,
    read_incidents,
    upsert_incidents,
)
from tidewatch.operators.incident_store import (
    MUTABLE_FIELDS,
    is_unapplied,
    opening,
    revision,
)
from tidewatch.operators.messages import INCIDENT_FORMAT
from tidewatch.plans.scratch import materialize
from tidewatch.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, schema
from tidewatch.sources.tables import VersionedTable
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming.runner import start_foreach_batch

_REVISION_SCHEMA = schema(
    **{n: schemas.INCIDENTS[n].dataType for n in [*MUTABLE_FIELDS, "updated_at"]}
)
_LEDGER_SCHEMA = schema(
    incident_id=TEXT,
    was_stored=BOOLEAN,
    first=schema(
        offset=LONG,
        at=TIMESTAMP,
        opening=schema(detected_at=TIMESTAMP, created_at=TIMESTAMP),
    ),
    last=schema(offset=LONG, at=TIMESTAMP, revision=_REVISION_SCHEMA),
    latest_arrival=TIMESTAMP,
    request=schema(at=TIMESTAMP, notes=TEXT),
)


def start_incidents(
    check_messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    analyzer: Analyzer = RULE_ANALYZER,
    identity: Sequence[str] = NO_DEDUP_KEY,
) -> StreamingQuery:
    """Publish and store an incident for every third failure per table and check type.

    State holds up to two pending failures per table and check type, and has no timeout.
    Messages are deduplicated on the ``identity`` columns.
    """
    folder = warehouse.stream_folder("incidents")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        checks = deduplicate_messages(read_checks(batch, warehouse), identity, folder)
        upsert_incidents(
            open_incidents_for_batch(checks, batch_id, folder, warehouse, analyzer),
            warehouse,
        )

    return start_foreach_batch(check_messages, process_batch, folder, every)


def start_incident_store(
    incident_messages: DataFrame,
    requests: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    skip_repeats: bool = False,
) -> StreamingQuery:
    """Apply incident messages and resolution requests to the incident table.

    Messages apply in offset order, and each request applies before the first message that arrived
    after it. Because the two streams advance independently, a ledger table tracks each incident's
    first and last message, latest arrival time and last request. These min/max aggregates are
    independent of delivery order and determine the incident's row. Messages already applied by a
    batch job are skipped. With ``skip_repeats``, messages are also deduplicated by content.
    """
    folder = warehouse.stream_folder("incident_store")
    ledger = VersionedTable(folder.child("ledger"), _LEDGER_SCHEMA, ["incident_id"])
    dedup_key = list(INCIDENT_FORMAT) if skip_repeats else NO_DEDUP_KEY

    def process_batch(batch: DataFrame, _: int) -> None:
        messages = batch.where("msg_offset IS NOT NULL").select(*schemas.MESSAGES.names)
        parsed = deduplicate_messages(
            read_incidents(messages, warehouse), dedup_key, folder
        )
        updates = materialize(
            _summarize_by_incident(parsed, batch.where("requested_at IS NOT NULL"))
        )
        stored = warehouse.incidents.matching(updates)
        entries = materialize(
            _merge_ledger_entries(updates, ledger.matching(updates), stored)
        )
        # Write the ledger first: it records which incidents existed before this stream wrote them.
        ledger.upsert(entries)
        warehouse.incidents.upsert(_build_incident_rows(entries))

    changes = incident_messages.unionByName(requests, allowMissingColumns=True)
    return start_foreach_batch(changes, process_batch, folder, every)


def _summarize_by_incident(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each incident's first and last message, latest arrival and last request in a batch."""
    position = [col("msg_offset").alias("offset"), col("arrived_at").alias("at")]
    message_rows = messages.select(
        "incident_id",
        struct(*position, opening().alias("opening")).alias("first"),
        struct(*position, revision().alias("revision")).alias("last"),
    )
    request_rows = requests.selectExpr(
        "incident_id",
        "struct(requested_at AS at, coalesce(resolution, '') AS notes) AS request",
    )
    return (
        message_rows.unionByName(request_rows, allowMissingColumns=True)
        .groupBy("incident_id")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("last.at").alias("latest_arrival"),
            F.max("request").alias("request"),
        )
    )


def _merge_ledger_entries(
    updates: DataFrame, ledger: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Merge batch updates with ledger entries and attach each incident's ``stored`` row, if any."""
    previous = ledger.select("incident_id", struct("*").alias("known"))
    stored = incidents.select("incident_id", struct("*").alias("stored"))
    return (
        updates.join(previous, "incident_id", "left")
        .join(stored, "incident_id", "left")
        .selectExpr(
            "incident_id",
            "coalesce(known.was_stored, stored IS NOT NULL) AS was_stored",
            "least(first, known.first) AS first",
            "greatest(last, known.last) AS last",
            "greatest(latest_arrival, known.latest_arrival) AS latest_arrival",
            "greatest(request, known.request) AS request",
            "known.last.offset = stored.applied_offset AND latest_arrival > known.latest_arrival "
            "AND known.request.at >= known.latest_arrival AS may_outdate_request",
            "stored",
        )
    )


def _build_incident_rows(entries: DataFrame) -> DataFrame:
    """Build incident table rows from ledger entries."""
    request_applies = expr(
        "request IS NOT NULL AND (was_stored OR request.at >= first.at)"
    )
    applied_until = when(isnotnull("stored.applied_offset"), col("stored.updated_at"))
    is_superseded = col("request.at") < greatest("latest_arrival", applied_until)
    request_is_latest = request_applies & ~is_superseded.eqNullSafe(True)
    has_new_message = is_unapplied(col("last.offset"), col("last.at"), col("stored"))
    should_update = isnotnull("last") & (has_new_message | col("may_outdate_request"))
    columns = {
        name: when(should_update, col(f"last.revision.{name}")).otherwise(
            col(f"stored.{name}")
        )
        for name in _REVISION_SCHEMA.names
    }
    for name in ("detected_at", "created_at"):
        columns[name] = expr(f"IF(was_stored, stored.{name}, first.opening.{name})")
    for name, value in [
        ("status", lit(schemas.RESOLVED)),
        ("resolved_at", col("request.at")),
    ]:
        columns[name] = when(request_is_latest, value).otherwise(columns[name])
    notes = when(request_applies, col("request.notes"))
    columns["resolution_notes"] = notes.otherwise(col("stored.resolution_notes"))
    columns["applied_offset"] = greatest("last.offset", "stored.applied_offset")
    return entries.where("was_stored OR first IS NOT NULL").withColumns(columns)
