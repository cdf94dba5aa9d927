"""Upsert, resolution and query logic for the incident table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc_nulls_first,
    lit,
    max_by,
    min_by,
    struct,
)

from tidewatch.plans.frames import last_per_key, top_n_per_key
from tidewatch.schemas import INCIDENT_FIELDS, RESOLVED, STORED_INCIDENTS

# Fields that every message overwrites, even when the new value is null.
MUTABLE_FIELDS = [
    name for name in INCIDENT_FIELDS.names if name not in ("incident_id", "detected_at")
]
# Sentinel ``applied_offset`` for an incident written directly when raised, not from its message.
DIRECT_WRITE_OFFSET = -(1 << 63)


def opening() -> Column:
    """Return a struct of the immutable fields, which are set by an incident's first message."""
    return struct("detected_at", col("arrived_at").alias("created_at"))


def revision() -> Column:
    """Return a struct of the fields that a message overwrites on an existing incident."""
    values = {name: col(name) for name in MUTABLE_FIELDS}
    values["metadata"] = coalesce("metadata", lit("{}"))
    values["updated_at"] = col("arrived_at")
    return struct(*[value.alias(name) for name, value in values.items()])


def is_unapplied(offset: Column, arrived_at: Column, stored: Column) -> Column:
    """Check whether a message has yet to be applied to ``stored``, a nullable incident struct."""
    is_direct_write_message = (stored.applied_offset == DIRECT_WRITE_OFFSET) & (
        arrived_at == stored.created_at
    )
    return coalesce(
        (offset > stored.applied_offset) & ~is_direct_write_message, lit(True)
    )


def upsert_incidents(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the new state of each incident inserted or updated by the valid messages.

    Updates are last-write-wins, but the detection time, creation time and resolution notes are
    preserved. Partial aggregation keeps only each incident's first and last message before the
    shuffle.

    Messages at or below an incident's ``applied_offset`` are ignored, so replaying a log does not
    revert later updates or resolutions.
    """
    changes = messages.groupBy("incident_id").agg(
        min_by(opening(), "msg_offset").alias("opening"),
        max_by(revision(), "msg_offset").alias("revision"),
        F.max("msg_offset").alias("applied_offset"),
    )
    existing = stored.select(
        "incident_id",
        "resolution_notes",
        struct("detected_at", "created_at").alias("original"),
        struct("applied_offset", "created_at").alias("stored"),
    )
    return (
        changes.join(existing, "incident_id", "left")
        .where(
            is_unapplied(
                col("applied_offset"), col("revision.updated_at"), col("stored")
            )
        )
        .withColumn("opening", coalesce("original", "opening"))
        .select(
            "incident_id",
            "resolution_notes",
            "applied_offset",
            "opening.*",
            "revision.*",
        )
        .select(*STORED_INCIDENTS.names)
    )


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request per incident, breaking ties by the greatest resolution text."""
    with_notes = requests.fillna({"resolution": ""})
    return last_per_key(with_notes, ["incident_id"], ["requested_at", "resolution"])


def resolve_incidents(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the stored incidents that have a request, as resolved. ``updated_at`` is unchanged."""
    return (
        stored.join(get_latest_requests(requests), "incident_id")
        .withColumns(
            {
                "status": lit(RESOLVED),
                "resolved_at": col("requested_at"),
                "resolution_notes": col("resolution"),
            }
        )
        .select(*stored.columns)
    )


def similar_incidents(
    incidents: DataFrame, classification: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the most recent incidents for the given classification, or for each classification.

    Incidents with a null detection time sort first.
    """
    classification_col = col("classification")
    condition = (
        classification_col.isNotNull()
        if classification is None
        else classification_col == classification
    )
    detail_columns = [
        "incident_id",
        "severity",
        "status",
        "detected_at",
        "root_cause_explanation",
        "recommended_remediations",
    ]
    newest_first = [desc_nulls_first("detected_at"), "incident_id"]
    ranked = top_n_per_key(
        incidents.where(condition), ["classification"], newest_first, limit
    )
    return ranked.select("classification", "position", *detail_columns)


def flatten_incidents(incidents: DataFrame) -> DataFrame:
    """Flatten incidents for a relational table. Arrays become unescaped, delimited strings."""
    return incidents.select(*INCIDENT_FIELDS.names).withColumns(
        {
            "affected_components": array_join("affected_components", ",", "null"),
            "recommended_remediations": array_join(
                "recommended_remediations", ";", "null"
            ),
            "metadata": coalesce("metadata", lit("{}")),
        }
    )
