"""Deduplication, dead-lettering and reconciliation of parsed event messages.

Deduplication has two stages. First, any message that follows a valid message with the same key is
skipped. The remaining messages are then deduplicated by event id, keeping the first write.
The inputs are scanned more than once, so materialize the parsed messages before passing them in.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
)

from tidewatch.functions.text import stable_id
from tidewatch.functions.times import HOUR, period_index, period_start
from tidewatch.operators.messages import (
    INVALID_FIELD,
    INVALID_JSON,
    MISSING_FIELDS,
    filter_valid,
    rejected,
)
from tidewatch.plans.frames import first_per_key, union_all
from tidewatch.plans.skew import prefilter_by_keys, salted_join
from tidewatch.schemas import CURRENT_SCHEMA_VERSION

_REJECTION_COLUMNS = {
    "invalid_json": INVALID_JSON,
    "invalid_field": INVALID_FIELD,
    "missing_fields": MISSING_FIELDS,
}


def first_valid_offset_by_key(parsed: DataFrame) -> DataFrame:
    """Return the offset of the first valid message for each non-null message key."""
    keyed = filter_valid(parsed).where("msg_key IS NOT NULL")
    return keyed.groupBy("msg_key").agg(F.min("msg_offset").alias("first_valid_offset"))


def dedup_messages(
    parsed: DataFrame, first_offsets: DataFrame | None = None, rows: int | None = None
) -> DataFrame:
    """Drop messages that follow a valid message with the same key.

    If ``parsed`` is a subset of the log, pass the result of :func:`first_valid_offset_by_key` over
    the full log as ``first_offsets``. Triggers a count of the messages unless ``rows`` provides it.
    """
    first_offsets = (
        first_valid_offset_by_key(parsed) if first_offsets is None else first_offsets
    )
    joined = salted_join(
        parsed, first_offsets, ["msg_key"], "left", by=["msg_offset"], rows=rows
    )
    deduplicated = joined.where(
        "first_valid_offset IS NULL OR msg_offset <= first_valid_offset"
    )
    return deduplicated.select(*parsed.columns)


def normalize_events(parsed: DataFrame) -> DataFrame:
    """Convert valid messages to event table rows, filling in defaults."""
    return filter_valid(parsed).select(
        "msg_offset",
        "event_id",
        "event_type",
        "event_time",
        "user_id",
        coalesce("schema_version", lit(CURRENT_SCHEMA_VERSION)).alias("schema_version"),
        coalesce("properties_json", lit("{}")).alias("properties_json"),
        col("arrived_at").alias("ingested_at"),
    )


def deduplicate_events(parsed: DataFrame) -> DataFrame:
    """Return the event from the earliest valid message for each event id."""
    return first_per_key(normalize_events(parsed), ["event_id"], ["msg_offset"])


def dead_letters(
    parsed: DataFrame, first_offsets: DataFrame | None = None, rows: int | None = None
) -> DataFrame:
    """Return the raw payload and error message of each rejected message.

    Messages that follow a valid message with the same key are skipped as duplicates. Triggers a
    count of the rejected messages unless ``rows`` provides it.
    """
    first_offsets = (
        first_valid_offset_by_key(parsed) if first_offsets is None else first_offsets
    )
    return dedup_messages(rejected(parsed), first_offsets, rows).select(
        "msg_offset",
        stable_id(col("msg_offset"), unix_micros("arrived_at")).alias("id"),
        col("payload").alias("raw_json"),
        "error_message",
        col("arrived_at").alias("ingested_at"),
    )


def ingest_reconciliation(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile hourly message counts: stored, skipped as duplicates, and rejected by reason.

    Duplicate counts are the differences between the row counts of successive ingestion steps.
    """
    hour = period_start(period_index("arrived_at", HOUR), HOUR).alias("hour_start")
    arrived = parsed.select("msg_offset", "msg_key", "event_id", "error_message", hour)
    deduplicated = dedup_messages(arrived)
    first_writes = first_per_key(
        filter_valid(deduplicated).drop("msg_key"), ["event_id"], ["msg_offset"]
    )
    existing_ids = prefilter_by_keys(stored.select("event_id"), arrived, ["event_id"])
    steps = [
        (arrived, lit("arrived")),
        (deduplicated, coalesce("error_message", lit("valid"))),
        (first_writes.join(existing_ids, "event_id", "left_anti"), lit("stored")),
    ]
    step_rows = union_all(
        df.select("hour_start", step.alias("step")) for df, step in steps
    )

    def count_at(*step_names: str):
        return count_if(col("step").isin(*step_names))

    return step_rows.groupBy("hour_start").agg(
        count_at("arrived").alias("messages"),
        count_at("stored").alias("stored"),
        (count_at("arrived") - count_at("valid", *_REJECTION_COLUMNS.values())).alias(
            "skipped_key"
        ),
        (count_at("valid") - count_at("stored")).alias("duplicate_id"),
        *[count_at(reason).alias(name) for name, reason in _REJECTION_COLUMNS.items()],
    )


def conflicting_event_ids(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Find event ids with conflicting duplicates, where keeping the first write loses data."""
    flags = {
        "event_type": "type_differs",
        "event_time": "time_differs",
        "user_id": "user_differs",
    }
    incoming = filter_valid(parsed).select(
        "event_id", *flags, lit(False).alias("is_stored")
    )
    existing = stored.select("event_id", *flags, lit(True).alias("is_stored"))
    variants = (
        incoming.unionByName(prefilter_by_keys(existing, incoming, ["event_id"]))
        .groupBy("event_id", *flags)
        .agg(count("*").alias("copies"), bool_or("is_stored").alias("is_stored"))
    )
    # Wrap each column in a struct so that min and max compare nulls instead of ignoring them.
    differs = [
        (F.min(struct(c)) != F.max(struct(c))).alias(flag) for c, flag in flags.items()
    ]
    return (
        variants.groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            bool_or("is_stored").alias("already_stored"),
            *differs,
        )
        .where("variants > 1")
    )
