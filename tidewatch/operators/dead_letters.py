"""Repair dead-letter payloads and cluster them by error pattern."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_count,
    regexp_replace,
    upper,
    when,
)

from tidewatch.functions.json import JsonValue, member, with_json_object
from tidewatch.functions.text import stable_id
from tidewatch.operators.ingest import deduplicate_events
from tidewatch.operators.messages import (
    EVENT_FORMAT,
    INVALID_JSON,
    MISSING_FIELDS,
    decode,
)
from tidewatch.plans.skew import prefilter_by_keys
from tidewatch.schemas import EVENT_TYPES

# Error labels for payloads that are not a single JSON object. The first matching pattern is used.
_SYNTAX_ERROR_PATTERNS = {
    "empty payload": r"^\s*\z",
    "array instead of an object": r"^\s*\[",
    "scalar instead of an object": r'(?s)^\s*(null|true|false|-?\d[\d.eE+-]*|".*")\s*\z',
    "single quotes": r"^\s*\{\s*'",
    "trailing comma": r"(?s)^\s*\{.*,\s*[}\]][}\]\s]*\z",
}


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Reparse dead letters, allowing a case-insensitive event type and a missing timestamp.

    A missing timestamp defaults to the message's arrival time.
    """

    def parse_event_type(value: JsonValue) -> Column:
        event_type = upper(value.string())
        return when(event_type.isin(*EVENT_TYPES), event_type)

    lenient_format = {
        **EVENT_FORMAT,
        "event_type": replace(EVENT_FORMAT["event_type"], read=parse_event_type),
    }
    return decode(
        _to_messages(dead_letters),
        lenient_format,
        defaults={"event_time": col("arrived_at")},
    )


def with_replay_outcome(repaired: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Add ``outcome`` to repaired dead letters: rejected, duplicate or recovered."""
    existing_ids = prefilter_by_keys(
        stored_events.select("event_id"), repaired, ["event_id"]
    )
    recovered = deduplicate_events(repaired).join(existing_ids, "event_id", "left_anti")
    fallback_outcome = when(isnull("error_message"), "duplicate").otherwise("rejected")
    return repaired.join(
        recovered.select("msg_offset", lit("recovered").alias("outcome")),
        "msg_offset",
        "left",
    ).withColumn("outcome", coalesce("outcome", fallback_outcome))


def cluster_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return one row per error family, with its count, time range and first example payload.

    A family is defined by the type of syntax error, or by the invalid field and the shape of its
    value. Payloads affected by the same producer bug share a family regardless of their content.
    """
    field_names = [field.name for field in EVENT_FORMAT.values()]
    errors = decode(_to_messages(dead_letters), EVENT_FORMAT).drop(*EVENT_FORMAT)
    invalid_values = [
        when(col("error_field") == name, member("_doc", name).tagged)
        for name in field_names
    ]
    errors = with_json_object(
        errors, "_doc", when(isnotnull("error_field"), col("payload")), field_names
    ).withColumn("_value", coalesce(*invalid_values))
    field = col("error_field")
    reason = col("error_message")
    pattern = (
        when(reason == INVALID_JSON, _classify_syntax_error(col("payload")))
        .when(reason == MISSING_FIELDS, concat(field, lit(": missing")))
        .otherwise(
            concat(
                field, lit(": "), _classify_value_error(field, JsonValue(col("_value")))
            )
        )
    )
    return (
        errors.groupBy("error_message", pattern.alias("pattern"))
        .agg(
            count("*").alias("letter_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            F.min("msg_offset").alias("example_offset"),
            min_by("payload", "msg_offset").alias("example"),
        )
        .select(stable_id(reason, col("pattern")).alias("family_id"), "*")
    )


def _to_messages(dead_letters: DataFrame) -> DataFrame:
    return dead_letters.selectExpr(
        "msg_offset", "raw_json AS payload", "ingested_at AS arrived_at"
    )


def _classify_syntax_error(payload: Column) -> Column:
    error_type = when(payload.isNull(), "null payload")
    for label, pattern in _SYNTAX_ERROR_PATTERNS.items():
        error_type = error_type.when(payload.rlike(pattern), label)
    without_strings = regexp_replace(payload, r'(?s)"(?:[^"\\]++|\\.)*+"?', "")
    is_unclosed = regexp_count(without_strings, lit(r"\{")) > regexp_count(
        without_strings, lit(r"\}")
    )
    return (
        error_type.when(
            ~payload.rlike(r"^\s*\{"),
            concat(lit("text shaped "), _text_pattern(payload)),
        )
        .when(is_unclosed, "cut off")
        .otherwise("malformed object")
    )


def _classify_value_error(field: Column, value: JsonValue) -> Column:
    text = value.string()
    return (
        when(text.isNull(), concat(lit("unfit "), value.kind()))
        .when((field == "event_type") & upper(text).isin(*EVENT_TYPES), "wrong case")
        .when(field == "event_type", concat(lit("unknown value "), _mask_digits(text)))
        .when(field == "timestamp", concat(lit("bad time shaped "), _mask_digits(text)))
        .when(field == "properties", "unfit string")
        .otherwise("too long")
    )


def _mask_digits(text: Column) -> Column:
    return regexp_replace(text, r"\d+", "9")


def _text_pattern(text: Column) -> Column:
    """Replace each run of words with ``a`` and each run of digits with ``9``."""
    return _mask_digits(regexp_replace(text, r"\p{L}++(?:\s++\p{L}++)*+", "a"))
