"""Wire formats, encoding and decoding for event, check and incident messages."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from tidewatch import schemas
from tidewatch.functions.json import JsonValue, json_object, member, with_json_object
from tidewatch.plans.frames import ensure_parallelism

INVALID_JSON = "Invalid JSON"
INVALID_FIELD = "Invalid field value"
MISSING_FIELDS = "Missing required fields"

FieldParser = Callable[[JsonValue], Column]


@dataclass(frozen=True)
class Field:
    """A JSON payload field. ``read`` returns its parsed value, or null if the value is invalid."""

    name: str
    read: FieldParser
    required: bool = False


def _text_parser(max_length: int) -> FieldParser:
    def parse(value: JsonValue) -> Column:
        text = value.text()
        return when(length(text) <= max_length, text)

    return parse


def _enum_parser(allowed_values: Sequence[str]) -> FieldParser:
    def parse(value: JsonValue) -> Column:
        text = value.string()
        return when(text.isin(*allowed_values), text)

    return parse


def _parse_double(value: JsonValue) -> Column:
    non_finite = _enum_parser(["NaN", "Infinity", "-Infinity"])(value)
    return coalesce(non_finite.cast("double"), value.number("double"))


def _parse_string_array(value: JsonValue) -> Column:
    return when(value.is_flat_array(), value.items(JsonValue.text))


EVENT_FORMAT = {
    "event_id": Field("event_id", _text_parser(255), required=True),
    "event_type": Field("event_type", _enum_parser(schemas.EVENT_TYPES)),
    "event_time": Field("timestamp", JsonValue.timestamp, required=True),
    "user_id": Field("user_id", _text_parser(255)),
    "schema_version": Field("schema_version", _text_parser(50)),
    "properties_json": Field("properties", JsonValue.object_json),
}
CHECK_FORMAT = {
    "check_id": Field("check_id", JsonValue.text),
    "table_name": Field("table_name", JsonValue.text),
    "check_type": Field("check_type", _enum_parser(schemas.CHECK_TYPES)),
    "status": Field("status", _enum_parser(schemas.CHECK_STATUSES)),
    "checked_at": Field("timestamp", JsonValue.timestamp),
    "details": Field("details", JsonValue.object_json),
    "threshold": Field("threshold", _parse_double),
    "actual_value": Field("actual_value", _parse_double),
}
INCIDENT_FORMAT = {
    "incident_id": Field("incident_id", _text_parser(255), required=True),
    "severity": Field("severity", _enum_parser(schemas.SEVERITIES)),
    "status": Field("status", _enum_parser(schemas.INCIDENT_STATUSES)),
    "detected_at": Field("detected_at", JsonValue.timestamp),
    "resolved_at": Field("resolved_at", JsonValue.timestamp),
    "classification": Field("classification", _text_parser(255)),
    "affected_components": Field("affected_components", _parse_string_array),
    "root_cause_explanation": Field("root_cause_explanation", JsonValue.text),
    "recommended_remediations": Field("recommended_remediations", _parse_string_array),
    "metadata": Field("metadata", JsonValue.object_json),
}


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse each message into typed event fields, or record why it was rejected."""
    return decode(messages, EVENT_FORMAT)


def decode_checks(messages: DataFrame) -> DataFrame:
    """Decode each message into typed check fields, or record why it was rejected."""
    return decode(messages, CHECK_FORMAT)


def decode_incidents(messages: DataFrame) -> DataFrame:
    """Decode each message into typed incident fields, or record why it was rejected."""
    return decode(messages, INCIDENT_FORMAT)


def decode_published_checks(messages: DataFrame) -> DataFrame:
    """Decode published checks without validating their type or status."""
    return decode(messages, _relax_text_fields(CHECK_FORMAT, "check_type", "status"))


def decode_published_incidents(messages: DataFrame) -> DataFrame:
    """Decode published incidents without the length and enum constraints required for storage."""
    constrained_columns = ["incident_id", "severity", "status", "classification"]
    return decode(messages, _relax_text_fields(INCIDENT_FORMAT, *constrained_columns))


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded.where("error_message IS NULL")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that failed validation."""
    return decoded.where("error_message IS NOT NULL")


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Keep the raw payload only for rejected messages, which halves the storage required."""
    return decoded.withColumn(
        "payload", expr("IF(error_message IS NULL, NULL, payload)")
    )


def decode(
    messages: DataFrame,
    wire_format: Mapping[str, Field],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Parse each ``payload`` once and add a column for each field in the wire format.

    ``error_message`` is null for a valid message. Otherwise it holds the first applicable error,
    ``error_field`` names the offending field, and all parsed fields are null. Missing fields are
    treated as null unless they have an entry in ``defaults``. Unknown fields are ignored.
    """
    field_names = [field.name for field in wire_format.values()]
    raw_values = {
        column: member("_doc", field.name) for column, field in wire_format.items()
    }
    typed_values = {
        column: field.read(raw_values[column]) for column, field in wire_format.items()
    }
    for column, default in (defaults or {}).items():
        typed_values[column] = when(
            raw_values[column].is_present(), typed_values[column]
        ).otherwise(default)

    invalid, missing = {}, {}
    for column, field in wire_format.items():
        is_null = isnull(column)
        invalid[field.name] = raw_values[column].is_present() & is_null
        if field.required:
            missing[field.name] = is_null
    error_message = (
        when(isnull("_doc"), INVALID_JSON)
        .when(reduce(operator.or_, invalid.values()), INVALID_FIELD)
        .when(reduce(operator.or_, missing.values(), lit(False)), MISSING_FIELDS)
    )
    failed_fields = [
        when(has_error, name)
        for name, has_error in [*invalid.items(), *missing.items()]
    ]
    error_field = when(isnotnull("_doc"), coalesce(*failed_fields))
    return (
        with_json_object(ensure_parallelism(messages), "_doc", "payload", field_names)
        .withColumns(typed_values)
        .withColumns({"error_message": error_message, "error_field": error_field})
        .withColumns(
            {c: expr(f"IF(error_message IS NULL, {c}, NULL)") for c in wire_format}
        )
        .drop("_doc")
    )


def encode_checks(checks: DataFrame) -> DataFrame:
    """Encode each check that did not pass as a message keyed by check id."""
    non_passing = checks.where(~col("status").eqNullSafe(schemas.PASSED))
    ordering_columns = [
        "check_seq AS producer_seq",
        *{"tie_break"}.intersection(checks.columns),
    ]
    return _encode(non_passing, CHECK_FORMAT, "details").selectExpr(
        "check_id AS msg_key", "payload", "checked_at AS arrived_at", *ordering_columns
    )


def encode_incidents(
    incidents: DataFrame, sent_at: Column, sequence: Column
) -> DataFrame:
    """Encode incidents as messages keyed by incident id, omitting notes and audit timestamps."""
    return _encode(incidents, INCIDENT_FORMAT, "metadata").select(
        col("incident_id").alias("msg_key"),
        "payload",
        sent_at.alias("arrived_at"),
        sequence.alias("producer_seq"),
    )


def _relax_text_fields(
    wire_format: Mapping[str, Field], *columns: str
) -> dict[str, Field]:
    return {
        **wire_format,
        **{c: replace(wire_format[c], read=JsonValue.text) for c in columns},
    }


def _encode(
    df: DataFrame, wire_format: Mapping[str, Field], json_column: str
) -> DataFrame:
    """Add a JSON ``payload``, nesting ``json_column`` if it is a JSON object and null otherwise."""
    values = {
        field.name: col(column)
        for column, field in wire_format.items()
        if column != json_column
    }
    nested = {json_column: when(isnotnull("_bag"), col(json_column))}
    parsed = with_json_object(ensure_parallelism(df), "_bag", json_column, [])
    return parsed.withColumn("payload", json_object(values, nested)).drop("_bag")
