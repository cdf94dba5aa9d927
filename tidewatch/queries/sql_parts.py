"""DuckDB SQL fragments shared across queries."""

_JSON_STRING_PATTERN = r'"([^"\\]|\\.)*"'
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?"
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
)
_JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def utc_date(timestamp: str) -> str:
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def timestamp_from_micros(microseconds: str) -> str:
    return f"make_timestamptz(CAST({microseconds} AS BIGINT))"


def format_iso_timestamp(timestamp: str) -> str:
    return f"strftime({timestamp} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')"


def strict_json_object(raw_json: str) -> str:
    """The text if it is one JSON object. DuckDB alone would let trailing commas and NaN pass."""
    without_strings = (
        f"regexp_replace({raw_json}, '{_JSON_STRING_PATTERN}', '\"\"', 'g')"
    )
    return rf"""CASE WHEN json_valid({raw_json}) AND regexp_matches({raw_json}, '^\s*\{{')
        AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf') THEN {raw_json} END"""


def with_nested_object(document: str, column: str) -> str:
    """Build SQL that appends ``column`` to a JSON object as a nested field.

    The value is embedded verbatim if it is a valid JSON object, and is null otherwise.
    """
    value = f"coalesce({strict_json_object(column)}, 'null')"
    return f"""left(CAST({document} AS VARCHAR), -1) || ',"{column}":' || {value} || '}}'"""


def kind(document: str, path: str) -> str:
    return f"coalesce(json_type({document}, '$.{path}'), 'NULL')"


def text(document: str, path: str) -> str:
    return f"json_extract_string({document}, '$.{path}')"


def string(document: str, path: str) -> str:
    return (
        f"CASE WHEN {kind(document, path)} = 'VARCHAR' THEN {text(document, path)} END"
    )


def number(document: str, path: str, sql_type: str) -> str:
    value = text(document, path)
    is_decimal = f"regexp_full_match({value}, '{_DECIMAL_PATTERN}')"
    return f"CASE WHEN {is_decimal} THEN TRY_CAST({value} AS {sql_type}) END"


def parse_timestamp(document: str, path: str) -> str:
    value = text(document, path)
    seconds = number(document, path, "DECIMAL(30, 12)")
    return f"""CASE
        WHEN {kind(document, path)} IN {_JSON_NUMBER_TYPES}
            AND {seconds} >= -62135596800 AND {seconds} < 253402300800
            THEN {timestamp_from_micros(f"floor({seconds} * 1000000)")}
        WHEN regexp_full_match({value}, '{_ISO_TIMESTAMP_PATTERN}') AND {value} NOT LIKE '0000%'
            THEN TRY_CAST({value} AS TIMESTAMPTZ) END"""


def is_valid_text(document: str, path: str, max_length: int | None = None) -> str:
    is_scalar = f"{kind(document, path)} NOT IN ('OBJECT', 'ARRAY')"
    if max_length is None:
        return is_scalar
    return (
        f"({is_scalar} AND coalesce(length({text(document, path)}), 0) <= {max_length})"
    )


def is_valid_enum(document: str, path: str, allowed_values: str) -> str:
    choices = ", ".join(f"'{value}'" for value in allowed_values.split())
    return f"coalesce({text(document, path)} IN ({choices}), true)"


def is_valid_timestamp(document: str, path: str) -> str:
    return f"({kind(document, path)} = 'NULL' OR {parse_timestamp(document, path)} IS NOT NULL)"


def to_money(amount: str) -> str:
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(15, 2))"


def divide_money(amount: str, count: str) -> str:
    """Build SQL that divides ``amount`` by ``count``, rounding half away from zero to cents.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    dividend = f"CAST(CAST(coalesce({amount}, 0) AS DECIMAL(25, 12)) * 1000000000000 AS HUGEINT)"
    divisor = f"CAST({count} AS HUGEINT) * 10000000000"
    rounded_cents = (
        f"sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // (2 * {divisor}))"
    )
    return f"CAST(CAST({rounded_cents} AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(15, 2))"


def stable_id(*parts: str) -> str:
    strings = [f"CAST({part} AS VARCHAR)" for part in parts]
    return (
        "md5("
        + " || ".join(f"coalesce(length({s}) || ':' || {s}, '-')" for s in strings)
        + ")"
    )


def grade(value: str, warn_threshold: float, fail_threshold: float) -> str:
    return f"""CASE WHEN isnan({value}) THEN 'PASSED' WHEN {value} > {fail_threshold} THEN 'FAILED'
        WHEN {value} > {warn_threshold} THEN 'WARNING' ELSE 'PASSED' END"""


def typed_events(table: str) -> str:
    """Build a subquery that adds ``date``, ``properties`` and amount columns to an event table."""
    return f"""(
    SELECT *, {utc_date("event_time")} AS date,
        {number("properties", "order_amount", "DECIMAL(33, 18)")} AS order_amount,
        {number("properties", "payment_amount", "DECIMAL(33, 18)")} AS payment_amount
    FROM (SELECT *, {strict_json_object("properties_json")} AS properties FROM {table}))"""


def documents(message_log: str) -> str:
    """Build a subquery that adds each message payload as ``doc`` (null if not a JSON object)."""
    return f"(SELECT *, {strict_json_object('payload')} AS doc FROM {message_log})"


EVENTS = typed_events("raw_events")
