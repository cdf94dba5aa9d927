"""DuckDB reference SQL defining the expected results of the ingestion queries."""

from tidewatch.queries import sql_parts as sql

_EVENT_TYPES = "USER_CREATED ORDER_PLACED PAYMENT_PROCESSED PRODUCT_VIEWED"


def _validate_events(documents: str) -> str:
    return f"""(
    SELECT msg_offset, msg_key, payload, arrived_at, doc, error_message,
        {sql.text("valid", "event_id")} AS event_id,
        {sql.text("valid", "event_type")} AS event_type,
        {sql.parse_timestamp("valid", "timestamp")} AS event_time,
        {sql.text("valid", "user_id")} AS user_id,
        {sql.text("valid", "schema_version")} AS schema_version,
        {sql.text("valid", "properties")} AS properties_json
    FROM (
        SELECT *,
            CASE
                WHEN doc IS NULL THEN 'Invalid JSON'
                WHEN NOT ({sql.is_valid_text("doc", "event_id", 255)}
                    AND {sql.is_valid_enum("doc", "event_type", _EVENT_TYPES)}
                    AND {sql.is_valid_timestamp("doc", "timestamp")}
                    AND {sql.is_valid_text("doc", "user_id", 255)}
                    AND {sql.is_valid_text("doc", "schema_version", 50)}
                    AND {sql.kind("doc", "properties")} IN ('NULL', 'OBJECT'))
                    THEN 'Invalid field value'
                WHEN 'NULL' IN ({sql.kind("doc", "event_id")}, {sql.kind("doc", "timestamp")})
                    THEN 'Missing required fields'
            END AS error_message,
            CASE WHEN error_message IS NULL THEN doc END AS valid
        FROM {documents}))"""


INGESTION_CTES = f"""
WITH parsed AS MATERIALIZED {_validate_events(sql.documents("event_messages"))},
passing AS (
    SELECT * FROM parsed m
    WHERE NOT EXISTS (
        SELECT 1 FROM parsed e
        WHERE e.error_message IS NULL AND e.msg_key = m.msg_key AND e.msg_offset < m.msg_offset)),
inserted AS (
    SELECT * FROM passing
    WHERE error_message IS NULL AND event_id NOT IN (SELECT event_id FROM raw_events)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) = 1),
letters AS (SELECT * FROM passing WHERE error_message IS NOT NULL)
"""

PARSE_EVENTS = f"""{INGESTION_CTES}
SELECT msg_offset, error_message, event_id, event_type, event_time, user_id, schema_version,
    properties_json
FROM parsed
"""

DEDUP_MESSAGES = f"{INGESTION_CTES} SELECT msg_offset, msg_key, arrived_at, error_message FROM passing"

INGEST_EVENTS = f"""{INGESTION_CTES}
SELECT event_id, event_type, event_time, user_id, schema_version, properties_json, ingested_at
FROM raw_events
UNION ALL
SELECT event_id, event_type, event_time, user_id, coalesce(schema_version, '1.0'),
    coalesce(properties_json, '{{}}'), arrived_at
FROM inserted
"""

STREAM_INGEST = f"""{INGESTION_CTES}
SELECT msg_offset, if(error_message IS NULL, 'event', 'dead_letter') AS target, event_id,
    event_type, event_time, user_id, error_message, arrived_at AS ingested_at
FROM (SELECT * FROM inserted UNION ALL SELECT * FROM letters)
"""

# Incremental loading and compaction must produce the same table as batch ingestion.
STREAM_NAMED_INGEST = INGEST_EVENTS

STREAM_DEDUP_MESSAGES = f"""
WITH RECURSIVE parsed AS MATERIALIZED {_validate_events(sql.documents("event_messages"))},
marks(msg_key, msg_offset, arrived_at) AS (
    SELECT msg_key, min(msg_offset), arg_min(arrived_at, msg_offset)
    FROM parsed WHERE error_message IS NULL AND msg_key IS NOT NULL GROUP BY msg_key
    UNION ALL
    SELECT m.msg_key, min(m.msg_offset), arg_min(m.arrived_at, m.msg_offset)
    FROM parsed m JOIN marks k ON m.msg_key = k.msg_key AND m.msg_offset > k.msg_offset
    WHERE m.error_message IS NULL AND m.arrived_at >= k.arrived_at + INTERVAL 24 HOURS
    GROUP BY m.msg_key)
SELECT msg_offset, msg_key, arrived_at, error_message IS NULL AS is_valid
FROM parsed m
WHERE NOT EXISTS (
    SELECT 1 FROM marks k
    WHERE k.msg_key = m.msg_key AND k.msg_offset < m.msg_offset
        AND m.arrived_at < k.arrived_at + INTERVAL 24 HOURS)
"""

DEAD_LETTERS = f"""{INGESTION_CTES}
SELECT msg_offset, {sql.stable_id("msg_offset", "epoch_us(arrived_at)")} AS id,
    payload AS raw_json, error_message, arrived_at AS ingested_at
FROM letters
"""

_REPAIRED_MESSAGES = f"""(
    SELECT msg_offset, msg_key, payload, arrived_at,
        CASE WHEN doc IS NOT NULL THEN CAST(json_merge_patch(
            doc,
            if({sql.kind("doc", "event_type")} = 'VARCHAR',
                json_object('event_type', upper({sql.text("doc", "event_type")})), json_object()),
            if({sql.kind("doc", "timestamp")} = 'NULL',
                json_object('timestamp', {sql.format_iso_timestamp("arrived_at")}), json_object())
        ) AS VARCHAR) END AS doc
    FROM letters)"""

REPLAY_DEAD_LETTERS = f"""{INGESTION_CTES}
SELECT msg_offset,
    CASE
        WHEN error_message IS NOT NULL THEN 'rejected'
        WHEN event_id IN (SELECT event_id FROM raw_events UNION SELECT event_id FROM inserted)
            OR row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) > 1 THEN 'duplicate'
        ELSE 'recovered'
    END AS outcome,
    error_message, event_id, event_time
FROM {_validate_events(_REPAIRED_MESSAGES)}
"""

INGEST_RECONCILIATION = f"""{INGESTION_CTES}
SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (outcome = 'stored') AS stored,
    count(*) FILTER (outcome = 'skipped') AS skipped_key,
    count(*) FILTER (outcome = 'duplicate') AS duplicate_id,
    count(*) FILTER (outcome = 'Invalid JSON') AS invalid_json,
    count(*) FILTER (outcome = 'Invalid field value') AS invalid_field,
    count(*) FILTER (outcome = 'Missing required fields') AS missing_fields
FROM (
    SELECT arrived_at,
        CASE
            WHEN msg_offset NOT IN (SELECT msg_offset FROM passing) THEN 'skipped'
            WHEN msg_offset IN (SELECT msg_offset FROM inserted) THEN 'stored'
            ELSE coalesce(error_message, 'duplicate')
        END AS outcome
    FROM parsed)
GROUP BY 1
"""

CONFLICTING_EVENT_IDS = f"""{INGESTION_CTES}
SELECT event_id, count(*) AS copies,
    count(DISTINCT (event_type, event_time, user_id)) AS variants,
    bool_or(is_stored) AS already_stored,
    count(DISTINCT [event_type]) > 1 AS type_differs,
    count(DISTINCT [event_time]) > 1 AS time_differs,
    count(DISTINCT [user_id]) > 1 AS user_differs
FROM (
    SELECT event_id, event_type, event_time, user_id, true AS is_stored FROM raw_events
    UNION ALL
    SELECT event_id, event_type, event_time, user_id, false FROM parsed WHERE error_message IS NULL)
GROUP BY event_id
HAVING variants > 1
"""

SLICE_EVENTS = f"""
WITH dated AS (
    SELECT event_id, date AS event_date, event_type, event_time, user_id, properties_json
    FROM {sql.EVENTS})
SELECT 'revenue' AS slice, * FROM dated
WHERE event_date = DATE '2024-02-29' AND event_type = 'ORDER_PLACED'
UNION ALL
SELECT 'funnel', * FROM dated WHERE event_date = DATE '2024-02-29'
UNION ALL
SELECT 'retention', * FROM dated
WHERE event_date >= DATE '2024-01-31' AND event_type = 'USER_CREATED'
"""

RECENT_EVENTS = """
SELECT * FROM raw_events
WHERE ingested_at > TIMESTAMPTZ '2024-02-29 23:00:00Z'
    AND ingested_at <= TIMESTAMPTZ '2024-03-01 00:00:00Z'
"""

STREAM_DAILY_DEDUP = f"""
SELECT msg_offset, msg_key, arrived_at
FROM event_messages JOIN ({PARSE_EVENTS}) USING (msg_offset)
QUALIFY msg_key IS NULL OR count(*) FILTER (error_message IS NULL) OVER (
    PARTITION BY msg_key, {sql.utc_date("arrived_at")} ORDER BY msg_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
"""
