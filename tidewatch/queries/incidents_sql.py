"""DuckDB reference SQL for the incident queries."""

from tidewatch.queries import ingestion_sql, monitoring_sql
from tidewatch.queries import sql_parts as sql
from tidewatch.queries.diagnosis_sql import failure_groups

_PUBLISHED_FAILURE_GROUPS = failure_groups(
    f"(SELECT *, msg_offset AS check_seq FROM ({monitoring_sql.DECODE_CHECKS}))"
)

RAISE_INCIDENTS = f"""
SELECT last_seq AS last_offset, incident_id, table_name, check_type, 'OPEN' AS status, severity,
    classification, affected_components, first_check_time, last_check_time AS detected_at,
    root_cause_explanation, recommended_remediations
FROM {_PUBLISHED_FAILURE_GROUPS}
WHERE complete
"""

STREAM_INCIDENTS = f"""
SELECT last_offset, incident_id, table_name, check_type, status, severity, classification,
    detected_at, arrived_at AS created_at, root_cause_explanation, recommended_remediations
FROM ({RAISE_INCIDENTS}) JOIN check_messages ON msg_offset = last_offset
"""

STREAM_DAILY_INCIDENTS = f"""
WITH failures AS (
    SELECT msg_offset, table_name, check_type, {sql.utc_date("arrived_at")} AS date,
        row_number() OVER (PARTITION BY table_name, check_type, date ORDER BY msg_offset) - 1 AS n
    FROM ({monitoring_sql.DECODE_CHECKS}) JOIN check_messages USING (msg_offset)
    WHERE status = 'FAILED' AND table_name IS NOT NULL AND check_type IS NOT NULL)
SELECT msg_offset, table_name, check_type, max(if(n % 3 = 2, msg_offset, NULL)) OVER (
    PARTITION BY table_name, check_type, date, n // 3) AS incident_offset
FROM failures
QUALIFY incident_offset IS NOT NULL OR date + 2 <= max(date) OVER ()
"""

_INITIAL_LOAD_EVENTS = f"""({ingestion_sql.INGESTION_CTES}
    SELECT *, arrived_at AS ingested_at FROM passing WHERE error_message IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) = 1)"""

MESSAGES_TO_INCIDENTS = f"""
SELECT n // 3 + 1 AS incident_no, min(checked_at) AS first_check_time,
    max(checked_at) AS detected_at, list(column_name ORDER BY n) AS failed_columns,
    max(actual_value) AS worst_rate, if(worst_rate > 50, 'CRITICAL', 'HIGH') AS severity,
    'OPEN' AS status, 'DATA_QUALITY_DEGRADATION' AS classification
FROM (
    SELECT *, row_number() OVER (
        ORDER BY checked_at, list_position(['user_id', 'event_time', 'event_type'], column_name)
    ) - 1 AS n
    FROM ({monitoring_sql.null_rates(2, _INITIAL_LOAD_EVENTS)})
    WHERE status = 'FAILED')
GROUP BY n // 3
HAVING count(*) = 3
"""

_ROW_COUNT_MESSAGES = f"""
    SELECT *, 'ROW_COUNT_ANOMALY' AS check_type, observed_at AS checked_at, '{{}}' AS details,
        {sql.stable_id("table_name", "check_type", "epoch_us(observed_at)", "current_count")}
            AS check_id,
        row_number() OVER (ORDER BY observed_at, current_count, check_id) - 1 AS check_seq
    FROM ({monitoring_sql.STREAM_ROW_COUNT_ANOMALIES})"""

ROW_COUNTS_TO_INCIDENTS = f"""
WITH sent AS MATERIALIZED ({_ROW_COUNT_MESSAGES})
SELECT g.table_name, group_no AS incident_no, incident_id, baseline_count,
    CAST(string_split(lines, chr(10)) AS BIGINT[]) AS failed_counts, first_check_time,
    last_check_time AS detected_at,
    if(last_check_time < TIMESTAMPTZ '2024-02-01 00:00:00Z', 'RESOLVED', 'OPEN') AS status,
    severity, classification, affected_components, root_cause_explanation, recommended_remediations
FROM {failure_groups("sent", "CAST(current_count AS VARCHAR)")} g JOIN sent ON check_seq = last_seq
WHERE complete
"""


def _is_valid_list(path: str) -> str:
    return f"""{sql.kind("doc", path)} IN ('NULL', 'ARRAY')
        AND NOT list_has_any(json_type(doc, '$.{path}[*]'), ['OBJECT', 'ARRAY'])"""


def _extract_list(path: str) -> str:
    return f"CASE WHEN {sql.kind('doc', path)} = 'ARRAY' THEN {sql.text('doc', f'{path}[*]')} END"


_VALID_INCIDENTS = f"""(
    SELECT msg_offset, arrived_at, {sql.text("doc", "incident_id")} AS incident_id,
        {sql.text("doc", "severity")} AS severity, {sql.text("doc", "status")} AS status,
        {sql.parse_timestamp("doc", "detected_at")} AS detected_at,
        {sql.parse_timestamp("doc", "resolved_at")} AS resolved_at,
        {sql.text("doc", "classification")} AS classification,
        {_extract_list("affected_components")} AS affected_components,
        {sql.text("doc", "root_cause_explanation")} AS root_cause_explanation,
        {_extract_list("recommended_remediations")} AS recommended_remediations,
        {sql.text("doc", "metadata")} AS metadata
    FROM {sql.documents("incident_messages")}
    WHERE incident_id IS NOT NULL AND {sql.is_valid_text("doc", "incident_id", 255)}
        AND {sql.is_valid_enum("doc", "severity", "CRITICAL HIGH MEDIUM LOW")}
        AND {sql.is_valid_enum("doc", "status", "OPEN INVESTIGATING RESOLVED FALSE_POSITIVE")}
        AND {sql.is_valid_timestamp("doc", "detected_at")} AND {sql.is_valid_timestamp("doc", "resolved_at")}
        AND {sql.is_valid_text("doc", "classification", 255)}
        AND {sql.is_valid_text("doc", "root_cause_explanation")}
        AND {_is_valid_list("affected_components")} AND {_is_valid_list("recommended_remediations")}
        AND {sql.kind("doc", "metadata")} IN ('NULL', 'OBJECT'))"""

DECODE_INCIDENTS = f"SELECT * EXCLUDE (arrived_at) FROM {_VALID_INCIDENTS}"

_WRITES = f"""
    SELECT *, 0 AS origin, TIMESTAMPTZ '-infinity' AS sent_at FROM incidents
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(metadata, '{{}}') AS metadata), 1 AS origin,
        max(arrived_at) OVER (PARTITION BY incident_id ORDER BY msg_offset) AS sent_at,
        arrived_at AS created_at, arrived_at AS updated_at
    FROM {_VALID_INCIDENTS}"""

STORE_INCIDENTS = f"""
SELECT incident_id, severity, status, first_value(detected_at) OVER in_turn AS detected_at,
    resolved_at, classification, affected_components, root_cause_explanation,
    recommended_remediations, metadata,
    first_value(resolution_notes) OVER in_turn AS resolution_notes,
    first_value(created_at) OVER in_turn AS created_at, updated_at
FROM ({_WRITES})
WINDOW in_turn AS (PARTITION BY incident_id ORDER BY origin, msg_offset)
QUALIFY lead(origin) OVER in_turn IS NULL
"""

STREAM_INCIDENT_STORE = f"""
WITH changes AS (
    SELECT *, row_number() OVER in_turn AS n
    FROM (
        {_WRITES}
        UNION ALL BY NAME
        SELECT incident_id, 2 AS origin, requested_at AS sent_at, 'RESOLVED' AS status,
            requested_at AS resolved_at, coalesce(resolution, '') AS resolution_notes
        FROM resolution_requests)
    WINDOW in_turn AS (
        PARTITION BY incident_id ORDER BY sent_at, origin, msg_offset, resolution_notes)
    QUALIFY min(origin) OVER in_turn < 2)
SELECT incident_id,
    arg_max_null(severity, n) FILTER (origin < 2) AS severity,
    arg_max_null(status, n) AS status,
    arg_min_null(detected_at, n) AS detected_at,
    arg_max_null(resolved_at, n) AS resolved_at,
    arg_max_null(classification, n) FILTER (origin < 2) AS classification,
    arg_max_null(resolution_notes, n) FILTER (origin <> 1) AS resolution_notes,
    arg_min(created_at, n) AS created_at,
    arg_max(updated_at, n) AS updated_at
FROM changes
GROUP BY incident_id
"""

RESOLVE_INCIDENTS = """
SELECT incident_id, severity, if(requested_at IS NULL, status, 'RESOLVED') AS status, detected_at,
    coalesce(requested_at, resolved_at) AS resolved_at, classification,
    if(requested_at IS NULL, resolution_notes, coalesce(resolution, '')) AS resolution_notes,
    updated_at
FROM incidents LEFT JOIN resolution_requests USING (incident_id)
QUALIFY row_number() OVER (
    PARTITION BY incident_id ORDER BY requested_at DESC, coalesce(resolution, '') DESC) = 1
"""

_PUBLISHED_FIELDS = f"""json_object(
    'incident_id', incident_id, 'severity', severity, 'status', status,
    'detected_at', {sql.format_iso_timestamp("detected_at")}, 'resolved_at', {sql.format_iso_timestamp("resolved_at")},
    'classification', classification, 'affected_components', affected_components,
    'root_cause_explanation', root_cause_explanation,
    'recommended_remediations', recommended_remediations)"""

PUBLISH_INCIDENTS = f"""
SELECT incident_id AS msg_key, {sql.with_nested_object(_PUBLISHED_FIELDS, "metadata")} AS payload,
    severity, status, detected_at, resolved_at, classification, affected_components,
    root_cause_explanation, recommended_remediations
FROM incidents
"""


def _array_join(column: str, delimiter: str) -> str:
    null_replaced_expr = (
        f"list_transform({column}, lambda item: coalesce(item, 'null'))"
    )
    return f"if(len({column}) = 0, '', array_to_string({null_replaced_expr}, '{delimiter}'))"


FLATTEN_INCIDENTS = f"""
SELECT incident_id, severity, status, detected_at, resolved_at, classification,
    {_array_join("affected_components", ",")} AS affected_components, root_cause_explanation,
    {_array_join("recommended_remediations", ";")} AS recommended_remediations,
    coalesce(metadata, '{{}}') AS metadata
FROM incidents
"""

SIMILAR_INCIDENTS = """
SELECT classification,
    CAST(row_number() OVER (
        PARTITION BY classification ORDER BY detected_at DESC NULLS FIRST, incident_id) AS INT)
        AS "position",
    incident_id, severity, status, detected_at, root_cause_explanation, recommended_remediations
FROM incidents
WHERE classification IS NOT NULL
QUALIFY "position" <= 10
"""

INCIDENT_RESOLUTION_TIMES = """
SELECT classification, severity, count(*) AS incident_count,
    count(*) FILTER (status = 'FALSE_POSITIVE') AS false_positives,
    count(took) AS timed_count, avg(took) / 1e6 AS mean_seconds,
    list(took ORDER BY took NULLS LAST)[(timed_count + 1) // 2] / 1e6 AS median_seconds,
    list(took ORDER BY took NULLS LAST)[(9 * timed_count + 9) // 10] / 1e6 AS p90_seconds
FROM (
    SELECT *, CASE WHEN status = 'RESOLVED' AND resolved_at >= detected_at
        THEN epoch_us(resolved_at) - epoch_us(detected_at) END AS took
    FROM incidents)
GROUP BY classification, severity
"""

INCIDENT_BACKLOG = f"""
WITH lives AS (
    SELECT severity, {sql.utc_date("detected_at")} AS opens,
        CASE WHEN status IN ('RESOLVED', 'FALSE_POSITIVE')
            THEN greatest(opens, {sql.utc_date("coalesce(resolved_at, updated_at)")}) END AS closes
    FROM incidents WHERE detected_at IS NOT NULL),
daily AS (
    SELECT *, CAST(unnest((
        SELECT generate_series(min(opens), max(coalesce(closes, opens)), INTERVAL 1 DAY) FROM lives
    )) AS DATE) AS date
    FROM lives)
SELECT date, severity, count(*) FILTER (opens = date) AS opened,
    count(*) FILTER (closes = date) AS closed,
    count(*) FILTER (opens <= date AND coalesce(closes > date, true)) AS backlog
FROM daily
GROUP BY date, severity
"""

INCIDENT_STATUS_HISTORY = f"""
WITH flagged AS (
    SELECT *, lag([status, severity]) OVER (PARTITION BY incident_id ORDER BY msg_offset)
        IS DISTINCT FROM [status, severity] AS begins
    FROM {_VALID_INCIDENTS}),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY incident_id ORDER BY msg_offset) AS n
    FROM flagged)
SELECT incident_id, n AS "version", status, severity, arg_min(arrived_at, msg_offset) AS valid_from,
    lead(valid_from) OVER (PARTITION BY incident_id ORDER BY n) AS valid_to,
    count(*) AS message_count
FROM numbered
GROUP BY incident_id, n, status, severity
"""

RECURRING_INCIDENTS = """
WITH sightings AS (
    SELECT *, unnest(list_distinct(affected_components)) AS table_name
    FROM incidents WHERE detected_at IS NOT NULL AND classification IS NOT NULL),
paced AS (
    SELECT *, detected_at > INTERVAL 24 HOURS + lag(detected_at) OVER (
        PARTITION BY table_name, classification ORDER BY detected_at, incident_id) AS after_pause
    FROM sightings
    WHERE table_name IN (SELECT node_name FROM lineage_nodes WHERE node_label = 'Table')),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY table_name, classification ORDER BY detected_at, incident_id) AS series
    FROM paced)
SELECT table_name, classification,
    first(incident_id ORDER BY detected_at, incident_id) AS first_incident_id,
    min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at,
    count(*) AS incident_count, count(*) FILTER (severity = 'CRITICAL') AS critical_count
FROM numbered
GROUP BY table_name, classification, series
HAVING count(*) > 1
"""
