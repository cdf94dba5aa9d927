"""Expected results of the data quality queries, in DuckDB SQL."""

from tidewatch.queries import sql_parts as sql

_CHECK_TYPES = (
    "ROW_COUNT_ANOMALY NULL_RATE VALUE_DISTRIBUTION SCHEMA_DRIFT MISSING_PARTITION"
)

_GRADED_CHANGE = f"""
    CASE
        WHEN baseline_count <> 0 THEN (current_count - baseline_count) / baseline_count * 100
        ELSE sign(current_count) * CAST('Infinity' AS DOUBLE)
    END AS change_percent,
    abs(change_percent) AS actual_value,
    {sql.grade("actual_value", 25, 50)} AS status"""


def _row_counts_as_of(*dates: str) -> str:
    run_times = ", ".join(f"TIMESTAMPTZ '{date} 00:00:00Z'" for date in dates)
    return f"""
    SELECT table_name, row_count, observed_at
    FROM (
        UNPIVOT (
            SELECT observed_at, count(event_id) AS raw_events,
                count(DISTINCT date) FILTER (event_type = 'ORDER_PLACED')
                    AS analytics_daily_revenue,
                count(DISTINCT date) AS analytics_user_funnel,
                count(DISTINCT date) FILTER (event_type = 'USER_CREATED')
                    AS analytics_user_retention
            FROM (SELECT unnest([{run_times}]) AS observed_at)
            LEFT JOIN {sql.EVENTS} ON ingested_at <= observed_at
            GROUP BY observed_at)
        ON COLUMNS(* EXCLUDE observed_at) INTO NAME table_name VALUE row_count)"""


def _compare_to_baseline(baseline_expr: str, row_counts: str) -> str:
    return f"""
    SELECT *, {_GRADED_CHANGE}
    FROM (
        SELECT table_name, observed_at, row_count AS current_count, {baseline_expr} AS baseline_count
        FROM (SELECT DISTINCT * FROM {row_counts})
        WINDOW history AS (PARTITION BY table_name ORDER BY observed_at, row_count)
        QUALIFY row_number() OVER history > 1)"""


def _events_per_check_window(slide_minutes: int, events: str = "raw_events") -> str:
    """Build SQL with one row per event and one-hour check window containing its ingestion time."""
    slide = f"INTERVAL {slide_minutes} MINUTES"
    return f"""(
    SELECT *, time_bucket({slide}, ingested_at - INTERVAL 1 MICROSECOND) + {slide} * n AS checked_at
    FROM (SELECT *, unnest(generate_series(1, {60 // slide_minutes})) AS n FROM {events}))"""


def null_rates(slide_minutes: int, events: str = "raw_events") -> str:
    """Build SQL for null rates and check statuses over the trailing hour, every ``slide_minutes``."""
    return f"""
    SELECT *, null_rows / total_rows * 100 AS actual_value,
        {sql.grade("actual_value", 5, 10)} AS status
    FROM (
        SELECT checked_at, unnest(['user_id', 'event_time', 'event_type']) AS column_name,
            count(*) AS total_rows,
            count(*) - unnest([count(user_id), count(event_time), count(event_type)]) AS null_rows
        FROM {_events_per_check_window(slide_minutes, events)} GROUP BY checked_at)"""


def _schema_drift(slide_minutes: int) -> str:
    return f"""
    SELECT checked_at, schema_version AS unexpected_schema_version, count(*) AS occurrence_count,
        'WARNING' AS status
    FROM {_events_per_check_window(slide_minutes)}
    WHERE schema_version IS DISTINCT FROM '1.0'
    GROUP BY checked_at, schema_version"""


def _check_identity_columns(check_type: str, key_column: str) -> str:
    check_id = sql.stable_id(
        "'raw_events'", f"'{check_type}'", "epoch_us(checked_at)", key_column
    )
    return f"""checked_at, {key_column}, {check_id} AS check_id, 'raw_events' AS table_name,
        '{check_type}' AS check_type"""


def _parse_double(path: str) -> str:
    value = sql.text("doc", path)
    return f"""CASE WHEN {value} IN ('NaN', 'Infinity', '-Infinity') THEN CAST({value} AS DOUBLE)
        ELSE {sql.number("doc", path, "DOUBLE")} END"""


TABLE_ROW_COUNTS = _row_counts_as_of("2024-03-01")

_MONITORED_ROW_COUNTS = _row_counts_as_of(
    "2024-01-31", "2024-02-05", "2024-02-12", "2024-03-01"
)

MONITOR_ROW_COUNTS = f"""
SELECT table_name, observed_at AS checked_at, 'ROW_COUNT_ANOMALY' AS check_type, baseline_count,
    current_count, change_percent, actual_value, CAST(50 AS DOUBLE) AS threshold, status
FROM ({_compare_to_baseline("first_value(row_count) OVER history", f"({_MONITORED_ROW_COUNTS})")})
"""

_FIRST_NIGHT, _SECOND_NIGHT, _AFTER_LOSS = (
    f"TIMESTAMPTZ '2024-{time}:00Z'"
    for time in ("02-20 01:00", "03-01 01:00", "03-01 01:01")
)

_WRITTEN_ROW_COUNTS = f"""(
    UNPIVOT (
        SELECT observed_at, count(event_id) AS raw_events,
            count(DISTINCT date) FILTER (event_type = 'ORDER_PLACED'
                AND observed_at < {_AFTER_LOSS}) AS analytics_daily_revenue,
            count(DISTINCT date) AS analytics_user_funnel,
            count(DISTINCT date) FILTER (event_type = 'USER_CREATED'
                AND date >= if(ingested_at <= {_FIRST_NIGHT}, DATE '2024-01-21', DATE '2024-01-31'))
                AS analytics_user_retention
        FROM (SELECT unnest([{_FIRST_NIGHT}, {_SECOND_NIGHT}, {_AFTER_LOSS}]) AS observed_at)
        LEFT JOIN {sql.EVENTS} ON ingested_at <= least(observed_at, {_SECOND_NIGHT})
        GROUP BY observed_at)
    ON COLUMNS(* EXCLUDE observed_at) INTO NAME table_name VALUE row_count)"""

MONITOR_WRITTEN_MARTS = f"""
SELECT table_name, observed_at AS checked_at, baseline_count, current_count, change_percent, status
FROM ({_compare_to_baseline("first_value(row_count) OVER history", _WRITTEN_ROW_COUNTS)})
"""

ROW_COUNT_ANOMALIES = _compare_to_baseline(
    "first_value(row_count) OVER history", "row_counts"
)

STREAM_ROW_COUNT_ANOMALIES = f"""
SELECT * EXCLUDE (change_percent) FROM ({ROW_COUNT_ANOMALIES}) WHERE status <> 'PASSED'
"""

_ROLLING_MEDIAN = "quantile_disc(row_count, 0.5) OVER (history ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"

ROLLING_ROW_COUNT_ANOMALIES = f"""
SELECT * EXCLUDE (actual_value) FROM ({_compare_to_baseline(_ROLLING_MEDIAN, "row_counts")})
"""

_DAILY_ROW_COUNTS = f"""(
    SELECT 'raw_events' AS table_name, count(*) AS row_count,
        {sql.utc_date("event_time")} AS observed_at
    FROM raw_events WHERE event_time IS NOT NULL GROUP BY ALL)"""

DATE_FOLDER_SIZES = f"""
SELECT observed_at AS event_date, current_count, baseline_count, change_percent, status
FROM ({_compare_to_baseline(_ROLLING_MEDIAN, _DAILY_ROW_COUNTS)})
"""

STREAM_WEEKLY_BASELINES = f"""
SELECT table_name, observed_at AS checked_at, current_count, baseline_count, {_GRADED_CHANGE}
FROM (
    SELECT *, row_count AS current_count, first_value(row_count) OVER week AS baseline_count
    FROM (SELECT DISTINCT * FROM row_counts)
    WINDOW week AS (
        PARTITION BY table_name, floor(({sql.utc_date("observed_at")} - DATE '1970-01-01') / 7)
        ORDER BY observed_at, row_count)
    QUALIFY row_number() OVER week > 1)
"""

MONITOR_NULL_RATES = f"""
SELECT {_check_identity_columns("NULL_RATE", "column_name")}, total_rows, null_rows, actual_value,
    CAST(10 AS DOUBLE) AS threshold, status
FROM ({null_rates(60)})
"""

STREAM_NULL_RATES = null_rates(2)

MONITOR_SCHEMA_DRIFT = f"""
SELECT {_check_identity_columns("SCHEMA_DRIFT", "unexpected_schema_version")}, occurrence_count, status
FROM ({_schema_drift(60)})
"""

STREAM_SCHEMA_DRIFT = _schema_drift(5)

PROPERTY_DRIFT = f"""
SELECT event_type, schema_version, m.key AS property,
    CASE
        WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN m.type = 'VARCHAR' THEN 'string'
        ELSE lower(m.type)
    END AS json_kind,
    count(*) AS occurrences, count(*) / any_value(peers) AS "share",
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY event_type, schema_version) AS peers FROM {sql.EVENTS}),
    LATERAL json_each(properties) m
GROUP BY 1, 2, 3, 4
"""

MISSING_PARTITIONS = """
WITH present AS (
    SELECT DISTINCT event_type, time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour_start
    FROM raw_events),
expected AS (
    SELECT event_type, unnest((
        SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM present))
        AS hour_start
    FROM (SELECT DISTINCT event_type FROM present WHERE event_type IS NOT NULL)),
missing AS (
    SELECT *, epoch(hour_start)
        - 3600 * row_number() OVER (PARTITION BY event_type ORDER BY hour_start) AS gap
    FROM (SELECT * FROM expected EXCEPT SELECT * FROM present))
SELECT event_type, min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
    count(*) AS missing_hours, 'MISSING_PARTITION' AS check_type, 'FAILED' AS status
FROM missing
GROUP BY event_type, gap
"""

VALUE_DISTRIBUTION_CHECKS = f"""
WITH amounts AS (
    SELECT date, order_amount FROM {sql.EVENTS}
    WHERE event_type = 'ORDER_PLACED' AND date IS NOT NULL AND order_amount IS NOT NULL),
curves AS (
    SELECT d.date,
        count(*) FILTER (a.date = d.date) OVER whole AS sample_count,
        count(*) FILTER (a.date < d.date) OVER whole AS baseline_count,
        count(*) FILTER (a.date = d.date) OVER up_to AS sample_up_to,
        count(*) FILTER (a.date < d.date) OVER up_to AS baseline_up_to
    FROM (SELECT DISTINCT date FROM amounts) d
    JOIN amounts a ON a.date BETWEEN d.date - 7 AND d.date
    WINDOW whole AS (PARTITION BY d.date), up_to AS (PARTITION BY d.date ORDER BY order_amount)),
distances AS (
    SELECT date, sample_count, baseline_count,
        max(abs(sample_up_to * baseline_count - baseline_up_to * sample_count))
            / (sample_count * baseline_count) AS actual_value
    FROM curves WHERE baseline_count > 0 GROUP BY date, sample_count, baseline_count)
SELECT *, 'VALUE_DISTRIBUTION' AS check_type, {sql.grade("actual_value", 0.125, 0.25)} AS status
FROM distances
"""

DECODE_CHECKS = f"""
SELECT msg_offset, {sql.text("doc", "check_id")} AS check_id,
    {sql.text("doc", "table_name")} AS table_name, {sql.text("doc", "check_type")} AS check_type,
    {sql.text("doc", "status")} AS status, {sql.parse_timestamp("doc", "timestamp")} AS checked_at,
    {sql.text("doc", "details")} AS details, {_parse_double("threshold")} AS threshold,
    {_parse_double("actual_value")} AS actual_value
FROM {sql.documents("check_messages")}
WHERE doc IS NOT NULL
    AND {sql.is_valid_text("doc", "check_id")} AND {sql.is_valid_text("doc", "table_name")}
    AND {sql.is_valid_enum("doc", "check_type", _CHECK_TYPES)}
    AND {sql.is_valid_enum("doc", "status", "PASSED WARNING FAILED")}
    AND {sql.is_valid_timestamp("doc", "timestamp")}
    AND {sql.kind("doc", "details")} IN ('NULL', 'OBJECT')
    AND ({sql.kind("doc", "threshold")} = 'NULL' OR threshold IS NOT NULL)
    AND ({sql.kind("doc", "actual_value")} = 'NULL' OR actual_value IS NOT NULL)
"""


def _json_number(value: str) -> str:
    return f"""CASE WHEN isnan({value}) THEN to_json('NaN')
        WHEN isinf({value}) THEN to_json(if({value} > 0, 'Infinity', '-Infinity'))
        ELSE to_json({value}) END"""


_PUBLISHED_FIELDS = f"""json_object(
    'check_id', check_id, 'table_name', table_name, 'check_type', check_type, 'status', status,
    'timestamp', {sql.format_iso_timestamp("checked_at")},
    'threshold', {_json_number("threshold")}, 'actual_value', {_json_number("actual_value")})"""

PUBLISH_CHECKS = f"""
SELECT check_seq, check_id AS msg_key, {sql.with_nested_object(_PUBLISHED_FIELDS, "details")} AS payload,
    table_name, check_type, status, checked_at, threshold, actual_value
FROM check_log
WHERE status <> 'PASSED'
"""

_DEDUPLICATED_CHECKS = """(
    SELECT * FROM check_log
    QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY check_seq) = 1)
"""

FAILURE_EPISODES = f"""
WITH history AS (
    SELECT *, count(*) FILTER (status <> 'FAILED') OVER in_time AS healthy_so_far,
        row_number() OVER in_time AS n, lead(checked_at) OVER in_time AS next_check
    FROM {_DEDUPLICATED_CHECKS}
    WINDOW in_time AS (PARTITION BY table_name, check_type ORDER BY checked_at, check_seq))
SELECT table_name, check_type,
    row_number() OVER (PARTITION BY table_name, check_type ORDER BY healthy_so_far) AS episode_no,
    min(checked_at) AS started_at, max(checked_at) AS last_failed_at, count(*) AS failures,
    arg_max_null(next_check, n) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS seconds_to_recover
FROM history
WHERE status = 'FAILED'
GROUP BY table_name, check_type, healthy_so_far
"""

QUALITY_SCORECARD = f"""
SELECT CASE grouping(table_name, check_type) WHEN 0 THEN 'check' WHEN 1 THEN 'table' ELSE 'all' END
        AS "level",
    table_name, check_type, count(*) AS checks,
    count(*) FILTER (status = 'PASSED') AS passed,
    count(*) FILTER (status = 'WARNING') AS warned,
    count(*) FILTER (status = 'FAILED') AS failed,
    passed / checks AS pass_rate,
    max(checked_at) AS last_checked_at,
    last(status ORDER BY checked_at, check_seq) AS last_status
FROM {_DEDUPLICATED_CHECKS}
GROUP BY ROLLUP (table_name, check_type)
HAVING count(*) > 0
"""
