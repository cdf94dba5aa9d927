"""DuckDB reference SQL defining the expected results of the mart queries."""

from collections.abc import Callable

from tidewatch.queries import sql_parts as sql
from tidewatch.queries.incidents_sql import STORE_INCIDENTS as _STORED_INCIDENTS
from tidewatch.queries.ingestion_sql import INGEST_EVENTS as _INGESTED


def revenue(events: str) -> str:
    return f"""
    SELECT date, {sql.to_money("sum(order_amount)")} AS total_revenue, count(*) AS order_count,
        {sql.divide_money("sum(order_amount)", "count(*)")} AS avg_order_value
    FROM {events} WHERE event_type = 'ORDER_PLACED' AND date IS NOT NULL GROUP BY date"""


def funnel(events: str) -> str:
    conversion_rate = sql.divide_money(
        "orders_placed * 100", "nullif(users_created, 0)"
    )
    return f"""
    SELECT *, {sql.to_money(conversion_rate)} AS conversion_rate
    FROM (
        SELECT date,
            count(*) FILTER (event_type = 'USER_CREATED') AS users_created,
            count(*) FILTER (event_type = 'ORDER_PLACED') AS orders_placed,
            count(*) FILTER (event_type = 'PAYMENT_PROCESSED') AS payments_processed
        FROM {events} WHERE date IS NOT NULL GROUP BY date)"""


def retention(events: str) -> str:
    return f"""
    SELECT s.date AS cohort_date, count(DISTINCT s.user_id) AS user_count,
        count(DISTINCT s.user_id) FILTER (a.date - s.date = 1) AS day_1_active,
        count(DISTINCT s.user_id) FILTER (a.date - s.date BETWEEN 1 AND 7) AS day_7_active,
        count(DISTINCT s.user_id) FILTER (a.date - s.date BETWEEN 1 AND 30) AS day_30_active
    FROM {events} s LEFT JOIN (SELECT DISTINCT user_id, date FROM {events}) a USING (user_id)
    WHERE s.event_type = 'USER_CREATED' AND s.date IS NOT NULL GROUP BY s.date"""


def _mart_after_runs(
    build_mart_sql: Callable[[str], str],
    key_col: str,
    *run_times: str,
    look_back: int | None = None,
) -> str:
    def build_run_sql(run_time: str) -> str:
        run_at = f"TIMESTAMPTZ '{run_time}:00Z'"
        lookback_filter = (
            "true"
            if look_back is None
            else f"{key_col} >= {sql.utc_date(run_at)} - {look_back}"
        )
        events_as_of_run = f"(SELECT * FROM {sql.EVENTS} WHERE ingested_at <= {run_at})"
        return f"SELECT *, {run_at} AS run_at FROM ({build_mart_sql(events_as_of_run)}) WHERE {lookback_filter}"

    return f"""
    SELECT * EXCLUDE (run_at), min(run_at) OVER (PARTITION BY {key_col}) AS created_at,
        run_at AS updated_at
    FROM ({" UNION ALL ".join(map(build_run_sql, run_times))})
    QUALIFY run_at = max(run_at) OVER (PARTITION BY {key_col})"""


def _overview(table: str) -> str:
    return f"""
    WITH typed AS MATERIALIZED {sql.typed_events(table)}
    SELECT f.date, r.* EXCLUDE (date), f.* EXCLUDE (date), c.* EXCLUDE (cohort_date)
    FROM ({funnel("typed")}) f
    LEFT JOIN ({revenue("typed")}) r ON r.date = f.date
    LEFT JOIN ({retention("typed")}) c ON c.cohort_date = f.date"""


DAILY_REVENUE = _mart_after_runs(
    revenue, "date", "2024-02-20 12:00", "2024-03-01 01:00"
)
USER_FUNNEL = _mart_after_runs(funnel, "date", "2024-02-20 12:00", "2024-03-01 01:00")
USER_RETENTION = _mart_after_runs(
    retention, "cohort_date", "2024-02-20 01:00", "2024-03-01 01:00", look_back=30
)
MESSAGES_TO_MARTS = _overview(f"({_INGESTED})")
STREAM_REFRESH_MARTS = _overview("raw_events")

_MINOR_UNITS = sql.text("doc", "total.minor_units")
_MIGRATED = rf"""
    SELECT * EXCLUDE (doc, has_moved, recovered) REPLACE (
        if(coalesce(schema_version IN ('1.1', '2.0'), true)
            AND (recovered IS NOT NULL OR NOT has_moved), '1.0', schema_version) AS schema_version,
        coalesce('{{"order_amount":"' || recovered || '"}}', properties_json) AS properties_json)
    FROM (
        SELECT *, {sql.strict_json_object("properties_json")} AS doc,
            coalesce(schema_version = '2.0' AND event_type = 'ORDER_PLACED', false) AS has_moved,
            CASE WHEN has_moved AND {sql.kind("doc", "total.minor_units")} LIKE '%BIGINT'
                THEN TRY_CAST({_MINOR_UNITS} AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(20, 2))
                END AS recovered
        FROM raw_events)"""
_UPGRADED = f"""{_MIGRATED}
    UNION ALL BY NAME FROM ({_INGESTED}) ANTI JOIN raw_events USING (event_id)"""


def _stage_summary(stage: str, events: str, incidents: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, date, event_count, unexpected_events, total_revenue, order_count,
        conversion_rate, user_count, day_30_active, coalesce(unresolved, 0) AS unresolved_incidents
    FROM ({_overview(events)})
    JOIN (
        SELECT {sql.utc_date("event_time")} AS date, count(*) AS event_count,
            count(*) FILTER (schema_version IS DISTINCT FROM '1.0') AS unexpected_events
        FROM {events} GROUP BY date) USING (date)
    LEFT JOIN (
        SELECT {sql.utc_date("detected_at")} AS date, count(*) AS unresolved
        FROM {incidents} WHERE status IN ('OPEN', 'INVESTIGATING') GROUP BY date) USING (date)"""


UPGRADE_NAMED_WAREHOUSE = f"""
{_stage_summary("loaded", "raw_events", "incidents")}
UNION ALL {_stage_summary("migrated", f"({_MIGRATED})", "incidents")}
UNION ALL {_stage_summary("ingested", f"({_UPGRADED})", f"({_STORED_INCIDENTS})")}
"""

_STRING_PROPERTIES = (
    "email country currency payment_method transaction_id product_id category".split()
)
_KNOWN_PROPERTIES = sorted(
    [*_STRING_PROPERTIES, "order_amount", "payment_amount", "items"]
)
_STRING_PROPERTY_EXPRS = [
    f"{sql.string('doc', name)} AS {name}" for name in _STRING_PROPERTIES
]
_TYPE_MISMATCH_EXPRS = [
    f"if({sql.kind('doc', name)} <> 'NULL' AND {name} IS NULL, '{name}', NULL)"
    for name in _KNOWN_PROPERTIES
]

TYPE_EVENT_PROPERTIES = f"""
SELECT event_id, email, country, order_amount, currency, items, payment_amount, payment_method,
    transaction_id, product_id, category,
    list_filter([{", ".join(_TYPE_MISMATCH_EXPRS)}], lambda name: name IS NOT NULL) AS mistyped,
    list_sort(list_filter(
        list_distinct(coalesce(json_keys(doc), [])), lambda name: NOT list_contains({_KNOWN_PROPERTIES}, name)
    )) AS other_properties
FROM (
    SELECT event_id, doc, {", ".join(_STRING_PROPERTY_EXPRS)},
        {sql.number("doc", "order_amount", "DECIMAL(38, 9)")} AS order_amount,
        {sql.number("doc", "payment_amount", "DECIMAL(38, 9)")} AS payment_amount,
        CASE WHEN {sql.kind("doc", "items")} LIKE '%BIGINT'
            THEN {sql.number("doc", "items", "BIGINT")} END AS items
    FROM (SELECT event_id, {sql.strict_json_object("properties_json")} AS doc FROM raw_events))
"""
