"""Boundary-case query tests on small inputs, with hand-computed expected values."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from tests.rows import (
    at,
    check,
    event,
    event_payload,
    incident,
    job,
    message,
    order,
    payment,
    records,
    write_tables,
)
from tests.sweeps import run_cases_concurrently
from tidewatch.queries.catalog import all_queries

EXAMPLES = {}


def example(name, columns, expected, **tables):
    """Register a test case. ``name`` is ``<query>`` or ``<query>:<description>``."""
    EXAMPLES[name] = columns.split(), expected, tables


def day(offset):
    return at(days=offset).date()


def signup(user_id, time, **properties):
    return event("USER_CREATED", user_id, time, properties)


def table(name):
    return {
        "node_name": name,
        "node_label": "Table",
        "node_type": "mart",
        "declared_at": at(),
    }


def table_incident(incident_id, table_name, time, **columns):
    return incident(
        incident_id, affected_components=[table_name], detected_at=time, **columns
    )


def failures(*check_types):
    return [
        check(3 * n + k, check_type=t)
        for n, t in enumerate(check_types)
        for k in range(3)
    ]


example(
    "ingest_reconciliation",
    "hour_start messages stored skipped_key duplicate_id invalid_json invalid_field missing_fields",
    [(at(), 4, 1, 0, 1, 1, 1, 0), (at(hours=1), 3, 0, 1, 1, 0, 0, 1)],
    raw_events=[event(event_id="old")],
    event_messages=[
        message(1, "{deliberately broken", "k"),
        message(2, event_payload("a"), "k"),
        message(3, event_payload("old")),
        message(4, event_payload("b", event_type="order_placed")),
        message(5, "{deliberately broken", "k", at(hours=1)),
        message(6, event_payload("a"), "other", at(hours=1)),
        message(7, {"event_id": "c"}, None, at(hours=1)),
    ],
)
example(
    "conflicting_event_ids",
    "event_id copies variants already_stored type_differs time_differs user_differs",
    [("a", 3, 2, True, False, False, True)],
    raw_events=[event(None, "ann", event_id="a")],
    event_messages=[
        *[message(n, event_payload("a"), "k") for n in (1, 2)],
        message(3, event_payload("b")),
        message(4, event_payload("b", timestamp="2024-02-01T01:00:00+01:00")),
    ],
)

LAST_REFRESH = at(hours=23, minutes=45)
EVENING_ORDERS = [
    order(10, time=at(hours=23, minutes=20)),
    order("0.01", time=at(hours=1), ingested_at=LAST_REFRESH),
    order(7, time=at(hours=1), ingested_at=at(hours=23, minutes=45, microseconds=1)),
]
example(
    "intraday_revenue",
    "run_at order_count total_revenue avg_order_value",
    [
        (at(hours=23, minutes=30), 1, 10, 10),
        (LAST_REFRESH, 2, Decimal("10.01"), Decimal("5.01")),
    ],
    raw_events=EVENING_ORDERS,
)
example(
    "late_revenue_gap",
    "date order_count missed_orders total_revenue missed_revenue",
    [(day(0), 3, 1, Decimal("17.01"), 7)],
    raw_events=EVENING_ORDERS,
)
example(
    "revenue_by_country",
    "country order_count buyers total_revenue",
    [(None, 2, 1, 9), ("DE", 1, 1, 2), ("FR", 1, 1, 4)],
    raw_events=[
        signup("ann", at(hours=1), country=" de "),
        signup("ann", at(hours=2), country="FR"),
        *[order(2**hour, time=at(hours=hour)) for hour in range(3)],
        order(8, None, at(hours=3)),
    ],
)
example(
    "payment_method_totals",
    "date payment_method payment_count paid_amount repeat_count repeat_amount",
    [(day(0), "card", 3, 7, 0, 0), (day(1), "card", 1, None, 1, 8)],
    raw_events=[
        event(
            "PAYMENT_PROCESSED",
            time=at(days=days),
            properties={
                "payment_amount": amount,
                "payment_method": method,
                "transaction_id": key,
            },
        )
        for days, amount, method, key in [
            (0, 1, " Card", "t"),
            (0, 2, "card", None),
            (0, 4, "CARD", None),
            (1, 8, "card", "t"),
            (1, 1e30, "card", "huge"),
        ]
    ],
)
example(
    "top_products",
    "position product_id views viewers",
    [(1, "k", 2, 1), *[(rank, name, 1, 1) for rank, name in enumerate("abcdefghi", 2)]],
    raw_events=[
        event(properties={"product_id": name}) for name in [*"kkjihgfedcba", 7]
    ],
)
example(
    "ordered_funnel",
    "cohort_date signed_up ordered paid mean_seconds_to_order",
    [(day(0), 3, 2, 1, 1.5)],
    raw_events=[
        *[signup(user, at(seconds=1)) for user in ("ann", "bob", "cy")],
        *[make_event(1, "ann", at(seconds=1)) for make_event in (order, payment)],
        payment(1, "bob", at(seconds=3)),
        order(1, "bob", at(seconds=4)),
        order(1, "cy", at()),
    ],
)
example(
    "retention_matrix",
    "day_no cohort_size active_users retention_rate",
    [(0, 2, 2, 1), *[(day_no, 2, 0, 0) for day_no in range(1, 30)], (30, 2, 1, 0.5)],
    raw_events=[
        *[signup(user, at()) for user in ("ann", "bob")],
        event(None, "ann", at(days=30)),
        event(None, "bob", at(days=31)),
    ],
)
example(
    "active_users",
    "date daily_users weekly_users monthly_users stickiness",
    [(day(0), 1, 1, 1, 1), (day(6), 1, 2, 2, 1 / 2), (day(7), 1, 2, 3, 1 / 3)]
    + [(day(29), 1, 1, 4, 1 / 4), (day(30), 1, 2, 4, 1 / 4)],
    raw_events=[event(None, "u" * days, at(days=days)) for days in (0, 6, 7, 29, 30)],
)
example(
    "user_lifetime_value",
    "user_id event_count order_count active_days total_revenue revenue_rank",
    [("ann", 2, 2, 1, 5, 1), ("bob", 2, 1, 2, 5, 1), ("cy", 1, 0, 1, 0, 3)],
    raw_events=[
        order(7),
        order(-2, time=None),
        order("4.995", "bob"),
        *[event(user_id=user, time=at(days=1)) for user in ("bob", "cy", None)],
    ],
)
example(
    "stream_user_sessions",
    "session_start session_end event_count views orders revenue",
    [
        (at(), at(minutes=30), 2, 1, 1, 3),
        (*[at(minutes=60, microseconds=1)] * 2, 1, 1, 0, 0),
    ],
    raw_events=[
        event(ingested_at=at(hours=1)),
        order(3, time=at(minutes=30)),
        event(time=at(minutes=45), ingested_at=at(minutes=105, microseconds=1)),
        event(time=at(minutes=60, microseconds=1)),
    ],
)

example(
    "daily_revenue:huge amounts",
    "date total_revenue order_count avg_order_value",
    [
        (day(0), None, 3, None),
        (day(1), 6, 3, 2),
        (day(2), None, 2, None),
        (day(3), None, 2, 6e12),
    ],
    raw_events=[
        order(amount, time=at(days=days))
        for days, amounts in enumerate(
            [(5, 1e15, 2e15), (6, 1e19, -1e19), (5, 1e99), (12e12, 0)]
        )
        for amount in amounts
    ],
)
example(
    "value_distribution_checks:huge amounts",
    "date sample_count baseline_count actual_value status",
    [(day(7), 3, 1, 2 / 3, "FAILED"), (day(14), 2, 3, 1, "FAILED")],
    raw_events=[
        order(amount, time=at(days=days))
        for days, amounts in {
            0: [5],
            7: [5, 1e15, 2e15],
            14: [1e30, "1e999"],
            22: [5],
        }.items()
        for amount in amounts
    ],
)
example(
    "value_distribution_checks",
    "date actual_value status",
    [(day(1), 0.125, "PASSED"), (day(21), 0.25, "WARNING")],
    raw_events=[
        order(amount, time=at(days=days))
        for days, amounts in {
            0: [1],
            1: [1] * 7 + [2],
            20: [1],
            21: [1, 1, "1.0", 2],
        }.items()
        for amount in amounts
    ],
)
example(
    "stream_unpaid_orders:huge amounts",
    "event_id order_amount",
    [("unpaid", None)],
    raw_events=[order(1e30), payment(1e30), order(2e30, event_id="unpaid")],
)

example(
    "rolling_row_count_anomalies",
    "current_count baseline_count status",
    [
        (125, 100, "PASSED"),
        (150, 100, "WARNING"),
        (200, 125, "FAILED"),
        (201, 125, "FAILED"),
    ]
    + [
        (202, 150, "WARNING"),
        (203, 150, "WARNING"),
        (204, 200, "PASSED"),
        (0, 201, "FAILED"),
    ],
    row_counts=[
        ("t", row_count, at(days=days))
        for days, row_count in enumerate([100, 125, 150, 200, 201, 202, 203, 204, 0])
    ],
)
example(
    "row_counts_to_incidents",
    "incident_no baseline_count failed_counts detected_at status severity",
    [
        (1, 10, (16, 17, 18), at(days=-2), "RESOLVED", "CRITICAL"),
        (2, 10, (19, 20, 0), at(days=1), "OPEN", "CRITICAL"),
    ],
    row_counts=[
        ("t", row_count, at(days=days))
        for days, counts in {
            -3: [10],
            -2: [20, 19, 18, 17, 16, 16],
            0: [15],
            1: [0, 30],
        }.items()
        for row_count in counts
    ],
)
example(
    "monitor_written_marts",
    "table_name baseline_count current_count status",
    [
        ("analytics_daily_revenue", 1, 1, "PASSED"),
        ("analytics_daily_revenue", 1, 0, "FAILED"),
    ]
    + [("raw_events", 3, 4, "WARNING"), ("analytics_user_funnel", 2, 3, "WARNING")] * 2
    + [("analytics_user_retention", 1, 1, "PASSED")] * 2,
    raw_events=[
        order(1),
        event(time=None),
        signup("ann", at(days=-11)),
        event("USER_CREATED", time=at(days=-2), ingested_at=at(days=25)),
    ],
)
example(
    "property_drift",
    "property json_kind occurrences share first_seen last_seen",
    [
        ("a", "string", 2, 0.5, at(), at(days=1)),
        ("a", "null", 1, 0.25, at(days=2), at(days=2)),
    ],
    raw_events=[
        event(time=at(days=days), properties_json=text)
        for days, text in enumerate(
            ['{"a":"1"}', '{"a":1,"a":""}', '{"a":null}', '"{}"']
        )
    ],
)
example(
    "missing_partitions",
    "event_type gap_start gap_end missing_hours",
    [
        ("PRODUCT_VIEWED", at(), at(hours=1), 1),
        ("PRODUCT_VIEWED", at(hours=3), at(hours=5), 2),
    ],
    raw_events=[
        *[event(None, time=at(hours=hours)) for hours in (0, 4)],
        *[event(time=at(hours=2, microseconds=offset)) for offset in (-1, 0)],
    ],
)
CHECK_HISTORY = [
    check(1),
    check(2),
    check(3, "WARNING"),
    check(4, check_id="c1"),
    check(5, "PASSED", check_type="SCHEMA_DRIFT", checked_at=at(minutes=6)),
    check(6),
]
example(
    "failure_episodes",
    "episode_no started_at last_failed_at failures recovered_at seconds_to_recover",
    [
        (1, at(minutes=1), at(minutes=2), 2, at(minutes=3), 120),
        (2, at(minutes=6), at(minutes=6), 1, None, None),
    ],
    check_log=CHECK_HISTORY,
)
example(
    "quality_scorecard",
    "level table_name check_type checks passed warned failed pass_rate last_status",
    [
        ("check", "orders", "NULL_RATE", 4, 0, 1, 3, 0, "FAILED"),
        ("check", "orders", "SCHEMA_DRIFT", 1, 1, 0, 0, 1, "PASSED"),
        ("table", "orders", None, 5, 1, 1, 3, 0.2, "FAILED"),
        ("all", None, None, 5, 1, 1, 3, 0.2, "FAILED"),
    ],
    check_log=CHECK_HISTORY,
)

FAILURES_OF_EACH_TYPE = failures(
    "ROW_COUNT_ANOMALY", "NULL_RATE", "SCHEMA_DRIFT", "MISSING_PARTITION", "ODD"
)
EXPECTED_CAUSES = [
    "a significant deviation in row count for table 'orders'. This suggests either data ingestion "
    "pipeline disruption or upstream source issues.",
    "elevated null rate violations in table 'orders'. This typically indicates schema validation "
    "failures or data transformation errors.",
    "schema version incompatibility detected in table 'orders'. Upstream systems may have "
    "introduced breaking changes without proper migration.",
    "missing partition detected for table 'orders'. This indicates batch job execution failure or "
    "scheduling issues.",
    "a data quality issue requiring investigation.",
]
EXPECTED_STEPS = {
    "DATA_INGESTION_FAILURE": (
        "Check Kafka consumer lag and ingestion service health",
        "Verify upstream event generator is operational",
        "Review network connectivity between services",
    ),
    "DATA_QUALITY_DEGRADATION": (
        "Examine recent schema changes or migrations",
        "Validate data transformation logic in batch jobs",
        "Check for null constraint violations in source data",
    ),
    "SCHEMA_COMPATIBILITY_ISSUE": (
        "Implement schema versioning and backward compatibility checks",
        "Update ingestion service to handle new schema versions",
        "Add schema validation layer before data ingestion",
    ),
    "BATCH_JOB_FAILURE": (
        "Inspect batch job execution logs for errors",
        "Verify database connectivity and resource availability",
        "Check for missing partitions or data dependencies",
    ),
    "UNKNOWN_DATA_ISSUE": (
        "Review system logs for error patterns",
        "Check service health endpoints",
    ),
}
example(
    "explain_incidents",
    "last_seq root_cause_explanation",
    [
        (3 * n + 2, f"Root cause analysis indicates {cause}")
        for n, cause in enumerate(EXPECTED_CAUSES)
    ],
    check_log=FAILURES_OF_EACH_TYPE,
)
example(
    "recommend_remediations",
    "last_seq classification recommended_remediations",
    [(3 * n + 2, *rule) for n, rule in enumerate(EXPECTED_STEPS.items())],
    check_log=FAILURES_OF_EACH_TYPE,
)
CHECKS_WITH_DETAILS = [
    check(1, details='{"b": "x y", "a": 1.50}', actual_value=12.345, threshold=10),
    check(2, details="{}"),
    check(3, actual_value=float("inf")),
    check(4),
]
CLASSIFICATION_PROMPT = """\
Classify the following data quality incident into one of these categories:
- DATA_INGESTION_FAILURE
- DATA_QUALITY_DEGRADATION
- SCHEMA_COMPATIBILITY_ISSUE
- BATCH_JOB_FAILURE
- UNKNOWN_DATA_ISSUE

Failed Checks:
  - Type: NULL_RATE, Table: orders, Details: {a=1.50, b=x y}
  - Type: NULL_RATE, Table: orders, Details: {}
  - Type: NULL_RATE, Table: orders

Return only the classification category name."""
ROOT_CAUSE_PROMPT = """\
Analyze the following data quality incident and provide a root cause explanation.

Table: orders
Classification: DATA_QUALITY_DEGRADATION
Failed Checks:
  1. Type: NULL_RATE, Status: FAILED, Actual Value: 12.35, Threshold: 10.00, \
Details: {a=1.50, b=x y}
  2. Type: NULL_RATE, Status: FAILED
  3. Type: NULL_RATE, Status: FAILED, Actual Value: Infinity

Provide a concise technical explanation of the root cause."""
REMEDIATION_PROMPT = f"""\
Based on the following incident, provide specific, actionable remediation steps.

Classification: DATA_QUALITY_DEGRADATION
Root Cause: Root cause analysis indicates {EXPECTED_CAUSES[1]}
Affected Checks: 3
Affected Tables: orders

Provide a numbered list of specific remediation steps that can be taken to resolve this incident."""
example(
    "classification_prompts",
    "prompt",
    [(CLASSIFICATION_PROMPT,)],
    check_log=CHECKS_WITH_DETAILS,
)
example(
    "root_cause_prompts",
    "prompt",
    [(ROOT_CAUSE_PROMPT,)],
    check_log=CHECKS_WITH_DETAILS,
)
example(
    "remediation_prompts",
    "prompt",
    [(REMEDIATION_PROMPT,)],
    check_log=CHECKS_WITH_DETAILS,
)
example(
    "model_rule_agreement",
    "model_label calls share verdict",
    [
        ("BATCH_JOB_FAILURE", 2, 0.4, "agrees"),
        ("UNKNOWN_DATA_ISSUE", 1, 0.2, "differs"),
        ("GREMLINS", 1, 0.2, "unknown_label"),
        (None, 1, 0.2, "no_answer"),
    ],
    model_replies=[
        (
            n,
            "t",
            "MISSING_PARTITION",
            "classification",
            json.dumps({"content": [{"text": reply}]}),
        )
        for n, reply in enumerate(
            [
                '"batch_job_failure"',
                "BATCH_JOB_FAILURE",
                "UNKNOWN_DATA_ISSUE",
                "gremlins",
                " ",
            ]
        )
    ],
)
example(
    "stream_incident_store",
    "incident_id severity status resolved_at resolution_notes created_at updated_at",
    [
        ("tie", "LOW", "RESOLVED", at(hours=1), "", at(hours=1), at(hours=1)),
        ("early", "LOW", "OPEN", None, None, at(hours=2), at(hours=2)),
        ("falling", "HIGH", "OPEN", None, "", at(), at(minutes=30)),
    ],
    incidents=[],
    incident_messages=[
        message(
            offset,
            {"incident_id": key, "status": "OPEN", "severity": severity},
            None,
            time,
        )
        for offset, (key, severity, time) in enumerate(
            [
                ("tie", "LOW", at(hours=1)),
                ("early", "LOW", at(hours=2)),
                ("falling", "LOW", at()),
                ("falling", "MEDIUM", at(hours=2)),
                ("falling", "HIGH", at(minutes=30)),
            ]
        )
    ],
    resolution_requests=[
        (key, None, at(hours=1)) for key in ("tie", "early", "falling", "nobody")
    ],
)
example(
    "flatten_incidents",
    "affected_components recommended_remediations metadata",
    [("a,b,null,a,b", "", "{}"), (None, "x;y", " [] ")],
    incidents=[
        incident(
            "1", affected_components=["a,b", None, "a,b"], recommended_remediations=[]
        ),
        incident("2", recommended_remediations=["x", "y"], metadata=" [] "),
    ],
)
example(
    "publish_checks:values outside the usual ones",
    "table_name check_type status checked_at",
    [
        ("orders", "NULL_RATE", "passed", at(minutes=1)),
        ("orders", "FRESHNESS", "FAILED", at(minutes=2)),
    ],
    check_log=[
        check(1, "passed"),
        check(2, check_type="FRESHNESS"),
        check(3, "PASSED"),
    ],
)
example(
    "publish_incidents:values outside the usual ones",
    "msg_key severity status classification",
    [("1", "high", "OPEN", None), ("2", None, "OPEN", "x" * 256)],
    incidents=[
        incident("1", severity="high", status="OPEN"),
        incident("2", classification="x" * 256, status="OPEN"),
    ],
)
example(
    "incident_resolution_times",
    "incident_count false_positives timed_count mean_seconds median_seconds p90_seconds",
    [(12, 1, 10, 4.5, 4, 8)],
    incidents=[
        incident(
            "false", status="FALSE_POSITIVE", detected_at=at(), resolved_at=at(days=1)
        ),
        *[
            incident(
                str(n), status="RESOLVED", detected_at=at(), resolved_at=at(seconds=n)
            )
            for n in range(-1, 10)
        ],
    ],
)
example(
    "incident_backlog",
    "date opened closed backlog",
    [(day(0), 3, 1, 2), (day(1), 0, 0, 2), (day(2), 0, 1, 1)],
    incidents=[
        incident("1", status="OPEN", detected_at=at(), resolved_at=at(days=9)),
        incident("2", status="RESOLVED", detected_at=at(), resolved_at=at(days=-1)),
        incident("3", status="FALSE_POSITIVE", detected_at=at(), updated_at=at(days=2)),
        incident("undated"),
    ],
)
example(
    "incident_status_history",
    "version status valid_from valid_to message_count",
    [
        (1, "OPEN", at(), at(seconds=2), 2),
        (2, None, at(seconds=2), at(seconds=5), 2),
        (3, "OPEN", at(seconds=5), None, 1),
    ],
    incident_messages=[
        message(offset, {"incident_id": "i", "status": status})
        for offset, status in enumerate(
            ["OPEN", "OPEN", None, "unheard of", None, "OPEN"]
        )
    ],
)
example(
    "recurring_incidents",
    "table_name first_incident_id last_detected_at incident_count critical_count",
    [("t", "a", at(days=1), 2, 1)],
    lineage_nodes=[table("t"), table("t")],
    incidents=[
        table_incident("a", "t", at(), classification="X"),
        table_incident("b", "t", at(days=1), classification="X", severity="CRITICAL"),
        table_incident("c", "t", at(days=2, microseconds=1), classification="X"),
        *[table_incident(key, "undeclared", at(), classification="X") for key in "de"],
    ],
)

example(
    "monitoring_gaps",
    "table_name reader_jobs monitors coverage",
    [("a", 0, 1, "covered"), ("b", 0, 1, "silent"), ("c", 1, 0, "unmonitored")],
    lineage_nodes=list(map(table, "abc")),
    lineage_edges=job("j", "cc")
    + [{"src": "m", "rel": "MONITORS", "dst": name} for name in "aab"],
    check_log=[
        check(1, table_name="a", checked_at=at(days=22)),
        check(2, table_name="b", checked_at=at(days=22, microseconds=-1)),
        check(3, table_name="b", checked_at=at(days=29, microseconds=1)),
    ],
)
# Each iteration updates b's score x to 0.5 - 0.425 * x, so it converges from 1/2 to 20/57.
B_SCORE = 20 / 57 + (1 / 2 - 20 / 57) * 0.425**20
example(
    "table_criticality",
    "table_name score",
    [("a", 1 - B_SCORE), ("b", B_SCORE)],
    lineage_edges=job("j", "ab", "b") + job("again", "a", "b"),
)
CYCLIC_LINEAGE = (
    job("j1", "a", "b")
    + job("j2", "b", "c")
    + job("j3", "c", "bd")
    + job("j4", "de", "e")
)
example(
    "lineage_cycles",
    "table_name cycle_id cycle_size feeds_itself",
    [("b", "b", 2, False), ("c", "b", 2, False), ("e", "e", 1, True)],
    lineage_edges=CYCLIC_LINEAGE,
)
example(
    "rebuild_order",
    "job_name group_id wave",
    [("j1", "j1", 0), ("j2", "j2", 1), ("j3", "j2", 1), ("j4", "j4", 2)],
    lineage_edges=CYCLIC_LINEAGE,
)
example(
    "lineage_components",
    "node_label node_name component_id component_size",
    [
        ("Job", "x", "Job:x", 2),
        ("Table", "a", "Job:x", 2),
        ("Table", "x", "Table:x", 1),
    ],
    lineage_nodes=[table("x")],
    lineage_edges=job("x", "a"),
)
example(
    "incident_blast_radius",
    "table_name downstream_jobs downstream_tables max_distance",
    [("a", 4, 4, 8), ("c", 3, 3, 4), ("e", 1, 0, 1)],
    lineage_edges=CYCLIC_LINEAGE,
    incidents=[table_incident(name, name, at(), status="OPEN") for name in "acez"]
    + [incident("other")],
)
example(
    "incident_upstream_causes",
    "incident_id cause_id root_id chain_length",
    [("on c", "a1", "a1", 1), ("on d", "on c", "a1", 2)],
    lineage_edges=CYCLIC_LINEAGE,
    incidents=[
        *[table_incident(key, "a", at()) for key in ("a2", "a1")],
        table_incident("on c", "c", at(hours=1)),
        table_incident("on d", "d", at(hours=2)),
        table_incident("too late", "e", at(hours=3, microseconds=1)),
    ],
)
example(
    "lineage_lookups",
    "question source table_name job_name distance",
    [
        ("upstream", "b", "a", None, 2),
        ("dependencies", "j1", "b", "j2", None),
        ("dependencies", "j1", "x", None, None),
        ("impact", "b", None, "j2", 1),
        ("impact", "b", "c", None, 2),
    ],
    lineage_edges=job("j1", "a", "bx") + job("j2", "b", "c"),
    incidents=[
        table_incident("1", "b", at(), status="OPEN"),
        table_incident("2", "a", at(), status="RESOLVED"),
    ],
)


def comparable(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 12) if isinstance(value, float) else value


class TestWorkedExamples:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, tmp_path_factory):
        base_dir = tmp_path_factory.mktemp("examples")

        def run_example(name):
            columns, expected, tables = EXAMPLES[name]
            data_dir = write_tables(
                base_dir / str(list(EXAMPLES).index(name)), **tables
            )
            result = all_queries()[name.partition(":")[0]](spark, data_dir).select(
                *columns
            )
            actual = [tuple(map(comparable, row.values())) for row in records(result)]
            assert Counter(actual) == Counter(
                tuple(map(comparable, row)) for row in expected
            )

        yield from run_cases_concurrently(request, run_example)

    @pytest.mark.parametrize("name", EXAMPLES)
    def test_query_returns_expected_rows(self, outcomes, name):
        outcomes[name].result()
