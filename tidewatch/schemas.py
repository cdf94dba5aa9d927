"""Enum values and schemas for every table that the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

USER_CREATED = "USER_CREATED"
ORDER_PLACED = "ORDER_PLACED"
PAYMENT_PROCESSED = "PAYMENT_PROCESSED"
PRODUCT_VIEWED = "PRODUCT_VIEWED"
EVENT_TYPES = (USER_CREATED, ORDER_PLACED, PAYMENT_PROCESSED, PRODUCT_VIEWED)
CURRENT_SCHEMA_VERSION = "1.0"

ROW_COUNT_ANOMALY = "ROW_COUNT_ANOMALY"
NULL_RATE = "NULL_RATE"
VALUE_DISTRIBUTION = "VALUE_DISTRIBUTION"
SCHEMA_DRIFT = "SCHEMA_DRIFT"
MISSING_PARTITION = "MISSING_PARTITION"
CHECK_TYPES = (
    ROW_COUNT_ANOMALY,
    NULL_RATE,
    VALUE_DISTRIBUTION,
    SCHEMA_DRIFT,
    MISSING_PARTITION,
)

PASSED = "PASSED"
WARNING = "WARNING"
FAILED = "FAILED"
CHECK_STATUSES = (PASSED, WARNING, FAILED)

CRITICAL = "CRITICAL"
HIGH = "HIGH"
SEVERITIES = (CRITICAL, HIGH, "MEDIUM", "LOW")

OPEN = "OPEN"
INVESTIGATING = "INVESTIGATING"
RESOLVED = "RESOLVED"
FALSE_POSITIVE = "FALSE_POSITIVE"
INCIDENT_STATUSES = (OPEN, INVESTIGATING, RESOLVED, FALSE_POSITIVE)

REVENUE_MART = "analytics_daily_revenue"
FUNNEL_MART = "analytics_user_funnel"
RETENTION_MART = "analytics_user_retention"

TABLE = "Table"
JOB = "Job"
CHECK = "Check"
READS_FROM = "READS_FROM"
WRITES_TO = "WRITES_TO"
MONITORS = "MONITORS"

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(15, 2)
EXACT_DECIMAL = DecimalType(38, 18)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the nullable ``columns``."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Amounts sort by numeric value. From 10**20 upward, `exact` is null and `digits` breaks ties.
AMOUNT = schema(rough=DOUBLE, digits=TEXT, exact=EXACT_DECIMAL)
_AUDIT_COLUMNS = schema(created_at=TIMESTAMP, updated_at=TIMESTAMP)

MESSAGES = schema(msg_offset=LONG, msg_key=TEXT, payload=TEXT, arrived_at=TIMESTAMP)
DROPPED_MESSAGES = schema(MESSAGES, error_message=TEXT)
DISTINCT_MESSAGES = schema(MESSAGES, is_valid=BOOLEAN)
APPLIED_MESSAGES = schema(message_id=TEXT, msg_offset=LONG)
RECEIPTS = schema(msg_offset=LONG, partition_no=INT, fetched_load=INT, applied_load=INT)

EVENTS = schema(
    event_id=TEXT,
    event_type=TEXT,
    event_time=TIMESTAMP,
    user_id=TEXT,
    schema_version=TEXT,
    properties_json=TEXT,
    ingested_at=TIMESTAMP,
)
STORED_EVENTS = schema(EVENTS, msg_offset=LONG, event_date=DATE)
QUARANTINED_EVENTS = schema(EVENTS, held_reason=TEXT)
MIGRATED_EVENTS = schema(
    event_id=TEXT, original_version=TEXT, recovered_amount=DecimalType(18, 2)
)
KNOWN_PROPERTIES = schema(
    email=TEXT,
    country=TEXT,
    order_amount=DecimalType(38, 9),
    currency=TEXT,
    items=LONG,
    payment_amount=DecimalType(38, 9),
    payment_method=TEXT,
    transaction_id=TEXT,
    product_id=TEXT,
    category=TEXT,
)
AMOUNT_PROPERTIES = ("order_amount", "payment_amount")
TYPED_EVENTS = schema(
    STORED_EVENTS,
    properties=VariantType(),
    typed=KNOWN_PROPERTIES,
    amounts=schema(**dict.fromkeys(AMOUNT_PROPERTIES, AMOUNT)),
    mistyped=TEXT_ARRAY,
    other_properties=TEXT_ARRAY,
)
DEAD_LETTERS = schema(
    msg_offset=LONG, id=TEXT, raw_json=TEXT, error_message=TEXT, ingested_at=TIMESTAMP
)
SEEN_KEYS = schema(msg_key=TEXT, first_valid_offset=LONG)

DAILY_REVENUE = schema(
    schema(date=DATE, total_revenue=MONEY, order_count=LONG, avg_order_value=MONEY),
    _AUDIT_COLUMNS,
)
USER_FUNNEL = schema(
    schema(
        date=DATE,
        users_created=LONG,
        orders_placed=LONG,
        payments_processed=LONG,
        conversion_rate=MONEY,
    ),
    _AUDIT_COLUMNS,
)
USER_RETENTION = schema(
    schema(
        cohort_date=DATE,
        user_count=LONG,
        day_1_active=LONG,
        day_7_active=LONG,
        day_30_active=LONG,
    ),
    _AUDIT_COLUMNS,
)
MART_AUDITS = schema(
    audited_at=TIMESTAMP,
    table_name=TEXT,
    date=DATE,
    measure=TEXT,
    stored_value=MONEY,
    correct_value=MONEY,
)
USER_SKETCHES = schema(date=DATE, users=BinaryType())
UNPAID_ORDERS = schema(
    event_id=TEXT, user_id=TEXT, event_time=TIMESTAMP, order_amount=MONEY
)
USER_SESSIONS = schema(
    user_id=TEXT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    event_count=LONG,
    views=LONG,
    orders=LONG,
    revenue=MONEY,
)

ROW_COUNTS = schema(table_name=TEXT, row_count=LONG, observed_at=TIMESTAMP)
BASELINES = schema(table_name=TEXT, baseline_count=LONG, baseline_at=TIMESTAMP)
CHECKS = schema(
    check_seq=LONG,
    check_id=TEXT,
    table_name=TEXT,
    check_type=TEXT,
    status=TEXT,
    checked_at=TIMESTAMP,
    details=TEXT,
    threshold=DOUBLE,
    actual_value=DOUBLE,
)
ROW_COUNT_CHECKS = schema(
    CHECKS, baseline_count=LONG, current_count=LONG, change_percent=DOUBLE
)
NULL_RATE_CHECKS = schema(CHECKS, column_name=TEXT, total_rows=LONG, null_rows=LONG)
SCHEMA_DRIFT_CHECKS = schema(
    CHECKS, unexpected_schema_version=TEXT, occurrence_count=LONG
)

INCIDENT_FIELDS = schema(
    incident_id=TEXT,
    severity=TEXT,
    status=TEXT,
    detected_at=TIMESTAMP,
    resolved_at=TIMESTAMP,
    classification=TEXT,
    affected_components=TEXT_ARRAY,
    root_cause_explanation=TEXT,
    recommended_remediations=TEXT_ARRAY,
    metadata=TEXT,
)
INCIDENTS = schema(schema(INCIDENT_FIELDS, resolution_notes=TEXT), _AUDIT_COLUMNS)
STORED_INCIDENTS = schema(INCIDENTS, applied_offset=LONG)
FLAT_INCIDENTS = schema(
    **{
        field.name: TEXT if field.dataType == TEXT_ARRAY else field.dataType
        for field in INCIDENT_FIELDS
    }
)
GROUPED_CHECK = schema(
    check_seq=LONG,
    check_id=TEXT,
    checked_at=TIMESTAMP,
    details=TEXT,
    threshold=DOUBLE,
    actual_value=DOUBLE,
    arrived_at=TIMESTAMP,
)
FAILURES = schema(GROUPED_CHECK, table_name=TEXT, check_type=TEXT)
PENDING_FAILURES = schema(FAILURES, place=INT)
RAISED_INCIDENTS = schema(
    INCIDENT_FIELDS,
    last_seq=LONG,
    table_name=TEXT,
    check_type=TEXT,
    checks=ArrayType(GROUPED_CHECK),
    first_check_time=TIMESTAMP,
    fallback_tasks=TEXT_ARRAY,
)
RESOLUTION_REQUESTS = schema(incident_id=TEXT, resolution=TEXT, requested_at=TIMESTAMP)
MODEL_REPLIES = schema(
    call_id=LONG,
    table_name=TEXT,
    check_type=TEXT,
    task=TEXT,
    reply=TEXT,
    called_at=TIMESTAMP,
)
MODEL_CALLS = schema(
    incident_id=TEXT,
    task=TEXT,
    last_seq=LONG,
    table_name=TEXT,
    check_type=TEXT,
    analyzer=TEXT,
    prompt=TEXT,
    reply=TEXT,
)
MODEL_ANSWERS = schema(
    prompt_id=TEXT, task=TEXT, analyzer=TEXT, prompt=TEXT, reply=TEXT
)

NODES = schema(node_name=TEXT, node_label=TEXT, node_type=TEXT)
EDGES = schema(src=TEXT, src_label=TEXT, rel=TEXT, dst=TEXT, dst_label=TEXT)

INPUT_TABLES = {
    "raw_events": EVENTS,
    "event_messages": MESSAGES,
    "check_messages": MESSAGES,
    "incident_messages": MESSAGES,
    "row_counts": ROW_COUNTS,
    "check_log": CHECKS,
    "incidents": INCIDENTS,
    "resolution_requests": RESOLUTION_REQUESTS,
    "model_replies": MODEL_REPLIES,
    "lineage_nodes": schema(NODES, declared_at=TIMESTAMP),
    "lineage_edges": schema(EDGES, declared_at=TIMESTAMP),
}
