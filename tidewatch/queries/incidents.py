"""Queries that raise, store, resolve and report on incidents."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    get_json_object,
    lit,
    transform,
)

from tidewatch.functions.times import instant
from tidewatch.jobs import end_to_end, learning
from tidewatch.jobs import incidents as jobs
from tidewatch.operators import (
    incident_reports,
    incident_store,
    messages,
    similar_texts,
)
from tidewatch.operators.checks import MONITOR_KEY
from tidewatch.plans.ordering import OrderedGroups
from tidewatch.sources.inputs import scan_table, stream_table
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming.incidents import start_incident_store, start_incidents
from tidewatch.streaming.periods import start_period_incidents

TRAINING_CUTOFF = datetime(2024, 2, 15)
SECOND_LOAD_FROM = datetime(2024, 2, 1)

_RAISED_INCIDENT_COLUMNS = [
    "incident_id",
    "table_name",
    "check_type",
    "status",
    "severity",
    "classification",
]
_STATE_COLUMNS = ["severity", "status", "detected_at", "resolved_at", "classification"]
_DIAGNOSIS_COLUMNS = ["root_cause_explanation", "recommended_remediations"]


def raise_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an incident for every three failed check messages per table and check type."""
    warehouse = Warehouse.temporary(spark)
    jobs.raise_incidents(scan_table(spark, data_dir, "check_messages"), warehouse)
    detail_columns = ["affected_components", "first_check_time", "detected_at"]
    raised_df = warehouse.raised_incidents.read()
    return raised_df.selectExpr(
        "last_seq AS last_offset",
        *_RAISED_INCIDENT_COLUMNS,
        *detail_columns,
        *_DIAGNOSIS_COLUMNS,
    )


def stream_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stream of check messages and return the resulting incident table."""
    warehouse = Warehouse.temporary(spark)
    start_incidents(
        stream_table(spark, data_dir, "check_messages"), warehouse
    ).awaitTermination()
    return _load_incidents_with_checks(warehouse).selectExpr(
        "last_seq AS last_offset",
        *_RAISED_INCIDENT_COLUMNS,
        "detected_at",
        "created_at",
        *_DIAGNOSIS_COLUMNS,
    )


def stream_daily_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failures that formed an incident (three in one day) or expired in an incomplete group."""
    warehouse = Warehouse.temporary(spark)
    message_stream = stream_table(spark, data_dir, "check_messages")
    start_period_incidents(message_stream, warehouse).awaitTermination()
    grouped_failures_df = _load_incidents_with_checks(warehouse).selectExpr(
        "explode(checks.check_seq) AS msg_offset",
        *MONITOR_KEY,
        "last_seq AS incident_offset",
    )
    expired_failures_df = warehouse.lapsed_failures.read().selectExpr(
        "check_seq AS msg_offset", *MONITOR_KEY
    )
    return grouped_failures_df.unionByName(
        expired_failures_df, allowMissingColumns=True
    )


def messages_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event messages, check their null rates and return the resulting incidents."""
    warehouse = Warehouse.temporary(spark)
    end_to_end.messages_to_incidents(
        scan_table(spark, data_dir, "event_messages"), warehouse
    )
    ordered_incidents = OrderedGroups.of(
        _load_incidents_with_checks(warehouse), MONITOR_KEY, ["last_seq"]
    )
    failed_columns = transform(
        "checks.details", lambda details: get_json_object(details, "$.column_name")
    )
    return (
        ordered_incidents.number("incident_no")
        .rows()
        .select(
            "incident_no",
            "first_check_time",
            "detected_at",
            failed_columns.alias("failed_columns"),
            array_max("checks.actual_value").alias("worst_rate"),
            "severity",
            "status",
            "classification",
        )
    )


def row_counts_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise incidents from two loads of row counts, resolving the first load's incidents in between."""
    warehouse = Warehouse.temporary(spark)
    row_counts_df = scan_table(spark, data_dir, "row_counts")
    is_first_load = col("observed_at") < instant(SECOND_LOAD_FROM)
    end_to_end.row_counts_to_incidents(row_counts_df.where(is_first_load), warehouse)
    request_columns = {
        "resolution": lit("Reviewed"),
        "requested_at": instant(SECOND_LOAD_FROM),
    }
    requests_df = (
        warehouse.incidents.read().select("incident_id").withColumns(request_columns)
    )
    jobs.resolve_incidents(requests_df, warehouse)
    end_to_end.row_counts_to_incidents(row_counts_df.where(~is_first_load), warehouse)

    def extract_detail(field: str) -> Column:
        return transform(
            "checks.details", lambda details: from_json(details, f"{field} long")[field]
        )

    incident_count = warehouse.raised_incidents.read().count()
    ordered_incidents = OrderedGroups.of(
        _load_incidents_with_checks(warehouse),
        ["table_name"],
        ["last_seq"],
        incident_count,
    )
    return (
        ordered_incidents.number("incident_no")
        .rows()
        .select(
            *["table_name", "incident_no", "incident_id"],
            extract_detail("baseline_count")[0].alias("baseline_count"),
            extract_detail("current_count").alias("failed_counts"),
            *[
                "first_check_time",
                "detected_at",
                "status",
                "severity",
                "classification",
            ],
            "affected_components",
            *_DIAGNOSIS_COLUMNS,
        )
    )


def decode_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incident messages into typed rows, keeping those valid for the incident table."""
    messages_df = scan_table(spark, data_dir, "incident_messages")
    decoded_df = jobs.read_incidents(messages_df, Warehouse.temporary(spark))
    return decoded_df.select("msg_offset", *messages.INCIDENT_FORMAT)


def store_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incident messages and return the updated incident table."""
    warehouse = _create_incident_warehouse(spark, data_dir)
    jobs.store_incidents(scan_table(spark, data_dir, "incident_messages"), warehouse)
    return warehouse.incidents.read().drop("applied_offset")


def resolve_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the resolution requests and return the updated incident table."""
    warehouse = _create_incident_warehouse(spark, data_dir)
    jobs.resolve_incidents(
        scan_table(spark, data_dir, "resolution_requests"), warehouse
    )
    incidents_df = warehouse.incidents.read()
    return incidents_df.select(
        "incident_id", *_STATE_COLUMNS, "resolution_notes", "updated_at"
    )


def stream_incident_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the message and resolution request streams and return the updated incident table."""
    warehouse = _create_incident_warehouse(spark, data_dir)
    message_stream = stream_table(spark, data_dir, "incident_messages")
    request_stream = stream_table(spark, data_dir, "resolution_requests")
    start_incident_store(message_stream, request_stream, warehouse).awaitTermination()
    audit_columns = ["resolution_notes", "created_at", "updated_at"]
    return warehouse.incidents.read().select(
        "incident_id", *_STATE_COLUMNS, *audit_columns
    )


def publish_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored incidents and return each message with its decoded fields."""
    warehouse = _create_incident_warehouse(spark, data_dir)
    jobs.publish_incidents(warehouse)
    published_df = messages.decode_published_incidents(warehouse.incident_topic.read())
    return published_df.select(
        "msg_key",
        "payload",
        *_STATE_COLUMNS,
        "affected_components",
        *_DIAGNOSIS_COLUMNS,
    )


def flatten_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export incidents for a relational table, with arrays flattened to delimited strings."""
    warehouse = _create_incident_warehouse(spark, data_dir)
    jobs.export_flat_incidents(warehouse)
    return warehouse.flat_incidents.read()


def similar_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent incidents per classification, for on-call reference."""
    return incident_store.similar_incidents(_load_incidents(spark, data_dir))


def similar_incident_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unresolved incident to a resolved one with a near-duplicate explanation."""
    return similar_texts.similar_incident_texts(_load_incidents(spark, data_dir))


def incident_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution counts and time to resolution per classification and severity."""
    return incident_reports.incident_resolution_times(_load_incidents(spark, data_dir))


def incident_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and outstanding incidents per date and severity."""
    return incident_reports.incident_backlog(_load_incidents(spark, data_dir))


def incident_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each incident's status and severity history, which the incident table does not retain."""
    decoded_df = messages.decode_incidents(
        scan_table(spark, data_dir, "incident_messages")
    )
    return incident_reports.incident_status_history(messages.filter_valid(decoded_df))


def recurring_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series of incidents per table and classification with gaps of at most 24 hours."""
    nodes_df = scan_table(spark, data_dir, "lineage_nodes")
    return incident_reports.recurring_incidents(
        _load_incidents(spark, data_dir), nodes_df
    )


def learn_incident_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify recent incidents with a model trained on the explanations of earlier ones."""
    return learning.learn_incident_classes(
        _create_incident_warehouse(spark, data_dir), TRAINING_CUTOFF
    )


def learn_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent incident is a false alarm."""
    return learning.learn_false_alarms(
        _create_incident_warehouse(spark, data_dir), TRAINING_CUTOFF
    )


def _load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "incidents")


def _create_incident_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.temporary(spark, incident_history=_load_incidents(spark, data_dir))


def _load_incidents_with_checks(warehouse: Warehouse) -> DataFrame:
    """Join the stored incidents to the checks that triggered them."""
    columns = ["incident_id", "last_seq", *MONITOR_KEY, "first_check_time", "checks"]
    incident_checks_df = warehouse.raised_incidents.read().select(*columns)
    return warehouse.incidents.read().join(incident_checks_df, "incident_id")
