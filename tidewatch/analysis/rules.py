"""Rule-based incident analysis, also used as the fallback when a model returns no answer."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    replace,
    try_element_at,
)

from tidewatch.schemas import (
    MISSING_PARTITION,
    NULL_RATE,
    ROW_COUNT_ANOMALY,
    SCHEMA_DRIFT,
)

UNKNOWN_CLASS = "UNKNOWN_DATA_ISSUE"

# Incident classification for each check type.
CLASS_BY_CHECK_TYPE = {
    ROW_COUNT_ANOMALY: "DATA_INGESTION_FAILURE",
    NULL_RATE: "DATA_QUALITY_DEGRADATION",
    SCHEMA_DRIFT: "SCHEMA_COMPATIBILITY_ISSUE",
    MISSING_PARTITION: "BATCH_JOB_FAILURE",
}
CLASSES = (*CLASS_BY_CHECK_TYPE.values(), UNKNOWN_CLASS)

# Root cause templates by check type; %s is a placeholder for the table name.
CAUSE_PREFIX = "Root cause analysis indicates "
CAUSE_BY_CHECK_TYPE = {
    ROW_COUNT_ANOMALY: (
        "a significant deviation in row count for table '%s'. This suggests either data ingestion "
        "pipeline disruption or upstream source issues."
    ),
    NULL_RATE: (
        "elevated null rate violations in table '%s'. This typically indicates schema validation "
        "failures or data transformation errors."
    ),
    SCHEMA_DRIFT: (
        "schema version incompatibility detected in table '%s'. Upstream systems may have "
        "introduced breaking changes without proper migration."
    ),
    MISSING_PARTITION: (
        "missing partition detected for table '%s'. This indicates batch job execution failure or "
        "scheduling issues."
    ),
}
DEFAULT_CAUSE = "a data quality issue requiring investigation."

# Remediation steps by incident class, in the order they should be tried.
STEPS_BY_CLASS = {
    "DATA_INGESTION_FAILURE": [
        "Check Kafka consumer lag and ingestion service health",
        "Verify upstream event generator is operational",
        "Review network connectivity between services",
    ],
    "DATA_QUALITY_DEGRADATION": [
        "Examine recent schema changes or migrations",
        "Validate data transformation logic in batch jobs",
        "Check for null constraint violations in source data",
    ],
    "SCHEMA_COMPATIBILITY_ISSUE": [
        "Implement schema versioning and backward compatibility checks",
        "Update ingestion service to handle new schema versions",
        "Add schema validation layer before data ingestion",
    ],
    "BATCH_JOB_FAILURE": [
        "Inspect batch job execution logs for errors",
        "Verify database connectivity and resource availability",
        "Check for missing partitions or data dependencies",
    ],
}
DEFAULT_STEPS = [
    "Review system logs for error patterns",
    "Check service health endpoints",
]


def rule_classification() -> Column:
    """Return the incident class for a row's ``check_type``."""
    return _map_lookup("check_type", CLASS_BY_CHECK_TYPE, UNKNOWN_CLASS)


def rule_root_cause() -> Column:
    """Return the root cause explanation for a row's ``check_type`` and ``table_name``."""
    template = _map_lookup("check_type", CAUSE_BY_CHECK_TYPE, DEFAULT_CAUSE)
    return concat(lit(CAUSE_PREFIX), replace(template, lit("%s"), col("table_name")))


def rule_remediations() -> Column:
    """Return the remediation steps for a row's ``classification``, set by a rule or a model."""
    return _map_lookup("classification", STEPS_BY_CLASS, DEFAULT_STEPS)


def classify_incidents(groups_df: DataFrame) -> DataFrame:
    """Add the rule-based ``classification`` column."""
    return groups_df.withColumn("classification", rule_classification())


def explain_incidents(groups_df: DataFrame) -> DataFrame:
    """Add the rule-based ``root_cause_explanation``."""
    return groups_df.withColumn("root_cause_explanation", rule_root_cause())


def recommend_remediations(classified_df: DataFrame) -> DataFrame:
    """Add the rule-based ``recommended_remediations``."""
    return classified_df.withColumn("recommended_remediations", rule_remediations())


def _map_lookup(
    key_column: str, mapping: Mapping[str, object], default: object
) -> Column:
    lookup_map = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return coalesce(try_element_at(lookup_map, col(key_column)), lit(default))
