"""Correlate failed checks into groups that trigger incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    element_at,
    exists,
    expr,
    isnan,
    size,
    sort_array,
    struct,
    when,
)

from tidewatch.functions.text import stable_id
from tidewatch.operators.checks import MONITOR_KEY
from tidewatch.plans.ordering import OrderedGroups
from tidewatch.schemas import CRITICAL, FAILED, GROUPED_CHECK, HIGH

FAILURES_PER_INCIDENT = 3
CRITICAL_THRESHOLD = 50


def filter_failed_checks(checks: DataFrame) -> DataFrame:
    """Return the checks that count towards an incident: failures with a non-null table and type."""
    keyed_checks = checks.where("table_name IS NOT NULL AND check_type IS NOT NULL")
    return keyed_checks.where(col("status") == FAILED)


def correlate_failures(
    checks: DataFrame,
    group_size: int = FAILURES_PER_INCIDENT,
    order: Sequence[str] = ("check_seq",),
    within: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Split failures per table and check type, sorted by ``order``, into groups of ``group_size``.

    Passing checks do not reset the count, and redelivered checks are counted again. The last group
    for a table and type may not be ``complete`` yet. The ``checks`` column holds the group's checks
    in order, including any optional columns in the input. ``within`` lists extra grouping keys.

    ``rows`` is an estimate of the number of failures. If omitted, they are counted first.
    """
    keys = [*MONITOR_KEY, *within]
    check_columns = [name for name in GROUPED_CHECK.names if name in checks.columns]
    failures = filter_failed_checks(checks).select(
        *dict.fromkeys([*keys, *check_columns, *order])
    )
    numbered_check = struct("failure_no", struct(*check_columns).alias("check"))
    group_checks = col("checks")
    first_check = group_checks[0]
    last_check = element_at(group_checks, -1)
    is_complete = size(group_checks) == group_size
    return (
        OrderedGroups.of(failures, keys, order, rows)
        .number("failure_no")
        .rows()
        .groupBy(
            *keys, expr(f"(failure_no - 1) div {group_size:d} + 1").alias("group_no")
        )
        .agg(sort_array(collect_list(numbered_check))["check"].alias("checks"))
        .withColumns(
            {
                "complete": is_complete,
                "last_seq": last_check["check_seq"],
                "first_check_time": first_check["checked_at"],
                "last_check_time": last_check["checked_at"],
                "severity": when(
                    is_complete, incident_severity(group_checks["actual_value"])
                ),
            }
        )
    )


def filter_complete_groups(groups: DataFrame) -> DataFrame:
    """Return the complete groups, each with a deterministic ``incident_id``."""
    last_check_id = element_at("checks", -1)["check_id"]
    incident_id = stable_id(*map(col, MONITOR_KEY), col("last_seq"), last_check_id)
    return groups.where("complete").withColumn("incident_id", incident_id)


def incident_severity(values: Column) -> Column:
    """Return critical if any value exceeds the threshold, else high. Null and NaN are ignored."""
    is_critical = exists(
        values, lambda value: (value > CRITICAL_THRESHOLD) & ~isnan(value)
    )
    return when(is_critical, CRITICAL).otherwise(HIGH)


def affected_components() -> Column:
    """Return a group's table name and check type as a sorted, deduplicated array."""
    return sort_array(array_distinct(array(*MONITOR_KEY)))
