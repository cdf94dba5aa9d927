"""Reports on incident backlog, recurrence and resolution."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
)

from tidewatch.functions.times import (
    DAY,
    micros,
    micros_between,
    period_index,
    seconds_between,
    utc_date,
)
from tidewatch.plans.ordering import OrderedGroups, runs
from tidewatch.plans.scratch import materialize
from tidewatch.schemas import CRITICAL, FALSE_POSITIVE, RESOLVED, TABLE

_PERCENTILES = {"median_seconds": 50, "p90_seconds": 90}


def explode_incident_tables(incidents: DataFrame) -> DataFrame:
    """Return one row per incident and distinct affected component, stored in ``table_name``."""
    components = explode(array_distinct("affected_components"))
    return incidents.withColumn("table_name", components).where(
        "table_name IS NOT NULL"
    )


def incident_resolution_times(incidents: DataFrame) -> DataFrame:
    """Compute counts and exact time-to-resolve statistics per classification and severity."""
    has_duration = (col("status") == RESOLVED) & (
        col("resolved_at") >= col("detected_at")
    )
    durations = incidents.select(
        struct("classification", "severity").alias("kind"),
        "incident_id",
        "status",
        when(has_duration, seconds_between("detected_at", "resolved_at")).alias(
            "seconds"
        ),
    )
    totals = materialize(
        durations.groupBy("kind").agg(
            count("*").alias("incident_count"),
            count_if(col("status") == FALSE_POSITIVE).alias("false_positives"),
            count("seconds").alias("timed_count"),
            avg("seconds").alias("mean_seconds"),
        )
    )
    percentile_ranks = totals.withColumn(
        "percent", explode(lit(list(_PERCENTILES.values())))
    ).selectExpr("kind", "percent", "(timed_count * percent + 99) div 100 AS rank")
    valid_durations = durations.where("seconds IS NOT NULL").drop("status")
    percentile_aggs = [
        F.max(when(col("percent") == percent, col("seconds"))).alias(name)
        for name, percent in _PERCENTILES.items()
    ]
    percentiles = (
        OrderedGroups.of(valid_durations, ["kind"], ["seconds", "incident_id"])
        .number("rank")
        .rows()
        .join(percentile_ranks, ["kind", "rank"])
        .groupBy("kind")
        .agg(*percentile_aggs)
    )
    return totals.join(percentiles, "kind", "left").select("kind.*", "*").drop("kind")


def incident_backlog(incidents: DataFrame) -> DataFrame:
    """Count opened and closed incidents and the running backlog per severity and calendar date."""
    opened_date = utc_date("detected_at")
    closed_date = when(
        col("status").isin(RESOLVED, FALSE_POSITIVE),
        greatest(opened_date, utc_date(coalesce("resolved_at", "updated_at"))),
    )
    daily_counts = materialize(
        incidents.where("detected_at IS NOT NULL")
        .select(
            "severity",
            posexplode(array(opened_date, closed_date)).alias("is_closing", "date"),
        )
        .where("date IS NOT NULL")
        .groupBy("date", "severity")
        .agg(
            F.sum(1 - col("is_closing")).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
    )
    epoch_day = unix_date("date")
    date_range = daily_counts.agg(
        struct(F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last"))
    ).scalar()
    date_spine = (
        daily_counts.select("severity")
        .distinct()
        .withColumn("span", date_range)
        .select("severity", explode(sequence("span.first", "span.last")).alias("day"))
        .selectExpr(
            "date_from_unix_date(day) AS date", "severity", "0 AS opened", "0 AS closed"
        )
    )
    cumulative_window = Window.partitionBy("severity").orderBy("date")
    return (
        daily_counts.unionByName(date_spine)
        .groupBy("date", "severity")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )


def incident_status_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each incident's status and severity from accepted messages."""
    tracked_columns = ["status", "severity"]
    changelog = materialize(
        messages.select("incident_id", "msg_offset", "arrived_at", *tracked_columns)
    )
    return runs(
        changelog, ["incident_id"], ["msg_offset"], tracked_columns, "arrived_at"
    ).selectExpr(
        "incident_id",
        "run_no AS version",
        *tracked_columns,
        "first_time AS valid_from",
        "next_time AS valid_to",
        "row_count AS message_count",
    )


def recurring_incidents(
    incidents: DataFrame, nodes: DataFrame, max_gap: timedelta = DAY
) -> DataFrame:
    """Find series of two or more incidents per declared table and classification.

    Consecutive incidents in a series are at most ``max_gap`` apart, so incidents in the same time
    bucket of that length always share a series. They are pre-aggregated, which limits even a
    heavily skewed table to one row per bucket.
    """
    keys = ["table_name", "classification"]
    tables = nodes.where(col("node_label") == TABLE).selectExpr(
        "node_name AS table_name"
    )
    periods = (
        explode_incident_tables(
            incidents.where("detected_at IS NOT NULL AND classification IS NOT NULL")
        )
        .groupBy(*keys, period_index("detected_at", max_gap).alias("period"))
        .agg(
            F.min(struct("detected_at", "incident_id")).alias("first"),
            F.max("detected_at").alias("last_detected_at"),
            count("*").alias("incident_count"),
            count_if(col("severity") == CRITICAL).alias("critical_count"),
        )
        .join(tables.distinct(), "table_name", "left_semi")
    )
    period_window = Window.partitionBy(*keys).orderBy("period")
    gap_micros = micros_between(
        lag("last_detected_at").over(period_window), "first.detected_at"
    )
    return (
        periods.withColumn("is_apart", gap_micros > micros(max_gap))
        .withColumn("series", count_if("is_apart").over(period_window))
        .groupBy(*keys, "series")
        .agg(
            F.min("first")["incident_id"].alias("first_incident_id"),
            F.min("first")["detected_at"].alias("first_detected_at"),
            F.max("last_detected_at").alias("last_detected_at"),
            F.sum("incident_count").alias("incident_count"),
            F.sum("critical_count").alias("critical_count"),
        )
        .where("incident_count > 1")
        .drop("series")
    )
