"""Approximate aggregates using mergeable sketches, which shuffle only a few kilobytes per task."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from tidewatch.functions.times import seconds_between, utc_date
from tidewatch.operators.users import ACTIVITY_WINDOW_DAYS, filter_identified_events

# 2^14 registers give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PROFILED_COLUMNS = (
    "event_id",
    "event_type",
    "user_id",
    "schema_version",
    "properties_json",
)


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active ``users`` per date, mergeable across any dates."""
    by_date = filter_identified_events(events).groupBy(
        utc_date("event_time").alias("date")
    )
    return by_date.agg(_distinct_sketch("user_id").alias("users"))


def estimate_users(sketch: Column | str = "users") -> Column:
    """Return an aggregate expression that merges daily sketches and estimates distinct users."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users for every date that has a sketch."""
    day_offsets = sequence(lit(0), lit(max(ACTIVITY_WINDOW_DAYS.values()) - 1))
    estimates = [
        estimate_users(when(col("age") < window_days, col("users"))).alias(name)
        for name, window_days in ACTIVITY_WINDOW_DAYS.items()
    ]
    return (
        sketches.withColumn("age", explode(day_offsets))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(*estimates)
        .where("daily_users > 0")
    )


def approx_ingest_lag(events: DataFrame) -> DataFrame:
    """Estimate ingestion lag quantiles, in seconds, per ingestion date and event type."""
    lag = seconds_between("event_time", "ingested_at")
    return (
        events.where("event_time IS NOT NULL")
        .groupBy(utc_date("ingested_at").alias("date"), "event_type")
        .agg(
            count("*").alias("event_count"),
            percentile_approx(lag, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max(lag).alias("max_seconds"),
        )
        .selectExpr(
            "date",
            "event_type",
            "event_count",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p95_seconds",
            "quantiles[2] AS p99_seconds",
            "max_seconds",
        )
    )


def approx_hot_users(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: users with more than ``min_share`` of an ingestion date's events.

    All such users are returned, and none below half of ``min_share``. The frequent-items sketch
    tracks enough users to keep its error under a fifth of ``min_share``, so filtering its
    estimates at three quarters of ``min_share`` satisfies both bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    return (
        events.where("user_id IS NOT NULL")
        .groupBy(utc_date("ingested_at").alias("date"))
        .agg(
            expr(f"approx_top_k(user_id, {top_k}, {max_tracked})").alias("frequent"),
            count("*").alias("day_events"),
        )
        .select(
            "date",
            inline("frequent").alias("user_id", "estimated_events"),
            "day_events",
        )
        .where(col("estimated_events") >= 0.75 * min_share * col("day_events"))
    )


def approx_column_profile(events: DataFrame, columns=PROFILED_COLUMNS) -> DataFrame:
    """Profile string columns per ingestion date.

    Reports null and empty counts, minimum and maximum length, and approximate distinct count.
    """

    def profile_column(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(col(name) == "").alias("empty_count"),
            F.min(length(name)).alias("min_length"),
            F.max(length(name)).alias("max_length"),
            hll_sketch_estimate(_distinct_sketch(name)).alias("distinct_estimate"),
        )

    return (
        events.groupBy(utc_date("ingested_at").alias("date"))
        .agg(array(*map(profile_column, columns)).alias("profiles"))
        .select("date", inline("profiles"))
    )


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first because it would skip empty strings."""
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
