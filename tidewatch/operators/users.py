"""User analytics: sign-ups, retention, funnels, lifetime value and sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    unix_date,
    unix_micros,
    when,
)

from tidewatch.functions.money import round_to_cents, sum_subtotals, total
from tidewatch.functions.times import (
    MINUTE,
    micros,
    period_index,
    seconds_between,
    utc_date,
)
from tidewatch.operators.events import is_event_type, with_order_amount
from tidewatch.operators.marts import (
    returned_within,
    signups_with_days_to_return,
    aggregate_user_days,
)
from tidewatch.plans.ordering import OrderedGroups
from tidewatch.plans.scratch import materialize, materialize_and_count
from tidewatch.plans.skew import SaltedJoin, salted_join
from tidewatch.schemas import (
    ORDER_PLACED,
    PAYMENT_PROCESSED,
    PRODUCT_VIEWED,
    USER_CREATED,
)

ACTIVITY_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
SESSION_GAP = 30 * MINUTE


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``user_id`` and ``event_time``."""
    return events.where("user_id IS NOT NULL AND event_time IS NOT NULL")


def signup_activity(events: DataFrame) -> DataFrame:
    """For each user and sign-up date, flag whether the user returned within 1, 7 and 30 days."""
    return signups_with_days_to_return(
        aggregate_user_days(filter_identified_events(events))
    ).select(
        "user_id",
        "cohort_date",
        returned_within(1).alias("active_day_1"),
        returned_within(7).alias("active_within_7"),
        returned_within(30).alias("active_within_30"),
    )


def retention_matrix(events: DataFrame, days: int = 30) -> DataFrame:
    """Compute each sign-up cohort's retention rate for every day from 0 to ``days``."""
    epoch_day = unix_date("date")
    retention_window = (
        Window.partitionBy("user_id").orderBy(epoch_day).rangeBetween(0, days)
    )
    active_counts = (
        aggregate_user_days(filter_identified_events(events))
        .withColumn("active_dates", collect_list("date").over(retention_window))
        .where("signed_up")
        .select(
            col("date").alias("cohort_date"),
            explode("active_dates").alias("active_date"),
        )
        .groupBy("cohort_date", datediff("active_date", "cohort_date").alias("day_no"))
        .count()
    )
    curve = map_from_entries(collect_list(struct("day_no", "count"))).alias("curve")
    return (
        active_counts.groupBy("cohort_date")
        .agg(curve)
        .withColumn("day_no", explode(sequence(lit(0), lit(days))))
        .selectExpr(
            "cohort_date",
            "day_no",
            "curve[0] AS cohort_size",
            "coalesce(curve[day_no], 0) AS active_users",
        )
        .withColumn("retention_rate", col("active_users") / col("cohort_size"))
    )


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for every date with activity.

    Each rolling window counts a user once, by their latest active date. Daily counts are grouped
    by how long that date remains the latest, so only these aggregates are exploded over the
    following days, rather than per-user rows.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS.values())
    next_date = lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    daily_counts = (
        aggregate_user_days(filter_identified_events(events))
        .withColumn(
            "stays_last", least(datediff(next_date, "date"), lit(max_window_days))
        )
        .groupBy("date", "stays_last")
        .count()
    )
    window_aggs = [
        F.sum(when(col("age") < window_days, col("count"))).alias(name)
        for name, window_days in ACTIVITY_WINDOW_DAYS.items()
    ]
    return (
        daily_counts.withColumn("age", explode(sequence(lit(0), col("stays_last") - 1)))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(*window_aggs)
        .where("daily_users > 0")
        .withColumn("stickiness", col("daily_users") / col("monthly_users"))
    )


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count users who signed up, then ordered, then paid, grouped by first sign-up date."""
    events = filter_identified_events(events).select(
        "user_id", "event_type", "event_time"
    )

    def event_time_for(event_type: str) -> Column:
        return when(is_event_type(event_type), col("event_time"))

    users = materialize(
        events.where(col("event_type").isin(USER_CREATED, PAYMENT_PROCESSED))
        .groupBy("user_id")
        .agg(
            F.min(event_time_for(USER_CREATED)).alias("signed_up_at"),
            F.max(event_time_for(PAYMENT_PROCESSED)).alias("last_paid_at"),
        )
        .where("signed_up_at IS NOT NULL")
    )
    first_orders = (
        salted_join(events.where(col("event_type") == ORDER_PLACED), users, ["user_id"])
        .where("event_time >= signed_up_at")
        .groupBy("user_id")
        .agg(F.min("event_time").alias("ordered_at"))
    )
    return (
        users.join(first_orders, "user_id", "left")
        .groupBy(utc_date("signed_up_at").alias("cohort_date"))
        .agg(
            count("*").alias("signed_up"),
            count("ordered_at").alias("ordered"),
            count_if(col("last_paid_at") >= col("ordered_at")).alias("paid"),
            avg(seconds_between("signed_up_at", "ordered_at")).alias(
                "mean_seconds_to_order"
            ),
        )
    )


def user_lifetime_value(events: DataFrame) -> DataFrame:
    """Aggregate activity and revenue per user, and rank users by revenue. Ties share a rank."""
    users, user_count = materialize_and_count(
        with_order_amount(events.where("user_id IS NOT NULL"))
        .groupBy("user_id")
        .agg(
            count("*").alias("event_count"),
            count_if(is_event_type(ORDER_PLACED)).alias("order_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count_distinct(utc_date("event_time")).alias("active_days"),
            round_to_cents(total("order_amount")).alias("total_revenue"),
        )
    )
    revenue_counts = (
        users.groupBy("total_revenue")
        .count()
        .selectExpr(
            "*",
            "total_revenue IS NULL AS has_overflowed",
            "-total_revenue AS richest_first",
        )
    )
    ranks = (
        OrderedGroups.of(revenue_counts, ["has_overflowed"], ["richest_first"])
        .running_sum(at_or_above=col("count"))
        .rows()
        .selectExpr("total_revenue", "at_or_above - count + 1 AS revenue_rank")
    )
    ranked_users = SaltedJoin(users, ["total_revenue"], user_count).join(ranks, "left")
    return ranked_users.select(*users.columns, "revenue_rank")


def user_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, starting a new session after inactivity exceeding ``gap``."""
    return finalize_sessions(
        merge_partial_sessions(build_partial_sessions(events, gap), gap)
    )


def build_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each user's events into time buckets of length ``gap``.

    All events in a bucket belong to the same session. Even the most active user is reduced to one
    row per bucket, so windows partitioned by user are safe from skew.
    """
    return (
        with_order_amount(
            events.where("user_id IS NOT NULL AND event_time IS NOT NULL")
        )
        .groupBy("user_id", period_index("event_time", gap).alias("period"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("event_count"),
            count_if(is_event_type(PRODUCT_VIEWED)).alias("views"),
            count_if(is_event_type(ORDER_PLACED)).alias("orders"),
            total("order_amount").alias("revenue"),
        )
        .drop("period")
    )


def merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's partial or open sessions that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_prev_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "pause", unix_micros("session_start") - unix_micros(max_prev_end)
        )
        .withColumn(
            "session_no", count_if(col("pause") > micros(gap)).over(user_window)
        )
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in ("event_count", "views", "orders")],
            sum_subtotals("revenue").alias("revenue"),
        )
        .drop("session_no")
    )


def finalize_sessions(sessions: DataFrame) -> DataFrame:
    """Round the revenue of completed sessions to cents."""
    return sessions.withColumn("revenue", round_to_cents(col("revenue")))
