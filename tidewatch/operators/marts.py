"""The three daily marts: revenue, funnel and cohort retention."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from tidewatch.functions.money import (
    round_to_cents,
    sum_subtotals,
    divide_to_cents,
    total,
)
from tidewatch.functions.times import instant
from tidewatch.operators.events import is_event_type, filter_events, with_order_amount
from tidewatch.schemas import MONEY, ORDER_PLACED, PAYMENT_PROCESSED, USER_CREATED

RETENTION_HORIZONS = (1, 7, 30)
FUNNEL_STEPS = {
    "users_created": USER_CREATED,
    "orders_placed": ORDER_PLACED,
    "payments_processed": PAYMENT_PROCESSED,
}


def daily_revenue(
    events: DataFrame, day: date | None = None, strict: bool = False
) -> DataFrame:
    """Compute revenue, order count and average order value per order date, or for a single day.

    Orders without a valid amount are still counted, which lowers the average. With ``strict``, a
    non-numeric amount fails the job instead.
    """
    orders = with_order_amount(filter_events(events, ORDER_PLACED, day, day), strict)
    aggregates = [
        total("order_amount").alias("amount"),
        count("*").alias("orders_placed"),
    ]
    return orders.groupBy("date").agg(*aggregates).select("date", *revenue_measures())


def revenue_measures() -> list[Column]:
    """Derive the revenue columns from an unrounded ``amount`` and an ``orders_placed`` count."""
    amount = col("amount")
    order_count = col("orders_placed")
    return [
        round_to_cents(amount).alias("total_revenue"),
        order_count.alias("order_count"),
        divide_to_cents(amount, order_count).alias("avg_order_value"),
    ]


def user_funnel(events: DataFrame, day: date | None = None) -> DataFrame:
    """Count sign-up, order and payment events per event date, or for a single day.

    This counts events rather than distinct users, so the conversion rate can exceed 100 percent.
    """
    counts = filter_events(events, None, day, day).groupBy("date").agg(*funnel_counts())
    return counts.select("date", *funnel_measures())


def funnel_counts() -> list[Column]:
    """Return aggregate expressions that count the events at each funnel step."""
    return [
        count_if(is_event_type(event_type)).alias(name)
        for name, event_type in FUNNEL_STEPS.items()
    ]


def funnel_measures() -> list[Column]:
    """Derive the funnel columns from the results of :func:`funnel_counts`."""
    signups = col("users_created")
    rate = when(signups > 0, divide_to_cents(col("orders_placed") * 100, signups))
    return [
        *map(col, FUNNEL_STEPS),
        rate.otherwise(0).cast(MONEY).alias("conversion_rate"),
    ]


def aggregate_user_days(events: DataFrame, first_date: date | None = None) -> DataFrame:
    """Aggregate events to one row per user (including null) and date, with a ``signed_up`` flag.

    Even the most active user has at most one row per calendar day, so windows partitioned by user
    are safe from skew.
    """
    filtered = filter_events(events, first_date=first_date)
    return filtered.groupBy("user_id", "date").agg(
        bool_or(is_event_type(USER_CREATED)).alias("signed_up")
    )


def user_day_totals(events: DataFrame) -> DataFrame:
    """Return :func:`aggregate_user_days` rows plus the other aggregates the three marts need."""
    return (
        with_order_amount(filter_events(events))
        .groupBy("user_id", "date")
        .agg(
            *funnel_counts(),
            total("order_amount").alias("amount"),
            F.max(unix_micros("ingested_at")).alias("last_ingested"),
        )
        .withColumn("signed_up", col("users_created") > 0)
    )


def merge_user_days(user_days: DataFrame) -> DataFrame:
    """Merge partial :func:`aggregate_user_days` results into one row per user and date."""
    return user_days.groupBy("user_id", "date").agg(
        bool_or("signed_up").alias("signed_up")
    )


def aggregate_daily_totals(user_days: DataFrame) -> DataFrame:
    """Roll up :func:`user_day_totals` by date, as input to the revenue and funnel measures."""
    counts = [F.sum(name).alias(name) for name in FUNNEL_STEPS]
    return user_days.groupBy("date").agg(
        *counts, sum_subtotals("amount").alias("amount")
    )


def signups_with_days_to_return(user_days: DataFrame) -> DataFrame:
    """Return each sign-up in :func:`aggregate_user_days` with its ``days_to_return``.

    ``days_to_return`` is the number of days until the user's next active date.
    """
    next_date = lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    return (
        user_days.withColumn("days_to_return", datediff(next_date, "date"))
        .where("signed_up")
        .selectExpr("user_id", "date AS cohort_date", "days_to_return")
    )


def returned_within(days: int) -> Column:
    """Check whether a user was active 1 to ``days`` days after signing up.

    Applies to the output of :func:`signups_with_days_to_return`.
    """
    return expr(f"user_id IS NOT NULL AND coalesce(days_to_return <= {days:d}, false)")


def filter_retained_signups(events: DataFrame, days: int) -> DataFrame:
    """Return the sign-ups whose user has an event of any type 1 to ``days`` days later."""
    return signups_with_days_to_return(aggregate_user_days(events)).where(
        returned_within(days)
    )


def cohort_retention(
    user_days: DataFrame, horizons: Sequence[int] = RETENTION_HORIZONS
) -> DataFrame:
    """Build the retention mart from the output of :func:`aggregate_user_days`."""
    return aggregate_cohort_retention(signups_with_days_to_return(user_days), horizons)


def aggregate_cohort_retention(
    signups: DataFrame, horizons: Sequence[int] = RETENTION_HORIZONS
) -> DataFrame:
    """Build the retention mart from the output of :func:`signups_with_days_to_return`."""
    active_counts = [
        count_if(returned_within(n)).alias(f"day_{n}_active") for n in horizons
    ]
    return signups.groupBy("cohort_date").agg(
        count("user_id").alias("user_count"), *active_counts
    )


def user_retention(
    events: DataFrame,
    first_cohort: date | None = None,
    horizons: Sequence[int] = RETENTION_HORIZONS,
) -> DataFrame:
    """Count the distinct users per sign-up date and how many returned within each horizon.

    A user who signs up on two dates belongs to both cohorts.
    """
    return cohort_retention(aggregate_user_days(events, first_cohort), horizons)


def upsert_mart(
    stored: DataFrame, updates: DataFrame, key: str, run_at: datetime
) -> DataFrame:
    """Upsert ``updates`` into the stored mart, replacing measures and preserving ``created_at``.

    Rows written by a later run are unchanged, so replaying an old run cannot overwrite newer data.
    """
    measures = [name for name in updates.columns if name != key]
    timestamped = updates.withColumns(
        {"created_at": instant(run_at), "updated_at": instant(run_at)}
    )
    versions = stored.withColumn("is_fresh", lit(False)).unionByName(
        timestamped.withColumn("is_fresh", lit(True))
    )
    merged = versions.groupBy(key).agg(
        max_by(struct(*measures), struct("updated_at", "is_fresh")).alias("measures"),
        min_by("created_at", "is_fresh").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    )
    return merged.select(key, "measures.*", "created_at", "updated_at")


def diff_marts(stored: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    """Return each ``date`` and ``measure`` where ``stored_value`` and ``correct_value`` differ.

    A row present on only one side yields all of its measures, with null for the missing side.
    """
    measures = [name for name in expected.columns if name != key]

    def unpivot_measures(mart: DataFrame, side: str) -> DataFrame:
        values = mart.select(
            col(key).alias("date"), *[col(n).cast(MONEY) for n in measures]
        )
        long_form = values.unpivot("date", measures, "measure", f"{side}_value")
        return long_form.withColumn(f"is_{side}", lit(True))

    return (
        unpivot_measures(stored, "stored")
        .join(unpivot_measures(expected, "correct"), ["date", "measure"], "full")
        .where("NOT (is_stored <=> is_correct AND stored_value <=> correct_value)")
        .drop("is_stored", "is_correct")
    )


def daily_overview(
    revenue: DataFrame, funnel: DataFrame, retention: DataFrame
) -> DataFrame:
    """Join the measures of the three marts, with one row per date in the funnel mart."""
    revenue, funnel, retention = (
        mart.drop("created_at", "updated_at").withColumnRenamed("cohort_date", "date")
        for mart in (revenue, funnel, retention)
    )
    columns = dict.fromkeys(revenue.columns + funnel.columns + retention.columns)
    return (
        funnel.join(revenue, "date", "left")
        .join(retention, "date", "left")
        .select(*columns)
    )
