"""Reports on orders, payments and products."""

from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    trim,
    unix_date,
    unix_micros,
    upper,
    when,
)

from tidewatch.functions.money import round_to_cents, sum_subtotals, total
from tidewatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    micros,
    period_start,
    utc_date,
)
from tidewatch.operators.events import (
    get_dated_orders,
    is_event_type,
    filter_events,
    with_properties,
)
from tidewatch.operators.marts import revenue_measures
from tidewatch.plans.frames import first_per_key, top_n_per_key
from tidewatch.plans.ordering import OrderedGroups
from tidewatch.plans.scratch import materialize, materialize_and_count
from tidewatch.schemas import (
    ORDER_PLACED,
    PAYMENT_PROCESSED,
    PRODUCT_VIEWED,
    USER_CREATED,
)

REVENUE_REFRESH_INTERVAL = 15 * MINUTE
PAYMENT_DEADLINE = HOUR
MAX_INGESTION_GAP = DAY


def intraday_revenue(
    events: DataFrame, interval: timedelta = REVENUE_REFRESH_INTERVAL
) -> DataFrame:
    """Compute the day's cumulative revenue at each refresh, from the orders ingested by then."""
    increments = (
        _with_refresh_indexes(get_dated_orders(events), interval)
        .where("first_refresh <= last_refresh")
        .groupBy("first_refresh", "last_refresh")
        .agg(count("*").alias("orders_placed"), total("order_amount").alias("amount"))
    )
    return (
        increments.withColumn(
            "refresh", explode(sequence("first_refresh", "last_refresh"))
        )
        .groupBy(period_start(col("refresh"), interval).alias("run_at"))
        .agg(
            F.sum("orders_placed").alias("orders_placed"),
            sum_subtotals("amount").alias("amount"),
        )
        .select("run_at", *revenue_measures())
        .select("run_at", "order_count", "total_revenue", "avg_order_value")
    )


def late_revenue_gap(
    events: DataFrame, interval: timedelta = REVENUE_REFRESH_INTERVAL
) -> DataFrame:
    """Report, per date, the orders and revenue that arrived after that day's last refresh."""
    is_late = col("first_refresh") > col("last_refresh")
    return (
        _with_refresh_indexes(get_dated_orders(events), interval)
        .groupBy("date")
        .agg(
            count("*").alias("order_count"),
            count_if(is_late).alias("missed_orders"),
            round_to_cents(total("order_amount")).alias("total_revenue"),
            round_to_cents(total(when(is_late, col("order_amount")))).alias(
                "missed_revenue"
            ),
            F.max("ingested_at").alias("settled_at"),
        )
    )


def revenue_by_country(events: DataFrame) -> DataFrame:
    """Aggregate daily revenue by the country of each buyer's latest sign-up as of the order time.

    The as-of join is implemented as a single ordered scan over each user's sign-ups and orders.
    """
    is_signup = (col("event_type") == USER_CREATED) & isnotnull("user_id")
    filtered = filter_events(events).where(
        is_signup | (col("event_type") == ORDER_PLACED)
    )
    timeline, row_count = materialize_and_count(
        with_properties(filtered, strings=["country"], amounts=["order_amount"]).select(
            "user_id",
            "event_time",
            is_event_type(ORDER_PLACED).alias("is_order"),
            "event_id",
            "order_amount",
            when(is_signup, struct(upper(trim("country")).alias("country"))).alias(
                "given"
            ),
        )
    )
    return (
        OrderedGroups.of(
            timeline, ["user_id"], ["event_time", "is_order", "event_id"], row_count
        )
        .latest_before("signup", col("given"))
        .rows()
        .where("is_order")
        .groupBy(utc_date("event_time").alias("date"), "signup.country")
        .agg(
            count("*").alias("order_count"),
            count_distinct("user_id").alias("buyers"),
            round_to_cents(total("order_amount")).alias("total_revenue"),
        )
    )


def payment_method_totals(events: DataFrame) -> DataFrame:
    """Aggregate payments by date and method, reporting duplicate charges separately.

    Duplicates are computed as all payments minus the first of each transaction, which avoids
    sorting within transactions.
    """
    parsed = with_properties(
        filter_events(events, PAYMENT_PROCESSED),
        strings=["payment_method", "transaction_id"],
        amounts=["payment_amount"],
    ).withColumn("payment_method", lower(trim("payment_method")))
    group_by = ["date", "payment_method"]
    order_by = ["event_time", "event_id"]
    payments = materialize(
        parsed.select("transaction_id", *group_by, *order_by, "payment_amount")
    )
    first_payments = first_per_key(
        payments.where("transaction_id IS NOT NULL"), ["transaction_id"], order_by
    )

    # Flag every payment with a transaction ID as a duplicate, then add an offsetting entry
    # that reclassifies each transaction's first payment as paid.
    flagged = payments.withColumn("repeat", isnotnull("transaction_id").cast("int"))
    entries = flagged.withColumn("paid", 1 - col("repeat")).unionByName(
        first_payments.withColumns({"repeat": lit(-1), "paid": lit(1)})
    )
    return entries.groupBy(*group_by).agg(
        F.sum("paid").alias("payment_count"),
        round_to_cents(total("payment_amount", col("paid"))).alias("paid_amount"),
        F.sum("repeat").alias("repeat_count"),
        round_to_cents(total("payment_amount", col("repeat"))).alias("repeat_amount"),
    )


def top_products(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most viewed products per date and category, breaking ties by lowest product ID."""
    views = (
        with_properties(
            filter_events(events, PRODUCT_VIEWED), strings=["product_id", "category"]
        )
        .where("product_id IS NOT NULL")
        .groupBy("date", "category", "product_id")
        .agg(count("*").alias("views"), count_distinct("user_id").alias("viewers"))
    )
    ranked = top_n_per_key(
        views, ["date", "category"], [desc("views"), "product_id"], top_n
    )
    return ranked.select(
        "date", "category", "position", "product_id", "views", "viewers"
    )


def filter_orders_and_payments(events: DataFrame) -> DataFrame:
    """Return orders and payments with a non-null user ID, event time and ``amount``."""
    filtered = filter_events(events).where(
        col("event_type").isin(ORDER_PLACED, PAYMENT_PROCESSED) & isnotnull("user_id")
    )
    is_order = is_event_type(ORDER_PLACED)
    amount = when(is_order, col("order_amount")).otherwise(col("payment_amount"))
    return (
        with_properties(filtered, amounts=["order_amount", "payment_amount"])
        .withColumns({"is_order": is_order, "amount": amount})
        .select(
            "event_id", "user_id", "event_time", "ingested_at", "is_order", "amount"
        )
        .where("amount IS NOT NULL")
    )


def find_unpaid_orders(
    orders_and_payments: DataFrame,
    deadline: timedelta = PAYMENT_DEADLINE,
    max_ingestion_gap: timedelta = MAX_INGESTION_GAP,
) -> DataFrame:
    """Return the orders from :func:`filter_orders_and_payments` that have no matching payment.

    A payment matches any order with the same user and amount that it follows within ``deadline``,
    provided the two were ingested at most ``max_ingestion_gap`` apart.

    Each order is therefore a 2D range query over event time and ingestion time. On a grid with
    cells the size of that range, it overlaps one corner of each of four cells, and a running
    minimum determines whether a corner contains a payment. This avoids a many-to-many join,
    no matter how many orders and payments share a user and amount.
    """
    is_order = col("is_order")
    ingested_from = unix_micros("ingested_at") - is_order.cast("long") * micros(
        max_ingestion_gap
    )

    def build_grid_columns(
        axis: str, position: Column, width: timedelta
    ) -> dict[str, Column]:
        """Return a row's cell index on one axis and its offset, signed according to the corner."""
        in_next_cell = col(f"next_{axis}")
        offset = pmod(position, lit(micros(width)))
        return {
            f"cell_{axis}": floor_div(position, micros(width))
            + (is_order & in_next_cell).cast("long"),
            f"depth_{axis}": when(in_next_cell, offset).otherwise(-offset),
        }

    corners = [
        struct(lit(x).alias("next_x"), lit(y).alias("next_y"))
        for x, y in product([False, True], repeat=2)
    ]
    binned = orders_and_payments.select("*", inline(array(*corners))).withColumns(
        build_grid_columns("x", unix_micros("event_time"), deadline)
        | build_grid_columns("y", ingested_from, 2 * max_ingestion_gap)
    )
    partition_keys = ["user_id", "amount", "cell_x", "cell_y", "next_x", "next_y"]
    return (
        OrderedGroups.of(binned, partition_keys, ["depth_x", "is_order", "event_id"])
        .running_min(nearest_payment=when(~is_order, col("depth_y")))
        .rows()
        .where(is_order)
        .groupBy(*orders_and_payments.columns)
        .agg(count_if(col("nearest_payment") <= col("depth_y")).alias("paid_corners"))
        .where("paid_corners = 0")
        .drop("paid_corners")
    )


def _with_refresh_indexes(orders: DataFrame, interval: timedelta) -> DataFrame:
    """Add the indexes of the first refresh that could include each order and of its day's last."""
    if DAY % interval:
        raise ValueError(
            f"A day is not a whole number of refresh intervals of {interval}"
        )
    first_of_day = unix_date("date").cast("long") * (DAY // interval)
    first_after_ingestion = -floor_div(-unix_micros("ingested_at"), micros(interval))
    return orders.withColumns(
        {
            "first_refresh": greatest(first_of_day, first_after_ingestion),
            "last_refresh": first_of_day + (DAY // interval - 1),
        }
    )
