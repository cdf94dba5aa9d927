"""Test the data marts and sales reports against hand-computed results."""

import random
from decimal import Decimal

import pytest

from tests.rows import at, event, frame, order, payment, values
from tidewatch.jobs.ingest import insert_new_events
from tidewatch.operators import marts, sales
from tidewatch.operators.events import with_order_amount
from tidewatch.schemas import EVENTS


def test_averages_round_once_and_include_orders_without_amount(spark):
    daily_amounts = [
        [10, "20.01", None],
        [0.01, 0],
        [-0.01, "n/a"],
        ["0.014999999999", 0, 0],
    ]
    orders = [
        order(amount, time=at(days=n))
        for n, amounts in enumerate(daily_amounts)
        for amount in amounts
    ]
    revenue = values(marts.daily_revenue(frame(spark, orders, EVENTS)))
    assert [tuple(map(str, row[1:])) for row in revenue] == [
        ("30.01", "3", "10.00"),
        ("0.01", "2", "0.01"),
        ("-0.01", "2", "-0.01"),
        ("0.01", "3", "0.00"),
    ]


def test_funnel_counts_events(spark):
    events = [
        event(),
        order(1, time=at(days=1)),
        event("USER_CREATED", None, at(days=2)),
    ]
    events += [order(1, time=at(days=2)) for _ in range(10)]
    funnel_df = marts.user_funnel(frame(spark, events, EVENTS))
    assert [row[1:] for row in values(funnel_df)] == [
        (0, 0, 0, 0),
        (0, 1, 0, 0),
        (1, 10, 0, 1000),
    ]
    assert (
        marts.user_funnel(frame(spark, events, EVENTS), at(days=1).date()).count() == 1
    )


def test_retention_window_bounds_are_inclusive(spark):
    events = [event("USER_CREATED", None, at(days=-1)), event(user_id=None)]
    for day in (0, 1, 7, 8, 30, 31):
        events += [
            event("USER_CREATED", f"u{day}"),
            event(None, f"u{day}", at(days=day)),
        ]
    events_df = frame(spark, events, EVENTS)
    assert [row[1:] for row in values(marts.user_retention(events_df))] == [
        (0, 0, 0, 0),
        (6, 1, 2, 4),
    ]
    assert values(marts.filter_retained_signups(events_df, 7), "user_id") == [
        "u1",
        "u7",
    ]


def test_unpaid_orders_match_brute_force(spark, at_any_size):
    rng = random.Random(3)

    def make_event(factory):
        time = at(minutes=30 * rng.randrange(12), microseconds=rng.choice([-1, 0, 1]))
        ingested_at = at(
            hours=12 * rng.randrange(12), microseconds=rng.choice([-1, 0, 1])
        )
        return factory(5, f"u{rng.randrange(20)}", time, ingested_at=ingested_at)

    def is_match(payment_row, order_row):
        delay = (payment_row["event_time"] - order_row["event_time"]).total_seconds()
        ingest_gap = abs(
            payment_row["ingested_at"] - order_row["ingested_at"]
        ).total_seconds()
        return (
            payment_row["user_id"] == order_row["user_id"]
            and 0 <= delay <= 3600
            and ingest_gap <= 86400
        )

    orders = [make_event(order) for _ in range(600)]
    payments = [make_event(payment) for _ in range(200)]
    expected = [
        o["event_id"] for o in orders if not any(is_match(p, o) for p in payments)
    ]
    sales_df = sales.filter_orders_and_payments(frame(spark, orders + payments, EVENTS))
    assert 100 < len(expected) < 500
    assert values(sales.find_unpaid_orders(sales_df), "event_id") == sorted(expected)


def test_resent_unpaid_order_is_deduplicated(spark, warehouse, at_any_size):
    table = warehouse.unpaid_orders
    for days in (0, 1):
        table.insert_new(
            frame(spark, [("e", "ann", at(days=days), Decimal(5))], table.schema)
        )
    assert values(table.read(), "event_time") == [at()]


def test_large_amounts_compare_and_sort_at_full_precision(spark):
    large = 10**20
    events = [order(large + 1, event_id="unpaid"), payment(large + 2)]
    events += [order(large + 10, "bob"), payment("0.100000000000000000010e+21", "bob")]
    unpaid_df = sales.find_unpaid_orders(
        sales.filter_orders_and_payments(frame(spark, events, EVENTS))
    )
    assert values(unpaid_df, "event_id") == ["unpaid"]

    sorted_amounts = [
        "-2e400",
        -large - 11,
        -large - 10,
        1 - large,
        0,
        large - 1,
        large,
        large + 1,
        "1e400",
        "2e400",
    ]
    orders = [order(amount, event_id=str(n)) for n, amount in enumerate(sorted_amounts)]
    sorted_df = with_order_amount(frame(spark, orders[::-1], EVENTS)).orderBy(
        "order_amount"
    )
    assert [row.event_id for row in sorted_df.collect()] == [
        row["event_id"] for row in orders
    ]
