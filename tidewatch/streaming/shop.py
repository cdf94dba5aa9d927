"""Streaming queries for unpaid order detection and user sessionization."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.money import round_to_cents
from tidewatch.functions.times import HOUR, MINUTE, micros, micros_between
from tidewatch.operators.sales import (
    MAX_INGESTION_GAP,
    filter_orders_and_payments,
    find_unpaid_orders,
)
from tidewatch.operators.users import (
    SESSION_GAP,
    build_partial_sessions,
    finalize_sessions,
    merge_partial_sessions,
)
from tidewatch.plans.concurrency import run_concurrently
from tidewatch.plans.scratch import materialize
from tidewatch.plans.skew import prefilter_by_keys
from tidewatch.schemas import (
    AMOUNT,
    BOOLEAN,
    EXACT_DECIMAL,
    LONG,
    ORDER_PLACED,
    PAYMENT_PROCESSED,
    TEXT,
    TIMESTAMP,
    schema,
)
from tidewatch.sources.tables import AppendTable
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming.runner import Heartbeat, start_foreach_batch, get_time_range
from tidewatch.streaming.state import ExpiringState, SnapshotState

UNPAID_ORDERS = "unpaid_orders"
USER_SESSIONS = "user_sessions"
ALLOWED_LATENESS = 2 * MINUTE

_SESSIONS_SCHEMA = schema(
    schema(user_id=TEXT, session_start=TIMESTAMP, session_end=TIMESTAMP),
    schema(event_count=LONG, views=LONG, orders=LONG, revenue=EXACT_DECIMAL),
)
_ORDER_PAYMENT_SCHEMA = schema(
    event_id=TEXT,
    user_id=TEXT,
    event_time=TIMESTAMP,
    ingested_at=TIMESTAMP,
    is_order=BOOLEAN,
    amount=AMOUNT,
)

log = logging.getLogger(__name__)


def start_unpaid_orders(
    events: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Write each unmatched order to ``unpaid_orders`` once its payment window has closed.

    The state holds pending orders and the last day's payments, which a late order may still match.
    An order or payment delivered more than ``lateness`` out of ingestion order may miss its match,
    so it is also written to ``late_sales_events``.
    """
    folder = warehouse.stream_folder(UNPAID_ORDERS)
    heartbeat = Heartbeat(folder)
    order_state = SnapshotState(folder.child("waiting_orders"), _ORDER_PAYMENT_SCHEMA)
    payment_state = ExpiringState(
        folder.child("recent_payments"), _ORDER_PAYMENT_SCHEMA
    )
    ttl_micros = micros(MAX_INGESTION_GAP + lateness)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (time_range := get_time_range(batch_df, "ingested_at")) is None:
            return
        batch_min_time, (previous_time, current_time) = time_range[0], heartbeat.read(
            batch_id, time_range[1]
        )
        if batch_min_time < (watermark := previous_time - micros(lateness)):
            is_sale = col("event_type").isin(ORDER_PLACED, PAYMENT_PROCESSED)
            late_events = batch_df.where(
                is_sale & (unix_micros("ingested_at") < watermark)
            )
            _store_late_events(late_events, warehouse.late_sales_events)

        sales_events = materialize(filter_orders_and_payments(batch_df))
        recent_payments = prefilter_by_keys(
            payment_state.live(batch_id, batch_min_time),
            sales_events,
            ["user_id", "amount"],
        )
        unmatched_orders = materialize(
            find_unpaid_orders(
                sales_events.unionByName(recent_payments).unionByName(
                    order_state.before(batch_id)
                )
            )
        )
        is_expired = unix_micros("ingested_at") + ttl_micros < current_time
        unpaid_orders = unmatched_orders.where(is_expired)
        unpaid_orders = unpaid_orders.withColumn(
            "order_amount", round_to_cents(col("amount.exact"))
        )
        unexpired_payments = sales_events.where(~col("is_order") & ~is_expired)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.unpaid_orders.insert_new(unpaid_orders),
            lambda: order_state.save(unmatched_orders.where(~is_expired), batch_id),
            lambda: payment_state.add(
                unexpired_payments, batch_id, current_time + ttl_micros, batch_min_time
            ),
        )

    return start_foreach_batch(heartbeat.join(events), process_batch, folder, every)


def start_user_sessions(
    events: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    gap: timedelta = SESSION_GAP,
    max_clock_error: timedelta = HOUR,
) -> StreamingQuery:
    """Write each session to ``user_sessions`` once no further event can extend it.

    Events whose event time and ingestion time differ by more than ``max_clock_error`` are dropped,
    which bounds how far out of order the rest can be. An event delivered so late that its session
    may already have been written goes to ``late_session_events``, and a warning is logged.
    """
    folder = warehouse.stream_folder(USER_SESSIONS)
    heartbeat = Heartbeat(folder)
    session_state = SnapshotState(folder.child("open_sessions"), _SESSIONS_SCHEMA)
    has_valid_time = F.abs(micros_between("event_time", "ingested_at")) <= micros(
        max_clock_error
    )
    watermark_delay_micros = micros(max_clock_error + ALLOWED_LATENESS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (time_range := get_time_range(batch_df, "ingested_at")) is None:
            return
        previous_time, current_time = heartbeat.read(batch_id, time_range[1])
        valid_events = batch_df.where(isnotnull("user_id") & has_valid_time)
        is_late = unix_micros("event_time") < previous_time - watermark_delay_micros
        if time_range[0] < previous_time - micros(ALLOWED_LATENESS):
            _store_late_events(
                valid_events.where(is_late), warehouse.late_session_events
            )

        partial_sessions = build_partial_sessions(valid_events.where(~is_late), gap)
        sessions = materialize(
            merge_partial_sessions(
                partial_sessions.unionByName(session_state.before(batch_id)), gap
            )
        )
        is_closed = (
            unix_micros("session_end") + micros(gap)
            < current_time - watermark_delay_micros
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.user_sessions.insert_new(
                finalize_sessions(sessions.where(is_closed))
            ),
            lambda: session_state.save(sessions.where(~is_closed), batch_id),
        )

    return start_foreach_batch(heartbeat.join(events), process_batch, folder, every)


def _store_late_events(late_events: DataFrame, table: AppendTable) -> None:
    if late_count := table.insert_new(late_events.dropDuplicates(["event_id"])):
        log.warning(
            "%d events were delivered too late; see %s", late_count, table.folder.path
        )
