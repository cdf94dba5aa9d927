"""Streaming job that incrementally updates the three marts, including for late events.

Nothing is recomputed from the event table. Revenue and funnel are running totals per date.
Retention is recomputed only for the users in a batch: the delta between their cohort counts
with and without the new events is added to the totals.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, expr, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.money import sum_subtotals
from tidewatch.functions.times import EPOCH, MICROSECOND, floor_div
from tidewatch.jobs.marts import upsert
from tidewatch.operators import marts
from tidewatch.plans.concurrency import run_concurrently
from tidewatch.plans.scratch import materialize
from tidewatch.plans.skew import prefilter_by_keys
from tidewatch.schemas import BOOLEAN, DATE, EXACT_DECIMAL, LONG, TEXT, schema
from tidewatch.sources.tables import AppendTable
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming.runner import start_foreach_batch
from tidewatch.streaming.state import SnapshotState

_MAX_RETENTION_DAYS = max(marts.RETENTION_HORIZONS)
_RETENTION_COUNT_COLUMNS = [
    "user_count",
    *[f"day_{days}_active" for days in marts.RETENTION_HORIZONS],
]
_COUNT_COLUMNS = [*marts.FUNNEL_STEPS, *_RETENTION_COUNT_COLUMNS]
_ACTIVE_DAYS_SCHEMA = schema(
    user_id=TEXT, date=DATE, signed_up=BOOLEAN, batch_id=LONG, period=LONG
)
_TOTALS_SCHEMA = schema(
    date=DATE,
    amount=EXACT_DECIMAL,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    last_ingested=LONG,
    new_events=BOOLEAN,
    new_orders=BOOLEAN,
    new_retention=BOOLEAN,
)


def start_refresh_marts(
    events: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the dates and cohorts affected by each batch of new events.

    The stream must receive the full event history, each event exactly once, in any order.
    """
    folder = warehouse.stream_folder("refresh_marts")
    totals_state = SnapshotState(folder.child("totals"), _TOTALS_SCHEMA)
    active_days = AppendTable(
        folder.child("active_days"),
        _ACTIVE_DAYS_SCHEMA,
        ["user_id", "date"],
        partition_by=["period"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        period = floor_div(unix_date("date"), _MAX_RETENTION_DAYS)
        user_days = materialize(
            marts.user_day_totals(batch).withColumn("period", period)
        )
        new_days = user_days.where("user_id IS NOT NULL")
        prior_days = _get_prior_active_days(active_days, new_days, batch_id)
        deltas = _compute_daily_deltas(user_days, prior_days)
        totals = totals_state.save(
            _apply_deltas(totals_state.before(batch_id), deltas), batch_id
        )
        run_concurrently(
            warehouse.spark,
            lambda: active_days.append(new_days.withColumn("batch_id", lit(batch_id))),
            lambda: _upsert_marts(totals, warehouse),
        )

    return start_foreach_batch(events, process_batch, folder, every)


def _get_prior_active_days(
    active_days: AppendTable, new_days: DataFrame, batch_id: int
) -> DataFrame:
    """Return prior activity of the batch's users that could share a cohort with the new events."""
    stored = active_days.read().where(col("batch_id") < batch_id)
    if not active_days.is_new():
        # Collects only one value per period (about a month), used for partition pruning.
        batch_periods = new_days.agg(collect_set("period")).first()[0]
        scan_periods = {
            period + offset for period in batch_periods for offset in (-1, 0, 1)
        }
        stored = prefilter_by_keys(
            stored.where(col("period").isin(scan_periods)), new_days, ["user_id"]
        )
    return stored.select("user_id", "date", "signed_up")


def _compute_daily_deltas(user_days: DataFrame, prior_days: DataFrame) -> DataFrame:
    """Compute a batch's deltas to each date's totals, with flags for the affected marts."""
    all_days = (
        prior_days.unionByName(user_days.select(*prior_days.columns))
        .groupBy("user_id", "date")
        .agg(bool_or("signed_up").alias("signed_up"))
    )
    days_before = prior_days.groupBy("user_id", "date").agg(
        expr("any(signed_up) AS signed_up")
    )
    retention_after = marts.cohort_retention(all_days)
    retention_before = marts.cohort_retention(days_before)
    retention_deltas = retention_after.unionByName(
        retention_before.withColumns(
            {name: -col(name) for name in _RETENTION_COUNT_COLUMNS}
        )
    ).withColumns({"date": col("cohort_date"), "amount": lit(0).cast(EXACT_DECIMAL)})
    is_changed = " OR ".join(
        f"{name} <> 0" for name in ["users_created", *_RETENTION_COUNT_COLUMNS]
    )
    return _sum_by_date(
        user_days.unionByName(retention_deltas, allowMissingColumns=True)
    ).selectExpr(
        "*",
        "last_ingested IS NOT NULL AS new_events",
        "orders_placed > 0 AS new_orders",
        f"{is_changed} AS new_retention",
    )


def _apply_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    flags = ["new_events", "new_orders", "new_retention"]
    combined = totals.drop(*flags).unionByName(deltas, allowMissingColumns=True)
    return _sum_by_date(combined, *[bool_or(flag).alias(flag) for flag in flags])


def _sum_by_date(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return df.groupBy("date").agg(
        sum_subtotals("amount").alias("amount"),
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS],
        F.max("last_ingested").alias("last_ingested"),
        *extra_aggs,
    )


def _upsert_marts(totals: DataFrame, warehouse: Warehouse) -> None:
    """Upsert changed rows, stamped with the latest ingestion time so retries are idempotent."""
    max_ingested_micros = totals.agg(F.max("last_ingested")).first()[0]
    if max_ingested_micros is None:
        return
    run_at = EPOCH + max_ingested_micros * MICROSECOND
    revenue = totals.where("new_orders").select("date", *marts.revenue_measures())
    funnel = totals.where("new_events").select("date", *marts.funnel_measures())
    retention = totals.where("new_retention").selectExpr(
        "date AS cohort_date", *_RETENTION_COUNT_COLUMNS
    )
    run_concurrently(
        warehouse.spark,
        lambda: upsert(warehouse.daily_revenue, revenue, run_at),
        lambda: upsert(warehouse.user_funnel, funnel, run_at),
        lambda: upsert(warehouse.user_retention, retention, run_at),
    )
