"""Filter stored events and extract their JSON properties."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tidewatch.functions.json import member, with_json_object
from tidewatch.functions.money import as_amount
from tidewatch.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    instant,
    midnight,
    utc_date,
)
from tidewatch.plans.frames import ensure_parallelism
from tidewatch.schemas import AMOUNT_PROPERTIES, KNOWN_PROPERTIES, ORDER_PLACED, TEXT


def is_event_type(event_type: str) -> Column:
    """Return whether an event has exactly this type; false if its type is null."""
    return col("event_type").eqNullSafe(event_type)


def filter_events(
    events: DataFrame,
    event_type: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return timestamped events with a ``date`` column, optionally filtered by type and date range.

    The filters allow row group skipping, and partition pruning if the table is partitioned by date.
    """
    events = events.where("event_time IS NOT NULL")
    is_partitioned = "event_date" in events.columns
    if event_type:
        events = events.where(col("event_type") == event_type)
    if first_date:
        events = events.where(col("event_time") >= instant(midnight(first_date)))
        if is_partitioned:
            events = events.where(f"event_date >= DATE '{first_date}'")
    if last_date:
        end_of_day = midnight(last_date) + (DAY - MICROSECOND)
        events = events.where(col("event_time") <= instant(end_of_day))
        if is_partitioned:
            events = events.where(f"event_date <= DATE '{last_date}'")
    return events.withColumn("date", utc_date("event_time"))


def events_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the events ingested at or before ``as_of``."""
    return events.where(col("ingested_at") <= instant(as_of))


def filter_recent_events(
    events: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return the events ingested in ``(as_of - lookback, as_of]``, regardless of event time."""
    return events_as_of(events, as_of).where(
        col("ingested_at") > instant(as_of - lookback)
    )


def with_properties(
    events: DataFrame,
    strings: Sequence[str] = (),
    amounts: Sequence[str] = (),
    only: Column | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add the named properties as columns, parsing each event's JSON once.

    An amount must be a number or a quoted decimal. Any other value becomes null, or fails the job
    if ``strict`` is set. Events that do not match ``only`` are not parsed and get nulls. Unless
    ``strict`` is set, parsing is skipped when the properties are already stored as typed columns;
    see :mod:`.properties`.
    """

    def masked_col(name: str) -> Column:
        return col(name) if only is None else when(only, col(name))

    if not strict and _has_typed_properties(events, strings, amounts):
        string_columns = {name: masked_col(f"typed.{name}") for name in strings}
        return events.withColumns(
            string_columns | {name: masked_col(f"amounts.{name}") for name in amounts}
        )
    properties_json = masked_col("properties_json")
    columns = {name: member("_properties", name).string() for name in strings}
    for name in amounts:
        value = member("_properties", name)
        columns[name] = as_amount(value)
        if strict:
            error = raise_error(
                concat(lit(f"{name} is not numeric: "), value.display())
            )
            columns[name] = coalesce(columns[name], when(value.is_present(), error))
    parsed = with_json_object(
        ensure_parallelism(events), "_properties", properties_json, [*strings, *amounts]
    )
    return parsed.withColumns(columns).drop("_properties")


def with_order_amount(events: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``order_amount``, which is null for events that are not orders."""
    return with_properties(
        events,
        amounts=["order_amount"],
        only=is_event_type(ORDER_PLACED),
        strict=strict,
    )


def get_dated_orders(events: DataFrame) -> DataFrame:
    """Return timestamped order events with ``date`` and ``order_amount`` columns."""
    return with_order_amount(filter_events(events, ORDER_PLACED))


def _has_typed_properties(
    events: DataFrame, strings: Sequence[str], amounts: Sequence[str]
) -> bool:
    known_strings = {field.name for field in KNOWN_PROPERTIES if field.dataType == TEXT}
    all_known = set(strings) <= known_strings and set(amounts) <= set(AMOUNT_PROPERTIES)
    return all_known and {"typed", "amounts"} <= set(events.columns)
