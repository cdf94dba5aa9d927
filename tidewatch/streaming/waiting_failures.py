"""Keyed state with an event-time timeout for failures not yet grouped into an incident."""

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_COLUMNS = ["table_name", "check_type", "period"]
SUMMARY_SCHEMA = "table_name string, check_type string, period long, seq long, check string, weight long"
STATE_SCHEMA = "waiting array<string>"
OUTPUT_SCHEMA = f"table_name string, check_type string, period long, {STATE_SCHEMA}, has_lapsed boolean"


def summarize(
    group_size: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Keep the latest ``group_size - 1`` failures per key, as only those can remain pending.

    In each pandas batch, a key's latest row has the key's total failure count as its ``weight``,
    and its other rows have a weight of 0.
    """
    for failures in batches:
        grouped = failures.sort_values("seq", ascending=False).groupby(KEY_COLUMNS)
        recency_rank = grouped.cumcount()
        weighted = failures.assign(
            weight=grouped["seq"].transform("size") * (recency_rank == 0)
        )
        yield weighted.loc[recency_rank.index[recency_rank < group_size - 1]]


def advance(
    group_size: int,
    period_millis: int,
    key: tuple,
    summaries: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Emit the failures pending before this batch and update the state with those pending after."""
    pending = list(state.get[0]) if state.exists else []
    failure_count, latest_failures = 0, []
    if not state.hasTimedOut:
        failure_count = len(pending)
        for summary in summaries:
            failure_count += int(summary["weight"].sum())
            latest_failures = sorted(
                [*latest_failures, *zip(summary["seq"], summary["check"])]
            )[-group_size:]
    if remainder := failure_count % group_size:
        state.update(
            ([*pending, *(check for _, check in latest_failures)][-remainder:],)
        )
        period_start_millis = int(key[-1]) * period_millis
        state.setTimeoutTimestamp(
            max(period_start_millis, state.getCurrentWatermarkMs(), 1)
        )
    elif state.exists:
        state.remove()
    output_row = (*key, pending, state.hasTimedOut)
    yield pd.DataFrame([output_row], columns=[*KEY_COLUMNS, "waiting", "has_lapsed"])
