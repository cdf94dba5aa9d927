"""Streams with Spark-managed state expiry, run ten times with two micro-batches per period."""

from functools import partial

import pandas as pd
import pytest

from tests.rows import at, event_payload, message, values, write_tables
from tests.sweeps import run_cases_concurrently
from tests.test_streams import delete_last_commit
from tidewatch.functions.times import DAY, HOUR
from tidewatch.jobs.housekeeping import reclaimable_folders
from tidewatch.sources.inputs import stream_table
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming import periods, waiting_failures

NUM_STARTS = 10
FAILED_CHECK = {"table_name": "orders", "check_type": "NULL_RATE", "status": "FAILED"}


def run_half_day_batches(warehouse, folder, start_query, table, make_rows):
    """Feed ``make_rows(run_index, time)`` every 12 hours and return each run's state row count."""
    state_row_counts = []
    for run_index in range(NUM_STARTS):
        data_dir = write_tables(
            folder, **{table: make_rows(run_index, at(hours=12 * run_index + 2))}
        )
        query = start_query(stream_table(warehouse.spark, data_dir, table), warehouse)
        query.awaitTermination()
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
        if run_index == 3:
            delete_last_commit(folder / "warehouse")
    assert not [path for path in reclaimable_folders(warehouse) if "/streams/" in path]
    return state_row_counts


def keys_are_forgotten_at_midnight(warehouse, folder):
    def make_rows(run_index, time):
        # The first payload is deliberately corrupted.
        payloads = enumerate(
            ["{broken", event_payload("a"), event_payload("b")], 10 * run_index
        )
        late_rows = (
            [message(99, event_payload("c"), "kiosk", at())]
            if run_index == NUM_STARTS - 1
            else []
        )
        return [
            message(offset, payload, "kiosk", time) for offset, payload in payloads
        ] + late_rows

    state_row_counts = run_half_day_batches(
        warehouse, folder, periods.start_period_dedup, "event_messages", make_rows
    )
    assert state_row_counts == [1] * NUM_STARTS
    expected_offsets = [20 * day + n for day in range(NUM_STARTS // 2) for n in (0, 1)]
    assert values(warehouse.first_messages.read(), "msg_offset") == [
        *expected_offsets,
        99,
    ]


def baselines_last_one_period(warehouse, folder):
    def make_rows(run_index, time):
        return [
            ("orders", 100 + run_index, time),
            *[("orders", 7, at())] * (run_index == NUM_STARTS - 1),
        ]

    start_query = partial(periods.start_period_baselines, period=DAY, lateness=HOUR)
    assert (
        run_half_day_batches(warehouse, folder, start_query, "row_counts", make_rows)
        == [1] * NUM_STARTS
    )
    checks = values(
        warehouse.row_count_checks.read(), "baseline_count", "current_count"
    )
    assert checks == [(count, count + 1) for count in range(100, 100 + NUM_STARTS, 2)]
    assert values(warehouse.late_readings.read(), "row_count") == [7]


def the_fourth_failure_of_each_day_lapses(warehouse, folder):
    def make_rows(run_index, time):
        payload = {
            **FAILED_CHECK,
            "actual_value": "NaN" if run_index % 2 else "Infinity",
        }
        late_rows = (
            [message(99, FAILED_CHECK, time=at())]
            if run_index == NUM_STARTS - 1
            else []
        )
        return [
            message(2 * run_index + n, payload, time=time) for n in (0, 1)
        ] + late_rows

    start_query = periods.start_period_incidents
    assert (
        max(
            run_half_day_batches(
                warehouse, folder, start_query, "check_messages", make_rows
            )
        )
        == 2
    )
    groups = values(warehouse.raised_incidents.read().select("checks.check_seq"))
    assert groups == [[n, n + 1, n + 2] for n in range(0, 2 * NUM_STARTS, 4)]
    assert values(warehouse.incidents.read(), "severity") == ["CRITICAL"] * len(groups)
    assert values(warehouse.lapsed_failures.read(), "check_seq", "arrived_at") == [
        *[(4 * day + 3, at(days=day, hours=14)) for day in range(3)],
        (99, at()),
    ]


CASES = {
    "dedup": keys_are_forgotten_at_midnight,
    "baselines": baselines_last_one_period,
    "incidents": the_fourth_failure_of_each_day_lapses,
}


class TestStateStaysBounded:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, tmp_path_factory):
        root = tmp_path_factory.mktemp("periods")

        def run_case(name):
            CASES[name](Warehouse(spark, str(root / name / "warehouse")), root / name)

        yield from run_cases_concurrently(request, run_case)

    @pytest.mark.parametrize("name", CASES)
    def test_stream(self, outcomes, name):
        outcomes[name].result()


def test_hot_key_is_pre_aggregated_to_two_rows_per_batch():
    failures = pd.DataFrame(
        {"seq": range(10_000), **dict.fromkeys(waiting_failures.KEY_COLUMNS, "hot")}
    )
    [summary] = waiting_failures.summarize(
        3, [failures.sample(frac=1, ignore_index=True)]
    )
    assert summary[["seq", "weight"]].values.tolist() == [[9999, 10_000], [9998, 0]]
