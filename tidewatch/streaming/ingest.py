"""Streaming jobs that ingest event messages and deduplicate them by key."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    element_at,
    exists,
    expr,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.times import DAY, micros
from tidewatch.jobs.housekeeping import compact_tables
from tidewatch.jobs.ingest import ingest_events
from tidewatch.operators.messages import parse_events
from tidewatch.plans.concurrency import run_concurrently
from tidewatch.plans.frames import top_n_per_key, union_all
from tidewatch.plans.scratch import materialize, materialize_and_count
from tidewatch.plans.skew import SaltedJoin, prefilter_by_keys, salted_join
from tidewatch.schemas import LONG, MESSAGES, TEXT, schema
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming.runner import start_foreach_batch, get_time_range
from tidewatch.streaming.state import ExpiringState, SnapshotState

_MARKS = schema(msg_key=TEXT, msg_offset=LONG, at=LONG)
_CANDIDATES_PER_PASS = 1000
_INGESTED_TABLES = ("events", "seen_keys", "dead_letters")
COMPACT_EVERY = 100


def start_ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    load_size: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Route each message to the event table or the dead-letter table, exactly once.

    With ``load_size``, a backlog is processed in offset order in loads of about that many messages,
    and a restart resumes after the last completed load. Otherwise each micro-batch is one load.
    Catalog tables are compacted every ``compact_every`` loads; 0 disables compaction.
    """
    folder = warehouse.stream_folder("ingest")
    checkpoints = SnapshotState(
        folder.child("loads"), schema(batch_id=LONG, last_offset=LONG)
    )

    def ingest_load(df: DataFrame, load_id: int) -> None:
        ingest_events(df, warehouse)
        if compact_every and load_id % compact_every == 0:
            compact_tables(warehouse, _INGESTED_TABLES)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if load_size is None:
            ingest_load(batch, batch_id + 1)
            return
        first_load_id = folder.child("loads").next_number()
        if (
            last_load := checkpoints.before(first_load_id)
            .where(col("batch_id") == batch_id)
            .first()
        ):
            batch = batch.where(col("msg_offset") > last_load.last_offset)
        is_pending = lit(True)
        for load_id, end in enumerate(
            _compute_load_end_offsets(batch, load_size), first_load_id
        ):
            ingest_load(batch.where(is_pending & (col("msg_offset") <= end)), load_id)
            progress = batch.sparkSession.sql(
                f"SELECT {batch_id} batch_id, {end} last_offset"
            )
            checkpoints.save(progress, load_id)
            is_pending = col("msg_offset") > end

    return start_foreach_batch(messages, process_batch, folder, every)


def start_dedup_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    quiet: timedelta = DAY,
) -> StreamingQuery:
    """Write messages to ``distinct_messages``, dropping those in their key's suppression window.

    Each valid message that is kept starts a window of length ``quiet`` for its key. Window starts
    are stored as marks, which are evicted from state once they expire.
    """
    folder = warehouse.stream_folder("dedup_messages")
    state = ExpiringState(folder.child("marks"), _MARKS)
    window_micros = micros(quiet)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(
            parse_events(batch).selectExpr(
                *MESSAGES.names,
                "error_message IS NULL AS is_valid",
                "unix_micros(arrived_at) at",
            )
        )
        if (time_range := get_time_range(parsed, "arrived_at")) is None:
            return
        min_arrival, max_arrival = time_range
        old_marks = prefilter_by_keys(
            state.live(batch_id, min_arrival), parsed, ["msg_key"]
        )
        valid = parsed.where("is_valid AND msg_key IS NOT NULL").select(*_MARKS.names)
        new_marks = _find_suppression_starts(
            _drop_suppressed_messages(valid, old_marks, window_micros), window_micros
        )
        deduplicated = _drop_suppressed_messages(
            parsed, old_marks.unionByName(new_marks), window_micros
        )
        unexpired = new_marks.where(col("at") + window_micros > max_arrival)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.distinct_messages.insert_new(deduplicated),
            lambda: state.add(
                unexpired, batch_id, max_arrival + window_micros, min_arrival
            ),
        )

    return start_foreach_batch(messages, process_batch, folder, every)


def _compute_load_end_offsets(batch: DataFrame, load_size: int) -> list[int]:
    """Return the inclusive end offset of each load, using approximate offset quantiles."""
    count, max_offset = batch.agg(F.count("*"), F.max("msg_offset")).first()
    num_loads = math.ceil(count / load_size)
    if num_loads < 2:
        return [max_offset] * num_loads
    bounds = batch.approxQuantile(
        "msg_offset", [n / num_loads for n in range(1, num_loads)], 0.1 / num_loads
    )
    return sorted({*(min(int(bound), max_offset) for bound in bounds), max_offset})


def _find_suppression_starts(candidates: DataFrame, window_micros: int) -> DataFrame:
    """Return the candidates that start a window: each key's first, and the first after each expiry.

    Each pass aggregates a bounded number of candidates per key. The few keys that exceed the limit
    resume in the next pass from the end of their last suppression window.
    """

    def append_if_expired(marks: Column, candidate: Column) -> Column:
        window_expired = candidate["at"] >= element_at(marks, -1)["at"] + window_micros
        return when(window_expired, array_append(marks, candidate)).otherwise(marks)

    def run_pass(pending: DataFrame) -> tuple[DataFrame, int]:
        marks_by_key = (
            top_n_per_key(pending, ["msg_key"], ["msg_offset"], _CANDIDATES_PER_PASS)
            .groupBy("msg_key")
            .agg(sort_array(collect_list(struct("msg_offset", "at"))).alias("queue"))
            .select(
                "msg_key",
                aggregate("queue", F.slice("queue", 1, 1), append_if_expired).alias(
                    "marks"
                ),
                (size("queue") == _CANDIDATES_PER_PASS).alias("has_more"),
            )
        )
        return materialize_and_count(marks_by_key, col("has_more"))

    marks_by_key, pending_key_count = run_pass(candidates)
    results = [marks_by_key]
    salted_candidates = (
        SaltedJoin(candidates, ["msg_key"]) if pending_key_count else None
    )
    while pending_key_count:
        last_marks = marks_by_key.where("has_more").selectExpr(
            "msg_key", "array_max(marks.at) AS marked_at"
        )
        remaining = salted_candidates.join(last_marks).where(
            col("at") >= col("marked_at") + window_micros
        )
        marks_by_key, pending_key_count = run_pass(remaining)
        results.append(marks_by_key)
    return union_all(results).select("msg_key", inline("marks"))


def _drop_suppressed_messages(
    messages: DataFrame, marks: DataFrame, window_micros: int
) -> DataFrame:
    """Drop messages suppressed by an earlier mark. A key's marks are at least one window apart."""

    def is_suppressed_by(mark: Column) -> Column:
        is_earlier = mark["msg_offset"] < col("msg_offset")
        return is_earlier & (col("at") < mark["at"] + window_micros)

    marks_by_key = marks.groupBy("msg_key").agg(
        expr("collect_list(struct(msg_offset, at)) AS marks")
    )
    joined = salted_join(messages, marks_by_key, ["msg_key"], "left", by=["msg_offset"])
    return joined.where(isnull("marks") | ~exists("marks", is_suppressed_by)).select(
        *messages.columns
    )
