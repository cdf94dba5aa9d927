"""Consume a message log in incremental loads, each message once and in a lag-independent order.

A message's ``log_time`` is the running maximum of the arrival times in its partition, so it never
decreases. Partitions are merged by that time. A message is buffered until every partition has
advanced past its time, because until then a lagging partition could still deliver an earlier one.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, unix_micros

from tidewatch.functions.times import EPOCH, as_utc, micros
from tidewatch.plans.frames import conform_to_schema
from tidewatch.plans.ordering import OrderedGroups
from tidewatch.plans.scratch import materialize, scratch_scope
from tidewatch.schemas import INT, LONG, MESSAGES, schema
from tidewatch.sources.folders import Folder

LOG_ORDER = ["log_time", "partition_no", "msg_offset"]

_BUFFERED_MESSAGES_SCHEMA = schema(
    MESSAGES, partition_no=INT, log_time=LONG, fetched_load=INT
)
_BOUNDS_FILE = "bounds.json"
_APPLIED_MARKER = "_APPLIED"
_NONE_DUE, _ALL_DUE = -(1 << 62), 1 << 62

# Last fetched offset per partition. Partitions that have delivered no messages are omitted.
Positions = Mapping[int, int]


class MessageLog(Protocol):
    """A source of messages with distinct offsets.

    If there are multiple ``partitions``, each message has a ``partition_no``.
    """

    partitions: int

    def read(self, after: Positions | None = None) -> DataFrame:
        """Read all messages. Implementations may skip those at or before the ``after`` offsets."""


@dataclass(frozen=True)
class TableMessageLog:
    """A :class:`MessageLog` backed by a DataFrame of messages."""

    messages: DataFrame
    partitions: int = 1

    def read(self, after: Positions | None = None) -> DataFrame:
        return self.messages


@dataclass(frozen=True)
class _LoadPlan:
    """The offset range and watermark of one load.

    The load fetches from ``start`` to ``end`` and processes messages whose time is before the
    ``horizon`` watermark. ``start`` and ``end`` hold ``[partition, offset, max_time]`` entries.
    """

    number: int
    label: int
    start: list[list[int]]
    end: list[list[int]]
    size: int
    horizon: int
    is_merged: bool

    @property
    def holds_messages(self) -> bool:
        return any(max_time >= self.horizon for _, _, max_time in self.end)


@dataclass(frozen=True)
class Consumer:
    """A consumer of one log that checkpoints its offsets and buffered messages under ``folder``.

    If ``merges`` is false, every fetched message is processed immediately, which is sufficient
    when only per-key ordering is required.
    """

    folder: Folder
    merges: bool = True

    def poll(
        self,
        log: MessageLog,
        process_batch: Callable[[DataFrame, int], object],
        complete_until: datetime | None = None,
        label: int | None = None,
    ) -> None:
        """Fetch new messages and pass the ready ones to ``process_batch(df, load_number)``.

        Messages get the :data:`LOG_ORDER` columns plus ``fetched_load`` and ``applied_load``, which
        hold the respective load's ``label``, defaulting to its number. ``complete_until`` asserts
        that no earlier message will arrive, so an idle partition does not stall the watermark.
        Does nothing if there are no new or newly ready messages.

        A load's bounds are checkpointed before it runs. A failed load is replayed with the same
        messages and number even if the log has grown, so ``process_batch`` must be idempotent.
        """
        last_load = self._last_load()
        if (
            last_load.number
            and not self._home(last_load.number).child(_APPLIED_MARKER).exists()
        ):
            self._apply(last_load, log, process_batch)
        load = self._plan(last_load, log, complete_until, label)
        if load.size or (last_load.holds_messages and load.horizon > last_load.horizon):
            bounds_json = json.dumps(asdict(load)).encode()

            def write_bounds(path: str) -> None:
                Folder(self.folder.spark, path).write_file(_BOUNDS_FILE, bounds_json)

            self._loads.commit_with(write_bounds, load.number, "load")
            self._apply(load, log, process_batch)

    def positions(self) -> Positions:
        """Return the last fetched offset of each partition."""
        return _positions_from_bounds(self._last_load().end)

    def superseded(self) -> list[str]:
        """Return the checkpoint paths no longer needed for recovery, for the owner to expire."""
        return [commit.path for commit in self._loads.commits()][2:]

    def _plan(
        self,
        last_load: _LoadPlan,
        log: MessageLog,
        complete_until: datetime | None,
        label: int | None,
    ) -> _LoadPlan:
        agg_exprs = [
            F.max("msg_offset"),
            F.max(unix_micros("arrived_at")),
            F.count("*"),
        ]
        partition_stats = (
            _read_messages_after(log, _positions_from_bounds(last_load.end))
            .groupBy("partition_no")
            .agg(*agg_exprs)
            .collect()
        )
        end_bounds = {
            partition: [partition, offset, max_time]
            for partition, offset, max_time in last_load.end
        }
        for partition, offset, max_time, _ in partition_stats:
            end_bounds[partition] = [
                partition,
                offset,
                max(max_time, end_bounds.get(partition, [max_time])[-1]),
            ]

        is_merged = self.merges and max(log.partitions, len(end_bounds)) > 1
        watermark = _NONE_DUE if is_merged else _ALL_DUE
        if len(end_bounds) >= log.partitions:
            watermark = max(
                watermark, min(max_time for _, _, max_time in end_bounds.values())
            )
        if complete_until:
            watermark = max(watermark, micros(as_utc(complete_until) - EPOCH))
        load_number = last_load.number + 1
        message_count = sum(count for *_, count in partition_stats)
        label = load_number if label is None else label
        return _LoadPlan(
            load_number,
            label,
            last_load.end,
            sorted(end_bounds.values()),
            message_count,
            watermark,
            is_merged,
        )

    @scratch_scope()
    def _apply(
        self,
        load: _LoadPlan,
        log: MessageLog,
        process_batch: Callable[[DataFrame, int], object],
    ) -> None:
        checkpoint_dir = self._home(load.number)
        fetched_df = _read_messages_after(
            log, _positions_from_bounds(load.start)
        ).where(_build_offset_predicate(_positions_from_bounds(load.end)))
        fetched_df = fetched_df.withColumn("fetched_load", lit(load.label))
        if load.is_merged:
            pending_df = materialize(
                self._with_held(_assign_log_time(fetched_df, load), load.number - 1)
            )
            checkpoint_dir.commit(
                pending_df.where(col("log_time") >= load.horizon), 0, "held"
            )
            ready_df = pending_df.where(col("log_time") < load.horizon)
        else:
            ready_df = fetched_df.withColumn("log_time", lit(0).cast("long"))
        process_batch(ready_df.withColumn("applied_load", lit(load.label)), load.number)
        checkpoint_dir.write_file(_APPLIED_MARKER, b"")

    def _with_held(self, fetched_df: DataFrame, load_number: int) -> DataFrame:
        if load_number and (
            buffer_commit := next(self._home(load_number).commits(), None)
        ):
            return fetched_df.unionByName(
                self.folder.spark.read.schema(_BUFFERED_MESSAGES_SCHEMA).parquet(
                    buffer_commit.path
                )
            )
        return fetched_df

    @property
    def _loads(self) -> Folder:
        return self.folder.child("positions")

    def _home(self, load_number: int) -> Folder:
        commit = next(self._loads.commits(lambda commit: commit.number == load_number))
        return Folder(self.folder.spark, commit.path)

    def _last_load(self) -> _LoadPlan:
        if (commit := next(self._loads.commits(), None)) is None:
            return _LoadPlan(0, 0, [], [], 0, _NONE_DUE, False)
        return _LoadPlan(
            **json.loads(Folder(self.folder.spark, commit.path).read_file(_BOUNDS_FILE))
        )


def _positions_from_bounds(bounds: list[list[int]]) -> Positions:
    return {partition: offset for partition, offset, _ in bounds}


def _build_offset_predicate(positions: Positions) -> str:
    """Build a SQL predicate matching messages at or before ``positions``.

    Uses only simple comparisons so that predicate pushdown can skip files and row groups.
    """
    clauses = [
        f"partition_no = {partition:d} AND msg_offset <= {offset:d}"
        for partition, offset in positions.items()
    ]
    return " OR ".join(clauses) or "false"


def _read_messages_after(log: MessageLog, positions: Positions) -> DataFrame:
    messages_df = log.read(positions)
    if "partition_no" not in messages_df.columns:
        messages_df = messages_df.withColumn("partition_no", lit(0))
    return messages_df.where(f"NOT ({_build_offset_predicate(positions)})")


def _assign_log_time(fetched_df: DataFrame, load: _LoadPlan) -> DataFrame:
    map_entries = ", ".join(
        f"{partition:d}, {max_time:d}L" for partition, _, max_time in load.start
    )
    previous_max_time = expr(
        f"try_element_at(map({map_entries}), int(partition_no))"
        if map_entries
        else "NULL"
    )
    partitions = OrderedGroups.of(
        fetched_df, ["partition_no"], ["msg_offset"], load.size
    )
    with_log_time = partitions.running_max(
        log_time=greatest(unix_micros("arrived_at"), previous_max_time)
    )
    return conform_to_schema(with_log_time.rows(), _BUFFERED_MESSAGES_SCHEMA)
