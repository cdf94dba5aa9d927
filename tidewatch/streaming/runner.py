"""Helpers for starting streaming queries and advancing their time while the source is idle."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.times import END_OF_TIME, MILLISECOND, instant
from tidewatch.plans.scratch import scratch_scope
from tidewatch.schemas import LONG, TIMESTAMP, schema
from tidewatch.sources.folders import Folder
from tidewatch.sources.inputs import stream_files
from tidewatch.streaming.state import SnapshotState

_MIN_TIMESTAMP = -(1 << 62)
_HEARTBEAT_SCHEMA = schema(ingested_at=TIMESTAMP)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    folder: Folder,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint under ``folder``.

    A batch is committed only after ``process_batch(batch_df, batch_id)`` returns, so the function
    must be idempotent.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_with_cleanup
    )
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(every))
    return writer.option("checkpointLocation", folder.child("progress").path).start()


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark triggers, windows and watermarks."""
    return f"{duration // MILLISECOND} milliseconds"


def get_time_range(batch_df: DataFrame, column: str) -> tuple[int, int] | None:
    """Return the min and max of ``column`` in epoch microseconds, or None for an empty batch."""
    min_time, max_time = batch_df.agg(
        unix_micros(F.min(column)), unix_micros(F.max(column))
    ).first()
    return None if min_time is None else (min_time, max_time)


@dataclass(frozen=True)
class Heartbeat:
    """Advances a stream's time so that pending results are emitted while the source is idle.

    Without heartbeats, time advances only with incoming events, so the final windows would stay
    open whenever ingestion stops.
    """

    stream_folder: Folder

    def advance(self, timestamp: datetime) -> None:
        """Signal that every event ingested before ``timestamp`` has been delivered."""
        heartbeat = self.stream_folder.spark.range(1, numPartitions=1)
        heartbeat.select(instant(timestamp).alias("ingested_at")).write.mode(
            "append"
        ).parquet(self._ticks.path)

    def close(self) -> None:
        """Signal the end of the stream, which flushes all pending results."""
        self.advance(END_OF_TIME)

    def join(self, events: DataFrame) -> DataFrame:
        """Union the events with the heartbeat rows, which are flagged with ``is_tick``."""
        self._ticks.create()
        heartbeats = stream_files(
            self.stream_folder.spark, self._ticks.path, _HEARTBEAT_SCHEMA
        )
        heartbeats = heartbeats.selectExpr(
            "ingested_at", "ingested_at AS event_time", "true AS is_tick"
        )
        flagged_events = events.withColumn("is_tick", lit(False))
        return flagged_events.unionByName(heartbeats, allowMissingColumns=True)

    def read(self, batch_id: int, batch_max_time: int) -> tuple[int, int]:
        """Update the max ingestion time seen and return its values before and after this batch."""
        state = SnapshotState(self.stream_folder.child("time"), schema(id=LONG))
        previous_time = max(
            [_MIN_TIMESTAMP, *(row.id for row in state.before(batch_id).collect())]
        )
        current_time = max(previous_time, batch_max_time)
        state.save(
            self.stream_folder.spark.range(
                current_time, current_time + 1, numPartitions=1
            ),
            batch_id,
        )
        return previous_time, current_time

    @property
    def _ticks(self) -> Folder:
        return self.stream_folder.child("clock")
