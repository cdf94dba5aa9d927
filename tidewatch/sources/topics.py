"""Keyed JSON message topics backed by a Parquet folder or Kafka.

Reads return ``msg_offset, msg_key, payload, arrived_at``. Producers supply ``msg_key, payload,
arrived_at`` and ``producer_seq``, a sequence number that orders messages and, together with the
key, uniquely identifies them. An optional ``tie_break`` orders messages with the same sequence
number. Messages forwarded from another log keep their source ``msg_offset`` order.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidewatch.plans.ordering import OrderedGroups
from tidewatch.plans.scratch import cached
from tidewatch.schemas import LONG, MESSAGES, schema
from tidewatch.sources.consumers import Consumer, MessageLog, Positions
from tidewatch.sources.folders import Folder
from tidewatch.sources.inputs import stream_files
from tidewatch.sources.tables import AppendTable

KAFKA_SCHEME = "kafka://"
MAX_KAFKA_PARTITIONS = 1 << 14
_KAFKA_EARLIEST = -2


class Topic(MessageLog, Protocol):
    """A message log that also supports streaming reads and publishing."""

    def read_stream(self) -> DataFrame: ...

    def publish(self, messages: DataFrame) -> None: ...


@dataclass(frozen=True)
class FolderTopic:
    """A message log stored as Parquet files.

    Publishing is idempotent unless ``keeps_repeats`` is set, which keeps duplicates like a broker.
    """

    folder: Folder
    keeps_repeats: bool = False
    partitions: ClassVar[int] = 1

    def read(self, after: Positions | None = None) -> DataFrame:
        return self._table.read()

    def read_stream(self) -> DataFrame:
        if not self.folder.exists():
            self.folder.create()
        return stream_files(self.folder.spark, self.folder.path, MESSAGES)

    def publish(self, messages: DataFrame) -> None:
        table = self._table
        with cached(messages):
            max_offset = (
                None
                if table.is_new()
                else table.read().agg(F.max("msg_offset")).first()[0]
            )
            count, min_seq = messages.agg(F.count("*"), F.min("producer_seq")).first()
            # Offsets depend only on sort order, so IDs derived from them are deterministic.
            new_df = (
                messages
                if self.keeps_repeats
                else table.absent(messages, None, count, min_seq)
            )
            new_df, sort_columns = new_df.withColumn("log", lit(0)), _get_sort_columns(
                messages
            )
            numbered = OrderedGroups.of(new_df, ["log"], sort_columns, count).number(
                "place"
            )
            offset = col("place") + (-1 if max_offset is None else max_offset)
            table.append(numbered.rows().withColumn("msg_offset", offset))

    @property
    def _table(self) -> AppendTable:
        table_schema = schema(MESSAGES, producer_seq=LONG)
        return AppendTable(
            self.folder,
            table_schema,
            ["msg_key", "producer_seq"],
            rising="producer_seq",
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with the given number of ``partitions``. Requires Spark's Kafka connector.

    Publishing has at-least-once semantics.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1

    def read(self, after: Positions | None = None) -> DataFrame:
        return self._load(self.spark.read, self.starting_offsets(after))

    def read_stream(self) -> DataFrame:
        return self._load(self.spark.readStream, self.starting_offsets())

    def publish(self, messages: DataFrame) -> None:
        records = to_kafka_records(messages)
        records.write.format("kafka").options(**self._options(topic=self.name)).save()

    def starting_offsets(self, after: Positions | None = None) -> str:
        """Return the ``startingOffsets`` option that resumes after the given positions."""
        if not after:
            return "earliest"
        offsets = dict.fromkeys(range(self.partitions), _KAFKA_EARLIEST)
        offsets |= {
            partition: pos // MAX_KAFKA_PARTITIONS + 1
            for partition, pos in after.items()
        }
        return json.dumps({self.name: offsets})

    def _load(self, reader, starting_offsets: str) -> DataFrame:
        options = self._options(subscribe=self.name, startingOffsets=starting_offsets)
        return from_kafka_records(reader.format("kafka").options(**options).load())

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


class Outbox:
    """An outbox that deduplicates messages for a topic without idempotent publishing.

    Messages are deduplicated and persisted under ``folder``, then relayed in order, with progress
    tracked by a committed offset. A duplicate is only sent if the job stops between sending and
    committing. Consumers detect such duplicates by their content.
    """

    def __init__(self, topic: Topic, folder: Folder):
        self._topic = topic
        self.partitions = topic.partitions
        self._stored = FolderTopic(folder.child("messages"))
        self._sent = Consumer(folder)

    def read(self, after: Positions | None = None) -> DataFrame:
        return self._topic.read(after)

    def read_stream(self) -> DataFrame:
        return self._topic.read_stream()

    def publish(self, messages: DataFrame) -> None:
        self._stored.publish(messages)
        self.relay()

    def relay(self) -> None:
        """Publish stored messages not yet committed as sent, e.g. after a topic outage."""
        self._sent.poll(self._stored, lambda unsent, _: self._topic.publish(unsent))


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at ``location``: ``kafka://servers/name[?partitions=N]`` or a folder path."""
    if location.startswith(KAFKA_SCHEME):
        address, _, partitions = location.removeprefix(KAFKA_SCHEME).partition(
            "?partitions="
        )
        servers, _, name = address.partition("/")
        return KafkaTopic(spark, servers, name, partitions=int(partitions or 1))
    return FolderTopic(Folder(spark, location))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with unique offsets that preserve per-key order."""
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("arrived_at"),
        col("partition").alias("partition_no"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, sorted in producer order within each Spark partition."""
    sorted_df = messages.sortWithinPartitions(*_get_sort_columns(messages))
    return sorted_df.selectExpr("msg_key AS key", "payload AS value")


def _get_sort_columns(messages: DataFrame) -> list[str]:
    columns = ("msg_offset", "producer_seq", "tie_break", "msg_key")
    return [name for name in columns if name in messages.columns]
