"""Shuffle NumPy records through Spark by packing many records into each row.

Spark's per-row overhead would dominate algorithms that produce a record for every few bytes of
text. Instead, each row is a packet: the records that one unit of work sends to one ``target``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tidewatch.llm.ragged import Ragged, run_offsets
from tidewatch.llm.tasks import Columns, map_groups, map_partitions
from tidewatch.plans.scratch import materialize_with_cleanup, release_shuffle_files

PACKET_SCHEMA = "target long, channel string, data binary"

# Parquet's defaults assume small rows and would buffer 100 packets before the first size check.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Channel:
    """A named record type that is serialized to and from packets."""

    name: str
    dtype: DTypeLike

    def records(self, **fields: object) -> np.ndarray:
        """Build a structured array from field values. The first field must be an array."""
        records = np.empty(len(next(iter(fields.values()))), self.dtype)
        for name, values in fields.items():
            records[name] = values
        return records

    def to(self, target: int, records: np.ndarray) -> Columns:
        """Serialize all records into a single packet for ``target``."""
        return self._packets([target], records, np.array([0, len(records)]))

    def deal(self, targets: np.ndarray, records: np.ndarray) -> Columns:
        """Partition records into one packet per target, preserving their order."""
        order = np.argsort(targets, kind="stable")
        offsets = run_offsets(targets[order])
        return self._packets(targets[order[offsets[:-1]]], records.take(order), offsets)

    def read(self, packets: pa.Table) -> np.ndarray:
        """Deserialize this channel's records from the given packets."""
        data = packets["data"].filter(pc.equal(packets["channel"], self.name))
        return np.frombuffer(b"".join(data.to_pylist()), self.dtype)

    def select(self, packets: DataFrame) -> DataFrame:
        return packets.where(col("channel") == self.name)

    def count(self, packets: DataFrame) -> int:
        total_bytes = (
            self.select(packets).select(F.sum(octet_length("data"))).first()[0]
        )
        return (total_bytes or 0) // np.dtype(self.dtype).itemsize

    def _packets(
        self, targets: object, records: np.ndarray, offsets: np.ndarray
    ) -> Columns:
        data = Ragged(np.asarray(records, self.dtype), offsets).to_binaries()
        return {
            "target": targets,
            "channel": pa.repeat(self.name, len(data)),
            "data": data,
        }


def map_packets(
    packets: DataFrame, channel: Channel, func: Callable[[int, np.ndarray], Columns]
) -> DataFrame:
    """Map each packet in ``channel`` to new packets with ``func(target, records)``; no shuffle."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for target, data in zip(batch["target"].to_pylist(), batch["data"]):
                yield func(target, np.frombuffer(data.as_py(), channel.dtype))

    return map_partitions(channel.select(packets), process_partition, PACKET_SCHEMA)


def map_packets_by_target(
    packets: DataFrame,
    func: Callable[[int, pa.Table], Iterator[Columns]],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Group packets by target and return the rows yielded by ``func(target, group)``."""
    return map_groups(
        packets,
        ["target"],
        lambda group: func(group["target"][0].as_py(), group),
        schema,
    )


def checkpoint_packets(build: Callable[[], DataFrame]) -> DataFrame:
    """Write the packets returned by ``build`` to shared storage and clean up intermediate data."""
    checkpointed = materialize_with_cleanup(build, **_LARGE_ROW_WRITE_OPTIONS)
    release_shuffle_files(checkpointed.sparkSession)
    return checkpointed
