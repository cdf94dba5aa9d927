"""Tables registered in the Spark catalog so that SQL can query them by name.

Each name is a view over selected ``part`` partitions of an external Parquet table. A rewrite
inserts new partitions and then alters the view in a single catalog operation, so changes are
atomic for readers and no data is overwritten. Each table supports one writer at a time.
"""

import json
import math
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, concat, count, lit, pmod
from pyspark.sql.types import StructType

from tidewatch.plans.frames import conform_to_schema, estimated_bytes
from tidewatch.plans.scratch import materialize, scratch_scope
from tidewatch.sources.folders import Folder
from tidewatch.sources.tables import AppendTable, UpsertTable, unique_attempt_options

# Name prefix of the partitions that receive appends. Streams read only these partitions.
_ADDED = "added"
_MIN_BUCKETS, _MAX_BUCKETS = 2, 1 << 16
# Target bucket size. One task joins a whole bucket with its new rows, and Spark cannot split it.
_BUCKET_BYTES = 128 << 20


def quoted(name: str) -> str:
    """Quote each component of a dotted SQL identifier with backticks."""
    return ".".join(
        "`" + component.replace("`", "``") + "`" for component in name.split(".")
    )


def estimate_bucket_count(*dfs: DataFrame) -> int:
    """Estimate a bucket count that fits each bucket in one task, given all the data to load."""
    bucket_count = math.ceil(sum(map(estimated_bytes, dfs)) / _BUCKET_BYTES)
    return min(max(bucket_count, _MIN_BUCKETS), _MAX_BUCKETS)


class PartitionedView:
    """The view ``name`` and its backing table ``name_parts``."""

    def __init__(self, name: str, folder: Folder, schema: StructType):
        self._spark = folder.spark
        self._folder = folder
        self._schema = schema
        self._view = quoted(name)
        self._table = quoted(f"{name}_parts")

    def create(
        self, partition_by: Sequence[str] = (), bucket_clause: str = "", **options: str
    ) -> None:
        """Create the backing table and the view, unless the view already exists.

        Raises ``ValueError`` if the folder has unregistered data, which a new view would hide.
        """
        if self._spark.catalog.tableExists(self._view):
            return
        if self._folder.names():
            raise ValueError(
                f"{self._folder.path} holds data, but the catalog has no {self._view}"
            )
        self._folder.create()
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self._table} ({self._schema.toDDL()}, part STRING)
            USING parquet OPTIONS ({_format_properties({"path": self._folder.qualified(), **options})})
            PARTITIONED BY ({", ".join(["part", *partition_by])}) {bucket_clause}""")
        self._spark.sql(f"CREATE VIEW {self._view} AS {self._selection([])}")

    def read(self) -> DataFrame:
        """Read the view, refreshing first to pick up files added by other sessions."""
        self.refresh()
        return self._spark.table(self._view)

    def refresh(self) -> None:
        """Invalidate this session's cached file listing for the backing table."""
        self._spark.catalog.refreshTable(self._table)

    def read_parts(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        return self._spark.sql(self._selection(partitions))

    def parts(self) -> list[str]:
        """Return the active partitions, which are those that the view selects."""
        [(metadata_json,)] = self._spark.sql(
            f"DESCRIBE EXTENDED {self._view} AS JSON"
        ).collect()
        return re.findall(r"'([^',]+)'", json.loads(metadata_json)["view_text"])

    def show(self, partitions: Collection[str]) -> None:
        """Atomically switch the view to the given partitions."""
        self._spark.sql(f"ALTER VIEW {self._view} AS {self._selection(partitions)}")

    def insert(self, df: DataFrame) -> None:
        """Insert rows into the partitions named by their ``part`` column, active or not."""
        session = df.sparkSession
        session.sql(
            f"ALTER TABLE {self._table} SET SERDEPROPERTIES ({_format_properties(unique_attempt_options())})"
        )
        session.catalog.refreshTable(self._table)
        df.select(*session.table(self._table).columns).write.insertInto(self._table)

    def folders(self, shown: bool) -> list[str]:
        """Return the paths of the active partitions if ``shown``, otherwise the inactive ones."""
        active_dirs = {f"part={partition}" for partition in self.parts()}
        partition_dirs = [
            name for name in self._folder.names() if name.startswith("part=")
        ]
        return [
            self._folder.child(name).path
            for name in partition_dirs
            if (name in active_dirs) == shown
        ]

    def _selection(self, partitions: Collection[str]) -> str:
        columns = ", ".join(map(quoted, self._schema.names))
        in_list = "', '".join(sorted(partitions))
        return f"SELECT {columns} FROM {self._table} WHERE part IN ('{in_list}')"


class _CatalogTableReader:
    """Mixin with the read methods for tables that have a ``name``, ``folder`` and ``schema``."""

    @property
    def view(self) -> PartitionedView:
        return PartitionedView(self.name, self.folder, self.schema)

    def read(self) -> DataFrame:
        return self.view.read()

    def pieces(self) -> list[str | DataFrame]:
        return self.view.folders(shown=True)

    def superseded(self) -> list[str]:
        return self.view.folders(shown=False)


@dataclass(frozen=True)
class CatalogAppendTable(_CatalogTableReader, AppendTable):
    """An :class:`AppendTable` registered as ``name`` that also supports full replacement.

    If ``buckets`` is set, files are bucketed by key. New rows are then shuffled to match the stored
    buckets, so existing data is never shuffled, regardless of batch size. The join runs one task
    per bucket; see :func:`estimate_bucket_count`. The initial load skips the join.
    """

    _: KW_ONLY
    name: str
    buckets: int | None = None

    def __post_init__(self):
        bucket_clause = ""
        if self.buckets:
            sort_cols = [
                name for name in self.sort_by if name not in self.partition_by
            ] or self.key
            bucket_clause = f"""CLUSTERED BY ({", ".join(self.key)}) SORTED BY ({", ".join(sort_cols)})
                INTO {self.buckets:d} BUCKETS"""
        self.view.create(self.partition_by, bucket_clause, **self._index_options())

    def is_new(self) -> bool:
        return not self.view.parts()

    def layers(self) -> tuple[DataFrame | None, DataFrame]:
        """Return the rewritten or compacted base rows, if any, and the rows appended since."""
        base_partitions = [
            partition
            for partition in self.view.parts()
            if not partition.startswith(_ADDED)
        ]
        if not base_partitions:
            return None, self.read()
        self.view.refresh()
        return self.view.read_parts(base_partitions), self.view.read_parts(
            [self._open_part()]
        )

    def read_stream(self) -> DataFrame:
        return self._stream_of(self.folder.child(f"part={_ADDED}*").path)

    def matching(self, batch: DataFrame) -> DataFrame:
        keys_df = self._by_bucket(batch.select(*self.key).distinct())
        return super().matching(batch).join(keys_df, list(self.key), "left_semi")

    def append(self, rows: DataFrame) -> int:
        if self.is_new():
            self.view.show([_generate_partition_name(_ADDED)])
        return self._insert(rows, self._open_part())

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the table's contents with ``rows``."""
        snapshot_partition = _generate_partition_name("whole")
        self._insert(rows, snapshot_partition)
        self.view.show([snapshot_partition, _generate_partition_name(_ADDED)])

    def compact(self) -> int:
        """Compact the rows appended since the last compaction and return their count.

        Older rows are not read, and streaming readers receive no duplicates. A failure leaves the
        table unchanged.
        """
        if self.is_new():
            return 0
        self.view.refresh()
        append_partition = self._open_part()
        compacted_partition = _generate_partition_name("packed")
        appended_df = self.view.read_parts([append_partition])
        if appended_df.isEmpty():
            return 0
        row_count = self._insert(
            appended_df if self.buckets else appended_df.hint("rebalance"),
            compacted_partition,
        )
        self.view.show(
            {*self.view.parts(), compacted_partition, _generate_partition_name(_ADDED)}
            - {append_partition}
        )
        return row_count

    def _open_part(self) -> str:
        [append_partition] = [
            partition for partition in self.view.parts() if partition.startswith(_ADDED)
        ]
        return append_partition

    def _insert(self, rows: DataFrame, partition: str) -> int:
        rows = conform_to_schema(rows, self.schema).withColumn("part", lit(partition))
        observation = Observation()
        if self.buckets:
            # Rebalance so that one task writes each bucket of each partition, unless it is too large.
            rows = rows.withColumn("bucket", pmod(F.hash(*self.key), lit(self.buckets)))
            rows = rows.hint("rebalance", *self.partition_by, "bucket")
        self.view.insert(rows.observe(observation, count("*").alias("rows")))
        return observation.get["rows"]

    def _without(
        self,
        rows: DataFrame,
        existing_df: DataFrame,
        like: DataFrame,
        batch_size: int | None = None,
    ) -> DataFrame:
        if self.is_new():
            return rows
        return super()._without(self._by_bucket(rows), existing_df, like, batch_size)

    def _by_bucket(self, batch: DataFrame) -> DataFrame:
        return (
            batch.repartition(self.buckets, *self.key).hint("merge")
            if self.buckets
            else batch
        )


@dataclass(frozen=True)
class CatalogUpsertTable(_CatalogTableReader, UpsertTable):
    """An :class:`UpsertTable` registered as ``name`` that rewrites only changed partitions.

    ``period`` is the date expression that determines a row's partition, and must never change for
    a given key. As history grows, the table gains more partitions rather than larger ones.
    """

    name: str
    period: Column

    def __post_init__(self):
        self.view.create()

    @scratch_scope()
    def replace(self, rows: DataFrame) -> None:
        rows = materialize(conform_to_schema(rows, self.schema))
        existing_df = self.read()
        changed_periods = self._periods(_symmetric_difference(rows, existing_df))
        self._rewrite(rows.where(self._label.isin(changed_periods)), changed_periods)

    @scratch_scope()
    def upsert(self, rows: DataFrame) -> None:
        observation = Observation()
        periods_agg = collect_set(self._label).alias("periods")
        rows = materialize(
            conform_to_schema(rows, self.schema).observe(observation, periods_agg)
        )
        periods = observation.get["periods"]
        if self._parts_of(periods):
            existing_df = self._stored_in(periods)
            periods = self._periods(rows.exceptAll(existing_df))
            merged_df = existing_df.join(rows, list(self.key), "left_anti").unionByName(
                rows
            )
            rows = merged_df.where(self._label.isin(periods))
        self._rewrite(rows, periods)

    @property
    def _label(self) -> Column:
        return coalesce(self.period.cast("string"), lit("undated"))

    def _periods(self, rows: DataFrame) -> list[str]:
        """Collect the distinct period labels. The result is small: at most one per calendar date."""
        return [label for (label,) in rows.select(self._label).distinct().collect()]

    def _parts_of(self, periods: Collection[str]) -> list[str]:
        return [
            partition
            for partition in self.view.parts()
            if partition.rpartition("_")[0] in periods
        ]

    def _stored_in(self, periods: Collection[str]) -> DataFrame:
        return self.view.read_parts(self._parts_of(periods))

    def _rewrite(self, rows: DataFrame, periods: Collection[str]) -> None:
        if not periods:
            return
        suffix = _generate_partition_name("")
        unchanged_partitions = set(self.view.parts()).difference(
            self._parts_of(periods)
        )
        partitioned_df = rows.withColumn("part", concat(self._label, lit(suffix)))
        self.view.insert(partitioned_df.hint("rebalance", "part"))
        self.view.show(
            [*unchanged_partitions, *(period + suffix for period in periods)]
        )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the inputs, scanning each input once."""
    signed_df = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    net_counts_df = signed_df.groupBy(*left.columns).agg(
        F.sum("_sign").alias("_surplus")
    )
    return net_counts_df.where("_surplus != 0").drop("_surplus")


def _generate_partition_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _format_properties(properties: Mapping[str, object]) -> str:
    def to_sql_literal(value: object) -> str:
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

    return ", ".join(
        f"{to_sql_literal(name)} = {to_sql_literal(value)}"
        for name, value in properties.items()
    )
