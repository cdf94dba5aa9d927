"""Idempotent inserts and atomic upserts on plain Parquet folders.

Files are never overwritten or deleted. Each table supports one writer at a time.
"""

import dataclasses
import secrets
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tidewatch.plans.frames import (
    conform_to_schema,
    empty_frame,
    first_per_key,
    union_all,
)
from tidewatch.plans.scratch import cached
from tidewatch.plans.skew import is_small_table, prefilter_by_keys
from tidewatch.sources.folders import Commit, Folder

_WHOLE = "whole"
_CHANGES = "changes"

# Maximum number of keys per batch for a Bloom filter lookup. At this limit, false positives cause
# about 1% of the row groups with no matching key to be read.
MAX_LOOKUP_KEYS = 10_000
_BLOOM_MISS_RATE = "0.000001"


@dataclass(frozen=True)
class Table(ABC):
    """A table with a fixed ``schema`` stored under ``folder``. ``key`` columns are never null."""

    folder: Folder
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = dataclasses.field(default=(), kw_only=True)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current contents."""

    @abstractmethod
    def pieces(self) -> list[str | DataFrame]:
        """Return the data as Parquet folder paths, or DataFrames where no folder matches exactly."""

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer need, for the owner to expire."""
        return []


@dataclass(frozen=True)
class AppendTable(Table):
    """An append-only table with first-write-wins semantics per key.

    Retrying a partial write completes it. ``history`` holds older rows stored externally; they
    count as existing rows and are never copied or modified. ``sort_by`` sets the sort order within
    files and must start with ``partition_by``. ``rising`` names a monotonically increasing column
    determined by the key, which lets key lookups skip old row groups. An ``indexed`` table skips
    row groups using Bloom filters, and its key must be a single string column.
    """

    sort_by: Sequence[str] = ()
    rising: str | None = None
    indexed: bool = False
    history: DataFrame | None = None

    def is_new(self) -> bool:
        """Return whether the table has no history and has never been written."""
        return self.history is None and not self.folder.exists()

    def read(self) -> DataFrame:
        spark = self.folder.spark
        if self.folder.exists():
            df = spark.read.schema(self.schema).parquet(self.folder.path)
        else:
            df = empty_frame(spark, self.schema)
        return df if self.history is None else df.unionByName(self.history)

    def read_stream(self) -> DataFrame:
        """Stream existing and future appends, excluding ``history``."""
        self.folder.create()
        return self.folder.spark.readStream.schema(self.schema).parquet(
            self.folder.path
        )

    def pieces(self) -> list[str | DataFrame]:
        paths = [self.folder.path] if self.folder.exists() else []
        return paths if self.history is None else [*paths, self.history]

    def absent(
        self,
        rows: DataFrame,
        like: DataFrame | None = None,
        batch_size: int | None = None,
        lowest: int | None = None,
    ) -> DataFrame:
        """Return the ``rows`` whose key is not already in the table.

        If ``rows`` is expensive to scan, pass a cheaper DataFrame with the same keys as ``like``.
        Passing its row count as ``batch_size`` avoids extra scans of it. Passing the batch's minimum
        ``rising`` value as ``lowest`` skips the join when all existing rows are below that value.
        """
        return self._without(
            rows, self._read_from(lowest), rows if like is None else like, batch_size
        )

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the existing rows with a key in ``batch``, without a shuffle."""
        return self._narrowed(self.read(), batch)

    def insert_new(self, rows: DataFrame, lowest: int | None = None) -> int:
        """Append the rows that are :meth:`absent` and return their count. Keys must be distinct."""
        rows = conform_to_schema(rows, self.schema)
        existing_df = self._read_from(lowest)
        with nullcontext() if is_small_table(existing_df) else cached(rows):
            return self.append(self._without(rows, existing_df, rows))

    def append(self, rows: DataFrame) -> int:
        """Append rows that are known to be new and return their count."""
        return self._write(rows, self.folder.path)

    def _read_from(self, lowest: int | None) -> DataFrame:
        """Read the rows whose ``rising`` value is at least ``lowest``, if both are set.

        If none match, return an empty relation that the optimizer can eliminate.
        """
        if lowest is None or not self.rising or self.is_new():
            return self.read()
        recent_df = self.read().where(col(self.rising) >= lowest)
        return (
            empty_frame(self.folder.spark, self.schema)
            if recent_df.isEmpty()
            else recent_df
        )

    def _write(self, rows: DataFrame, path: str) -> int:
        rows = conform_to_schema(rows, self.schema)
        if self.sort_by:
            rows = rows.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *self.sort_by
            )
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.mode(
            "append"
        )
        writer = writer.options(**unique_attempt_options(), **self._index_options())
        writer.partitionBy(*self.partition_by).parquet(path)
        return observation.get["rows"]

    def _index_options(self) -> dict[str, str]:
        return _bloom_filter_options(self.key[0]) if self.indexed else {}

    def _stream_of(self, path_glob: str) -> DataFrame:
        """Stream the files in all folders matching ``path_glob``, without the partition columns."""
        self.folder.create()
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        reader = self.folder.spark.readStream.schema(data_schema)
        return reader.option("recursiveFileLookup", "true").parquet(path_glob)

    def _narrowed(
        self, existing_df: DataFrame, batch: DataFrame, batch_size: int | None = None
    ) -> DataFrame:
        if is_small_table(existing_df):
            return existing_df
        if self.rising:
            existing_df = existing_df.where(
                col(self.rising) >= batch.agg(F.min(self.rising)).scalar()
            )
        if self.indexed:
            existing_df = _push_down_key_filter(
                existing_df, batch, self.key[0], batch_size
            )
        return prefilter_by_keys(existing_df, batch, self.key, batch_size)

    def _without(
        self,
        rows: DataFrame,
        existing_df: DataFrame,
        like: DataFrame,
        batch_size: int | None = None,
    ) -> DataFrame:
        existing_keys_df = self._narrowed(existing_df, like, batch_size).select(
            *self.key
        )
        return rows.join(existing_keys_df, list(self.key), "left_anti")


class RewritableTable(AppendTable):
    """An :class:`AppendTable` that also supports full replacement.

    The latest rewrite serves as the history, and later appends go to a new sibling folder.
    """

    def is_new(self) -> bool:
        return self._current().is_new()

    def read(self) -> DataFrame:
        return self._current().read()

    def layers(self) -> tuple[DataFrame | None, DataFrame]:
        """Return the base rows, if any, which only a rewrite changes, and those appended since."""
        current_table = self._current()
        return (
            current_table.history,
            dataclasses.replace(current_table, history=None).read(),
        )

    def read_stream(self) -> DataFrame:
        """Stream each appended row once, as originally written, continuing across rewrites."""
        return self._stream_of(f"{self.folder.path}{{,_after_*}}")

    def append(self, rows: DataFrame) -> int:
        return self._write(
            rows, self._appended_after(self._rewrites.next_number() - 1).path
        )

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the table's contents with ``rows``."""
        rewrite_number = self._rewrites.next_number()
        self._rewrites.commit_with(
            lambda path: self._write(rows, path), rewrite_number, _WHOLE
        )

    def pieces(self) -> list[str | DataFrame]:
        if (latest_rewrite := next(self._rewrites.commits(), None)) is None:
            return super().pieces()
        append_folder = self._appended_after(latest_rewrite.number)
        return (
            [latest_rewrite.path, append_folder.path]
            if append_folder.exists()
            else [latest_rewrite.path]
        )

    def superseded(self) -> list[str]:
        rewrites = list(self._rewrites.commits())
        append_folders = map(
            self._appended_after, range(rewrites[0].number if rewrites else 0)
        )
        return [
            obsolete.path
            for obsolete in [*rewrites[1:], *filter(Folder.exists, append_folders)]
        ]

    @property
    def _rewrites(self) -> Folder:
        return Folder(self.folder.spark, f"{self.folder.path}_rewrites")

    def _appended_after(self, rewrite_number: int) -> Folder:
        suffix = f"_after_{rewrite_number}" if rewrite_number else ""
        return Folder(self.folder.spark, self.folder.path + suffix)

    def _current(self) -> AppendTable:
        folder, history = self.folder, self.history
        if latest_rewrite := next(self._rewrites.commits(), None):
            folder = self._appended_after(latest_rewrite.number)
            history = folder.spark.read.schema(self.schema).parquet(latest_rewrite.path)
        return AppendTable(folder, self.schema, self.key, history=history)


@dataclass(frozen=True)
class UpsertTable(Table):
    """A table with last-write-wins semantics per key. A failed write leaves it unchanged."""

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the current rows with a key in ``batch``, without a shuffle."""
        return prefilter_by_keys(self.read(), batch, self.key)

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""

    @abstractmethod
    def upsert(self, rows: DataFrame) -> None:
        """Insert or update ``rows`` by key, leaving other rows unchanged. Keys must be distinct."""


@dataclass(frozen=True)
class VersionedTable(UpsertTable):
    """A merge-on-read :class:`UpsertTable` that does not require a catalog.

    Every write creates a new version folder, so a failed write leaves the table unchanged. A
    version is either a full snapshot or a delta of changed rows; a new snapshot is written after
    ``max_changes`` deltas. ``history`` is the table's contents before its first version.
    """

    history: DataFrame | None = None
    max_changes: int = 16

    def read(self) -> DataFrame:
        return self._overlay(*self._layers())

    def pieces(self) -> list[str | DataFrame]:
        live_commits = self._live_commits()
        return (
            [live_commits[0].path]
            if live_commits and live_commits[0].tag == _WHOLE
            else [self.read()]
        )

    def matching(self, batch: DataFrame) -> DataFrame:
        snapshot_df, delta_dfs = self._layers()
        return self._overlay(prefilter_by_keys(snapshot_df, batch, self.key), delta_dfs)

    def replace(self, rows: DataFrame) -> None:
        self._commit(rows, _WHOLE)

    def upsert(self, rows: DataFrame) -> None:
        self._commit(rows, _CHANGES)
        if (
            sum(commit.tag == _CHANGES for commit in self._live_commits())
            >= self.max_changes
        ):
            self.replace(self.read())

    def superseded(self) -> list[str]:
        live_commits = self._live_commits()
        return [
            commit.path
            for commit in self.folder.commits()
            if commit.number < live_commits[-1].number
        ]

    def _commit(self, rows: DataFrame, tag: str) -> None:
        self.folder.commit(
            conform_to_schema(rows, self.schema), self.folder.next_number(), tag
        )

    def _live_commits(self) -> list[Commit]:
        live_commits = []
        for commit in self.folder.commits():
            live_commits.append(commit)
            if commit.tag == _WHOLE:
                break
        return live_commits

    def _layers(self) -> tuple[DataFrame, list[DataFrame]]:
        """Return the latest snapshot and the deltas written since, newest first."""
        spark = self.folder.spark
        snapshot_df = (
            empty_frame(spark, self.schema) if self.history is None else self.history
        )
        delta_dfs = []
        for commit in self._live_commits():
            df = spark.read.schema(self.schema).parquet(commit.path)
            if commit.tag == _WHOLE:
                snapshot_df = df
            else:
                delta_dfs.append(df)
        return snapshot_df, delta_dfs

    def _overlay(self, snapshot_df: DataFrame, delta_dfs: list[DataFrame]) -> DataFrame:
        if not delta_dfs:
            return snapshot_df
        changes_df = union_all(
            df.withColumn("_age", lit(age)) for age, df in enumerate(delta_dfs)
        )
        latest_df = (
            first_per_key(changes_df, self.key, ["_age"])
            if len(delta_dfs) > 1
            else changes_df
        )
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        return unchanged_df.unionByName(latest_df.drop("_age")).select(
            *self.schema.names
        )


def unique_attempt_options() -> dict[str, int]:
    """Return writer options that set a random application attempt ID.

    Without it, a write would also commit task output left behind by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}


def _bloom_filter_options(key: str) -> dict[str, str]:
    return {
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.fpp#{key}": _BLOOM_MISS_RATE,
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.candidates.number#{key}": "10",
        "parquet.bloom.filter.max.bytes": str(8 << 20),
    }


def _push_down_key_filter(
    existing_df: DataFrame, batch: DataFrame, key: str, batch_size: int | None
) -> DataFrame:
    """Push the batch's keys into the scan as an ``IN`` filter, unless there are too many."""
    hex_keys_df = batch.select(F.hex(key)).dropna()
    sample_size = 2 * MAX_LOOKUP_KEYS
    # The first rows of a large batch usually exceed the key limit already, which avoids a full scan.
    if (
        batch_size
        and batch_size > sample_size
        and len(set(hex_keys_df.take(sample_size))) > MAX_LOOKUP_KEYS
    ):
        return existing_df
    distinct_keys = hex_keys_df.distinct().take(MAX_LOOKUP_KEYS + 1)
    if len(distinct_keys) > MAX_LOOKUP_KEYS:
        return existing_df
    literals = ", ".join(f"string(X'{hex_key}')" for (hex_key,) in distinct_keys)
    return existing_df.where(f"{key} IN ({literals or 'NULL'})")
