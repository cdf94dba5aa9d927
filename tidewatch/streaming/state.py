"""Streaming state stored as Parquet tables, with one folder per micro-batch.

A keyed state function processes all rows for a key in one task, so a hot key can overload it.
Table-backed state is instead joined to each batch with the same skew-safe plans as the batch jobs.
A batch reads only state written by earlier batches, so a retry produces the same result.

State expires once no batch can need it. Expired folders written by this process are deleted, even
across query restarts. The library never deletes folders written by another process: they are no
longer read, and :func:`list_released_folders` lists them for the owner to delete.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidewatch.plans.frames import conform_to_schema, empty_frame
from tidewatch.sources.folders import Commit, Folder, OwnFolder

# Maps each state path to the (expiry time, folder) pairs of the commits written by this process.
_written: dict[str, list[tuple[int, OwnFolder]]] = {}


class _BaseState:
    """Base class for state stored as commits, each tagged with its expiry time and write time."""

    def __init__(self, folder: Folder, schema: StructType):
        self.schema = schema
        self._folder = folder
        self._written = _written.setdefault(folder.path, [])

    def _read(self, paths: list[str]) -> DataFrame:
        spark = self._folder.spark
        if not paths:
            return empty_frame(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def _commit(
        self, df: DataFrame, batch_id: int, expires_at: int, now: int
    ) -> OwnFolder:
        tag = f"{expires_at}at{now}"
        folder = self._folder.commit(conform_to_schema(df, self.schema), batch_id, tag)
        for expired_entry in [entry for entry in self._written if entry[0] < now]:
            expired_entry[1].remove()
            self._written.remove(expired_entry)
        self._written.append((expires_at, folder))
        return folder


class SnapshotState(_BaseState):
    """Small state that each batch replaces in full. Expiry is measured in batch IDs."""

    def before(self, batch_id: int) -> DataFrame:
        """Return the latest snapshot written before ``batch_id``."""
        previous_commit = self._newest_before(batch_id)
        return self._read([previous_commit.path] if previous_commit else [])

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the snapshot for this batch and return it as read back from storage."""
        # Retain the previous snapshot, which a retry needs if this batch fails.
        previous_commit = self._newest_before(batch_id)
        folder = self._commit(
            df, batch_id, batch_id, previous_commit.number if previous_commit else 0
        )
        return self._read([folder.path])

    def _newest_before(self, batch_id: int) -> Commit | None:
        return next(self._folder.commits(lambda commit: commit.number < batch_id), None)


class ExpiringState(_BaseState):
    """Large append-only state. Expiry is measured in epoch microseconds."""

    def live(self, batch_id: int, now: int) -> DataFrame:
        """Return the rows from earlier batches whose commits have not expired as of ``now``."""
        unexpired_commits = self._folder.commits(
            lambda c: c.number < batch_id and _get_expiry_time(c) >= now
        )
        return self._read([commit.path for commit in unexpired_commits])

    def add(self, df: DataFrame, batch_id: int, expires_at: int, now: int) -> None:
        """Append rows. A retried batch appends them again, so readers must tolerate duplicates."""
        self._commit(df, batch_id, expires_at, now)


def list_released_folders(state_folder: Folder) -> list[str]:
    """Return the paths of expired state folders that still exist and are safe to delete."""
    commits = list(state_folder.commits(lambda commit: "at" in commit.tag))
    now = int(commits[0].tag.partition("at")[2]) if commits else 0
    return [commit.path for commit in commits if _get_expiry_time(commit) < now]


def _get_expiry_time(commit: Commit) -> int:
    return int(commit.tag.partition("at")[0])
