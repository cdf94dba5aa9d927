"""Directory operations on any Hadoop-compatible file system available to Spark."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Folder:
    """A directory that supports listing, reading and adding files, but not deletion."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self._hadoop()
        file_system.mkdirs(path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every machine."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toUri().toString()

    def qualified(self) -> str:
        """Return the fully qualified path, like :meth:`uri` but without percent-encoding."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file and return its URI. The file must not already exist."""
        file_system, path = self.child(name)._hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.child(name).uri()

    def read_file(self, name: str) -> bytes:
        """Read a small file into memory."""
        file_system, path = self.child(name)._hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        file_system, path = self._hadoop()
        entries = file_system.listStatus(path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder without creating it."""
        return OwnFolder(self.spark, self.child(f"{prefix}_{uuid.uuid4().hex}").path)

    def commit(self, df: DataFrame, number: int, tag: str) -> "OwnFolder":
        """Write ``df`` to a new numbered folder and mark it committed once the write succeeds."""
        writer = df.write.option(SUCCESS_MARKER_OPTION, "false")
        return self.commit_with(writer.parquet, number, tag)

    def commit_with(
        self, write_fn: Callable[[str], None], number: int, tag: str
    ) -> "OwnFolder":
        """Like :meth:`commit`, but call ``write_fn(path)`` to write the data."""
        folder = self.new_child(f"{number:012d}_{tag}")
        write_fn(folder.path)
        file_system, marker_path = folder.child(_COMMIT_MARKER)._hadoop()
        file_system.createNewFile(marker_path)
        return folder

    def next_number(self) -> int:
        """Return the next commit number, starting at 1."""
        return next((commit.number for commit in self.commits()), 0) + 1

    def commits(
        self, predicate: Callable[["Commit"], bool] | None = None
    ) -> Iterator["Commit"]:
        """Yield the successful commits in this folder, newest first.

        Commits that ``predicate`` rejects are skipped without checking their commit marker.
        """
        for name in sorted(self.names(), reverse=True):
            number, *suffix_parts = name.split("_")
            if not (number.isdigit() and suffix_parts):
                continue
            commit = Commit(int(number), suffix_parts[0], self.child(name).path)
            if (not predicate or predicate(commit)) and self.child(name).child(
                _COMMIT_MARKER
            ).exists():
                yield commit

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnFolder(Folder):
    """A folder that the current run named and created, and can therefore safely delete."""

    def remove(self) -> None:
        file_system, path = self._hadoop()
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        file_system, path = self._hadoop()
        file_system.deleteOnExit(path)


@dataclass(frozen=True)
class Commit:
    """Metadata for a successfully committed folder."""

    number: int
    tag: str
    path: str
