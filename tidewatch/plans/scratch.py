"""Materialize intermediate results to shared storage so they survive executor loss."""

import gc
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from tidewatch.sources.folders import SUCCESS_MARKER_OPTION, Folder, OwnFolder

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)
_local_folders: dict[str, str] = {}


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. That session gets a folder of its own,
    which goes when the application ends; none of its settings change.
    """
    sc = spark.sparkContext
    if path := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return Folder(spark, path)
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if sc.applicationId not in _local_folders:
        folder = OwnFolder(spark, Path(tempfile.mkdtemp(prefix="tidewatch-")).as_uri())
        folder.remove_on_exit()
        _local_folders[sc.applicationId] = folder.path
    return Folder(spark, _local_folders[sc.applicationId])


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted on application exit, and return its path."""
    folder = get_checkpoint_folder(spark).new_child("tidewatch")
    folder.create()
    folder.remove_on_exit()
    return folder.path


def materialize(frame: DataFrame, **parquet_options: str) -> DataFrame:
    """Write a DataFrame to shared Parquet files and read it back, truncating its lineage.

    Unlike an RDD checkpoint, the files support column pruning and give the optimizer accurate size
    statistics. They are deleted when the enclosing :func:`scratch_scope` exits, or on application
    exit if there is no scope.
    """
    spark = frame.sparkSession
    folder = get_checkpoint_folder(spark).new_child("tidewatch")
    writer = frame.write.options(**parquet_options).option(
        SUCCESS_MARKER_OPTION, "false"
    )
    writer.parquet(folder.path)
    folder.remove_on_exit()
    _add_to_scope(folder)
    return spark.read.schema(frame.schema).parquet(folder.path)


def materialize_and_count(
    frame: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or those matching ``condition``, in one pass."""
    observation = Observation()
    count_metric = count_if(lit(True) if condition is None else condition).alias("rows")
    materialized_df = materialize(frame.observe(observation, count_metric))
    return materialized_df, observation.get["rows"]


def materialize_with_cleanup(
    build_fn: Callable[[], DataFrame], **parquet_options: str
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_fn`` and delete its intermediate results."""
    with scratch_scope() as scope_folders:
        materialized_df = materialize(build_fn(), **parquet_options)
        result_folder = scope_folders.pop()
    _add_to_scope(result_folder)
    return materialized_df


def iterate_until_converged(
    state: DataFrame, step_fn: Callable[[DataFrame], tuple[DataFrame, int]]
) -> DataFrame:
    """Apply ``step_fn`` repeatedly until it reports no changes.

    ``step_fn`` must return the materialized next state and the number of changes. Each iteration
    deletes the previous iteration's files.
    """
    previous_folders: list[OwnFolder] = []
    changed_count = 1
    while changed_count:
        with scratch_scope() as scope_folders:
            state, changed_count = step_fn(state)
            previous_folders, scope_folders[:] = list(scope_folders), previous_folders
    for folder in previous_folders:
        _add_to_scope(folder)
    return state


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can delete the shuffle files of completed stages.

    Spark deletes them only after their plans are garbage-collected, which can otherwise take
    30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def scratch_scope() -> Iterator[list[OwnFolder]]:
    """Delete data materialized in the block on exit, so long-running streams do not leak files."""
    scope_folders: list[OwnFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield scope_folders
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _add_to_scope(folder: OwnFolder) -> None:
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
