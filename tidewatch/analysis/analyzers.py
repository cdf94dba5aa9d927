"""Analyzer backends: rule-based, recorded replies, or a hosted model."""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    max_by,
    pandas_udf,
    sha2,
    struct,
    try_element_at,
)

from tidewatch.analysis.clients import CallPolicy, Client
from tidewatch.analysis.replies import with_reply_text
from tidewatch.analysis.tasks import TASKS, Task
from tidewatch.operators.checks import MONITOR_KEY
from tidewatch.plans.frames import first_per_key
from tidewatch.plans.scratch import materialize, materialize_and_count, scratch_scope
from tidewatch.plans.skew import salted_join
from tidewatch.sources.tables import AppendTable

CALLS_PER_CHUNK = 10_000


class Analyzer(Protocol):
    """Interface for running an analysis task on each row of a DataFrame of failure groups."""

    name: str
    available: bool

    def answer(self, groups: DataFrame, task: Task) -> DataFrame:
        """Add a ``reply`` column with the response body for each group, or null."""


@dataclass(frozen=True)
class RuleAnalyzer:
    """Returns null replies, so every field falls back to the rules."""

    name: str = "rules"
    available: bool = True

    def answer(self, groups: DataFrame, task: Task) -> DataFrame:
        return groups.withColumn("reply", lit(None).cast("string"))


RULE_ANALYZER = RuleAnalyzer()


@dataclass(frozen=True)
class RecordedAnalyzer:
    """Looks up the latest recorded reply for the same table, check type and task."""

    replies: DataFrame
    name: str = "recorded"
    available: bool = True

    def answer(self, groups: DataFrame, task: Task) -> DataFrame:
        # Join the replies for all analysis tasks once; later tasks reuse the ``_recorded`` column.
        if "_recorded" not in groups.columns:
            recorded = (
                self.replies.where(col("task").isin([t.name for t in TASKS]))
                .groupBy(*MONITOR_KEY, "task")
                .agg(max_by(struct("task", "reply"), "call_id").alias("latest"))
                .groupBy(*MONITOR_KEY)
                .agg(map_from_entries(collect_list("latest")).alias("_recorded"))
            )
            groups = salted_join(
                groups, recorded, MONITOR_KEY, "left", by=["incident_id"]
            )
        return groups.withColumn("reply", try_element_at("_recorded", lit(task.name)))


@dataclass(frozen=True)
class HostedAnalyzer:
    """Calls a model from the executors. A failed call returns null and never fails the job.

    ``connect`` creates one thread-safe client per Spark task. Concurrency is capped at ``tasks``
    times the policy's ``calls_per_task``. By default a Spark task handles up to ``rows_per_task``
    groups, which bounds the calls repeated after an executor is lost. With a rate limit there is
    one Spark task per core instead, because a queued task's share of the limit goes unused;
    speculative execution must then be disabled.
    ``system_messages`` overrides the system message by analysis task name.
    """

    name: str
    connect: Callable[[], Client]
    available: bool = True
    policy: CallPolicy = CallPolicy()
    tasks: int | None = None
    rows_per_task: int = 500
    system_messages: Mapping[str, str] = field(default_factory=dict)

    def answer(self, groups: DataFrame, task: Task) -> DataFrame:
        connect = self.connect
        policy = self.policy
        task_name = task.name
        system = self.system_messages.get(task_name, task.system)
        num_tasks = self._task_count(groups)

        @pandas_udf("string")
        def call_model(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            try:
                client = connect()
            except Exception as error:
                logging.getLogger(__name__).warning(
                    "No client for the model: %r", error
                )
                yield from (
                    pd.Series([None] * len(prompts), dtype=object)
                    for prompts in batches
                )
                return
            quota = policy.share(TaskContext.get().partitionId(), num_tasks)
            for prompts in batches:
                yield pd.Series(
                    policy.ask_all(client, task_name, system, prompts, quota),
                    dtype=object,
                )

        # Build the prompt as a separate column: Spark cannot pass nested lambdas into a UDF.
        with_prompts = groups.repartition(num_tasks, "incident_id").withColumn(
            "prompt", task.prompt()
        )
        # Materialize the replies so that later actions do not repeat the paid model calls.
        answered = materialize(
            with_prompts.withColumn("reply", call_model.asNondeterministic()("prompt"))
        )
        return answered.drop("prompt")

    def _task_count(self, groups: DataFrame) -> int:
        cores = groups.sparkSession.sparkContext.defaultParallelism
        if self.tasks or self.policy.calls_per_second:
            return self.tasks or cores
        return max(cores, math.ceil(groups.count() / self.rows_per_task))


@dataclass(frozen=True)
class _PersistingAnalyzer:
    """Wraps another analyzer and persists its replies to the ``calls`` table.

    Writes in chunks of about ``chunk_size`` rows, so an interrupted run loses at most one chunk.
    """

    analyzer: Analyzer
    calls: AppendTable
    chunk_size: int = CALLS_PER_CHUNK

    @property
    def name(self) -> str:
        return self.analyzer.name

    @property
    def available(self) -> bool:
        return self.analyzer.available

    def _ask(
        self, groups: DataFrame, task: Task, write: Callable[[DataFrame], int]
    ) -> DataFrame:
        """Fetch and write replies in chunks. Return a snapshot of the groups before any call."""
        metadata = {
            "task": lit(task.name),
            "analyzer": lit(self.name),
            "prompt": task.prompt(),
        }
        hashed = groups.withColumn("_lot", F.hash("incident_id") / 2**32 + 0.5)
        pending, count = materialize_and_count(hashed.sortWithinPartitions("_lot"))
        num_chunks = math.ceil(count / self.chunk_size)
        for chunk in range(num_chunks):
            in_chunk = (col("_lot") >= chunk / num_chunks) & (
                col("_lot") < (chunk + 1) / num_chunks
            )
            with scratch_scope():
                answered = self.analyzer.answer(
                    pending.where(in_chunk).drop("_lot"), task
                )
                write(answered.withColumns(metadata))
        return pending


class LoggedAnalyzer(_PersistingAnalyzer):
    """Logs every call for each group, including failures, and skips calls already logged."""

    def answer(self, groups: DataFrame, task: Task) -> DataFrame:
        groups = materialize(groups).withColumn("task", lit(task.name))
        self._ask(self.calls.absent(groups), task, self.calls.append)
        replies = self.calls.matching(groups).select(*self.calls.key, "reply")
        return groups.join(replies, list(self.calls.key)).drop("task")


class CachedAnalyzer(_PersistingAnalyzer):
    """Caches replies permanently, keyed by prompt hash, to avoid paying for duplicate calls.

    On a cache miss, only the earliest group with that prompt sends it. Replies with no text are
    not cached, so the next run retries them. Also adds ``prompt_id`` and a ``sent`` flag that
    marks the groups that made a call.
    """

    def answer(self, groups: DataFrame, task: Task) -> DataFrame:
        def write_to_cache(answered: DataFrame) -> int:
            return self.calls.append(
                with_reply_text(answered).where("reply_text IS NOT NULL")
            )

        groups = materialize(groups.withColumn("prompt_id", sha2(task.prompt(), 256)))
        deduplicated = first_per_key(groups, ["prompt_id"], ["last_seq"])
        senders = self._ask(
            self.calls.absent(deduplicated, like=groups), task, write_to_cache
        )
        senders = senders.selectExpr("prompt_id", "incident_id AS sender")
        cached_replies = self.calls.matching(groups).select("prompt_id", "reply")
        # Materialize, or Spark would treat two scans of the growing table in one plan as identical.
        results = materialize(cached_replies.join(senders, "prompt_id", "full"))
        answered = salted_join(
            groups, results, ["prompt_id"], "left", by=["incident_id"]
        )
        return answered.withColumn("sent", expr("incident_id <=> sender")).drop(
            "sender"
        )


def choose_analyzer(
    analyzers: Sequence[Analyzer], preferred: str | None = None
) -> Analyzer:
    """Return the first available analyzer whose name contains ``preferred``.

    Falls back to the first available model-based analyzer, then to the rule analyzer.
    """
    available = [
        analyzer for analyzer in [*analyzers, RULE_ANALYZER] if analyzer.available
    ]

    def rank(analyzer: Analyzer) -> int:
        if preferred and preferred.lower() in analyzer.name.lower():
            return 0
        return 2 if isinstance(analyzer, RuleAnalyzer) else 1

    selected = min(available, key=rank)
    if preferred and rank(selected):
        logging.getLogger(__name__).warning(
            "%s is not available; using %s", preferred, selected.name
        )
    return selected
