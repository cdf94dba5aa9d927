"""Tests for model rate limiting and response caching. All models and responses are fakes."""

import json
import time
from dataclasses import replace
from itertools import pairwise

import pytest

from tests.rows import at, check, frame, records, values
from tidewatch.analysis import clients
from tidewatch.analysis.analyzers import CachedAnalyzer, HostedAnalyzer
from tidewatch.analysis.clients import CallPolicy, TokenBucketShard
from tidewatch.jobs.incidents import analyze_failures, answer_prompts
from tidewatch.schemas import CHECKS

CALLS_PER_SECOND = 20


def make_recording_model(path, refused_task=None):
    """Notes each call in a file. A root cause comes only at the second attempt."""

    def connect():
        attempted_prompts = set()

        def client(request):
            with open(path, "a") as call_log:
                call_log.write(
                    json.dumps([time.time(), request.task, request.prompt]) + "\n"
                )
            if request.task == refused_task:
                raise PermissionError("made-up refusal")
            if request.task == "root_cause" and request.prompt not in attempted_prompts:
                attempted_prompts.add(request.prompt)
                raise ConnectionError("made-up outage")
            return json.dumps({"content": [{"text": f"A made-up {request.task}"}]})

        return client

    policy = CallPolicy(first_pause=0.001, calls_per_second=CALLS_PER_SECOND)
    return HostedAnalyzer("made-up", connect, policy=policy, tasks=4)


def read_recorded_calls(path):
    return sorted(map(json.loads, path.read_text().splitlines()))


def test_tokens_are_unique_across_tasks_and_attempts(monkeypatch):
    now, start_times = 1000.03, []
    monkeypatch.setattr(clients.time, "time", lambda: now)
    monkeypatch.setattr(
        clients.time, "sleep", lambda delay: start_times.append(now + delay)
    )
    for _ in ("first attempt", "second attempt"):
        shards = [TokenBucketShard(CALLS_PER_SECOND, task, 3) for task in range(3)]
        for shard in shards * 5:
            shard.take()
        now = max(start_times) + 0.001
    assert [b - a for a, b in pairwise(sorted(start_times))] == pytest.approx(
        [1 / CALLS_PER_SECOND] * 29
    )


def test_rate_limit_wait_does_not_count_toward_deadline():
    policy = CallPolicy(deadline=0.2, calls_per_second=10)
    prompts = list("abcdef")
    assert (
        policy.ask_all(lambda r: r.prompt, "task", "", prompts, policy.share(0, 1))
        == prompts
    )
    with pytest.raises(ValueError):
        replace(policy, calls_per_second=0)


def test_prompts_are_deduplicated_cached_and_rate_limited(spark, warehouse, tmp_path):
    rows = [check(n, table_name=f"t{n % 12}") for n in range(72)]
    checks_df = frame(spark, rows, CHECKS)
    first_log = tmp_path / "first"
    second_log = tmp_path / "second"
    model = make_recording_model(first_log, refused_task="remediation")
    responses = records(
        answer_prompts(checks_df, warehouse.model_answers, model, before=at(days=1))
    )
    assert {(row["task"], row["reply_text"]) for row in responses} == {
        ("classification", "A made-up classification"),
        ("root_cause", "A made-up root_cause"),
        ("remediation", None),
    }
    assert len(responses) == 72 and all(
        row["sent"] == (row["last_seq"] < 36) for row in responses
    )

    call_times = [timestamp for timestamp, _, _ in read_recorded_calls(first_log)]
    assert len(call_times) == 12 * 4
    # Allow a tolerance of two calls, since threads may log their calls late.
    assert all(
        later - earlier >= 10 / CALLS_PER_SECOND
        for earlier, later in zip(call_times, call_times[12:])
    )

    answer_prompts(checks_df, warehouse.model_answers, make_recording_model(second_log))
    assert [task for _, task, _ in read_recorded_calls(second_log)] == [
        "remediation"
    ] * 12


def test_cached_analyzer_reuses_responses_across_incidents(spark, warehouse, tmp_path):
    analyzer = CachedAnalyzer(
        make_recording_model(tmp_path / "calls"), warehouse.model_answers
    )
    analyze_failures(frame(spark, map(check, range(9)), CHECKS), warehouse, analyzer)
    explanations = values(warehouse.raised_incidents.read(), "root_cause_explanation")
    assert (explanations, len(read_recorded_calls(tmp_path / "calls"))) == (
        ["A made-up root_cause"] * 3,
        4,
    )
