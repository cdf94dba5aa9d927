"""Tests for model calls and their fallbacks. All models, replies and credentials are fake."""

import io
import json
import threading
import urllib.error
import urllib.request

import pytest
from pyspark.sql.functions import col

from tests.rows import check, frame, records, values
from tidewatch.analysis import replies, rules
from tidewatch.analysis.analyzers import (
    RULE_ANALYZER,
    HostedAnalyzer,
    RuleAnalyzer,
    choose_analyzer,
)
from tidewatch.analysis.clients import CallPolicy, HttpClient
from tidewatch.jobs.incidents import analyze_failures, enrich_with_model
from tidewatch.schemas import CHECKS

FAST_RETRY_POLICY = CallPolicy(first_pause=0.001)


def make_scripted_client(*outcomes):
    """Return a stub client that raises or returns each outcome in order, and its request log."""
    requests = []

    def client(request):
        requests.append(request)
        outcome = outcomes[len(requests) - 1]
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    return client, requests


def make_stub_analyzer(**responses):
    """Return an analyzer with canned responses for the given tasks. Other tasks fail."""

    def client(request):
        return json.dumps({"content": [{"text": responses[request.task]}]})

    return HostedAnalyzer("made-up", lambda: client, tasks=2)


@pytest.fixture
def failures(spark):
    rows = [
        check(1, actual_value=0.125, threshold=10.0, details='{"z":1.50,"a":"x"}'),
        check(2, actual_value=float("nan"), details="{}"),
        check(3),
    ]
    return frame(spark, rows, CHECKS)


def test_transient_errors_are_retried_twice():
    client, requests = make_scripted_client(ConnectionError(), TimeoutError(), "body")
    assert FAST_RETRY_POLICY.ask(client, "task", "system", "prompt") == "body"
    assert (requests[0].temperature, requests[0].max_tokens) == (0.3, 500)
    assert 29 < requests[2].timeout < requests[0].timeout <= 30

    client, requests = make_scripted_client(
        TimeoutError(), TimeoutError(), TimeoutError(), "too late"
    )
    assert (
        FAST_RETRY_POLICY.ask(client, "task", "system", "prompt"),
        len(requests),
    ) == (None, 3)


def test_no_retry_on_permanent_error_or_when_backoff_exceeds_deadline():
    client, requests = make_scripted_client(ValueError(), "body")
    assert (
        FAST_RETRY_POLICY.ask(client, "task", "system", "prompt"),
        len(requests),
    ) == (None, 1)

    client, requests = make_scripted_client(TimeoutError(), "body")
    short_deadline_policy = CallPolicy(deadline=0.5)
    assert (
        short_deadline_policy.ask(client, "task", "system", "prompt"),
        len(requests),
    ) == (None, 1)


def test_hanging_client_times_out():
    released = threading.Event()

    def hanging_client(_):
        released.wait(10)
        return "too late"

    assert (
        CallPolicy(deadline=0.05).ask(hanging_client, "task", "system", "prompt")
        is None
    )
    released.set()


@pytest.mark.parametrize("separate_system", [False, True])
def test_http_client_posts_chat_request(monkeypatch, separate_system):
    transport, requests = make_scripted_client(
        urllib.error.URLError("unreachable"), io.BytesIO(b"body")
    )
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda request, timeout: transport(request)
    )
    client = HttpClient(
        "https://model.invalid/chat", "m", {"Key": "made-up"}, separate_system
    )
    assert FAST_RETRY_POLICY.ask(client, "task", "be brief", "why?") == "body"
    body = json.loads(requests[1].data)
    contents = [message["content"] for message in body["messages"]]
    expected = (
        ("be brief", ["why?"]) if separate_system else (None, ["be brief", "why?"])
    )
    assert (body.get("system"), contents) == expected
    assert requests[1].get_header("Key") == "made-up"
    assert "made-up" not in repr(client)


def test_choose_analyzer_prefers_named_then_hosted_then_rules():
    first = HostedAnalyzer("First", None)
    second = HostedAnalyzer("Second", None)
    unavailable = HostedAnalyzer("Down", None, available=False)
    assert choose_analyzer([RULE_ANALYZER, unavailable, first, second], "SEC") is second
    assert choose_analyzer([RULE_ANALYZER, unavailable, first, second], "down") is first
    assert choose_analyzer([first], "rule") is RULE_ANALYZER
    assert choose_analyzer([unavailable]) is RULE_ANALYZER


def test_fields_fall_back_to_rules_independently(warehouse, failures):
    analyze_failures(
        failures, warehouse, make_stub_analyzer(classification="'batch_job_failure'")
    )
    [incident] = records(warehouse.raised_incidents.read())
    assert incident["classification"] == "BATCH_JOB_FAILURE"
    assert incident["fallback_tasks"] == ["root_cause", "remediation"]
    assert "null rate" in incident["root_cause_explanation"]
    assert (
        incident["recommended_remediations"]
        == rules.STEPS_BY_CLASS["BATCH_JOB_FAILURE"]
    )
    assert json.loads(incident["metadata"])["ai_provider"] == "made-up"


def test_unreachable_model_does_not_fail_job(warehouse, failures):
    enrich_with_model(
        failures, warehouse, HostedAnalyzer("made-up", lambda: 1 / 0, tasks=1)
    )
    assert values(warehouse.model_calls.read(), "reply") == [None, None, None]


def test_model_calls_are_chained_and_stored_once(warehouse, failures):
    analyzer = make_stub_analyzer(classification="odd", root_cause=" A cause. ")
    enrich_with_model(failures, warehouse, analyzer)
    stored_calls = values(warehouse.model_calls.read(), "task", "prompt", "reply")
    enrich_with_model(
        failures,
        warehouse,
        make_stub_analyzer(classification="changed", remediation="x"),
    )
    assert (
        values(warehouse.model_calls.read(), "task", "prompt", "reply") == stored_calls
    )

    (_, _, label), (_, remediation_prompt, steps), (_, root_cause_prompt, _) = (
        stored_calls
    )
    assert (label, steps) == ('{"content": [{"text": "odd"}]}', None)
    assert (
        "Classification: ODD\nRoot Cause: A cause.\nAffected Checks: 3\n"
        in remediation_prompt
    )
    assert root_cause_prompt.splitlines()[2:8] == [
        "Table: orders",
        "Classification: ODD",
        "Failed Checks:",
        "  1. Type: NULL_RATE, Status: FAILED, Actual Value: 0.13, Threshold: 10.00, "
        "Details: {a=x, z=1.50}",
        "  2. Type: NULL_RATE, Status: FAILED, Actual Value: NaN",
        "  3. Type: NULL_RATE, Status: FAILED",
    ]


def test_interrupted_enrichment_reprocesses_at_most_one_chunk(spark, warehouse):
    chunk_sizes = []

    class FlakyAnalyzer(RuleAnalyzer):
        def answer(self, groups, task):
            chunk_sizes.append(groups.count())
            if len(chunk_sizes) == 2:
                raise OSError("made-up stop")
            return super().answer(groups, task)

    checks_df = frame(spark, [check(n) for n in range(60)], CHECKS)
    with pytest.raises(OSError):
        enrich_with_model(checks_df, warehouse, FlakyAnalyzer(), chunk_size=10)
    enrich_with_model(checks_df, warehouse, FlakyAnalyzer(), chunk_size=10)
    assert (
        warehouse.model_calls.read().count() == sum(chunk_sizes) - chunk_sizes[1] == 60
    )
    assert max(chunk_sizes) < 20


def test_system_message_can_be_overridden(warehouse, failures):
    overrides = {"root_cause": "Answer in French."}
    echo_analyzer = HostedAnalyzer(
        "echo",
        lambda: lambda request: request.system,
        tasks=1,
        system_messages=overrides,
    )
    enrich_with_model(failures, warehouse, echo_analyzer)
    reply_by_task = dict(values(warehouse.model_calls.read(), "task", "reply"))
    assert (
        reply_by_task["root_cause"]
        == overrides["root_cause"]
        != reply_by_task["classification"]
    )


def applied(spark, parse, texts):
    df = frame(spark, list(enumerate(texts)), "n int, text string")
    return [
        result
        for _, result in values(df.select("n", parse(col("text")).alias("result")))
    ]


def test_as_label_normalizes_reply(spark):
    cases = {
        'Category: "x"': '"X',
        "category: x": "CATEGORY: X",
        '""': "",
        "\t'maß'\n": "MASS",
    }
    assert applied(spark, replies.as_label, cases) == list(cases.values())


def test_as_steps_parses_remediation_list(spark):
    cases = {
        "1. Restart the consumer\r\n2) Too short\n\n3. * Rebuild the partition": [
            "Restart the consumer",
            "Rebuild the partition",
        ],
        "1. 0123456789\n2. 0123456789a": ["0123456789a"],
        " ok \n": [" ok \n"],
    }
    assert applied(spark, replies.as_steps, cases) == list(cases.values())
