"""Test ingestion with synthetic messages, some of them deliberately corrupted."""

from tests.rows import (
    at,
    event,
    event_payload,
    frame,
    message,
    get_executed_plan,
    values,
)
from tidewatch.jobs.ingest import (
    IngestReport,
    ingest_events,
    insert_new_events,
    replay_dead_letters,
)
from tidewatch.operators.dead_letters import cluster_dead_letters
from tidewatch.operators.events import filter_events
from tidewatch.operators.ingest import dead_letters
from tidewatch.operators.messages import (
    INVALID_FIELD,
    INVALID_JSON,
    MISSING_FIELDS,
    parse_events,
)
from tidewatch.schemas import EVENTS, MESSAGES
from tidewatch.sources import tables


def create_message_log(spark, payloads):
    return frame(
        spark, [message(n, payload) for n, payload in enumerate(payloads)], MESSAGES
    )


def test_reports_first_applicable_validation_error(spark):
    cases = [
        ("[1]", INVALID_JSON),
        ({"event_type": "order_placed"}, INVALID_FIELD),
        (event_payload("e", properties="{}"), INVALID_FIELD),
        (event_payload("e", user_id={"id": 1}), INVALID_FIELD),
        (event_payload("😀" * 256), INVALID_FIELD),
        ({}, MISSING_FIELDS),
        (event_payload("😀" * 255, user_id='{"id": 1}', unknown=[{}]), None),
    ]
    parsed_df = parse_events(
        create_message_log(spark, [payload for payload, _ in cases])
    )
    expected = [(n, error) for n, (_, error) in enumerate(cases)]
    assert values(parsed_df, "msg_offset", "error_message") == expected


def test_deduplicates_by_message_key_and_event_id_across_batches(
    spark, warehouse, at_any_size
):
    first = [
        message(1, "{broken", "k"),
        message(2, event_payload("a", user_id="first"), "k"),
    ]
    second = [
        message(3, "{broken", "k"),
        message(4, event_payload("b"), "k"),
        message(5, event_payload("a", user_id="later", timestamp=0), "other"),
        message(6, "{broken"),
    ]
    assert ingest_events(frame(spark, first, MESSAGES), warehouse) == IngestReport(1, 1)
    assert ingest_events(frame(spark, second, MESSAGES), warehouse) == IngestReport(
        0, 1
    )
    assert ingest_events(
        frame(spark, first + second, MESSAGES), warehouse
    ) == IngestReport(0, 0)
    stored = values(
        warehouse.events.read(), "user_id", "schema_version", "properties_json"
    )
    assert stored == [("first", "1.0", "{}")]
    assert values(warehouse.dead_letters.read(), "msg_offset") == [1, 6]


def test_large_batches_handle_duplicate_ids_null_keys_and_no_valid_rows(
    spark, any_warehouse, as_if_large, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LOOKUP_KEYS", 2)
    insert_new_events(frame(spark, [event(event_id="a")], EVENTS), any_warehouse)
    batches = [
        [],
        [None, "{broken"],
        *([*map(event_payload, ids)] for ids in ("aaaaab", "abcdee")),
    ]
    reports = []
    for batch_id, payloads in enumerate(batches):
        messages = [
            message(10 * batch_id + n, payload) for n, payload in enumerate(payloads)
        ]
        reports.append(ingest_events(frame(spark, messages, MESSAGES), any_warehouse))
    assert reports == [
        IngestReport(*counts) for counts in [(0, 0), (0, 2), (1, 0), (3, 0)]
    ]
    assert values(any_warehouse.events.read(), "event_id") == list("abcde")


def test_dead_letter_replay_is_idempotent(spark, warehouse):
    payloads = [
        {"event_id": "a", "event_type": "user_created"},
        {"event_id": "a"},
        "{broken",
    ]
    ingest_events(create_message_log(spark, payloads), warehouse)
    first_df = replay_dead_letters(warehouse)
    second_df = replay_dead_letters(warehouse)
    assert [row[1] for row in values(first_df)] == [
        "recovered",
        "duplicate",
        "rejected",
    ]
    assert [row[1] for row in values(second_df)] == [
        "duplicate",
        "duplicate",
        "rejected",
    ]
    assert values(warehouse.events.read(), "event_type", "event_time") == [
        ("USER_CREATED", at())
    ]
    assert "{broken" in values(warehouse.dead_letters.read(), "raw_json")


def test_clusters_dead_letters_by_error_pattern(spark):
    factories = {
        "null payload": lambda n: None,
        "cut off": lambda n: '{"event_id":"e","properties":{"n":"}' + "x" * n,
        "single quotes": lambda n: f"{{'n':{n}}}",
        "trailing comma": lambda n: f'{{"n":{n},}}',
        "text shaped a 9 a": lambda n: f"relay {'ü' * n} reset after {n} ms",
        "event_id: missing": lambda n: {"timestamp": n},
        "event_type: wrong case": lambda n: event_payload(n, event_type="User_Created"),
        "timestamp: bad time shaped 9-9-9": lambda n: event_payload(
            n, timestamp=f"2024-1-{n}"
        ),
        "user_id: unfit array": lambda n: event_payload(n, user_id=[n]),
        "user_id: too long": lambda n: event_payload(n, user_id="u" * (256 + n)),
    }
    payloads = [factory(n) for n in (1, 2, 3) for factory in factories.values()] + [
        event_payload("fine")
    ]
    clusters_df = cluster_dead_letters(
        dead_letters(parse_events(create_message_log(spark, payloads)))
    )
    expected = [
        (first_offset, pattern, 3) for first_offset, pattern in enumerate(factories)
    ]
    assert values(clusters_df, "example_offset", "pattern", "letter_count") == expected


def test_date_filter_prunes_partitions(spark, warehouse):
    events = [event(time=at(microseconds=-1)), event(time=at()), event(time=None)]
    assert insert_new_events(frame(spark, events, EVENTS), warehouse) == 3
    filtered_df = filter_events(
        warehouse.events.read(), "PRODUCT_VIEWED", at().date(), at().date()
    )
    assert values(filtered_df, "event_time") == [at()]
    assert "PartitionFilters: [isnotnull(event_date" in get_executed_plan(filtered_df)
