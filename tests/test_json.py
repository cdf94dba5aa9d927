"""Test strict JSON parsing against Python's standard library parser."""

import json
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull

from tests.rows import frame, records
from tidewatch.functions.json import (
    JsonValue,
    deduplicate_members,
    member,
    object_members,
    with_json_object,
)

STRINGS = st.text('"\\ u0225C:,{}[]1.e-é😀\n', max_size=8).flatmap(
    lambda text: st.sampled_from(
        [json.dumps(text), json.dumps(text, ensure_ascii=False)]
    )
)
NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,20})(\.[0-9]{1,20})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
)
SCALARS = STRINGS | NUMBERS | st.sampled_from(["true", "false", "null"])


def json_objects(values):
    members = st.lists(st.tuples(st.just('"a"') | STRINGS, values), max_size=4)
    return members.map(
        lambda pairs: "{" + " ,".join(f"{k}: {v}" for k, v in pairs) + "}"
    )


def containers(values):
    return json_objects(values) | st.lists(values, max_size=3).map(
        lambda items: f"[{','.join(items)} ]"
    )


@st.composite
def documents(draw):
    """Generate a JSON object string, sometimes deliberately corrupted at one position."""
    text = draw(json_objects(st.recursive(SCALARS, containers, max_leaves=6)))
    if draw(st.booleans()):
        return text
    index = draw(st.integers(0, len(text)))
    return (
        text[:index]
        + draw(st.text("\"\\,:{}[]01.e-' ", max_size=2))
        + text[index + 1 :]
    )


class JsonNumber(str):
    def __repr__(self):
        return f"Number({self})"


def parse_strict_object(text):
    try:
        value = json.loads(text, parse_int=JsonNumber, parse_float=JsonNumber)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def read_member(spark, texts, **extractors):
    df = frame(spark, list(enumerate(texts)), "n int, text string")
    value = member("doc", "a")
    columns = [extract(value).alias(name) for name, extract in extractors.items()]
    parsed_df = with_json_object(df, "doc", "text", ["a"]).orderBy("n")
    return records(parsed_df.select(isnotnull("doc").alias("is_valid"), *columns))


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(documents(), min_size=40, max_size=40))
def test_parsing_matches_python_json(spark, texts):
    json_types = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    extractors = {
        "kind": JsonValue.kind,
        "text": JsonValue.text,
        "nested": JsonValue.object_json,
    }
    for text, row in zip(texts, read_member(spark, texts, **extractors)):
        expected = parse_strict_object(text)
        assert row["is_valid"] == (expected is not None), text
        value = (expected or {}).get("a")
        assert row["kind"] == json_types.get(type(value), "null"), text
        if isinstance(value, str):
            assert row["text"] == value, text
        if isinstance(value, dict):
            assert repr(parse_strict_object(row["nested"])) == repr(value), text


def test_accepts_only_single_well_formed_object(spark):
    # Synthetic inputs, deliberately corrupted for this test.
    invalid_texts = [
        *[
            None,
            "",
            "null",
            "7",
            '"{}"',
            "[{}]",
            "{'a':1}",
            '{"a":1,}',
            '{"a":NaN}',
            '{"a":01}',
        ],
        *[
            '{"a":1} x',
            "{}{}",
            "{},{}",
            '{}],"x":[1',
            '{},{"end":""}]}',
            "{1:2}",
            '{"a":"x\\1}',
        ],
    ]
    assert not any(row["is_valid"] for row in read_member(spark, invalid_texts))
    assert all(
        row["is_valid"] for row in read_member(spark, [" {} \n", '{"b":{"c":1,"c":2}}'])
    )


def test_preserves_number_literals(spark):
    numbers = "1.50 100.0 1e3 -0 0.0001 12345678.9 0.1234567890123456789 1e400".split()
    rows = read_member(
        spark, [f'{{"a":{number}}}' for number in numbers], text=JsonValue.text
    )
    assert [row["text"] for row in rows] == numbers


def test_long_strings_are_not_truncated(spark):
    long_text = 'a "quoted" \\ word, 1.50} ' * 20_000
    [row] = read_member(
        spark, [json.dumps({"a": {"n": [long_text]}})], nested=JsonValue.object_json
    )
    assert json.loads(row["nested"]) == {"n": [long_text]}


def test_timestamp_parsing(spark):
    cases = {
        '"2024-01-01T05:30:00.123456789+05:30"': datetime(
            2024, 1, 1, 0, 0, 0, 123456, UTC
        ),
        '"2024-01-01T10:15Z"': datetime(2024, 1, 1, 10, 15, tzinfo=UTC),
        '"0001-01-01T00:00:00Z"': datetime.min.replace(tzinfo=UTC),
        "1704067200.9999999": datetime(2024, 1, 1, 0, 0, 0, 999999, UTC),
        "1.7040672e9": datetime(2024, 1, 1, tzinfo=UTC),
        '"0001-01-01T00:00:00+01:00"': None,
        '"2024-01-01"': None,
        '"2024-01-01T00:00:00"': None,
        '"2023-02-29T00:00:00Z"': None,
        '"1704067200"': None,
        "1704067200000": None,
        "1e-999999999": None,
        "true": None,
    }
    rows = read_member(
        spark, [f'{{"a":{value}}}' for value in cases], time=JsonValue.timestamp
    )
    assert [row["time"] for row in rows] == list(cases.values())


def test_deduplicate_members_sorts_by_name_and_keeps_last_value(spark):
    df = frame(
        spark, [('{"b":1,"a":[1.50,"x y"],"b":"last","c":null}',)], "text string"
    )
    members = deduplicate_members(object_members("text", JsonValue.display))
    [row] = records(df.select(members.alias("members")))
    actual = [(entry["name"], entry["value"]) for entry in row["members"]]
    assert actual == [("a", '[1.50,"x y"]'), ("b", "last"), ("c", "null")]
