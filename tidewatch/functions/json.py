"""Strict, lossless JSON parsing and serialization using Spark's built-in functions.

``from_json`` alone cannot validate a payload: it does not distinguish ``1`` from ``"1"``, parses
fractional numbers as doubles and ignores trailing text. The input is therefore tagged before
parsing. Every string is prefixed with a space, and numbers are quoted unless the input can be
parsed losslessly without it. After a single parse, each value retains its JSON type and its
original representation. :class:`JsonValue` hides the tags from callers.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    contains,
    explode,
    floor,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    rlike,
    size,
    sort_array,
    struct,
    substr,
    timestamp_micros,
    to_json,
    transform,
    when,
)

from tidewatch.functions.times import SECOND, instant, micros

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Integers, and fractional numbers whose text round-trips through a double unchanged.
_STABLE_NUMBER = r"(?:0|-?[1-9]\d*+|-?\d{1,7}+\.(?:0|(?!000)\d{0,7}[1-9]))(?![\d.eE])"
_ONLY_STABLE_NUMBERS = rf'^(?:"(?>[^"]*)"[:,]?|[^"\d-]|{_STABLE_NUMBER})*+\z'
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"\d-]|"(?>[^"]*)")*+)({_NUMBER})(?=\s*+[,}}\]])'
_QUOTED_NUMBER = r'"(-?\d[^"]*+)"'
# After rewriting these as Unicode escapes, every remaining quote is a string delimiter.
_UNICODE_ESCAPES = {r"\\": r"\u005C", r"\"": r"\u0022"}

_DECIMAL = r"^ ?([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?)\z"
_TIMESTAMP_PREFIX = r"^ \d{4}-\d\d-\d\dT\d\d:\d\d"
_ZONE_SUFFIX = r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


@dataclass(frozen=True, eq=False)
class JsonValue:
    """A value in a parsed JSON document. Accessors return null on a type mismatch."""

    tagged: Column

    def is_present(self) -> Column:
        """Return whether the value is neither missing nor JSON null."""
        return self.tagged.isNotNull()

    def kind(self) -> Column:
        """Return the JSON type name: null, string, object, array, boolean or number."""
        return (
            when(self.tagged.isNull(), "null")
            .when(self.tagged.startswith(" "), "string")
            .when(self.tagged.startswith("{"), "object")
            .when(self.tagged.startswith("["), "array")
            .when(self.tagged.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    def string(self) -> Column:
        """Return the content of a JSON string."""
        return substr(self._if_opens_with(" "), lit(2))

    def text(self) -> Column:
        """Return the content of a string, or the original text of a number or boolean."""
        return coalesce(self.string(), when(~self._is_container(), self.tagged))

    def number(self, data_type: str) -> Column:
        """Cast a number or numeric string to ``data_type``, or return null if it does not fit."""
        return regexp_extract(self.tagged, _DECIMAL, 1).try_cast(data_type)

    def timestamp(self) -> Column:
        """Parse an ISO-8601 timestamp with a UTC offset, or epoch seconds, in years 1 to 9999."""
        tagged = self.tagged
        iso_text = when(
            tagged.rlike(rf"{_TIMESTAMP_PREFIX}:\d\d(?:\.\d++)?{_ZONE_SUFFIX}"), tagged
        ).when(
            tagged.rlike(_TIMESTAMP_PREFIX + _ZONE_SUFFIX),
            regexp_replace(tagged, _TIMESTAMP_PREFIX, "$0:00"),
        )
        # Collapse a nonzero remainder past 17 decimal places to a single 1 so the cast cannot round.
        epoch_seconds = JsonValue(
            regexp_replace(tagged, r"(?<=\.\d{17})0*+[1-9]\d*+\z", "1")
        )
        epoch_ts = timestamp_micros(
            floor(epoch_seconds.number("decimal(30,18)") * micros(SECOND)).cast("long")
        )
        ts = when(tagged.startswith(" "), iso_text.try_cast("timestamp_ltz")).otherwise(
            epoch_ts
        )
        return when(ts.between(instant(datetime.min), instant(datetime.max)), ts)

    def object_json(self) -> Column:
        """Serialize an object as compact JSON, preserving the original number formatting."""
        return _untag_strings(self._if_opens_with("{"))

    def json(self) -> Column:
        """Serialize any value as compact JSON, preserving the original number formatting."""
        return coalesce(_quote_string(self.string()), self.display())

    def display(self) -> Column:
        """Format any value for display: strings unquoted, everything else as JSON."""
        return coalesce(self.text(), _untag_strings(self.tagged), lit("null"))

    def at(self, *path: str | int) -> "JsonValue":
        """Return the value at a path of member names and array indexes."""
        tagged = self.tagged
        for segment in path:
            tagged = _evaluate_once(
                tagged, lambda parent: JsonValue(parent)._child(segment)
            )
        return JsonValue(tagged)

    def items(self, converter: Callable[["JsonValue"], Column]) -> Column:
        """Return the elements of an array, with ``converter`` applied to each."""
        return transform(self._items(), lambda item: converter(JsonValue(item)))

    def is_flat_array(self) -> Column:
        """Return whether the value is an array with no nested objects or arrays."""
        return self.tagged.rlike(r'^\[(?:[^"\[{]|"(?:(?>[^"\\]+)|\\.)*+")*+\z')

    def _items(self) -> Column:
        return from_json(self._if_opens_with("["), "array<string>")

    def _child(self, segment: str | int) -> Column:
        if isinstance(segment, int):
            return get(self._items(), segment)
        return member(
            from_json(self._if_opens_with("{"), _members_ddl([segment])), segment
        ).tagged

    def _is_container(self) -> Column:
        return self.tagged.startswith("{") | self.tagged.startswith("[")

    def _if_opens_with(self, prefix: str) -> Column:
        return when(self.tagged.startswith(prefix), self.tagged)


def with_json_object(
    df: DataFrame, name: str, text: Column | str, member_names: Iterable[str]
) -> DataFrame:
    """Parse ``text`` into column ``name``, null unless it is exactly one strict JSON object.

    Access the listed members with :func:`member`. For duplicate keys, the last value wins.
    The parse is wrapped in a single-row generator so that Catalyst cannot inline it into
    downstream filters.
    """
    parsed = explode(array(_parse_with_end_marker(text, _members_ddl(member_names))))
    return df.withColumn(name, parsed).withColumn(
        name, _extract_single_object(col(name))
    )


def member(document: Column | str, name: str) -> JsonValue:
    """Return a member of a column created by :func:`with_json_object`."""
    column = col(document) if isinstance(document, str) else document
    return JsonValue(column[f" {name}"])


def object_members(
    text: Column | str, converter: Callable[[JsonValue], Column]
) -> Column:
    """Parse a JSON object into ``(name, value)`` structs, applying ``converter`` to each value.

    The result is null unless ``text`` is exactly one strict JSON object.
    """

    def convert_entry(entry: Column) -> Column:
        name = substr(entry["key"], lit(2))
        return struct(
            name.alias("name"), converter(JsonValue(entry["value"])).alias("value")
        )

    members = _evaluate_once(
        _parse_with_end_marker(text, "map<string,string>"), _extract_single_object
    )
    return transform(map_entries(members), convert_entry)


def deduplicate_members(members: Column) -> Column:
    """Keep the last entry for each name in :func:`object_members` output, sorted by name."""

    def keep_first_per_name(entries: Column) -> Column:
        names = entries["name"]
        deduplicated = F.filter(
            entries, lambda e, i: array_position(names, e["name"]) == i + 1
        )
        return when(size(array_distinct(names)) == size(names), entries).otherwise(
            deduplicated
        )

    return sort_array(_evaluate_once(reverse(members), keep_first_per_name))


def members_to_json(members: Column) -> Column:
    """Build a JSON object from ``(name, value)`` structs whose values are serialized JSON."""
    entries = transform(
        members, lambda m: concat(_quote_string(m["name"]), lit(":"), m["value"])
    )
    return concat(lit("{"), array_join(entries, ","), lit("}"))


def json_object(
    values: Mapping[str, Column], nested: Mapping[str, Column] | None = None
) -> Column:
    """Serialize columns as a JSON object, preserving nulls and microsecond precision.

    ``nested`` holds members that are already serialized JSON and are embedded unquoted.
    Non-finite numbers are written as the strings NaN, Infinity and -Infinity.
    """
    fields = struct(*[value.alias(name) for name, value in values.items()])
    text = to_json(fields, _WRITE_OPTIONS)
    if not nested:
        return text
    parts = [regexp_replace(text, r"\}\z", "")]
    for name, value in nested.items():
        parts += [lit(f',"{name}":'), coalesce(value, lit("null"))]
    return concat(*parts, lit("}"))


def _quote_string(text: Column) -> Column:
    return when(text.isNotNull(), btrim(to_json(array(text)), lit("[]")))


def _members_ddl(member_names: Iterable[str]) -> str:
    return (
        "struct<"
        + "".join(f"` {name}`:string," for name in member_names)
        + "`end`:string>"
    )


def _parse_with_end_marker(text: Column | str, object_type: str) -> Column:
    """Parse the text with an end marker appended. Its key is untagged, so input cannot spoof it."""
    wrapped = concat(lit('{"items":['), _tag_strings(text), lit(',{"end":""}]}'))
    return from_json(
        wrapped, f"items array<{object_type}>, corrupt string", _READ_OPTIONS
    )


def _extract_single_object(parsed: Column) -> Column:
    is_single_object = get(parsed["items"], 1)["end"].isNotNull()
    return when(parsed["corrupt"].isNull() & is_single_object, get(parsed["items"], 0))


def _tag_strings(text: Column | str) -> Column:
    # A space after an opening quote tags the string; after a closing quote the parser ignores it.
    slow_path = _replace(_to_unicode_escapes(text), '"', '" ')
    slow_path = regexp_replace(slow_path, _UP_TO_NEXT_NUMBER, '$1"$2"')
    use_fast_path = ~contains(text, lit("\\")) & rlike(text, lit(_ONLY_STABLE_NUMBERS))
    return when(use_fast_path, _replace(text, '"', '" ')).otherwise(slow_path)


def _untag_strings(container: Column) -> Column:
    def strip_tags(text: Column) -> Column:
        return _replace(regexp_replace(text, _QUOTED_NUMBER, "$1"), '" ', '"')

    slow_path = strip_tags(_to_unicode_escapes(container))
    for short_escape, unicode_escape in reversed(_UNICODE_ESCAPES.items()):
        slow_path = _replace(slow_path, unicode_escape, short_escape)
    return when(container.contains("\\"), slow_path).otherwise(strip_tags(container))


def _to_unicode_escapes(text: Column | str) -> Column:
    for short_escape, unicode_escape in _UNICODE_ESCAPES.items():
        text = _replace(text, short_escape, unicode_escape)
    return text


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if it is reused."""
    return transform(array(value), func)[0]


def _replace(text: Column | str, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
