"""Lossless parsing of loosely typed JSON.

When ``from_json`` reads values as strings, it cannot distinguish ``5`` from ``"5"`` or ``[1]`` from
``"[1]"``, and it reformats decimals. ``tag_values`` preprocesses the JSON once to prevent both.
Any value then read as a string, at any depth, is a *token*: it keeps its original first character
(``"``, ``{``, ``[``, ``t``, ``f``, a digit or ``-``), which identifies its type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from titlemart.functions.base import (
    column_function,
    let,
    alias_columns,
    coalesce_empty_array,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_TEXT = r'(?:[^"\\]+|\\.)*+'
_MEMBER_NAME = rf'"{_STRING_TEXT}"\s*+:'
# Longer integers are quoted like decimals, because the parser rejects 1,000-digit numbers.
_JSON_INTEGER = r"-?[0-9]{1,99}+(?![0-9.eE])"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?!\s*+:)"
_PASSTHROUGH_TEXT = rf'(?:[^"0123456789-]+|{_MEMBER_NAME}|{_JSON_INTEGER})*+'
_NEXT_VALUE = rf'\G({_PASSTHROUGH_TEXT})(?:"({_STRING_TEXT})"|({_JSON_NUMBER}))'
_NEXT_TAGGED_VALUE = (
    rf'\G((?:[^"]+|{_MEMBER_NAME})*+)"(?:\\("{_STRING_TEXT}")|([^\\]++)\\"")'
)


@column_function
def tag_values(json: Column) -> Column:
    """Tag strings with a leading quote and encode decimals as strings with a trailing quote."""
    return regexp_replace(json, _NEXT_VALUE, r'$1"$3\\"$2"')


@column_function
def untag_values(token: Column) -> Column:
    """Convert an object or array token back to plain JSON."""
    return regexp_replace(token, _NEXT_TAGGED_VALUE, "$1$2$3")


@column_function
def is_object(json: Column) -> Column:
    """Check for a single valid JSON object; never null. Usually much cheaper than a full parse."""
    return (
        _parse_single_value(json, "struct<seal: string>").isNotNull()
        | parse_object(json).isNotNull()
    )


@column_function
def parse_object(json: Column) -> Column:
    """Parse JSON into ``(key, value)`` token pairs; null unless it is a single valid object."""
    return map_entries(_parse_single_value(tag_values(json), "map<string, string>"))


@column_function
def json_type(token: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith('"'), "string")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


@column_function
def scalar_text(token: Column) -> Column:
    """Return a string, number or boolean value as text; null for nulls, objects and arrays."""
    is_nested = token.startswith("{") | token.startswith("[")
    return when(token.startswith('"'), substr(token, lit(2))).when(
        ~is_nested, substring_index(token, '"', 1)
    )


@column_function
def members(token: Column) -> Column:
    """Return ``(key, value)`` pairs in order, including duplicate keys; null for non-objects."""
    return when(
        token.startswith("{"), map_entries(from_json(token, "map<string,string>"))
    )


def extract_fields(token: Column, field_names: Sequence[str]) -> Column:
    """Extract the given fields as a struct of tokens, keeping the last value of duplicate keys."""
    return from_json(token, ", ".join(f"`{name}` string" for name in field_names))


@column_function
def text_array(token: Column) -> Column:
    """Return an array's elements as strings, or an empty array for any other type."""
    elements = when(token.startswith("["), from_json(token, "array<string>"))
    return coalesce_empty_array(
        transform(elements, lambda element: scalar_text(element))
    )


@column_function
def names_or_elements(token: Column) -> Column:
    """Return an object's keys or an array's elements in order; empty for any other type."""
    keys = array_distinct(json_object_keys(token))
    return when(token.startswith("{"), keys).otherwise(text_array(token))


@column_function
def last_per_key(pairs: Column) -> Column:
    """Deduplicate ``(key, value)`` pairs by key, keeping the last. Runs in O(n log n) time."""

    def deduplicate(entries: Column) -> Column:
        positions = transform(
            entries, lambda pair, i: struct(*alias_columns(key=pair["key"], at=i))
        )
        last_positions = let(
            sort_array(positions),
            lambda ordered: F.filter(
                ordered,
                lambda pos, i: ~pos["key"].eqNullSafe(get(ordered, i + 1)["key"]),
            ),
        )
        has_duplicates = size(array_distinct(entries["key"])) < size(entries)
        deduplicated = transform(last_positions, lambda pos: get(entries, pos["at"]))
        return when(has_duplicates, deduplicated).otherwise(entries)

    return let(pairs, deduplicate)


def _parse_single_value(json: Column, data_type: str) -> Column:
    """Parse one JSON value, appending a sentinel to detect trailing content ``from_json`` ignores.

    The sentinel holds a hash of the input, so the input cannot spoof it.
    """

    def parse_with_sentinel(text: Column) -> Column:
        checksum = xxhash64(text).cast("string")
        wrapped = concat(lit("["), text, lit(',{"seal":"'), checksum, lit('"}]'))
        return let(
            from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS),
            lambda parsed: when(get(parsed, 1)["seal"] == checksum, parsed[0]),
        )

    return let(json, parse_with_sentinel)
