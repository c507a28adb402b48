"""Strict JSON parsing on top of ``from_json``.

On its own, ``from_json`` ignores trailing content, returns partial results for malformed input,
does not distinguish ``7`` from ``"7"`` and reformats numbers. These expressions work around those
limitations. If an object has duplicate keys, the last value is kept.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    md5,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from termlens.functions.expressions import constant, let
from termlens.functions.text import strip

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)("|\z)'
_STRING_MARKER = "'"
_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "[": "array",
    "{": "object",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
}
_SENTINEL = "_seal"
_UP_TO_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'

# Matches the parser's output for non-string values. Numbers that overflow a double are "Infinity".
_LOOKS_LIKE_JSON = r'\A(?:[-0-9\[{]|(?:true|false|"-?Infinity")\z)'


@cache
def is_json(line_col: str) -> Column:
    """Return true if the line is exactly one JSON value of any type."""
    line = strip(col(line_col))
    sentinel_schema = StructType().add(_SENTINEL, StringType())

    def is_valid_when_wrapped(prefix: str, suffix: str) -> Column:
        return _parse(
            concat(lit(prefix), line, lit(suffix)), sentinel_schema
        ).isNotNull()

    # Fields outside the schema are validated without being copied. Only a single JSON value is
    # valid in both wrappers.
    return is_valid_when_wrapped('{"value":', "}") & is_valid_when_wrapped(
        '{"value":[', "]}"
    )


@cache
def fields_as_text(line_col: str, *names: str) -> Column:
    """Extract top-level fields as a struct, or null if the line is not exactly one JSON object.

    Values other than strings and nulls are returned as compact JSON text. Numbers keep their
    original formatting.
    """
    line = col(line_col)
    marker = concat(lit("<"), _seal(line), lit(">"))
    prefix = concat(lit('"'), marker)
    suffix = concat(marker, lit('"'))

    def unquote_numbers(quoted: Column) -> Column:
        texts = (
            reduce(replace, (prefix, suffix, marker), quoted[name]) for name in names
        )
        return struct(*(text.alias(name) for text, name in zip(texts, names)))

    def preserve_number_format(fields: Column) -> Column:
        # Reparse with numbers quoted as marked strings, so the parser does not reformat them.
        replacement = concat(lit("$1"), prefix, lit("$2"), suffix)
        quoted = _fields(regexp_replace(line, lit(_UP_TO_NUMBER), replacement), names)
        return when(
            _needs_reparse(fields, names), let(quoted, unquote_numbers)
        ).otherwise(fields)

    return let(_fields(line, names), preserve_number_format)


@cache
def string_fields(line_col: str, *names: str) -> Column:
    """Like ``fields_as_text``, but a value that is not a JSON string becomes null."""
    line = col(line_col)

    def nullify_non_strings(fields: Column) -> Column:
        def apply_mask(marked: Column) -> Column:
            is_string = [
                marked[_STRING_MARKER + name].startswith(_STRING_MARKER)
                for name in names
            ]
            return struct(
                *(
                    when(keep, fields[name]).alias(name)
                    for name, keep in zip(names, is_string)
                )
            )

        marked = _fields(_mark_strings(line), [_STRING_MARKER + name for name in names])
        return when(_needs_reparse(fields, names), let(marked, apply_mask)).otherwise(
            fields
        )

    return let(_fields(line, names), nullify_non_strings)


@cache
def field_types(line_col: str) -> Column:
    """Return ``(field_name, json_type)`` for each top-level field.

    The result is null if the line is not exactly one JSON object.
    """

    def describe_field(member: Column) -> Column:
        name = substr(member["key"], lit(len(_STRING_MARKER) + 1))
        first_char = substring(coalesce(member["value"], lit("null")), 1, 1)
        json_type = coalesce(
            constant(_TYPE_BY_FIRST_CHAR, "map<string, string>")[first_char],
            lit("number"),
        )
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    record = _parse(_mark_strings(col(line_col)), MapType(StringType(), StringType()))[
        0
    ]
    return transform(let(map_entries(record), _deduplicate_keys), describe_field)


def _needs_reparse(fields: Column, names: Sequence[str]) -> Column:
    """Return true if any field looks like a non-string JSON value, which is rare for prose."""
    return reduce(
        operator.or_, (fields[name].rlike(_LOOKS_LIKE_JSON) for name in names)
    )


def _deduplicate_keys(members: Column) -> Column:
    def keep_last_per_key(positions: Column) -> Column:
        return F.filter(
            positions, lambda x, i: ~x["key"].eqNullSafe(get(positions, i + 1)["key"])
        )

    positions = transform(
        members, lambda x, i: struct(x["key"].alias("key"), i.alias("at"))
    )
    deduped = transform(
        let(sort_array(positions), keep_last_per_key), lambda x: members[x["at"]]
    )
    has_duplicates = size(array_distinct(members["key"])) < size(members)
    return when(has_duplicates, deduped).otherwise(members)


def _fields(line: Column, names: Sequence[str]) -> Column:
    fields = [StructField(name, StringType()) for name in (*names, _SENTINEL)]
    return let(
        _parse(line, StructType(fields))[0], lambda record: record.dropFields(_SENTINEL)
    )


def _parse(line: Column, value_type: DataType) -> Column:
    """Parse a line into a one-element array, or null unless it is exactly one ``value_type`` value.

    The line is parsed as an array element between two sentinels. They contain a digest of the
    line, so the input cannot close the array early and forge the trailing sentinel.
    """
    schema = (
        StructType().add("values", ArrayType(value_type)).add("damage", StringType())
    )

    def parse_with_sentinels(digest: Column) -> Column:
        trimmed = when(line.startswith("{") & line.endswith("}"), line).otherwise(
            strip(line)
        )
        sentinel = concat(lit(f'{{"{_SENTINEL}":"'), digest, lit('"}'))
        envelope = concat(
            lit('{"values":['), concat_ws(",", sentinel, trimmed, sentinel), lit("]}")
        )

        def is_sentinel(value: Column) -> Column:
            return (
                value == sentinel
                if isinstance(value_type, StringType)
                else value[_SENTINEL] == digest
            )

        def unwrap_if_valid(parsed: Column) -> Column:
            values = parsed["values"]
            is_intact = (
                (size(values) == 3)
                & is_sentinel(get(values, 0))
                & is_sentinel(get(values, 2))
            )
            return when(parsed["damage"].isNull() & is_intact, array(values[1]))

        return let(from_json(envelope, schema, _OPTIONS), unwrap_if_valid)

    return let(_seal(line), parse_with_sentinels)


def _seal(line: Column) -> Column:
    return md5(line)


def _mark_strings(line: Column) -> Column:
    """Prefix every JSON string, including keys, with a marker that no other type can start with."""
    return regexp_replace(line, _STRING_LITERAL, f'"{_STRING_MARKER}$1$2')
