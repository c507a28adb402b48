"""HTML5 entity decoding as a Spark expression, so that text never has to leave the JVM."""

from __future__ import annotations

import html
from functools import cache
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    decode,
    format_string,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    transform,
    unhex,
    when,
)

from termlens.functions.expressions import constant, let

_XML_NAMES = ("amp", "apos", "gt", "lt", "quot")


def _entity_sort_key(name: str) -> tuple[bool, bool]:
    base_name = name.rstrip(";")
    return base_name not in _XML_NAMES, base_name not in name2codepoint


# Spark map lookups are linear scans, so put the most common entities first.
_NAMED_ENTITIES = {name: html5[name] for name in sorted(html5, key=_entity_sort_key)}

# Legacy entities need no semicolon. Sort by length so that the longest match takes precedence.
_NAMES_WITHOUT_SEMICOLON = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)

# HTML5 decoding remaps or drops many code points below 160.
_LOW_CODE_POINT_CHARS = [html.unescape(f"&#{number};") for number in range(160)]

_NUMERIC_ENTITY_PATTERN = r"\A#(?:[0-9]+|[xX][0-9a-fA-F]+);?"
_NAMED_ENTITY_PATTERN = r"\A[A-Za-z0-9]{2,32};"
_NO_SEMICOLON_ENTITY_PATTERN = rf"\A(?:{'|'.join(_NAMES_WITHOUT_SEMICOLON)})"


@cache
def unescape_html(text_col: str) -> Column:
    """Decode named and numeric entities once, exactly as ``html.unescape`` does."""
    text = col(text_col)
    segments = transform(
        split(text, "&"),
        lambda segment, idx: when(idx == 0, segment).otherwise(
            _decode_leading_entity(segment)
        ),
    )
    return when(text.contains("&"), array_join(segments, "")).otherwise(text)


def _decode_leading_entity(segment: Column) -> Column:
    """Decode the entity that starts the segment after an ``&``, or restore the ``&`` if none."""

    def match_prefix(pattern: str) -> Column:
        return get(regexp_extract_all(segment, lit(pattern), 0), 0)

    def strip_prefix(prefix: Column) -> Column:
        return substr(segment, length(prefix) + 1)

    entity_map = constant(_NAMED_ENTITIES, "map<string, string>")
    named_candidates = transform(
        array(
            match_prefix(_NAMED_ENTITY_PATTERN),
            match_prefix(_NO_SEMICOLON_ENTITY_PATTERN),
        ),
        lambda name: concat(entity_map[name], strip_prefix(name)),
    )
    return coalesce(
        let(
            match_prefix(_NUMERIC_ENTITY_PATTERN),
            lambda entity: concat(_decode_numeric_entity(entity), strip_prefix(entity)),
        ),
        get(array_compact(named_candidates), 0),
        concat(lit("&"), segment),
    )


def _decode_numeric_entity(entity: Column) -> Column:
    digits = regexp_extract(entity, r"\A#[xX]?0*([^;]+)", 1)
    decimal = when(entity.rlike("[xX]"), conv(digits, 16, 10)).otherwise(digits)
    return let(when(length(digits) <= 7, decimal.cast("int")), _decode_code_point)


def _decode_code_point(number: Column) -> Column:
    """Convert a code point to a string. A null input means the number had too many digits."""
    is_invalid = number.isNull() | (number > 0x10FFFF) | number.between(0xD800, 0xDFFF)
    is_noncharacter = number.between(0xFDD0, 0xFDEF) | (number % 0x10000 >= 0xFFFE)
    return (
        when(is_invalid, "\N{REPLACEMENT CHARACTER}")
        .when(is_noncharacter, "")
        .when(
            number < len(_LOW_CODE_POINT_CHARS),
            constant(_LOW_CODE_POINT_CHARS, "array<string>")[number],
        )
        .otherwise(decode(unhex(format_string("0000feff%08x", number)), "UTF-32"))
    )
