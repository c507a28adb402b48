"""Whitespace handling, presence checks and string formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    format_string,
    lit,
    regexp_replace,
    replace,
    trim,
)

from termlens.profiles import PresenceRule

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # The lookbehind ensures each inner whitespace run is tried once, not once per character.
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def is_blank(text: Column) -> Column:
    """Return true if ``text`` is null, empty or contains only Unicode whitespace."""
    return text.isNull() | ~text.rlike(f"[^{_WHITESPACE_PATTERN}]")


def is_present(
    text: Column, rule: PresenceRule = PresenceRule.NOT_ONLY_SPACES
) -> Column:
    """Return true if ``text`` satisfies the presence ``rule``. The result is never null."""
    if rule is PresenceRule.OPTIONAL:
        return lit(True)
    not_empty = text.isNotNull() & (text.cast("string") != "")
    return (
        not_empty if rule is PresenceRule.NOT_EMPTY else not_empty & (trim(text) != "")
    )


def escape_line_breaks(text: Column) -> Column:
    r"""Escape line feeds and carriage returns as ``\n`` and ``\r`` to keep text on one line."""
    return replace(replace(text, lit("\n"), lit(r"\n")), lit("\r"), lit(r"\r"))


def format_fixed_decimals(number: Column, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` decimal places, rounding half to even."""
    return format_string(f"%.{decimals}f", bround(number, decimals))
