"""Text tokenization."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, regexp_extract_all, rtrim, split, when

from termlens.functions.expressions import let

_ASCII_WHITE_SPACE = " \t\n\v\f\r"
_NON_BMP_PATTERN = r"[\x{10000}-\x{10ffff}]"


def split_at_delimiters(
    text: Column,
    delimiters: str,
    any_digit: bool = False,
    min_length: int = 1,
    keep_emoji: bool = False,
) -> Column:
    """Split text on delimiters and return the tokens that pass ``is_long_enough``, in order.

    This regex is the hot path of most jobs, so it is tuned for Java's regex engine in two ways.
    Single Latin-1 characters are merged into one bit set, but only up to the first range or wider
    character, so the delimiters are listed individually in ascending order. A plain range is even
    faster, so runs of ASCII letters are tried first.
    """
    excluded = "".join(
        rf"\x{{{ord(character):x}}}" for character in sorted(set(delimiters))
    )
    token_char = rf"[^{excluded}\p{{Nd}}]" if any_digit else f"[^{excluded}]"
    length = max(min_length, 1)
    patterns = [f"{token_char}{{{length},}}"]
    if set(delimiters).isdisjoint(ascii_lowercase):
        patterns.insert(0, f"[a-z]{{{length},}}{token_char}*")
    if keep_emoji and length > 1:
        prefix = f"{token_char}{{0,{length - 2}}}" if length > 2 else ""
        patterns.append(f"{prefix}[{_NON_BMP_PATTERN}&&{token_char}]{token_char}*")
    return regexp_extract_all(text, lit("|".join(patterns)), 0)


def split_at_white_space(text: Column) -> Column:
    """Split on each whitespace character, keeping empty tokens except trailing ones."""
    return let(
        rtrim(text, lit(_ASCII_WHITE_SPACE)),
        lambda trimmed: when(trimmed == "", array()).otherwise(split(trimmed, r"\s")),
    )


def is_long_enough(token: Column, min_length: int, keep_emoji: bool = False) -> Column:
    """Return true if the token has at least ``min_length`` code points.

    With ``keep_emoji``, any token containing a code point above U+FFFF also passes.
    """
    long_enough = F.length(token) >= min_length
    return long_enough | token.rlike(_NON_BMP_PATTERN) if keep_emoji else long_enough
