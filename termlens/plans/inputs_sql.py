"""DuckDB reference SQL for the shared parsing, tokenization and dataset splitting steps.

The ``*_sql`` modules are reference implementations written for clarity rather than scale. They
document the queries and verify them independently. Each table is a view of the same name.
"""

from __future__ import annotations

import html
from html.entities import html5

# Regex character classes: whitespace, token delimiters and the context for the final sigma rule.
_WHITESPACE = r"[\pZ\t-\r\x{85}]"
_PUNCTUATION = r"""()\[\]{}.!?,;:+=\-_"''`~#@&*%€$§\\/"""
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·‘’"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_HTML_ENTITY_MAP = (
    "MAP {"
    + ", ".join(
        f"{_quote_literal(name)}: {_quote_literal(html5[name])}" for name in html5
    )
    + "}"
)
_LEGACY_ENTITY_PATTERN = "|".join(
    sorted((name for name in html5 if name[-1] != ";"), key=len, reverse=True)
)
_LOW_NUMERIC_ENTITY_CHARS = ", ".join(
    _quote_literal(html.unescape(f"&#{code_point};")) for code_point in range(160)
)


def strip_sql(text: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def given(text: str) -> str:
    """Build a SQL predicate that is false for null, empty or space-only text."""
    return f"coalesce(trim({text}, ' ') <> '', false)"


def lowercase_sql(text: str) -> str:
    """Build SQL for full Unicode lowercasing.

    DuckDB's ``lower`` does not handle the dotted capital I or the final sigma.
    """
    word_end = f"[{_CASE_IGNORABLE}]*(?:[^{_CASED}{_CASE_IGNORABLE}]|$)"
    final_sigma = f"([{_CASED}][{_CASE_IGNORABLE}]*)Σ({word_end})"
    prepared = rf"regexp_replace({text}, '{final_sigma}', '\1ς\2', 'g')"
    return f"lower(replace({prepared}, 'İ', 'i' || chr(775)))"


def decode_entities_sql(text: str) -> str:
    """Build SQL that decodes HTML5 entities in a single pass."""
    digits = "regexp_extract(piece, '^&#([0-9]+|[xX][0-9a-fA-F]+)', 1)"
    code_point = f"coalesce(TRY_CAST('0' || {digits} AS INTEGER), 1114112)"
    entity_name = "regexp_extract(piece, '^&([A-Za-z0-9]+;)', 1)"
    legacy_name = f"regexp_extract(piece, '^&({_LEGACY_ENTITY_PATTERN})', 1)"
    return f"""array_to_string(list_transform(regexp_extract_all({text}, '&[^&]*|[^&]+'),
        lambda piece: CASE
            WHEN NOT starts_with(piece, '&') THEN piece
            WHEN {digits} <> '' THEN CASE
                WHEN {code_point} > 1114111 OR {code_point} BETWEEN 55296 AND 57343 THEN chr(65533)
                WHEN {code_point} BETWEEN 64976 AND 65007 OR {code_point} % 65536 >= 65534 THEN ''
                WHEN {code_point} < 160 THEN [{_LOW_NUMERIC_ENTITY_CHARS}][{code_point} + 1]
                ELSE chr({code_point})
            END || regexp_replace(piece, '^&#([0-9]+|[xX][0-9a-fA-F]+);?', '')
            ELSE coalesce(list_any_value(list_transform([{entity_name}, {legacy_name}],
                lambda name: {_HTML_ENTITY_MAP}[name] || piece[length(name) + 2:])), piece)
        END), '')"""


def utc_date(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_week(timestamp: str) -> str:
    """Build SQL for the start date (Monday) of a timestamp's UTC week."""
    return f"date_trunc('week', {utc_date(timestamp)})::DATE"


STOPWORDS = f"""
    SELECT DISTINCT {lowercase_sql(strip_sql("line"))} AS word FROM stopword_lines WHERE word <> ''
"""

ML_TEXT = "coalesce(summary, '') || ' ' || coalesce(review_text, '')"

MESSAGES = "(SELECT DISTINCT * FROM review_feed)"

REVIEW_HASH_FRACTION = "('0x' || md5('42:' || review_id)[:8])::BIGINT / 4294967296"

SPLIT_NAME = f"""CASE WHEN {REVIEW_HASH_FRACTION} < 0.7 THEN 'train'
    WHEN {REVIEW_HASH_FRACTION} < 0.85 THEN 'validation' ELSE 'test' END"""

VALID_PREDICTIONS = f"SELECT DISTINCT * FROM prediction_log WHERE {given('label')} AND {given('prediction')}"


def report_text(text_cols: tuple[str, ...] = ("summary", "review_text")) -> str:
    """Build SQL that concatenates the non-blank text columns, separated by spaces."""
    non_blank = ", ".join(
        f"CASE WHEN {strip_sql(col)} <> '' THEN {col} END" for col in text_cols
    )
    return f"concat_ws(' ', {non_blank})"


def format_tokens_sql(
    docs: str, passthrough_cols: str, tokens_col: str = "tokens"
) -> str:
    """Build SQL that returns ``tokens_col`` as a space-separated string with its token count."""
    return f"""
        SELECT {passthrough_cols}, array_to_string(docs.{tokens_col}, ' ') AS tokens,
            len(docs.{tokens_col})::INTEGER AS n_tokens
        FROM ({docs}) AS docs
    """


def _without_stopwords(docs: str) -> str:
    return f"""
        SELECT * EXCLUDE (stop), list_filter(words, lambda t: NOT list_contains(stop, t)) AS tokens
        FROM ({docs}), (SELECT coalesce(list(word), []) AS stop FROM ({STOPWORDS}))
    """


def report_documents(
    source: str = "reviews",
    label: str = "category",
    text_cols: tuple[str, ...] = ("summary", "review_text"),
) -> str:
    """Build SQL that tokenizes labelled rows for the term report.

    Adds ``pieces`` (raw tokens), ``words`` (after the minimum length filter) and ``tokens``
    (after stopword removal).
    """
    normalized_text = lowercase_sql(decode_entities_sql(report_text(text_cols)))
    return _without_stopwords(rf"""
        SELECT *, list_filter(pieces, lambda t: length(t) >= 2) AS words
        FROM (
            SELECT *, regexp_extract_all({normalized_text}, '[^ \t\p{{Nd}}{_PUNCTUATION}]+') AS pieces
            FROM {source} WHERE {label}::VARCHAR <> ''
        )
    """)


def ml_documents(source: str = "reviews", labelled: bool = True) -> str:
    """Build SQL that adds ``tokens`` to rows with text, requiring a category if ``labelled``."""
    return _without_stopwords(rf"""
        SELECT *, list_filter(
            regexp_extract_all({lowercase_sql(ML_TEXT)}, '[^ \t0-9{_PUNCTUATION}]+'),
            lambda t: length(t) >= 2 OR unicode(t) > 65535
        ) AS words
        FROM {source} WHERE {given(ML_TEXT)} AND {given("category") if labelled else "true"}
    """)
