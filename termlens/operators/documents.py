"""Text preprocessing that converts labelled rows to tokenized documents.

Every step is a projection or a filter, so the whole pipeline runs in the scan stage and also works
on streaming DataFrames. ``prepare_documents`` applies the steps configured by a profile.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    size,
    when,
)

from termlens.functions.entities import unescape_html
from termlens.functions.expressions import sql_string_list
from termlens.functions.text import is_blank, is_present
from termlens.functions.tokens import (
    is_long_enough,
    split_at_delimiters,
    split_at_white_space,
)
from termlens.profiles import ML, REPORT, Profile

REVIEW_TEXT = ("summary", "review_text")


def filter_labelled(df: DataFrame, label_col: str, profile: Profile) -> DataFrame:
    """Drop rows without a label. Labels are never trimmed or case-folded."""
    return df.filter(is_present(col(label_col), profile.label))


def compose_text(
    df: DataFrame, text_cols: Sequence[str], profile: Profile
) -> DataFrame:
    """Concatenate the text columns with single spaces into ``text``, which is never null."""
    parts = [col(name) for name in text_cols]
    if profile.skips_blank_parts:
        parts = [when(~is_blank(part), part) for part in parts]
    else:
        parts = [coalesce(part, lit("")) for part in parts]
    return df.withColumn("text", concat_ws(" ", *parts))


def filter_nonblank(
    df: DataFrame, text_col: str = "text", profile: Profile = ML
) -> DataFrame:
    """Drop rows whose text counts as missing under the profile."""
    return df.filter(is_present(col(text_col), profile.text))


def decode_entities(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Decode HTML5 entities once. Tags and unknown entities are left unchanged."""
    return df.withColumn(text_col, unescape_html(text_col))


def lowercase_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Lowercase text using the full Unicode rules, without locale handling or normalisation."""
    return df.withColumn(text_col, lower(text_col))


def tokenize_delimited(
    df: DataFrame, text_col: str = "text", profile: Profile = REPORT
) -> DataFrame:
    """Split on the profile's delimiters into ``tokens``, keeping order and dropping short ones."""
    tokens = split_at_delimiters(
        col(text_col),
        profile.delimiters,
        profile.splits_at_any_digit,
        profile.min_token_length,
        profile.keeps_emoji,
    )
    return df.withColumn("tokens", tokens)


def tokenize_whitespace(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Split on every whitespace character into ``tokens``; punctuation stays attached."""
    return df.withColumn("tokens", split_at_white_space(col(text_col)))


def drop_short_tokens(
    df: DataFrame,
    tokens_col: str = "tokens",
    min_length: int = 2,
    keep_emoji: bool = False,
) -> DataFrame:
    """Remove tokens of fewer than ``min_length`` code points, optionally keeping emoji."""
    filtered = F.filter(
        tokens_col, lambda token: is_long_enough(token, min_length, keep_emoji)
    )
    return df.withColumn(tokens_col, filtered)


def remove_stopwords(
    df: DataFrame, tokens_col: str = "tokens", stopwords: Collection[str] | None = None
) -> DataFrame:
    """Remove stopwords from lowercase tokens. ``None`` selects Spark's default English list."""
    if stopwords is None:
        stopwords = StopWordsRemover.loadDefaultStopWords("english")
    return _filter_tokens(df, tokens_col, f"NOT {_build_token_in_predicate(stopwords)}")


def keep_words(df: DataFrame, tokens_col: str, words: Collection[str]) -> DataFrame:
    """Filter lowercase tokens, keeping only the given words."""
    return _filter_tokens(df, tokens_col, _build_token_in_predicate(words))


def tokenize(
    df: DataFrame, profile: Profile, stopwords: Collection[str] | None
) -> DataFrame:
    """Turn ``text`` into ``tokens``: decode, lowercase, split, drop short tokens and stopwords."""
    if profile.decodes_entities:
        df = decode_entities(df)
    df = lowercase_text(df)
    if profile.delimiters is not None:
        df = tokenize_delimited(df, "text", profile)
    else:
        df = tokenize_whitespace(df)
        if profile.min_token_length:
            df = drop_short_tokens(
                df, "tokens", profile.min_token_length, profile.keeps_emoji
            )
    return remove_stopwords(df, "tokens", stopwords)


def select_documents(
    df: DataFrame,
    profile: Profile,
    label_col: str | None = "category",
    text_cols: Sequence[str] = REVIEW_TEXT,
) -> DataFrame:
    """Keep the rows that are valid documents under ``profile`` and add a combined ``text`` column.

    With ``label_col=None``, unlabelled rows are kept, as required for scoring.
    """
    if label_col is not None:
        df = filter_labelled(df, label_col, profile)
    return filter_nonblank(compose_text(df, text_cols, profile), "text", profile)


def prepare_documents(
    df: DataFrame,
    profile: Profile,
    stopwords: Collection[str] | None,
    label_col: str | None = "category",
    text_cols: Sequence[str] = REVIEW_TEXT,
) -> DataFrame:
    """Select the documents and add their ``tokens``. The token array may be empty."""
    return tokenize(
        select_documents(df, profile, label_col, text_cols), profile, stopwords
    )


def format_tokens(docs: DataFrame, *keep: str) -> DataFrame:
    """Select the columns in ``keep``, the ``tokens`` joined by single spaces, and ``n_tokens``."""
    joined = array_join("tokens", " ")
    n_tokens = size("tokens")
    return docs.select(*keep, joined.alias("tokens"), n_tokens.alias("n_tokens"))


def _build_token_in_predicate(words: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate on ``token``, which Catalyst turns into one hash-set lookup."""
    in_list = sql_string_list(sorted({word.lower() for word in words}))
    return f"(token IN ({in_list}))" if in_list else "false"


def _filter_tokens(df: DataFrame, tokens_col: str, condition: str) -> DataFrame:
    return df.withColumn(
        tokens_col, expr(f"filter(`{tokens_col}`, token -> {condition})")
    )
