"""Preprocessing profiles that configure row filtering and tokenization.

The three workflows preprocess text slightly differently, and the differences affect results.
Derive a variant with ``dataclasses.replace``, for example to add line breaks as delimiters.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

# Token delimiters: space, tab, digits, brackets, punctuation and symbols.
DELIMITERS = " \t0123456789()[]{}.!?,;:+=-_\"'`~#@&*%€$§\\/"


class PresenceRule(Enum):
    """The condition a string must meet to count as present."""

    OPTIONAL = auto()
    NOT_EMPTY = auto()
    NOT_ONLY_SPACES = auto()


@dataclass(frozen=True)
class VocabularyRules:
    """Size and document frequency limits for the feature vocabulary.

    Attributes:
        size: Maximum vocabulary size. The most frequent terms are kept.
        min_df: Minimum document frequency. A value below 1 is a fraction of all documents.
        max_df: Maximum document frequency, interpreted like ``min_df``. ``None`` means no limit.
        min_idf_df: Terms below this document frequency stay in the vocabulary with IDF weight 0.
    """

    size: int = 50_000
    min_df: float = 2
    max_df: float | None = 0.95
    min_idf_df: int = 0


@dataclass(frozen=True)
class Profile:
    """Preprocessing settings for labelled text.

    Attributes:
        label: Presence rule that a row's label must satisfy for the row to be kept.
        text: Presence rule that its text must satisfy.
        skips_blank_parts: Skip text columns that contain only whitespace of any kind.
        decodes_entities: Decode HTML entities before tokenizing.
        delimiters: Runs of these characters separate tokens. ``None`` splits on each individual
            ASCII whitespace character instead.
        splits_at_any_digit: Treat all Unicode decimal digits as delimiters.
        min_token_length: Shorter tokens are dropped.
        keeps_emoji: Keep short tokens containing a character that needs a UTF-16 surrogate pair.
        vocabulary: Vocabulary limits applied when fitting features.
    """

    label: PresenceRule = PresenceRule.NOT_EMPTY
    text: PresenceRule = PresenceRule.OPTIONAL
    skips_blank_parts: bool = False
    decodes_entities: bool = False
    delimiters: str | None = DELIMITERS
    splits_at_any_digit: bool = False
    min_token_length: int = 2
    keeps_emoji: bool = False
    vocabulary: VocabularyRules = VocabularyRules()


# For the term report: keep every labelled row and decode HTML entities.
REPORT = Profile(
    skips_blank_parts=True, decodes_entities=True, splits_at_any_digit=True
)

# For feature selection and classification: require text and leave HTML entities encoded.
ML = Profile(
    label=PresenceRule.NOT_ONLY_SPACES,
    text=PresenceRule.NOT_ONLY_SPACES,
    keeps_emoji=True,
)

# For general labelled text: split on whitespace only, with no document frequency limits.
BASIC = Profile(
    text=PresenceRule.NOT_EMPTY,
    delimiters=None,
    min_token_length=0,
    vocabulary=VocabularyRules(size=262_144, min_df=1, max_df=None),
)
