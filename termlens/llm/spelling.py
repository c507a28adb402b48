"""Normalization and pre-tokenization of plain words using a cached per-character mapping.

These two steps dominate the cost of tokenizing a single word. When they are known to keep a run of
letters unsplit and to transform each letter independently, they only need to run once per letter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_PLAIN_WORD = r"^[ \n]?\pL+$"
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PER_CHARACTER_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}

# Hangul jamo and a few letters outside the Basic Multilingual Plane compose with their neighbours.
_COMPOSABLE_RANGES = (range(0x1100, 0x1200), range(0x10000, 0x110000))

# Safe as sentinels because byte-level output never contains control characters.
_SEPARATOR, _UNSPELLED = "\0", "\1"


def supports_char_mapping(config: dict) -> bool:
    """Return whether ``CharMapper`` exactly reproduces the steps in a ``tokenizers`` config."""
    steps = [
        *_flatten_steps(config.get("normalizer")),
        *_flatten_steps(config.get("pre_tokenizer")),
    ]
    added_tokens = (token["content"] for token in config.get("added_tokens", ()))
    return (
        bool(steps)
        and _matches_known_step(steps[-1], _BYTE_LEVEL)
        and all(_matches_known_step(step, *_PER_CHARACTER_STEPS) for step in steps[:-1])
        and not any(
            set(string.punctuation).isdisjoint(content) for content in added_tokens
        )
    )


class CharMapper(dict):
    """Lazily populated mapping from code points to their normalized, pre-tokenized form."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def spell(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of chunks that are one mappable plain word, and their model inputs."""
        is_plain = np.array(pc.match_substring_regex(chunks, _PLAIN_WORD))
        joined = _SEPARATOR.join(
            ["", *chunks.filter(is_plain).to_numpy(zero_copy_only=False)]
        )
        words = pa.array(joined.translate(self).split(_SEPARATOR)[1:], pa.string())
        is_mapped = ~np.array(pc.match_substring(words, _UNSPELLED))
        is_plain[np.flatnonzero(is_plain)] = is_mapped
        return is_plain, words.filter(is_mapped)

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        prefix = "" if character.isspace() else "a"
        pieces = self._pieces(f"{prefix}{character}a")
        if character == _SEPARATOR:
            self[code_point] = _SEPARATOR
        elif len(pieces) != 1 or any(
            code_point in block for block in _COMPOSABLE_RANGES
        ):
            self[code_point] = _UNSPELLED
        else:
            self[code_point] = pieces[0][len(prefix) : -1]
        return self[code_point]

    def _pieces(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)]


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step.get("type") == "Sequence":
        for child in step.get("normalizers") or step.get("pretokenizers") or ():
            yield from _flatten_steps(child)
    elif step:
        yield step


def _matches_known_step(step: dict, *known_steps: dict) -> bool:
    return any(settings.items() <= step.items() for settings in known_steps)
