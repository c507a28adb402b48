"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termlens.llm.arrays import mix64, counts_to_offsets, concat_ranges, unpack_binary

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\p{L}\p{N}\p{M}]"


class Words(NamedTuple):
    """Word spans for a batch of texts. ``data`` holds each text's bytes plus one trailing space."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunk(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunk = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(mix64(chunk) + remaining_bytes.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunk(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        if len(long_indices):
            n_extra_chunks = (lengths[long_indices] - 1) // 8
            word_indices = np.repeat(long_indices, n_extra_chunks)
            chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
            chunk_hashes = hash_chunk(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
            hashes[long_indices] += np.add.reduceat(
                chunk_hashes, counts_to_offsets(n_extra_chunks)[:-1]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def spaced_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalisation."""
    data, text_offsets = _to_space_terminated_bytes(texts)
    return _words_from_mask(
        data, text_offsets, (data != ord(" ")) & ~in_byte_range(data, "\t", "\r")
    )


def split_lowercase_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words made of letters, marks and digits of any script."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " "
    )
    data, text_offsets = _to_space_terminated_bytes(normalized)
    word_mask = (
        in_byte_range(data, "a", "z") | in_byte_range(data, "0", "9") | (data >= 0x80)
    )
    return _words_from_mask(data, text_offsets, word_mask)


def in_byte_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between ``first`` and ``last``, inclusive."""
    return (data >= ord(first)) & (data <= ord(last))


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] + (seed << 32 | current_width)) + hashes[step:]
        current_width += step
    return mix64(hashes + seed)


def _to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return unpack_binary(pc.binary_join_element_wise(texts, empty, space))


def _words_from_mask(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
