"""A bounded, hash-indexed cache that maps short strings to binary values."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termlens.llm.arrays import mix64, hash_to_bucket, unpack_binary

_SLOTS_PER_ENTRY = 6

# Evict down to this fraction of capacity so that rebuilds are infrequent.
_RETAINED_FRACTION = 0.75


class ChunkCache:
    """An LRU cache keyed by text, limited to ``max_entries`` entries and ``max_bytes`` of keys.

    Each hash slot points to one entry, whose text is checked on lookup, so a collision only
    causes a cache miss.
    """

    def __init__(self, max_entries: int, max_bytes: int) -> None:
        self._max_entries = max_entries
        self._max_bytes = max_bytes
        self._entry_at = np.full(_SLOTS_PER_ENTRY * max_entries, -1, np.int32)
        self._texts = pa.array([], pa.string())
        self._values = pa.array([], pa.binary())
        self._last_use = np.zeros(0, np.int32)
        self._clock = 0

    def __len__(self) -> int:
        return len(self._texts)

    def look_up(
        self, texts: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the values for ``texts``, which must be distinct, using ``compute`` for misses."""
        slots = hash_to_bucket(_hash_prefix_suffix(texts), len(self._entry_at))
        entries = self._entry_at[slots]
        cached_texts = self._texts.take(pa.array(entries, mask=entries < 0))
        misses = np.flatnonzero(pc.not_equal(cached_texts, texts).fill_null(True))
        missing_texts = texts.take(misses)
        self._values = pa.concat_arrays([self._values, compute(missing_texts)])
        entries[misses] = self._entry_at[slots[misses]] = len(self) + np.arange(
            len(misses)
        )
        self._texts = pa.concat_arrays([self._texts, missing_texts])

        self._clock += 1
        self._last_use = np.pad(self._last_use, (0, len(misses)))
        self._last_use[entries] = self._clock
        values = self._values.take(entries)
        if (
            len(self) > self._max_entries
            or self._texts.buffers()[2].size > self._max_bytes
        ):
            self._evict()
        return values

    def _evict(self) -> None:
        most_recent = np.argsort(-self._last_use, kind="stable")[
            : int(_RETAINED_FRACTION * self._max_entries)
        ]
        sizes = pc.binary_length(self._texts).to_numpy()[most_recent]
        retained = most_recent[np.cumsum(sizes) <= _RETAINED_FRACTION * self._max_bytes]
        # The extra trailing element keeps empty slots (index -1) mapped to -1.
        old_to_new = np.full(len(self) + 1, -1, np.int32)
        old_to_new[retained] = np.arange(len(retained))
        for slot_batch in np.array_split(self._entry_at, 4 * _SLOTS_PER_ENTRY):
            slot_batch[:] = old_to_new[slot_batch]
        self._texts, self._values = self._texts.take(retained), self._values.take(
            retained
        )
        self._last_use = self._last_use[retained]


def _hash_prefix_suffix(texts: pa.Array) -> np.ndarray:
    """Hash each text's length together with its first and last eight bytes."""
    data, offsets = unpack_binary(texts)
    windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefix = windows[starts] << excess_bits
    suffix = windows[starts + np.maximum(lengths - 8, 0)] << excess_bits
    return mix64(mix64(prefix + lengths.astype(np.uint64)) ^ suffix)
