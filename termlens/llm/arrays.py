"""Executor-side helpers for ragged arrays (flat NumPy values plus offsets) and Arrow conversion."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Process text in slices of this size to bound memory usage and improve CPU cache locality.
SLICE_BYTES = 2**20

# The shifts and multipliers of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_MIX_LAST_SHIFT = 31


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in _MIX_STEPS:
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> _MIX_LAST_SHIFT
    return mixed


def hash_to_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``range(n_buckets)``, preserving hash order."""
    return (hashes >> 32).view(np.int64) * n_buckets >> 32


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and offsets of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return values[starts], np.append(starts, len(values))


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as one contiguous array, combining chunks if needed."""
    if isinstance(column, pa.ChunkedArray):
        return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    return column


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view of a string or binary column, along with its row offsets."""
    column = whole(column)
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    is_large = column.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with one segment of ``values`` per row."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column with one segment of ``values`` per row."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def row_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_size`` elements, or one oversized row."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> list[pa.Array]:
    """Split a text column at row boundaries into one or more slices of about ``slice_bytes``."""
    texts = whole(texts)
    return [
        texts[rows] for rows in row_slices(unpack_binary(texts)[1], slice_bytes)
    ] or [texts]


def release_memory() -> None:
    """Release unused Arrow memory, as reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
