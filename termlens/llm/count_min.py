"""A distributed count-min sketch, sharded because its size grows with the corpus.

Each block builds a sparse sketch of its own keys, storing only non-zero counters. The counters are
partitioned by shard; each shard sums its counters across all blocks and returns to each block the
merged values of the counters that block updated. Estimates never undercount, up to the ceiling at
which counters saturate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from termlens.llm.arrays import (
    run_length_encode,
    mix64,
    counts_to_offsets,
    pack_binary,
    row_slices,
    hash_to_bucket,
    unpack_binary,
)
from termlens.llm.blocks import build_shard_messages

SKETCH_SCHEMA = "block int, shard int, gaps binary, counts binary"
MERGED_SCHEMA = "block int, shard int, counts binary"

_KEYS_AT_ONCE = 2**16

# Cell indices are delta-encoded: a gap takes one 16-bit word, or two if the first's top bit is set.
_GAP_BITS = 15


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: each shard has ``depth`` rows of ``width`` one-byte counters."""

    shards: int
    width: int
    ceiling: int = 255
    depth: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.depth * self.width <= 2 ** (2 * _GAP_BITS):
            raise ValueError("a shard of the sketch must have from 1 to 2**30 counters")

    def sketch(self, block: pa.Table, keys: np.ndarray) -> pa.Table:
        """Build the sketch of a block's 64-bit ``keys`` as ``SKETCH_SCHEMA`` rows."""
        messages = []
        cells_per_shard = self.depth * self.width
        for _, key_cells in self._cells(np.sort(keys)):
            cells, run_offsets = run_length_encode(np.sort(key_cells))
            shards, offsets = run_length_encode(cells // cells_per_shard)
            counts = pack_binary(
                np.minimum(np.diff(run_offsets), self.ceiling).astype(np.uint8), offsets
            )
            gaps = np.diff(cells, prepend=0)
            gaps[offsets[:-1]] = cells[offsets[:-1]] % cells_per_shard
            messages.append(
                build_shard_messages(
                    block, shards, gaps=_pack_gaps(gaps, offsets), counts=counts
                )
            )
        return pa.concat_tables(messages)

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Sum one shard across all sketches and return one ``MERGED_SCHEMA`` row per sketch."""
        counts, offsets = unpack_binary(sketches["counts"])
        counters = np.zeros(
            self.depth * self.width, np.min_scalar_type(len(offsets) * self.ceiling)
        )
        cell_batches = []
        for batch in row_slices(offsets, _KEYS_AT_ONCE):
            batch_counts, batch_offsets = unpack_binary(sketches["counts"][batch])
            prefix_sums = counts_to_offsets(_unpack_gaps(sketches["gaps"][batch]))
            cells = prefix_sums[1:] - np.repeat(
                prefix_sums[batch_offsets[:-1]], np.diff(batch_offsets)
            )
            np.add.at(counters, cells, batch_counts.astype(counters.dtype))
            cell_batches.append(cells.astype(np.int32))
        merged = np.concatenate(
            [np.minimum(counters[cells], self.ceiling) for cells in cell_batches]
        )
        packed_counts = pack_binary(merged.astype(counts.dtype), offsets)
        return sketches.select(["block", "shard"]).append_column(
            "counts", packed_counts
        )

    def estimates(self, keys: np.ndarray, merged: pa.Table) -> np.ndarray:
        """Return the estimated corpus-wide count of each key in a block's sketch."""
        counts = unpack_binary(merged.sort_by("shard")["counts"])[0]
        key_order = np.argsort(keys)
        estimates = np.empty(len(keys), np.uint8)
        for key_slice, cells in self._cells(keys[key_order]):
            cell_order = np.argsort(cells)
            repeats = np.diff(run_length_encode(cells[cell_order])[1])
            counters = np.empty(len(cells), np.uint8)
            counters[cell_order], counts = (
                np.repeat(counts[: len(repeats)], repeats),
                counts[len(repeats) :],
            )
            estimates[key_order[key_slice]] = np.minimum.reduce(
                np.split(counters, self.depth)
            )
        return estimates

    def _cells(self, sorted_keys: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the key slice and its cell indices, by sketch row, for each batch of whole shards."""
        offsets = run_length_encode(hash_to_bucket(sorted_keys, self.shards))[1]
        for shards in list(row_slices(offsets, _KEYS_AT_ONCE)) or [slice(0, 0)]:
            key_slice = slice(offsets[shards.start], offsets[shards.stop])
            keys = sorted_keys[key_slice]
            first_row = hash_to_bucket(keys, self.shards) * self.depth
            cells = [
                (first_row + row) * self.width
                + hash_to_bucket(mix64(keys + row), self.width)
                for row in range(self.depth)
            ]
            yield key_slice, np.concatenate(cells)


def _pack_gaps(gaps: np.ndarray, offsets: np.ndarray) -> pa.Array:
    wide_indices = np.flatnonzero(gaps >> _GAP_BITS)
    words = gaps.astype(np.uint16)
    words[wide_indices] |= 2**_GAP_BITS
    words = np.insert(words, wide_indices + 1, gaps[wide_indices] >> _GAP_BITS)
    return pack_binary(words, offsets + np.searchsorted(wide_indices, offsets))


def _unpack_gaps(column: pa.ChunkedArray) -> np.ndarray:
    words = unpack_binary(column, np.uint16)[0]
    wide_indices = np.flatnonzero(words >> _GAP_BITS)
    gaps = (words % 2**_GAP_BITS).astype(np.int32)
    gaps[wide_indices] |= gaps[wide_indices + 1] << _GAP_BITS
    return np.delete(gaps, wide_indices + 1)
