"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each
step emits the current symbol, and a hash of the step and symbol decides whether to advance.
Two walks misaligned by an edit drift until they resynchronize, so a small edit distance gives a
small Hamming distance. Each LSH key hashes a few sampled positions of the embedding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from termlens.llm.arrays import mix64, hash_to_bucket

KEYS_PER_WALK = 8

_POSITIONS_PER_KEY = 3
_STEPS_PER_SYMBOL = 2
_WALKS_PER_TRIAL = 2
_TRIAL_COPIES = 1000
_TRIAL_SYMBOLS_PER_EDIT = 20


def embed(sequences: np.ndarray, walk_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Embed rows of 64-bit symbols, yielding at each step the symbol emitted per walk and row.

    A walk advances with probability 1/2 at each step and emits 0 past the end of the sequence.
    """
    n_rows, length = sequences.shape
    symbols = np.pad(sequences, ((0, 0), (0, 1))).ravel()
    positions = np.tile(np.arange(n_rows) * (length + 1), (len(walk_ids), 1))
    end_positions = positions[0] + length
    steps = np.arange(_STEPS_PER_SYMBOL * length)
    for multipliers in mix64((walk_ids + 1 << 32) + steps[:, None]) | 1:
        yield (emitted := symbols[positions])
        positions += (emitted * multipliers[:, None] >> 63).view(np.int64)
        np.minimum(positions, end_positions, out=positions)


def lsh_keys(sequences: np.ndarray, walk_ids: np.ndarray) -> np.ndarray:
    """Compute ``KEYS_PER_WALK`` LSH keys per walk for each row."""
    samples_per_walk = KEYS_PER_WALK * _POSITIONS_PER_KEY
    seeds = mix64(
        1 + samples_per_walk * walk_ids[:, None] + np.arange(samples_per_walk)
    ).ravel()
    samples_by_step = defaultdict(list)
    for sample_idx, step in enumerate(
        hash_to_bucket(seeds, _STEPS_PER_SYMBOL * sequences.shape[1]).tolist()
    ):
        samples_by_step[step].append(sample_idx)
    sampled = np.empty((len(seeds), len(sequences)), np.uint64)
    for step, emitted in enumerate(embed(sequences, walk_ids)):
        for sample_idx in samples_by_step.get(step, ()):
            sampled[sample_idx] = emitted[sample_idx // samples_per_walk]
    hashes = mix64(sampled + seeds[:, None])
    return sum(
        hashes[offset::_POSITIONS_PER_KEY] for offset in range(_POSITIONS_PER_KEY)
    ).T


def walks_for_recall(sequences: np.ndarray, n_edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` at ``n_edits`` random edits.

    Walks are added until the false negative rate in a seeded simulation is at most half of
    ``1 - recall``. For long sequences, all edits fall in a prefix, which is the harder case.
    """
    rng = np.random.default_rng(0)
    n_copies = max(_TRIAL_COPIES, round(10 / (1 - recall)))
    prefix_length = _TRIAL_SYMBOLS_PER_EDIT * (n_edits + 1)
    originals = sequences[rng.integers(len(sequences), size=n_copies), :prefix_length]
    copies = _apply_random_edits(originals, n_edits, rng)
    n_walks = 0
    while len(copies) > n_copies * (1 - recall) / 2:
        walk_ids = np.arange(n_walks, n_walks := n_walks + _WALKS_PER_TRIAL)
        missed = (lsh_keys(originals, walk_ids) != lsh_keys(copies, walk_ids)).all(
            axis=1
        )
        originals = originals[missed]
        copies = copies[missed]
    return n_walks


def best_alignment(
    pattern: np.ndarray, text: np.ndarray, band: range
) -> tuple[int, int, int]:
    """Return the exact edit distance, start and end of the best match for ``pattern`` in ``text``.

    Alignments are restricted to ``band``, the allowed offsets from a symbol's position in the
    pattern to its position in the text. Runs in ``O(len(pattern) * len(band))`` time.
    """
    positions = np.arange(band.start, band.stop + len(pattern))
    window = text.take(positions, mode="clip") * (
        (positions >= 0) & (positions < len(text))
    )
    # Each DP cell packs ``cost * width`` plus the band index at which its alignment starts.
    width = len(band)
    row = np.arange(width)
    insertion_costs = width * np.arange(width)
    for i, symbol in enumerate(pattern):
        deletion_costs = row[1:] + width
        row += width * (window[i : i + width] != symbol)
        np.minimum(row[:-1], deletion_costs, out=row[:-1])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    distance, start_idx = divmod(int(row.min()), width)
    return (
        distance,
        max(0, band[start_idx]),
        min(len(text), band[row.argmin()] + len(pattern)),
    )


def _apply_random_edits(
    sequences: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return randomly edited copies, truncated or randomly padded to the original length."""
    n_rows, length = sequences.shape

    def random_symbols(n_columns: int) -> np.ndarray:
        return rng.integers(2**64, size=(n_rows, n_columns), dtype=np.uint64)

    texts = np.hstack([sequences, random_symbols(n_edits + 1)])
    columns = np.arange(length + n_edits)
    for _ in range(n_edits):
        position = rng.integers(length, size=(n_rows, 1))
        # -1 is an insertion, 0 a substitution and 1 a deletion.
        shift = rng.integers(-1, 2, size=(n_rows, 1))
        shifted = np.take_along_axis(
            texts, columns + shift * (columns >= position), axis=1
        )
        texts[:, :-1] = np.where(
            (columns == position) & (shift < 1), random_symbols(1), shifted
        )
    return texts[:, :length]
