"""PartEnum signatures for exact set-similarity joins (Arasu, Ganti and Kaushik, 2006).

Similar sets always share a signature. Set sizes are divided into bands so that similar sets fall in
the same or adjacent bands, and each set gets signatures for its own band and the next. Within a
band, similar sets have a Hamming distance of at most ``k``. The hash domain is split into more than
``k / 2`` partitions of three parts each, and a set's elements in each pair of parts of a partition
form a signature. At least one partition contains at most one difference, so the signature that
omits that part is common to both sets.

There are more partitions than this guarantee requires, which allows prefix filtering. Each set
selects its rarest signatures until ``k`` differences cannot invalidate them all. Because all sets
use the same global ordering, the rarest signature shared by two similar sets is in both prefixes.
Signatures of empty parts and boilerplate sort last and are rarely selected.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from termlens.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    segment_sums,
    hash_to_bucket,
)

_PARTS = 3
_PARTITIONS_PER_DIFFERENCE = 0.7
_SPARE_PARTITIONS = 4


class Signatures:
    """All signatures for a batch of sets, each given as a sorted run of distinct 64-bit hashes.

    Each (set, band) pair forms a signature group, so there are two groups per set. ``keys`` stores
    the groups contiguously, each ordered by partition.
    """

    def __init__(
        self, elements: np.ndarray, offsets: np.ndarray, threshold: Fraction
    ) -> None:
        sizes = np.diff(offsets)
        upper_bounds = band_ends(sizes.max(initial=0), threshold)
        band_idx = np.searchsorted(upper_bounds, sizes)
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix64(elements))]
        )
        band_results = []
        for max_size in upper_bounds[band_idx], upper_bounds[band_idx + 1]:
            base_partitions = (
                max_differences(max_size, max_size, threshold)
                * _PARTITIONS_PER_DIFFERENCE
            )
            n_partitions = (base_partitions.astype(np.int64) + _SPARE_PARTITIONS) * (
                sizes > 0
            )
            max_match_size = np.minimum(
                max_size, sizes * threshold.denominator // threshold.numerator
            )
            keys, weights = _compute_signatures(
                elements, prefix_sums, sizes, _PARTS * n_partitions, max_size
            )
            band_results.append(
                (
                    keys,
                    weights,
                    n_partitions,
                    max_differences(sizes, max_match_size, threshold),
                )
            )
        self.n_sets = len(sizes)
        self.keys, self._weights, self._n_partitions, self._differences = (
            np.concatenate(column) for column in zip(*band_results)
        )

    def shared_prefixes(self, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix signatures to use as candidate join keys, and their per-set offsets.

        ``frequencies`` must depend only on the key, and be 1 only for keys unique to one set.
        """
        # One difference invalidates all but one of a partition's signatures; two can invalidate all.
        n_singletons = (frequencies == 1).reshape(-1, _PARTS) @ np.ones(_PARTS, np.int8)
        min_differences = (n_singletons > 0).astype(np.int8) + (n_singletons == _PARTS)
        offsets = counts_to_offsets(self._n_partitions)
        candidate_groups = np.flatnonzero(
            segment_sums(min_differences, offsets) <= self._differences
        )

        n_keys = _PARTS * self._n_partitions[candidate_groups]
        key_idx = concat_ranges(_PARTS * offsets[candidate_groups], n_keys)
        group_idx = np.repeat(candidate_groups, n_keys)
        order = np.lexsort(
            [
                self.keys[key_idx],
                -self._weights[key_idx],
                frequencies[key_idx],
                group_idx,
            ]
        )
        rank = np.argsort(order).reshape(-1, _PARTS)
        increments = (rank == rank.min(axis=1)[:, None]) | (
            rank == rank.max(axis=1)[:, None]
        )
        prefix_differences = counts_to_offsets(increments.ravel()[order])
        prefix_differences = prefix_differences[:-1] - np.repeat(
            prefix_differences[counts_to_offsets(n_keys)[:-1]], n_keys
        )
        key_idx = key_idx[order]
        is_selected = (prefix_differences <= self._differences[group_idx]) & (
            frequencies[key_idx] > 1
        )

        set_idx = group_idx[is_selected] % self.n_sets
        set_order = np.argsort(set_idx, kind="stable")
        return self.keys[key_idx[is_selected][set_order]], counts_to_offsets(
            np.bincount(set_idx, minlength=self.n_sets)
        )


def band_ends(max_size: int, threshold: Fraction) -> np.ndarray:
    """Return each size band's inclusive upper bound, through one band past that of ``max_size``."""
    upper_bounds = [0]
    while len(upper_bounds) < 2 or upper_bounds[-2] < max_size:
        upper_bounds.append(
            (upper_bounds[-1] + 1) * threshold.denominator // threshold.numerator
        )
    return np.array(upper_bounds)


def max_differences(
    size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the maximum Hamming distance at which sets of these sizes meet the Jaccard threshold."""
    ratio = (1 - threshold) / (1 + threshold)
    return (size + other_size) * ratio.numerator // ratio.denominator


def _compute_signatures(
    elements: np.ndarray,
    prefix_sums: np.ndarray,
    sizes: np.ndarray,
    n_parts: np.ndarray,
    band: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each part, return the hash and count of the elements in its partition's other parts."""
    set_idx = counts_to_segment_ids(sizes)
    part_offsets = counts_to_offsets(n_parts)
    part_idx = part_offsets[set_idx] + hash_to_bucket(elements, n_parts[set_idx])
    counts = np.bincount(part_idx, minlength=part_offsets[-1])
    hash_sums = np.diff(prefix_sums[counts_to_offsets(counts)])

    def sum_other_parts(values: np.ndarray) -> np.ndarray:
        return np.repeat(sum(values[n::_PARTS] for n in range(_PARTS)), _PARTS) - values

    salts = mix64(concat_ranges(band << 32, n_parts))
    return mix64(sum_other_parts(hash_sums) + salts), sum_other_parts(counts).astype(
        np.int32
    )
