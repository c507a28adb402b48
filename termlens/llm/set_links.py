"""Exact Jaccard similarity edges between sets that share a signature, without listing all pairs.

Sets are grouped into size-bounded home buckets by the smallest id they share a signature with.
Each set is compared with the members of its home bucket and with the sets that probe that bucket:

1. For each signature, the set with the smallest id probes the home buckets of the other sets.
   Together with the within-bucket comparisons, this connects a near-duplicate group of any size in
   linear time.
2. If a signature still spans multiple components, its sets outside the largest component probe the
   home buckets of all its sets. This ensures that no edge between two components is missed.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from termlens.llm.arrays import (
    run_length_encode,
    counts_to_segment_ids,
    segment_sums,
    unpack_binary,
)
from termlens.llm.components import connected_components, with_root
from termlens.operators.partitioning import lookup_join, salted_join
from termlens.storage import checkpoint

# A set's weight is its size plus a constant. Each task gets one home bucket and at most the same
# weight in probes.
HOME_WEIGHT = 2**19
_SET_WEIGHT = 256


def similar_sets(sets: DataFrame, threshold: Fraction, all_links: bool) -> DataFrame:
    """Return ``(a, b, jaccard)`` edges for sets with ``id``, ``elements`` and ``signatures``.

    ``elements`` is a binary value of sorted 64-bit hashes. Unless ``all_links`` is set, an edge is
    skipped if its endpoints are already connected. The result may contain duplicate edges.
    """
    home_buckets = _assign_home_buckets(sets)
    initial_probes = home_buckets.select(
        explode("leads").alias("id"), col("home").alias("host")
    ).distinct()
    assignments = home_buckets.select(
        "id", "weight", "home", col("id").alias("component")
    )
    edges = checkpoint(
        _compare_candidates(
            sets, assignments, initial_probes, threshold, all_links, at_home=True
        )
    )
    if not all_links:
        assignments = checkpoint(
            with_root(assignments, connected_components(edges), "id", "component", "id")
        )
    remaining_probes = _plan_remaining_probes(sets, assignments)
    if remaining_probes is None:
        return edges
    return edges.union(
        _compare_candidates(
            sets, assignments, remaining_probes, threshold, all_links, at_home=False
        )
    )


def _assign_home_buckets(sets: DataFrame) -> DataFrame:
    """Assign a ``home`` bucket and ``weight`` to every set that shares a signature.

    ``leads`` lists the smallest id for each of the set's shared signatures.
    """
    weight = (octet_length("elements") / 8 + _SET_WEIGHT).cast("int").alias("weight")
    postings = _explode_signatures(sets.select("id", weight, "signatures"))
    signature_stats = postings.groupBy("signature").agg(
        F.min("id").alias("lead"), count("*")
    )
    signature_stats = checkpoint(
        signature_stats.toDF("signature", "lead", "count").filter("count > 1")
    )
    members = checkpoint(
        salted_join(
            postings,
            signature_stats.drop("count"),
            ["signature"],
            ["id"],
            key_sizes=signature_stats,
        )
        .groupBy("id", "lead")
        .agg(F.max("weight").alias("weight"))
        .groupBy("id")
        .agg(F.max("weight").alias("weight"), collect_list("lead").alias("leads"))
        .withColumn("pivot", array_min("leads"))
    )
    oversized_groups = checkpoint(
        _count_required_splits(members, "pivot").filter("parts > 1")
    )
    members = lookup_join(members, oversized_groups, ["pivot"], ["id"], "left")
    home_bucket = xxhash64("pivot", _part("pivot")).alias("home")
    return checkpoint(members.select("id", "weight", "leads", home_bucket))


def _plan_remaining_probes(sets: DataFrame, assignments: DataFrame) -> DataFrame | None:
    """Return the set ``id`` and target bucket (``host``) of each probe still needed, or None."""
    component_sizes = checkpoint(
        assignments.groupBy("component").agg(count("*").alias("size"))
    )
    with_sizes = checkpoint(
        lookup_join(assignments.drop("weight"), component_sizes, ["component"], ["id"])
    )
    postings = _explode_signatures(
        lookup_join(sets.select("id", "signatures"), with_sizes, ["id"], ["id"])
    )
    unresolved = (
        postings.groupBy("signature")
        .agg(
            expr("min(component) < max(component) AND min(home) < max(home)").alias(
                "mixed"
            )
        )
        .filter("mixed")
    )
    if (unresolved := checkpoint(unresolved.select("signature"))).isEmpty():
        return None
    postings = checkpoint(lookup_join(postings, unresolved, ["signature"], ["id"]))
    largest = F.max(struct("size", "component"))["component"].alias("largest")
    largest = checkpoint(postings.groupBy("signature").agg(largest))
    probe_sets = lookup_join(postings, largest, ["signature"], ["id"]).filter(
        "component != largest"
    )
    target_buckets = postings.select("signature", col("home").alias("host")).distinct()
    bucket_pairs = (
        probe_sets.select("signature", "home")
        .distinct()
        .join(target_buckets, "signature")
    )
    bucket_pairs = bucket_pairs.filter("home != host").select("home", "host").distinct()
    return (
        probe_sets.select("id", "home")
        .distinct()
        .join(bucket_pairs, "home")
        .select("id", "host")
    )


def _compare_candidates(
    sets: DataFrame,
    assignments: DataFrame,
    probes: DataFrame,
    threshold: Fraction,
    all_links: bool,
    at_home: bool,
) -> DataFrame:
    """Compare probes with their target bucket's members, and members pairwise if ``at_home``.

    A bucket with many probes is salted into multiple splits, each processed as a separate task.
    """
    probe_sets = probes.join(assignments, "id").filter("home != host")
    probe_sets = checkpoint(probe_sets.withColumn("home", col("host")).drop("host"))
    split_counts = checkpoint(_count_required_splits(probe_sets, "home"))
    probe_sets = lookup_join(probe_sets, split_counts, ["home"], ["id"])
    members = lookup_join(
        assignments, split_counts, ["home"], ["id"], "left" if at_home else "inner"
    )
    all_salts = explode(sequence(lit(0), coalesce("parts", lit(1)) - 1))
    salted_sides = [
        side.select(
            "id",
            "component",
            "home",
            salt.alias("part"),
            lit(is_probe).alias("visitor"),
        )
        for side, salt, is_probe in (
            (members, all_salts, False),
            (probe_sets, _part("home"), True),
        )
    ]

    def compare_group(group: pa.Table) -> pa.Table:
        compare_members = at_home and group["part"][0].as_py() == 0
        return _find_edges_in_group(group, threshold, all_links, compare_members)

    candidates = sets.select("id", "elements").join(
        salted_sides[0].union(salted_sides[1]).hint("shuffle_hash"), "id"
    )
    return candidates.groupBy("home", "part").applyInArrow(
        compare_group, "a long, b long, jaccard double"
    )


def _explode_signatures(sets: DataFrame) -> DataFrame:
    return sets.withColumn("signature", explode("signatures")).drop("signatures")


def _count_required_splits(members: DataFrame, key: str) -> DataFrame:
    return members.groupBy(key).agg(ceil(F.sum("weight") / HOME_WEIGHT).alias("parts"))


def _part(key: str) -> Column:
    return pmod(xxhash64(key, "id"), coalesce("parts", lit(1)))


def _find_edges_in_group(
    group: pa.Table, threshold: Fraction, all_links: bool, compare_members: bool
) -> pa.Table:
    group = group.sort_by("visitor")
    ids = group["id"].to_numpy()
    component = group["component"].to_numpy().copy()
    elements, offsets = unpack_binary(group["elements"], np.uint64)
    sizes = np.diff(offsets)
    bitsets = _shared_element_bitsets(elements, sizes)
    n_members = len(ids) - np.count_nonzero(group["visitor"])

    edges = [(ids[:0], ids[:0], np.zeros(0))]
    for row in range(1 if compare_members else n_members, len(ids)):
        candidates = np.flatnonzero(component[: min(row, n_members)] != component[row])
        intersection = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[candidates] + sizes[row] - intersection
        matches = np.flatnonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        if len(matches) and not all_links:
            matched_components, first_indices = np.unique(
                component[candidates[matches]], return_index=True
            )
            component[np.isin(component, matched_components)] = component[row]
            matches = matches[first_indices]
        jaccard = intersection[matches] / union[matches]
        edges.append(
            (np.full(len(matches), ids[row]), ids[candidates[matches]], jaccard)
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*edges)], ["a", "b", "jaccard"]
    )


def _shared_element_bitsets(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset over the elements that occur in at least two sets."""
    _, inverse, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[inverse]
    bit_index = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    bitsets = np.zeros((len(sizes), bit_index.max(initial=0) // 64 + 1), np.uint64)
    word_index, offsets = run_length_encode(
        counts_to_segment_ids(sizes)[is_shared] * bitsets.shape[1] + bit_index // 64
    )
    bitsets.flat[word_index] = segment_sums(
        np.uint64(1) << (bit_index % 64).astype(np.uint64), offsets, np.uint64
    )
    return bitsets
