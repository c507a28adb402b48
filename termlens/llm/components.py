"""Connected components of an edge list, computed by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from termlens.operators.partitioning import lookup_join
from termlens.storage import checkpoint

# Once the contracted graph has at most this many edges (16 MB), finish it in a single task.
MAX_TASK_LINKS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to ``root``, the smallest node in its component.

    Nodes that are their own root are omitted; ``with_root`` fills them in. Each round attaches
    every node to its smallest neighbour and contracts the resulting trees, which at least halves
    the node count every two rounds. Map-side aggregation and salted joins prevent skew from
    high-degree nodes. At least one distributed round runs regardless of graph size, and only the
    remaining edges are processed in a single task.
    """
    return _find_roots_by_contraction(_normalize_edges(edges))


def with_root(
    df: DataFrame, roots: DataFrame, node: str, output_col: str, spread_by: str
) -> DataFrame:
    """Set ``output_col`` to the root of the ``node`` column, defaulting to the node itself."""
    lookup = roots.select(col("node").alias(node), col("root").alias("_root"))
    joined = lookup_join(df, lookup, [node], [spread_by], "left")
    return joined.withColumn(output_col, coalesce("_root", node)).drop("_root")


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = merge_roots(np.arange(len(nodes)), endpoints[: len(a)], endpoints[len(a) :])
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components joined by edges ``(a, b)``, rooting each at its smallest index."""
    while True:
        a, b = root[a], root[b]
        roots_differ = a != b
        if not roots_differ.any():
            return root
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent


def _find_roots_by_contraction(edges: DataFrame) -> DataFrame:
    roots = _compress_paths(
        edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
    )
    remaining_edges = _normalize_edges(
        with_root(with_root(edges, roots, "a", "a", "b"), roots, "b", "b", "a")
    )
    n_remaining = remaining_edges.count()
    if not n_remaining:
        return roots
    if n_remaining <= MAX_TASK_LINKS:
        final_roots = checkpoint(
            remaining_edges.coalesce(1).mapInArrow(_finish, "node bigint, root bigint")
        )
    else:
        final_roots = _find_roots_by_contraction(remaining_edges)
    return checkpoint(
        final_roots.unionByName(with_root(roots, final_roots, "root", "root", "node"))
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return checkpoint(ordered.distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Resolve each node in a forest to its root by pointer jumping, halving the depth per pass."""
    parents = checkpoint(parents)
    while True:
        grandparents = checkpoint(with_root(parents, parents, "root", "higher", "node"))
        if grandparents.filter("higher != root").isEmpty():
            return parents
        parents = grandparents.select("node", col("higher").alias("root"))


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        node, root = spanning_stars(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch({"node": node, "root": root})
