"""Exact near-duplicate detection for embeddings, prefiltered by tiled int8 dot products.

Each label's distinct vectors are hash-partitioned into blocks, and each pair of blocks forms a
tile. The first pass shuffles only int8 codes. For unit vectors with quantisation error norms ``e``
and ``e'``, the dot product is off by at most ``e + e' + e * e'``, which safely prunes nearly all
pairs. The second pass fetches the full vectors of the candidate rows and recomputes the undecided
pairs in double precision. Tiles return edge counts and a spanning forest, never the full pair list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    sequence,
    size,
    unhex,
    when,
    xxhash64,
)

from termlens.llm.arrays import pack_binary, segment_sums, unpack_binary, whole
from termlens.llm.components import connected_components, merge_roots, with_root
from termlens.llm.frames import named
from termlens.operators.partitioning import lookup_join
from termlens.storage import checkpoint

_QUANTIZATION_LEVELS = 127
_STRIP_ROWS = 256
_RECOMPUTED_VALUES = 2**20

# Margin for floating-point rounding when computing the error bounds themselves.
_ROUNDING_ERROR = 1e-9

_TILE_KEY_COLS = ("label", "dimension", "low", "high")


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.98,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of the same label and dimension with cosine similarity >= ``threshold``.

    Returns, per row, ``vec_id``, ``n_links`` (edges to other rows), ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether the two ids are equal). No edge is missed,
    so cost is quadratic in a label's distinct vectors, but no task gets more than two blocks.

    A row has no edges if its id, label or vector is null, or if the vector is empty, zero or
    contains a null or non-finite value. Duplicate rows are linked, and rows with the same id
    share a component. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    rows = vectors.select(
        named(id_col).cast("bigint").alias("id"),
        named(label_col).alias("label"),
        named(vector_col).alias("vector"),
    )
    is_valid = expr(
        "id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )
    hex_hashes = (F.hex(xxhash64(lit(seed), "label", "vector")) for seed in (1, 2))
    key = unhex(concat(*(lpad(hex_hash, 16, "0") for hex_hash in hex_hashes)))
    distinct_vectors = (
        rows.filter(is_valid)
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    distinct_vectors = checkpoint(
        distinct_vectors.withColumns({"key": key, "dimension": size("vector")})
    )
    tile_edges = checkpoint(
        _find_edges_by_tile(distinct_vectors, threshold, block_rows)
    )

    duplicate_counts = distinct_vectors.filter("copies > 1").select(
        "key", "id", F.col("copies") - 1
    )
    edge_counts = checkpoint(
        tile_edges.select("key", "id", "n_links")
        .union(duplicate_counts)
        .groupBy("key")
        .agg(F.min("id").alias("original"), F.sum("n_links").alias("n_links"))
    )
    keyed = rows.select("id", when(is_valid, key).alias("key"))
    with_counts = checkpoint(
        lookup_join(keyed, edge_counts, ["key"], ["id"], "left").drop("key")
    )
    edges = (
        tile_edges.select("id", "root")
        .union(with_counts.select("id", "original"))
        .toDF("a", "b")
    )
    return with_root(
        with_counts, connected_components(edges), "id", "root", "id"
    ).select(
        F.col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        F.col("root").alias("component_id"),
        F.col("id").eqNullSafe(F.col("root")).alias("kept"),
    )


def quantise(vectors: pa.Array) -> pa.Array:
    """Normalise and quantise each vector to int8 ``codes``, a scale ``step`` and an ``error`` norm."""
    values, offsets = _scaled_values(vectors)
    lengths = np.diff(offsets)
    unit = values / np.repeat(np.sqrt(segment_sums(values**2, offsets)), lengths)
    step = np.maximum.reduceat(np.abs(unit), offsets[:-1]) / _QUANTIZATION_LEVELS
    codes = np.rint(unit / np.repeat(step, lengths))
    error = np.sqrt(
        segment_sums((unit - codes * np.repeat(step, lengths)) ** 2, offsets)
    )
    columns = [
        pack_binary(codes.astype(np.int8), offsets),
        step,
        error + _ROUNDING_ERROR,
    ]
    return pa.StructArray.from_arrays(columns, ["codes", "step", "error"])


def _find_edges_by_tile(
    distinct_vectors: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``key``, ``id``, ``n_links`` and a ``root`` id for each linked vector in each tile."""
    n_blocks = ceil(count("*") / block_rows).alias("n_blocks")
    block_counts = checkpoint(
        distinct_vectors.groupBy("label", "dimension").agg(n_blocks)
    )
    blocked = lookup_join(
        distinct_vectors, block_counts, ["label", "dimension"], ["id"]
    )
    blocked = blocked.withColumn("block", pmod(xxhash64("key"), "n_blocks"))
    quantised = arrow_udf(quantise, "codes binary, step double, error double")("vector")
    candidates = (
        blocked.withColumn("coded", quantised)
        .withColumn("other", explode(sequence(lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_TILE_KEY_COLS, "block", "key", "coded")
        .groupBy(*_TILE_KEY_COLS)
        .applyInArrow(
            lambda tile: _filter_candidates(tile, threshold),
            "key binary, low long, high long",
        )
    )
    return (
        candidates.join(blocked, "key")
        .groupBy(*_TILE_KEY_COLS)
        .applyInArrow(
            lambda tile: _verify_candidates(tile, threshold),
            "key binary, id long, n_links long, root long",
        )
    )


def _filter_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the rows that may have an edge within the tile."""
    tile = tile.sort_by("block")
    is_candidate = np.zeros(len(tile), bool)
    for left, right, _ in _iter_candidate_pairs(tile, whole(tile["coded"]), threshold):
        is_candidate[left] = is_candidate[right] = True
    return tile.select(["key", "low", "high"]).filter(is_candidate)


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("block")
    vectors = _scaled_values(whole(tile["vector"]))[0].reshape(len(tile), -1)
    norms = np.linalg.norm(vectors, axis=1)
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for left, right, is_match in _iter_candidate_pairs(
        tile, quantise(whole(tile["vector"])), threshold
    ):
        undecided = np.flatnonzero(~is_match)
        n_batches = 1 + len(undecided) * vectors.shape[1] // _RECOMPUTED_VALUES
        for pairs in np.array_split(undecided, n_batches):
            a, b = left[pairs], right[pairs]
            cosine = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (
                norms[a] * norms[b]
            )
            is_match[pairs] = cosine >= threshold
        a, b = left[is_match], right[is_match]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        root = merge_roots(root, a, b)
    columns = [tile["key"], tile["id"], n_links, tile["id"].take(root)]
    return pa.table(columns, ["key", "id", "n_links", "root"]).filter(n_links > 0)


def _iter_candidate_pairs(
    tile: pa.Table, quantised: pa.StructArray, threshold: float
) -> Iterator[tuple]:
    """Yield batches of row pairs that may meet ``threshold``, flagging those guaranteed to."""
    codes = unpack_binary(quantised.field("codes"), np.int8)[0].reshape(len(tile), -1)
    # Dot products of codes are integers, which float32 represents exactly up to 2**24.
    codes = codes.astype(
        np.float32 if codes.shape[1] * _QUANTIZATION_LEVELS**2 <= 2**24 else np.float64
    )
    step = quantised.field("step").to_numpy()
    error = quantised.field("error").to_numpy()
    n_low = pc.sum(pc.equal(tile["block"], tile["low"])).as_py()
    is_diagonal = tile["low"][0] == tile["high"][0]
    for start in range(0, n_low, _STRIP_ROWS):
        rows = slice(start, min(start + _STRIP_ROWS, n_low))
        cols = slice(start if is_diagonal else n_low, len(tile))
        estimate = codes[rows] @ codes[cols].T * step[cols]
        estimate *= step[rows, None]
        error_bound = np.outer(1 + error[rows], 1 + error[cols]) - 1
        row, col = np.nonzero(estimate + error_bound >= threshold)
        in_upper_triangle = row + start < col + cols.start
        row = row[in_upper_triangle]
        col = col[in_upper_triangle]
        is_definite_match = estimate[row, col] - error_bound[row, col] >= threshold
        yield row + start, col + cols.start, is_definite_match


def _scaled_values(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat doubles and offsets, scaling each vector exactly so squares cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    return np.ldexp(values, -np.repeat(exponents, np.diff(offsets))), offsets
