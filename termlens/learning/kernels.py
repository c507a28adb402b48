"""Sparse linear algebra kernels that run on Arrow batches inside Spark tasks.

Spark SQL has no sparse vector-matrix product, so these functions implement it with NumPy.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "run int, block binary"
COSINE_SCHEMA = "first string, second string, n_shared int, cosine double"
PAIR_COUNT_SCHEMA = "low bigint, high bigint, n_both bigint"

# Sized so that multiplying a tile by a few dozen weight vectors fits in the CPU cache.
_CELLS_PER_TILE = 4_096
_MAX_PAIRS_PER_BATCH = 2**21

Batches = Iterator[pa.RecordBatch]

# Row indices of a sparse matrix, plus their column indices and zero-padded values as 2D arrays.
Tile = tuple[np.ndarray, np.ndarray, np.ndarray]


class Block(NamedTuple):
    """A few thousand labelled vectors, tiled both by document and by feature."""

    labels: np.ndarray
    by_document: list[Tile]
    by_feature: list[Tile]


def pack_blocks(batches: Batches) -> Batches:
    """Pack rows of ``run``, ``label_idx``, ``indices`` and ``values`` into serialized blocks."""
    for batch in batches:
        for run in pc.unique(batch["run"]):
            run_batch = batch.filter(pc.equal(batch["run"], run))
            docs, features, values = _to_coo(run_batch["indices"], run_batch["values"])
            labels = run_batch["label_idx"].to_numpy()
            block = (
                labels,
                _build_tiles(docs, features, values),
                _build_tiles(features, docs, values),
            )
            yield pa.record_batch(
                [pa.array([run]), [pickle.dumps(block)]], names=["run", "block"]
            )


def sum_over_blocks(
    accumulate: Callable, requests: Sequence[tuple], n_parts: int, batches: Batches
) -> Batches:
    """Aggregate a task's blocks into one partial sum per ``(run, shape, args)`` request.

    The partial sums are flattened, concatenated and split into ``n_parts`` rows.
    """
    totals = [np.zeros(shape) for _, shape, _ in requests]
    for batch in batches:
        for block_run, serialized in zip(batch["run"].to_pylist(), batch["block"]):
            for total, (run, _, args) in zip(totals, requests):
                if run == block_run:
                    accumulate(
                        total, Block(*pickle.loads(serialized.as_buffer())), *args
                    )
    for part, values in enumerate(
        np.array_split(np.concatenate(totals, axis=None), n_parts)
    ):
        yield _total_to_batch(part, values)


def add_totals(batches: Batches) -> Batches:
    """Merge the partial sums for one part, in ``task`` order to keep rounding deterministic."""
    if all_batches := list(batches):
        table = pa.Table.from_batches(all_batches)
        partial_sums = (table["total"][i] for i in np.argsort(table["task"].to_numpy()))
        total = sum(
            np.frombuffer(partial_sum.as_buffer()) for partial_sum in partial_sums
        )
        yield _total_to_batch(table["part"][0].as_py(), total)


def add_feature_sums(total: np.ndarray, block: Block, n_features: int) -> None:
    """Accumulate feature sums, sums of squares and label counts into ``total``, in that order."""
    sums, sums_of_squares, label_counts = np.split(total, [n_features, 2 * n_features])
    for features, _, values in block.by_feature:
        sums[features] += values.sum(axis=1)
        sums_of_squares[features] += np.square(values).sum(axis=1)
    label_counts += np.bincount(block.labels, minlength=len(label_counts))


def add_hinge_sums(
    total: np.ndarray,
    block: Block,
    positive_labels: np.ndarray,
    coefficients: np.ndarray,
    smoothing_widths: np.ndarray,
) -> None:
    """Accumulate smoothed hinge losses and gradients for several binary problems.

    Problem ``j`` classifies ``positive_labels[j]`` against the rest, and column ``j`` of
    ``coefficients`` holds its weights followed by its intercept. The same column of ``total``
    accumulates the exact loss, the smoothed loss, the duality gap from smoothing, and the gradient.
    """
    # The arrays are large, so convert margins to losses and slopes to margin gradients in place.
    minus_y = np.where(
        block.labels[:, None] == positive_labels, np.int8(-1), np.int8(1)
    )
    losses = np.tile(coefficients[-1], (len(block.labels), 1))
    _add_product(losses, block.by_document, coefficients)
    losses *= minus_y
    losses += 1
    np.maximum(losses, 0, out=losses)
    slopes = np.minimum(losses, smoothing_widths)
    slopes /= smoothing_widths
    exact_loss = losses.sum(axis=0)
    linear_term = np.einsum("ij,ij->j", slopes, losses)
    smoothed_loss = linear_term - smoothing_widths / 2 * np.einsum(
        "ij,ij->j", slopes, slopes
    )
    slopes *= minus_y
    total[:3] += exact_loss, smoothed_loss, exact_loss - linear_term
    _add_product(total[3:], block.by_feature, slopes)
    total[-1] += slopes.sum(axis=0)


def apply_linear_models(
    matrices: Sequence[np.ndarray], indices: Column, values: Column, model_idx: Column
) -> Column:
    """Compute each sparse vector's margins using the matrix selected by ``model_idx``.

    Each matrix row holds weights followed by an intercept. A vector's terms are summed in stored
    order, so equal vectors get identical results.
    """

    @arrow_udf("array<double>")
    def compute_margins(
        model_idx: pa.Array, indices: pa.Array, values: pa.Array
    ) -> pa.Array:
        model_ids = model_idx.to_numpy()
        n_classes = np.array([len(matrix) for matrix in matrices])
        offsets = np.append(0, np.cumsum(n_classes[model_ids]))
        margins = np.zeros(offsets[-1])
        for model_id in np.unique(model_ids):
            selected = np.flatnonzero(model_ids == model_id)
            rows, columns, entries = _to_coo(
                indices.take(selected), values.take(selected)
            )
            for i, weights in enumerate(matrices[model_id]):
                products = weights[columns] * entries
                margins[offsets[selected] + i] = (
                    np.bincount(rows, products, len(selected)) + weights[-1]
                )
        return pa.ListArray.from_arrays(offsets, margins)

    # Marked non-deterministic only to stop Catalyst from re-evaluating the UDF in filters.
    return compute_margins.asNondeterministic()(model_idx, indices, values)


def entrywise_products(
    matrix: np.ndarray, row: Column, indices: Column, values: Column
) -> Column:
    """Multiply a sparse vector element-wise by one row of ``matrix``."""

    @arrow_udf("array<double>")
    def apply_weights(row: pa.Array, indices: pa.Array, values: pa.Array) -> pa.Array:
        vector_ids, columns, entries = _to_coo(indices, values)
        offsets = np.searchsorted(vector_ids, np.arange(len(row) + 1))
        return pa.ListArray.from_arrays(
            offsets, matrix[row.to_numpy()[vector_ids], columns] * entries
        )

    return apply_weights.asNondeterministic()(row, indices, values)


def cosines_in_tile(tile: pa.Table) -> pa.Table:
    """Compute pairwise cosine similarity between the sparse vectors in blocks ``low`` and ``high``.

    Within each pair, the vectors are ordered by name.
    """
    tile = tile.sort_by("name")
    sparse_arrays = (tile[name].combine_chunks() for name in ("indices", "values"))
    rows, columns, values = _to_coo(*sparse_arrays)
    normalized = np.zeros((len(tile), columns.max(initial=0) + 1))
    normalized[rows, columns] = values / np.sqrt(np.bincount(rows, values**2))[rows]
    nonzero = np.abs(np.sign(normalized))
    low, high = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    pair_mask = (low[:, None] < high) | (tile["low"][0] != tile["high"][0])
    a, b = (
        side[positions] for side, positions in zip((low, high), np.nonzero(pair_mask))
    )
    return pa.table(
        {
            "first": tile["name"].take(np.minimum(a, b)),
            "second": tile["name"].take(np.maximum(a, b)),
            "n_shared": (nonzero[low] @ nonzero[high].T)[pair_mask].astype(np.int32),
            "cosine": np.minimum(
                (normalized[low] @ normalized[high].T)[pair_mask], 1.0
            ),
        }
    )


def count_pairs(n_features: int, batches: Batches) -> Batches:
    """Count co-occurrences of each feature index pair ``(low, high)`` in a task's vectors."""
    counts = np.zeros(n_features**2, np.int64)
    for batch in batches:
        lengths = pc.list_value_length(batch["indices"]).to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            indices = batch["indices"].filter(lengths == length).flatten().to_numpy()
            low, high = np.triu_indices(length)
            n_chunks = 1 + len(indices) * int(length) // _MAX_PAIRS_PER_BATCH
            for chunk in np.array_split(indices.reshape(-1, length), n_chunks):
                np.add.at(
                    counts, (chunk[:, low] * n_features + chunk[:, high]).ravel(), 1
                )
    pair_ids = np.flatnonzero(counts)
    yield pa.record_batch(
        [*np.divmod(pair_ids, n_features), counts[pair_ids]], ["low", "high", "n_both"]
    )


def _to_coo(
    indices: pa.Array, values: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(indices).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, indices.flatten().to_numpy(), values.flatten().to_numpy()


def _build_tiles(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> list[Tile]:
    """Split a sparse matrix into rectangular tiles, grouping rows by length to minimize padding."""
    order = np.argsort(rows, kind="stable")
    columns = columns.astype(np.min_scalar_type(columns.max(initial=0)))
    lengths = np.bincount(rows)
    starts = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    tiles = []
    while len(remaining):
        offsets = np.arange(lengths[remaining[0]])
        tile_rows, remaining = np.split(
            remaining, [max(1, _CELLS_PER_TILE // len(offsets))]
        )
        valid_mask = offsets < lengths[tile_rows, None]
        entry_indices = order[(starts[tile_rows, None] + offsets) * valid_mask]
        tiles.append(
            (tile_rows, columns[entry_indices], values[entry_indices] * valid_mask)
        )
    return tiles


def _add_product(total: np.ndarray, tiles: list[Tile], dense: np.ndarray) -> None:
    for rows, columns, values in tiles:
        total[rows] += np.matmul(values[:, None], dense.take(columns, axis=0))[:, 0]


def _total_to_batch(part: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": pa.array([part], pa.int32()), "total": [total.tobytes()]}
    )
