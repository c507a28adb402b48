"""Linear model coefficients, stored as an in-memory matrix or, if too large, as a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termlens import limits
from termlens.sources.local import create_local_dataframe
from termlens.storage import checkpoint

# One sparse vector per class. The intercept's index follows the last term's; omitted entries are 0.
CLASS_ROW_SCHEMA = "label_idx int, places array<int>, coefficients array<double>"


@dataclass(frozen=True, eq=False)
class WeightTable:
    """A DataFrame-backed weight matrix. Slicing collects the selected classes as a dense array."""

    rows: DataFrame
    shape: tuple[int, int]

    def __getitem__(self, classes: slice) -> np.ndarray:
        start, stop, _ = classes.indices(self.shape[0])
        rows = self.rows.filter(col("label_idx").between(start, stop - 1)).toArrow()
        lengths = pc.list_value_length(rows["places"]).to_numpy()
        indices, values = (
            pc.list_flatten(rows[c]).to_numpy() for c in ("places", "coefficients")
        )
        matrix = np.zeros((stop - start, self.shape[1]))
        matrix[np.repeat(rows["label_idx"].to_numpy() - start, lengths), indices] = (
            values
        )
        return matrix


Weights = np.ndarray | WeightTable


def class_blocks(shape: tuple[int, int]) -> Iterator[slice]:
    """Split a model's classes into blocks whose weights fit in a single process."""
    n_classes, weights_per_class = shape
    size = max(1, limits.MAX_WEIGHTS // weights_per_class)
    return (
        slice(start, min(start + size, n_classes))
        for start in range(0, n_classes, size)
    )


def fits_in_memory(shape: tuple[int, int]) -> bool:
    """Return whether the full weight matrix fits in a single process."""
    return shape[0] * shape[1] <= limits.MAX_WEIGHTS


def to_class_rows(
    spark: SparkSession, weights: Weights, first_class: int = 0
) -> DataFrame:
    """Convert weights to a DataFrame with ``CLASS_ROW_SCHEMA``."""
    if isinstance(weights, WeightTable):
        return weights.rows
    return create_local_dataframe(
        spark, matrix_rows(weights, first_class), CLASS_ROW_SCHEMA
    ).coalesce(1)


def matrix_rows(matrix: np.ndarray, first_class: int = 0) -> list[tuple]:
    """Convert a weight matrix to one ``CLASS_ROW_SCHEMA`` tuple per class."""
    indices = np.arange(matrix.shape[1], dtype=np.int32)
    return [
        (label_idx, indices, weights)
        for label_idx, weights in enumerate(matrix, first_class)
    ]


def from_class_rows(rows: DataFrame, shape: tuple[int, int]) -> Weights:
    """Collect class rows into a matrix if they fit in memory; otherwise checkpoint them."""
    if fits_in_memory(shape):
        return WeightTable(rows, shape)[:]
    return WeightTable(
        checkpoint(rows.select("label_idx", "places", "coefficients")), shape
    )
