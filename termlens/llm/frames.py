"""Shared Spark helpers for handling input columns and broadcasting models to tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from termlens.llm.arrays import SLICE_BYTES, release_memory, text_slices

# Per-row overhead added to the text size, so that a byte limit also bounds the row count.
ROW_OVERHEAD_BYTES = 64

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 * 2**20


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(text_col: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(named(text_col)), lit(""))


def columns_except(df: DataFrame, *names: str) -> list[str]:
    """Return the columns of ``df`` not in ``names``, ignoring case as Spark does."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row. Spark cannot hash maps or variants, so they are cast to string."""
    values = [
        (
            named(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else named(name)
        )
        for name, dtype in df.dtypes
    ]
    return xxhash64(*values)


def wrap_in_struct(columns: Iterable[str]) -> Column:
    """Pack input columns into a struct to avoid name collisions with internal columns."""
    fields = [named(name).alias(f"field{n}") for n, name in enumerate(columns)]
    return struct(*fields or [lit(True).alias("nothing")])


def unwrap_struct(struct_col: str, columns: Iterable[str]) -> list[Column]:
    """Extract the columns packed by ``wrap_in_struct``, restoring their original names."""
    return [col(struct_col)[f"field{n}"].alias(name) for n, name in enumerate(columns)]


class _PickleByValue:
    """Serializes an object together with its code, which a plain broadcast would omit."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model of bounded size to each Python worker, which caches it across tasks.

    Also caps the byte size of the Arrow batches that feed the model, unless the session already
    sets a limit. Spark's default of 10,000 rows per batch is far too large for whole documents.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return spark.sparkContext.broadcast(_PickleByValue(value))


def map_texts(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    text_col: str,
    data_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function``, usually a model's method, to batches of whole texts in an Arrow UDF."""
    broadcast_fn = share(spark, function)

    def apply(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [broadcast_fn.value(batch) for batch in text_slices(texts, slice_bytes)]
        )

    return arrow_udf(apply, data_type)(text_or_empty(text_col))
