"""Deterministic shuffling into shards using a Feistel permutation of the row numbers.

Implemented entirely with Spark expressions. Given the seed and the row count, a row's shard and
slot can be computed from its row number alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from termlens.functions.expressions import let
from termlens.llm.dealing import with_shuffle_key
from termlens.llm.frames import named, columns_except, unwrap_struct, wrap_in_struct
from termlens.operators.ranking import number_rows

_FEISTEL_ROUNDS = 8


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and zero-based ``slot`` columns. Shard sizes differ by at most one row.

    Rows are numbered by id, so the result does not depend on partitioning. Null ids sort first,
    ties are broken by a hash of the row, and duplicate rows each get their own position. No other
    values affect the assignment. Empty input gives empty output, and existing ``shard`` and
    ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    passthrough_cols = columns_except(df, "shard", "slot")
    keyed, _ = with_shuffle_key(
        df.select(
            named(id_col).alias("id"), wrap_in_struct(passthrough_cols).alias("row")
        ),
        lit(0),
    )
    numbered = number_rows(keyed, ["id", "draw"], "number", start=0, data_type="bigint")
    position = feistel_permute(col("number"), numbered.count(), seed)
    return numbered.withColumn("place", position).select(
        *unwrap_struct("row", passthrough_cols),
        (col("place") % n_shards).cast("int").alias("shard"),
        _integer_divide(col("place"), n_shards).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def feistel_permute(row_number: Column, n_rows: int, seed: int) -> Column:
    """Map ``row_number`` through a pseudo-random permutation of ``range(n_rows)``.

    A Feistel network permutes the cells of a nearly square grid that just covers the range.
    Out-of-range results are re-encrypted until they are back in range (cycle walking). A walk never
    visits a padding cell twice, so the number of padding cells is an exact bound on its length.
    """
    height = math.isqrt(n_rows) + 1
    width = max(1, -(-n_rows // height))
    n_padding = height * width - n_rows

    def feistel_round(cell: Column, round_number: Column) -> Column:
        left = _integer_divide(cell, width)
        right = cell % width
        key = pmod(xxhash64(lit(seed).cast("bigint"), round_number, right), lit(height))
        return right * height + (left + key) % height

    def encrypt(cell: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), cell, feistel_round)

    def cycle_walk(start: Column) -> Column:
        return aggregate(
            array_repeat(lit(True), n_padding),
            start,
            lambda cell, _: when(cell < n_rows, cell).otherwise(encrypt(cell)),
        )

    return let(
        encrypt(row_number),
        lambda cell: when(cell < n_rows, cell).otherwise(cycle_walk(cell)),
    )


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor).cast("bigint"))
