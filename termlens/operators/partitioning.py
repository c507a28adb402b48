"""Partitioning and join helpers that balance task load for small inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
)

from termlens.limits import can_broadcast

_SMALL_BYTES_PER_CORE = 32 * 2**20

# Buckets are hash-partitioned, so several per task are needed to balance the load.
_BUCKETS_PER_TASK = 8
_MIN_BUCKET_ROWS = 64

_SIZE_STEP = 1.1


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(columns: Sequence[str], n_buckets: int) -> Column:
    """Hash ``columns`` to a deterministic salt that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(n_buckets))


def is_small_input(scan: DataFrame) -> bool:
    """Check whether a scan has too few bytes and files to use all cores without repartitioning."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return (
        size_bytes < cores * _SMALL_BYTES_PER_CORE
        and len(scan._jdf.inputFiles()) < cores
    )


def repartition_small_input(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores; return a large one unchanged.

    Text is cheap to read but expensive to tokenize, so a single row group would keep one core busy
    while the others sit idle.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores, *keys) if is_small_input(scan) else scan


def find_largest_keys(key_sizes: DataFrame, size_col: str, limit: int) -> DataFrame:
    """Return up to ``limit`` of the largest keys without sorting the table.

    ``key_sizes`` should be materialized, and its sizes must be positive. Sizes are grouped into
    logarithmic bins that grow by 10%, and each bin is included or excluded as a whole. An excluded
    key therefore accounts for at most ``1.1 / limit`` of the total size.
    """
    size_bin = floor(log(_SIZE_STEP, size_col))
    n_keys = 0
    for bin_id, count in sorted(
        key_sizes.groupBy(size_bin).count().collect(), reverse=True
    ):
        n_keys += count
        if n_keys > limit:
            return key_sizes.filter(size_bin > bin_id)
    return key_sizes


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join ``df`` with ``lookup``, salting hot keys with a hash of ``spread_by``.

    Each hot key gets salt buckets in proportion to its row count, and its lookup rows are
    replicated to every bucket. Other keys use a single bucket. Rows are counted per key first,
    unless ``key_sizes`` already provides the keys and their ``count``.
    """
    hot_keys = _find_hot_keys(
        df.groupBy(*keys).count() if key_sizes is None else key_sizes, keys
    )
    if hot_keys is None:
        return df.join(lookup, list(keys), how)

    def with_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        condition = [side[key].eqNullSafe(hot_keys[f"_hot_{key}"]) for key in keys]
        salted = side.join(broadcast(hot_keys), condition, "left").withColumn(
            "_salt", salt_expr
        )
        return salted.drop(*hot_keys.columns)

    n_buckets = coalesce("_buckets", lit(1))
    salted_df = with_salt(df, pmod(xxhash64(*spread_by), n_buckets))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), n_buckets - 1)))
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(key_sizes: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that need multiple salt buckets (at most a few per shuffle task), or None.

    The target bucket size is the mean size of the largest keys, which no other key can exceed.
    """
    largest = (
        key_sizes.filter(col("count") > _MIN_BUCKET_ROWS)
        .select(*(col(key).alias(f"_hot_{key}") for key in keys), "count")
        .orderBy(desc("count"))
        .limit(n_buckets := _BUCKETS_PER_TASK * get_shuffle_partitions(key_sizes))
        .toArrow()
    )
    sizes = largest["count"].to_numpy()
    buckets = -(-sizes // max(_MIN_BUCKET_ROWS, -(-int(sizes.sum()) // n_buckets)))
    hot_keys = (
        largest.drop_columns("count")
        .append_column("_buckets", [buckets])
        .filter(buckets > 1)
    )
    return (
        key_sizes.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    max_lookup_rows: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise fall back to ``salted_join``.

    Unless ``max_lookup_rows`` is given, ``lookup`` is counted first and should be materialized.
    """
    if can_broadcast(lookup.count() if max_lookup_rows is None else max_lookup_rows):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, spread_by, how)
