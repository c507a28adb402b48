"""Deterministic shuffle keys that avoid skew even when many rows are exact duplicates.

A salt derived from row values cannot separate duplicates, and a random salt would partition them
differently on task retry. Instead, large duplicate groups are counted before the shuffle and then
regenerated across many tasks with a sequence number per copy. Stored rows are distinguished by
their row addresses.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    sqrt,
    xxhash64,
)

from termlens.limits import can_broadcast
from termlens.llm.addresses import ROW_ADDRESS, address_partition_id
from termlens.llm.frames import ROW_OVERHEAD_BYTES, row_hash
from termlens.operators.partitioning import get_shuffle_partitions
from termlens.storage import checkpoint

# Duplicates of a row may share its shuffle key as long as their total size is within this limit.
MAX_REPEAT_BYTES = 2**20

_MIN_PART_BYTES = 2**18


def with_shuffle_key(rows: DataFrame, payload_bytes: Column) -> tuple[DataFrame, int]:
    """Return the rows with a partitioning-independent shuffle key, ``draw``, and their total bytes.

    ``ROW_ADDRESS`` is excluded from the row hash; it only determines which copy gets which key.
    """
    salt_duplicates = (
        _add_shuffle_keys_by_address
        if ROW_ADDRESS in rows.columns
        else _add_shuffle_keys_per_copy
    )
    keyed = rows.withColumn("draw", row_hash(rows.drop(ROW_ADDRESS)))
    row_bytes = payload_bytes + ROW_OVERHEAD_BYTES
    key_stats = keyed.groupBy("draw").agg(
        F.sum(row_bytes).alias("bytes"),
        (F.sum(row_bytes) - F.max(row_bytes) > MAX_REPEAT_BYTES).alias("heavy"),
    )
    total_bytes, n_hot_keys = key_stats.agg(F.sum("bytes"), count_if("heavy")).first()
    if not n_hot_keys:
        return keyed, total_bytes or 0
    if not can_broadcast(n_hot_keys):
        return salt_duplicates(keyed), total_bytes
    hot_keys = broadcast(checkpoint(key_stats.filter("heavy").select("draw")))
    salted = salt_duplicates(keyed.join(hot_keys, "draw", "left_semi"))
    return (
        keyed.join(hot_keys, "draw", "left_anti")
        .unionByName(salted)
        .select(keyed.columns),
        total_bytes,
    )


def draw_texts(rows: DataFrame, partition_bytes: int) -> tuple[DataFrame, int]:
    """Add the ``draw`` shuffle key and compute a partition count.

    Targets about ``partition_bytes`` of ``text`` per partition. A small corpus gets smaller
    partitions so that all cores are used.
    """
    keyed, total_bytes = with_shuffle_key(rows, octet_length("text"))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return keyed, math.ceil(
        max(1, total_bytes / partition_bytes, min(cores, total_bytes / _MIN_PART_BYTES))
    )


def rank_in_buckets(
    rows: DataFrame, group_col: str, bucket_col: str, *order: str
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by ``bucket_col`` and then ``order``.

    Each bucket is ranked independently, then offset by the row count of the preceding buckets.
    """
    running_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    )
    counts = rows.groupBy(group_col, bucket_col).count()
    offsets = counts.select(
        group_col, bucket_col, (running_count - col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(*order)
    )
    joined = rows.join(offsets.hint("shuffle_hash"), [group_col, bucket_col])
    return joined.withColumn("rank", col("before") + row_number - 1).drop("before")


def _add_shuffle_keys_by_address(rows: DataFrame) -> DataFrame:
    """Assign the same keys as ``_add_shuffle_keys_per_copy`` while preserving row addresses."""
    ranked = rank_in_buckets(
        rows.withColumn("_part", address_partition_id()), "draw", "_part", ROW_ADDRESS
    )
    return ranked.withColumn("draw", xxhash64("draw", col("rank") + 1)).select(
        rows.columns
    )


def _add_shuffle_keys_per_copy(rows: DataFrame) -> DataFrame:
    """Salt each key with its copy number, expanding ``n`` copies in batches of about ``sqrt(n)``."""
    counted = checkpoint(rows.groupBy(*rows.columns).agg(count("*").alias("_copies")))
    batch_size = ceil(sqrt("_copies"))
    batches = counted.withColumn(
        "_first", explode(sequence(lit(1), "_copies", batch_size))
    )
    last_copy = least(col("_first") + batch_size - 1, "_copies")
    return (
        batches.repartition(get_shuffle_partitions(rows), "draw", "_first")
        .withColumn("_copy", explode(sequence("_first", last_copy)))
        .withColumn("draw", xxhash64("draw", "_copy"))
        .select(rows.columns)
    )
