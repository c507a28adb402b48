"""Add columns to a wide, checkpointed DataFrame without shuffling it.

A row address encodes the partition ID and the offset within that partition. New columns can be
computed on a narrow projection, with any number of shuffles, and then joined back by address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from termlens.storage import checkpoint

ROW_ADDRESS = "_address"

# ``monotonically_increasing_id`` stores the row offset within a partition in this many low bits.
_ROW_OFFSET_BITS = 33


def checkpoint_with_addresses(df: DataFrame) -> DataFrame:
    """Add a ``ROW_ADDRESS`` column and checkpoint, so addresses are stable across task retries."""
    return checkpoint(df.withColumn(ROW_ADDRESS, monotonically_increasing_id()))


def address_partition_id() -> Column:
    """Extract the partition ID from ``ROW_ADDRESS``."""
    return shiftright(ROW_ADDRESS, _ROW_OFFSET_BITS).cast("int")


def join_by_address(base_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Join ``values_df`` to the checkpointed ``base_df`` on ``ROW_ADDRESS`` and drop that column.

    A regular join would shuffle both sides. Instead, only ``values_df`` is repartitioned and
    sorted to match ``base_df``, and the two are zipped. ``values_df`` must have exactly one row
    per address in ``base_df``; Spark fails the task if the row counts differ.
    """
    if base_df.isEmpty():
        return base_df.join(values_df, ROW_ADDRESS).drop(ROW_ADDRESS)
    spark = base_df.sparkSession
    base_rdd = base_df._jdf.javaRDD()
    partitioned_df = values_df.repartitionById(
        base_rdd.getNumPartitions(), address_partition_id()
    )
    sorted_jdf = checkpoint(
        partitioned_df.sortWithinPartitions(ROW_ADDRESS).drop(ROW_ADDRESS)
    )._jdf

    # Zip in the JVM: DataFrames have no ``zip``, and Python's ``RDD.zip`` would pickle every row.
    encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        base_df._jdf.encoder(), sorted_jdf.encoder()
    )
    pairs = spark._jsparkSession.createDataset(
        base_rdd.zip(sorted_jdf.javaRDD()).rdd(), encoder
    )
    return DataFrame(pairs.toDF(), spark).select("_1.*", "_2.*").drop(ROW_ADDRESS)
