"""Read and write text files as DataFrames with one row per line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    lit,
    md5,
    monotonically_increasing_id,
)

from termlens.operators.partitioning import lookup_join, repartition_small_input
from termlens.storage import checkpoint

LINES_PER_PART = 250_000


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan UTF-8 files into ``line``, splitting on LF only. Parsers strip any trailing CR."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, folder or glob (path or URI), partitioned to use all cores."""
    return repartition_small_input(scan_lines(spark, path).select("line"))


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read text files into ``file_name``, ``line_no`` (1-based) and ``line``.

    Lines are numbered within each input split, then offset by the line counts of preceding splits.
    Even a single large file is read in parallel, and numbering is independent of split boundaries.
    The intermediate rows are checkpointed. To reduce the checkpoint size, ``transform`` may replace
    ``line`` with other columns; it must preserve every row and the remaining columns.
    """
    raw_lines = scan_lines(spark, path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        "line",
    )
    lines = checkpoint(transform(repartition_small_input(raw_lines)))
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("n_lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = checkpoint(
        splits.withColumn("shift", last_line_no - col("last_position"))
    )
    with_offsets = lookup_join(
        lines, offsets, ["file_name", "split"], spread_by=["position"]
    )
    content_cols = lines.drop("file_name", "split", "position").columns
    return with_offsets.selectExpr(
        "file_name", "position + shift AS line_no", *content_cols
    )


def read_lines_with_file_name(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_name`` and ``line`` in a single pass."""
    lines = scan_lines(spark, path).select(
        col("_metadata.file_path").alias("file_name"), "line"
    )
    return repartition_small_input(lines)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column as text files to a new folder, one file per task."""
    lines.select("line").write.text(folder)


def restore_files(lines: DataFrame, folder: str) -> None:
    """Reconstruct source files from numbered lines, in order, under ``file=<file_key>``.

    Files are partitioned at fixed line numbers, which keeps a large file from going to a single
    task and makes the output independent of the input's physical layout.
    """
    part = floor(col("line_no") / LINES_PER_PART)
    keyed = lines.withColumns({"file": file_key(col("file_name")), "part": part})
    part_cols = ("file", "part")
    ordered = keyed.repartition(*part_cols).sortWithinPartitions(
        *part_cols, "line_no", "line"
    )
    ordered.select(*part_cols, "line").write.partitionBy(*part_cols).text(folder)


def file_key(file_name: Column) -> Column:
    """Hash a file name into a path-safe key."""
    return concat(lit("f"), md5(file_name))
