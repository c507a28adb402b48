"""Writers for reports and datasets. A rerun overwrites only its own previous output."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    initcap,
    lit,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.types import StringType, StructType

from termlens import storage
from termlens.functions.text import escape_line_breaks, format_fixed_decimals
from termlens.operators.dictionary import format_category_lines, format_term_line
from termlens.sources.lines import read_numbered_lines, scan_lines

FEATURES_SCHEMA = (
    StructType().add("label", StringType()).add("selectedFeatures", VectorUDT())
)

_SPARK_OUTPUT = re.compile(r"\.?(part-\d+.*|_SUCCESS(\.crc)?|_temporary)")


def replace_dataset(df: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Write a job's output dataset in parallel, overwriting the previous version.

    Raises:
        FileExistsError: If ``folder`` is a file or contains anything other than Spark output.
    """
    spark = df.sparkSession
    entries = storage.find_paths(spark, folder, "*")
    if storage.is_file(spark, folder) or not all(map(_SPARK_OUTPUT.fullmatch, entries)):
        raise FileExistsError(
            f"{folder} exists and is not an earlier output of this job"
        )
    df.write.save(folder, file_format, mode="overwrite")


def write_text_file(
    lines: DataFrame, path: str, order: Sequence[str] = ("line",)
) -> None:
    """Write a report's ``line`` column as one UTF-8 file, escaping embedded line breaks.

    The file is staged next to ``path`` and then renamed, so readers never see a partial report.
    """
    spark = lines.sparkSession
    temp_dir = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    ordered = lines.repartition(1).sortWithinPartitions(*order)
    try:
        ordered.select(escape_line_breaks(col("line"))).write.text(
            temp_dir, compression="none"
        )
        (part_file,) = storage.find_paths(spark, temp_dir, "part-*")
        storage.publish_file(spark, f"{temp_dir}/{part_file}", path)
    finally:
        storage.delete_owned_folder(spark, temp_dir)


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a report into ``line_no`` (1-based) and ``line``."""
    lines = scan_lines(spark, path).withColumn(
        "line_no", monotonically_increasing_id() + 1
    )
    if lines.rdd.getNumPartitions() > 1:
        lines = read_numbered_lines(spark, path)
    return lines.select(col("line_no").cast("int"), "line")


def write_term_report(ranked: DataFrame, path: str) -> None:
    """Write one line of ``term:score`` items per category, then one line of all listed terms."""
    ranked = storage.checkpoint(ranked)
    body = format_category_lines(ranked).withColumn("section", lit(1))
    dictionary = format_term_line(ranked).withColumn("section", lit(2))
    lines = body.unionByName(dictionary, allowMissingColumns=True)
    write_text_file(lines, path, order=["section", "category"])


def write_term_list(terms: DataFrame, path: str) -> None:
    """Write the terms in ascending order on one line."""
    write_text_file(format_term_line(terms), path)


def write_model_summary(summary: DataFrame, path: str) -> None:
    """Write a one-row tuning result as three lines: best parameters, validation F1 and test F1."""
    # The parameter names and the three line labels are fixed by the summary file format.
    best_params = format_string(
        "{'numTopFeatures': %d, 'regParam': %s, 'standardization': %s, 'maxIter': %d}",
        "num_features",
        "reg_param",
        initcap(col("standardization").cast("string")),
        "max_iter",
    )
    items = {
        "Best params": best_params,
        "Best validation F1": format_fixed_decimals(col("validation_f1"), 4),
        "Test F1": format_fixed_decimals(col("test_f1"), 4),
    }
    width = max(map(len, items))
    lines = [concat(lit(f"{name:<{width}} : "), value) for name, value in items.items()]
    numbered = summary.select(posexplode(array(*lines)).alias("line_no", "line"))
    write_text_file(numbered, path, order=["line_no"])


def write_features_json(
    df: DataFrame, folder: str, label_col: str = "label", features_col: str = "features"
) -> None:
    """Write JSON Lines with each document's ``label`` and sparse ``selectedFeatures`` vector."""
    replace_dataset(
        df.select(label_col, features_col).toDF(*FEATURES_SCHEMA.names), folder, "json"
    )


def read_features_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset written by ``write_features_json``, with features as Spark ML vectors."""
    return spark.read.json(folder, FEATURES_SCHEMA)
