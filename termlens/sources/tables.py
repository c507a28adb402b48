"""Read Parquet tables from a data folder. Each is a file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.operators.partitioning import repartition_small_input
from termlens.storage import escape_glob

_REVIEW_SCHEMA = (
    "review_id bigint, product_id bigint, category string, summary string, review_text string,"
    " rating int, written_at timestamp"
)
_FILE_LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"

# Explicit schemas avoid a schema inference job on every read. A table's id is its first column.
SCHEMAS = {
    "reviews": _REVIEW_SCHEMA,
    "review_feed": f"message_id bigint, {_REVIEW_SCHEMA}, received_at timestamp",
    "review_lines": _FILE_LINE_SCHEMA,
    "csv_lines": _FILE_LINE_SCHEMA,
    "stopword_lines": "line_no bigint, line string",
    "documents": "doc_id bigint, text string, lang string",
    "prediction_log": (
        "prediction_id bigint, review_id bigint, model_name string, label string,"
        " prediction string, scored_at timestamp"
    ),
    "model_terms": "term string, idf double",
    "model_classes": "category string, intercept double",
    "model_weights": "category string, term string, weight double",
}

BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with unique ids, partitioned so parsing or tokenization uses all cores."""
    table = read_table(spark, data_dir, name)
    return repartition_small_input(table, table.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table's files as a stream, oldest first, about ``batch_bytes`` per micro-batch.

    The batch size is independent of the cluster, so a backlog yields the same batches everywhere.
    """
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    pattern = f"{escape_glob(str(data_dir))}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark skips files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(pattern)
