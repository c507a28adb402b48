"""Read stopword lists with one word per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from termlens import limits
from termlens.functions.text import strip
from termlens.sources.lines import scan_lines


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Strip and lowercase each line, returning the distinct non-empty values as ``word``."""
    words = lines.select(lower(strip(col("line"))).alias("word"))
    return words.filter("word != ''").distinct()


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 stopword file from a path or URI."""
    return parse_stopwords(scan_lines(spark, path))


def collect_stopwords(lines: DataFrame) -> frozenset[str]:
    """Parse stopword lines and collect them to the driver as a set for tokenization."""
    words = parse_stopwords(lines.coalesce(1))
    collected = limits.collect_bounded(
        words, limits.MAX_STOPWORDS, "distinct stopwords"
    )
    return frozenset(collected["word"].to_pylist())


def load_stopwords(spark: SparkSession, path: str) -> frozenset[str]:
    """Load a stopword file as a set for tokenization."""
    return collect_stopwords(scan_lines(spark, path))
