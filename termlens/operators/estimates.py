"""Corpus summaries whose memory and shuffle don't grow with the long tail of the vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    size,
    spark_partition_id,
)

from termlens.functions.expressions import constant
from termlens.operators.counters import add_counters, category_sizes, category_term_freq
from termlens.operators.partitioning import lookup_join
from termlens.storage import checkpoint

_SKETCH_BITS = 14
_SKETCH_MERGE_BUCKETS = 64


def estimate_vocabulary_sizes(docs: DataFrame) -> DataFrame:
    """Count documents and tokens and estimate the distinct terms, per category and overall.

    The overall row has a null category. It merges the per-category HyperLogLog sketches, so the
    text is scanned only once. The standard error of the estimates is below 1%.
    """
    merge_bucket = (spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("merger")
    tokens = docs.select(
        "category", merge_bucket, posexplode_outer("tokens").alias("at", "term")
    )
    # Each scan task emits one sketch per category; bucketing spreads the merge across tasks.
    partial = tokens.groupBy("category", "merger").agg(
        count_if(col("at").isNull() | (col("at") == 0)).alias("n_docs"),
        count("term").alias("n_tokens"),
        hll_sketch_agg("term", _SKETCH_BITS).alias("sketch"),
    )
    empty_corpus = docs.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("n_docs"), lit(0).alias("n_tokens")
    )
    return (
        partial.withColumn("category", explode(array("category", lit(None))))
        .unionByName(empty_corpus, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("approx_terms"),
        )
    )


def find_frequent_terms(
    docs: DataFrame, support: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Find terms that occur in at least a ``support`` fraction of a category's documents.

    Each batch prunes terms that occur in at most an ``error`` fraction of its documents for that
    category. ``approx_doc_freq`` therefore never overcounts and undercounts by at most
    ``error * n_docs``. Terms with a frequency below ``support - error`` are never returned.
    """

    def count_and_prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            categories = batch["category"].take(pc.list_parent_indices(batch["terms"]))
            rows = pa.table({"category": categories, "term": batch["terms"].flatten()})
            counts = rows.group_by(rows.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            sizes = counts.filter(pc.is_null(counts["term"]))
            n_docs = sizes["count_all"].take(
                pc.index_in(counts["category"], sizes["category"])
            )
            frequent = counts.filter(
                pc.greater(counts["count_all"], pc.multiply(n_docs, error))
            )
            yield from frequent.rename_columns(
                ["category", "term", "n_docs"]
            ).to_batches()

    terms_with_marker = array_append(array_distinct("tokens"), lit(None).cast("string"))
    batch_counters = docs.select(
        "category", terms_with_marker.alias("terms")
    ).mapInArrow(count_and_prune, "category string, term string, n_docs bigint")
    counters = checkpoint(add_counters(batch_counters))
    terms = category_term_freq(counters).withColumnRenamed("n_docs", "approx_doc_freq")
    return (
        lookup_join(terms, category_sizes(counters), ["category"], spread_by=["term"])
        .filter(col("approx_doc_freq") >= (support - error) * col("n_docs"))
        .select("category", "term", "n_docs", "approx_doc_freq")
    )


def compute_length_quantiles(
    docs: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute the given percentiles (1 to 100) of document length in tokens for each category.

    Lengths have low cardinality, so an exact histogram is as compact as a sketch.
    """
    histogram = docs.groupBy("category", size("tokens").alias("approx_length")).count()
    category_window = Window.partitionBy("category")
    cumulative = histogram.withColumns(
        {
            "n_docs": F.sum("count").over(category_window),
            "up_to": F.sum("count").over(category_window.orderBy("approx_length")),
        }
    )
    lower_bound = 100 * (col("up_to") - col("count"))
    upper_bound = 100 * col("up_to")
    matching_percentiles = F.filter(
        constant(list(percentiles), "array<int>"),
        lambda pct: (pct * col("n_docs")).between(lower_bound + 1, upper_bound),
    )
    return cumulative.select(
        "category",
        explode(matching_percentiles).alias("pct"),
        "n_docs",
        "approx_length",
    )
