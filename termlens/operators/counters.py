"""Document counts per label and term, computed in one pass over the text.

A *counter table* has key columns such as ``category``, then ``term`` and ``n_docs``. The row whose
term is null counts all documents of its key, including those without tokens. Counter tables from
separate batches can be merged by summing, and every other count is derived from a counter table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from termlens.limits import MAX_COMMON_KEYS
from termlens.operators.partitioning import find_largest_keys, get_shuffle_partitions
from termlens.storage import checkpoint

# The column that holds each label's document count in high-cardinality counter tables.
LABEL_SIZE = "_in_label"

# With this many large labels excluded per task, any other label is a small part of a partition.
_LARGE_LABELS_PER_TASK = 8


def explode_document_terms(
    docs: DataFrame, *keep: str, mark_documents: bool = False
) -> DataFrame:
    """Return one row per document and distinct ``term``, with the columns in ``keep``.

    ``mark_documents`` adds a row with a null term for each document, so that documents can be
    counted in the same aggregation as their terms.
    """
    terms = array_distinct("tokens")
    if mark_documents:
        terms = array_append(terms, lit(None).cast("string"))
    return docs.select(*keep, explode(terms).alias("term"))


def term_occurrences(docs: DataFrame, *keep: str) -> DataFrame:
    """Like ``explode_document_terms`` with marker rows, plus per-document term frequency ``tf``.

    Tokens are sorted and run-length encoded within each document, which avoids a shuffle.
    The sentinel index -1 both starts the first run and yields the marker row, with null ``term``.
    """
    is_run_end = "i -> i < 0 OR NOT get(sorted, i) <=> get(sorted, i + 1)"
    return (
        docs.selectExpr(*keep, "sort_array(tokens) AS sorted")
        .selectExpr(
            "*", f"filter(sequence(-1, size(sorted) - 1), {is_run_end}) AS run_end"
        )
        .selectExpr(
            *keep,
            "transform(run_end, i -> get(sorted, i)) AS term",
            "run_end",
            "slice(array_prepend(run_end, NULL), 1, size(run_end)) AS previous_end",
        )
        .selectExpr(*keep, "inline(arrays_zip(term, run_end, previous_end))")
        .selectExpr(*keep, "term", "run_end - previous_end AS tf")
    )


def term_frequencies(
    docs: DataFrame, terms: Sequence[str], output_col: str = "tf"
) -> DataFrame:
    """Count ``tokens`` into a sparse vector over ``terms``; other tokens are ignored."""
    # ``from_vocabulary`` would make one JVM call per term.
    jvm = docs.sparkSession._jvm
    string_array = jvm.java.lang.Class.forName("[Ljava.lang.String;")
    parser = jvm.com.fasterxml.jackson.databind.ObjectMapper()
    vocabulary = parser.readValue(json.dumps(list(terms)), string_array)
    vectorizer = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(
            "term_frequencies", vocabulary
        )
    )
    return vectorizer.setInputCol("tokens").setOutputCol(output_col).transform(docs)


def count_documents(
    docs: DataFrame, keys: Sequence[str] = ("category",), weight: Column | None = None
) -> DataFrame:
    """Build the counter table of tokenized documents, weighted by ``weight`` (default 1).

    Partial aggregation runs before the shuffle, so a hot label or term costs one row per task.
    """
    weighted = docs.withColumn("n_docs", lit(1) if weight is None else weight)
    doc_terms = explode_document_terms(weighted, *keys, "n_docs", mark_documents=True)
    return doc_terms.groupBy(*keys, "term").agg(F.sum("n_docs").alias("n_docs"))


def build_high_cardinality_counters(
    df: DataFrame, label_col: str, prepare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build the counter table of ``prepare(df)``, with ``LABEL_SIZE``, for high-cardinality labels.

    A small label rarely repeats a term within one task, so partial aggregation saves little. Its
    rows are repartitioned by label first, then tokenized and counted within the partition. The
    largest labels would cause partition skew, so they are aggregated map-side instead.
    """
    n_partitions = get_shuffle_partitions(df)
    sizes = checkpoint(count_labels(prepare(df), label_col).toDF("_label", LABEL_SIZE))
    n_large = min(_LARGE_LABELS_PER_TASK * n_partitions, MAX_COMMON_KEYS)
    large_labels = broadcast(find_largest_keys(sizes, LABEL_SIZE, n_large))
    same_label = col(label_col).eqNullSafe(col("_label"))
    large_label_counts = count_documents(
        prepare(df.join(large_labels, same_label, "left_semi")), [label_col]
    )

    # Partial and final aggregation run in the same task, so halve the usual partition size.
    repartitioned = df.join(large_labels, same_label, "left_anti").repartition(
        2 * n_partitions, label_col
    )
    label_size = count("*").over(Window.partitionBy(label_col))
    docs = prepare(repartitioned).withColumn(LABEL_SIZE, label_size)
    small_label_counts = count_documents(docs, [label_col, LABEL_SIZE])
    return small_label_counts.unionByName(
        large_label_counts.join(large_labels, same_label).drop("_label")
    )


def count_labels(docs: DataFrame, label_col: str = "category") -> DataFrame:
    """Count documents per label directly, without reading their tokens."""
    return docs.groupBy(label_col).agg(count("*").alias("n_docs"))


def add_counters(counters: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Merge unioned counter tables into one, dropping counters that sum to 0."""
    merged = counters.groupBy(*keys, "term").agg(F.sum("n_docs").alias("n_docs"))
    return merged.filter(col("n_docs") != 0)


def category_sizes(counters: DataFrame) -> DataFrame:
    """Return the document count per key."""
    return counters.filter(col("term").isNull()).drop("term")


def category_term_freq(counters: DataFrame) -> DataFrame:
    """Return the document count for each observed pair of key and term."""
    return counters.filter(col("term").isNotNull())


def corpus_size(sizes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the label sizes, overall or for each corpus identified by ``group_cols``."""
    return sizes.groupBy(*group_cols).agg(
        coalesce(F.sum("n_docs"), lit(0)).alias("n_docs")
    )


def term_doc_freq(counters: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each term's document frequency across all labels."""
    term_counts = category_term_freq(counters)
    return term_counts.groupBy(*group_cols, "term").agg(F.sum("n_docs").alias("n_docs"))


def union_counter_views(
    counters: DataFrame, measures: Sequence[str] = ("n_docs",)
) -> DataFrame:
    """Union the four aggregation levels of per-category counters, identified by ``kind``.

    The kinds are ``total``, ``category``, ``term`` and ``category_term``. The total row is present
    even for an empty corpus.
    """
    zero_total = counters.sparkSession.range(1, numPartitions=1).select(
        *(lit(0).alias(measure) for measure in measures)
    )
    with_subtotals = counters.withColumn(
        "category", explode(array("category", lit(None)))
    )
    summed = (
        with_subtotals.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("category", "term")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    has_category = col("category").isNotNull()
    has_term = col("term").isNotNull()
    kind = (
        when(has_category & has_term, "category_term")
        .when(has_category, "category")
        .when(has_term, "term")
        .otherwise("total")
    )
    return summed.select(kind.alias("kind"), "category", "term", *measures)
