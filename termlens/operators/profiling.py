"""Diagnostics that show how text preprocessing affects a corpus."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from termlens.operators.counters import explode_document_terms, term_occurrences
from termlens.operators.documents import (
    drop_short_tokens,
    keep_words,
    prepare_documents,
    remove_stopwords,
)
from termlens.operators.term_scores import chi2_scores, contingency_cells
from termlens.profiles import ML, REPORT, Profile


def token_funnel(
    reviews: DataFrame, stopwords: Collection[str], profile: Profile = REPORT
) -> DataFrame:
    """Count documents, tokens removed by each filter, and remaining terms per category."""
    docs = prepare_documents(
        reviews, replace(profile, min_token_length=0), stopwords=()
    )
    docs = docs.withColumn("n_split", size("tokens"))
    docs = drop_short_tokens(
        docs, "tokens", profile.min_token_length, profile.keeps_emoji
    )
    docs = docs.withColumn("n_long", size("tokens"))
    docs = remove_stopwords(docs, "tokens", stopwords)
    n_split = col("n_split")
    n_long = col("n_long")
    n_kept = size("tokens")
    metrics = {
        "n_docs": lit(1),
        "n_empty_docs": (n_kept == 0).cast("int"),
        "n_split": n_split,
        "n_short": n_split - n_long,
        "n_stopped": n_long - n_kept,
        "n_kept": n_kept,
    }
    # Read per-document metrics from the marker rows, so the same scan can count distinct terms.
    exploded = explode_document_terms(
        docs.withColumns(metrics), "category", *metrics, mark_documents=True
    )
    is_marker = col("term").isNull()
    return exploded.groupBy("category").agg(
        *(F.sum(when(is_marker, col(metric))).alias(metric) for metric in metrics),
        count_distinct("term").alias("n_terms"),
    )


def compute_word_stats(
    reviews: DataFrame, words: Collection[str], profile: Profile = REPORT
) -> DataFrame:
    """Return counts and the top chi-square category for each of ``words`` found in the corpus."""
    docs = keep_words(
        prepare_documents(reviews, profile, stopwords=()), "tokens", words
    )
    counters = (
        term_occurrences(docs, "category")
        .groupBy("category", "term")
        .agg(count("*").alias("n_docs"), F.sum("tf").alias("n_tokens"))
    )
    best = F.min(struct((-col("chi2")).alias("negated"), "category"))
    return (
        chi2_scores(contingency_cells(counters))
        .groupBy(col("term").alias("word"))
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("a").alias("n_docs"),
            best["category"].alias("top_category"),
            F.max("chi2").alias("chi2"),
        )
    )


def find_tokenizer_differences(
    reviews: DataFrame, stopwords: Collection[str]
) -> DataFrame:
    """Find terms on which the report and ML profiles disagree for at least one review."""
    docs = prepare_documents(reviews, REPORT, stopwords).withColumnRenamed(
        "tokens", "reported"
    )
    docs = prepare_documents(docs, ML, stopwords)
    term_sets = {
        "n_both": array_intersect("reported", "tokens"),
        "n_report_only": array_except("reported", "tokens"),
        "n_feature_only": array_except("tokens", "reported"),
    }

    def tag_terms(side: int, terms: Column) -> Column:
        return transform(
            terms, lambda t: struct(t.alias("term"), lit(side).alias("side"))
        )

    terms = concat(*(tag_terms(i, terms) for i, terms in enumerate(term_sets.values())))
    return (
        docs.select(inline(terms))
        .groupBy("term")
        .agg(
            *(
                count_if(col("side") == i).alias(name)
                for i, name in enumerate(term_sets)
            )
        )
        .filter("n_report_only + n_feature_only > 0")
    )
