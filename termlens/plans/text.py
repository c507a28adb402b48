"""Queries that clean and tokenize text and profile the effect of those steps on a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from termlens.operators import estimates, profiling
from termlens.operators.documents import (
    REVIEW_TEXT,
    decode_entities,
    format_tokens,
    prepare_documents,
)
from termlens.plans.inputs import Inputs
from termlens.profiles import BASIC, ML, REPORT
from termlens.sources.labelled_csv import parse_labelled_csv
from termlens.sources.stopwords import parse_stopwords


def decoded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode one level of HTML entities in every review and flag the rows that changed."""
    reviews = (
        Inputs(spark, data_dir).texts().withColumn("original", struct(*REVIEW_TEXT))
    )
    for column in REVIEW_TEXT:
        reviews = decode_entities(reviews, column)
    changed = struct(*REVIEW_TEXT) != col("original")
    return reviews.select("review_id", *REVIEW_TEXT, changed.alias("changed"))


def report_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each labelled review for the term report, with HTML entities decoded."""
    return format_tokens(
        Inputs(spark, data_dir).reviews(REPORT), "review_id", "category"
    )


def feature_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each labelled, non-blank review for feature selection and training."""
    return format_tokens(Inputs(spark, data_dir).reviews(ML), "review_id", "category")


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each CSV record's text on whitespace and remove general English stopwords."""
    records = parse_labelled_csv(Inputs(spark, data_dir).texts("csv_lines"))
    return format_tokens(
        prepare_documents(records, BASIC, None, "label", ["text"]), "label"
    )


def category_token_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, distinct terms and tokens removed by each cleaning rule, per category."""
    inputs = Inputs(spark, data_dir)
    return profiling.token_funnel(inputs.texts(), inputs.stopwords)


def stopword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stopword's frequency and its highest chi-square score across categories."""
    inputs = Inputs(spark, data_dir)
    word_stats = profiling.compute_word_stats(inputs.texts(), inputs.stopwords)
    stopwords = parse_stopwords(inputs.table("stopword_lines"))
    return stopwords.join(word_stats, "word", "left").fillna(0, ["n_tokens", "n_docs"])


def tokenizer_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms on which the report and classifier preprocessing disagree."""
    inputs = Inputs(spark, data_dir)
    return profiling.find_tokenizer_differences(inputs.texts(), inputs.stopwords)


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terms per category and overall, to size a vocabulary before fitting."""
    return estimates.estimate_vocabulary_sizes(Inputs(spark, data_dir).reviews(ML))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stopword candidates: terms that occur in at least 1% of a category's reviews."""
    return estimates.find_frequent_terms(Inputs(spark, data_dir).reviews(REPORT))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six percentiles of review length in tokens, per category."""
    return estimates.compute_length_quantiles(Inputs(spark, data_dir).reviews(ML))
