"""Intermediate tables of the pipeline that builds the term report from the review archive.

Each exposes the output of one step over the full corpus and can be used by downstream jobs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from termlens.operators import counters, dictionary, documents
from termlens.plans.inputs import Inputs
from termlens.plans.terms import top_terms_per_category
from termlens.profiles import ML, REPORT

_ANY_LENGTH = replace(REPORT, min_token_length=1)


def filter_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that have a category."""
    return _read_labelled_reviews(spark, data_dir).select("review_id", "category")


def compose_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each labelled review's summary and body, skipping blank fields."""
    composed = documents.compose_text(
        _read_labelled_reviews(spark, data_dir), documents.REVIEW_TEXT, REPORT
    )
    return composed.select("review_id", "text")


def filter_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts a classifier can score: those with at least one non-space character."""
    reviews = Inputs(spark, data_dir).table("reviews")
    composed = documents.compose_text(reviews, documents.REVIEW_TEXT, ML)
    return documents.filter_nonblank(composed).select("review_id", "text")


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode HTML entities and lowercase each labelled review's text ahead of tokenization."""
    return documents.lowercase_text(
        documents.decode_entities(compose_text(spark, data_dir))
    )


def tokenize_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each labelled review on delimiters, keeping short tokens and stopwords."""
    return documents.format_tokens(_pieces(spark, data_dir), "review_id")


def drop_short_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled review's tokens of two or more characters, including stopwords."""
    return documents.format_tokens(
        documents.drop_short_tokens(_pieces(spark, data_dir)), "review_id"
    )


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index with one row per labelled review and distinct term."""
    docs = Inputs(spark, data_dir).reviews(REPORT)
    return counters.explode_document_terms(docs, "review_id", "category")


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled reviews."""
    return counters.corpus_size(category_sizes(spark, data_dir))


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per category without reading the text columns."""
    return counters.count_labels(_read_labelled_reviews(spark, data_dir))


def term_doc_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency across the labelled reviews."""
    docs = Inputs(spark, data_dir).reviews(REPORT)
    return counters.term_doc_freq(counters.count_documents(docs, keys=()))


def category_term_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency per category."""
    docs = Inputs(spark, data_dir).reviews(REPORT)
    return counters.category_term_freq(counters.count_documents(docs))


def category_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format one term report line per category in the archive."""
    return dictionary.format_category_lines(top_terms_per_category(spark, data_dir))


def _read_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.filter_labelled(
        Inputs(spark, data_dir).table("reviews"), "category", REPORT
    )


def _pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.prepare_documents(
        Inputs(spark, data_dir).texts(), _ANY_LENGTH, stopwords=()
    )
