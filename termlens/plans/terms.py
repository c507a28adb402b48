"""Queries that rank discriminative terms by category, language, product, rating and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lit

from termlens.functions.dates import utc_year
from termlens.operators import comparisons, dictionary
from termlens.operators.counters import union_counter_views, count_documents
from termlens.operators.documents import REVIEW_TEXT
from termlens.operators.splits import sample_by_key
from termlens.operators.term_scores import (
    CELLS,
    chi2_scores,
    contingency_cells,
    discriminative_terms,
    is_over_represented,
    rank_terms,
)
from termlens.operators.versions import deduplicate_messages
from termlens.plans.inputs import Inputs
from termlens.profiles import REPORT

PREVIEW_FRACTION = 0.1


def term_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents overall, per category, per term, and per (category, term) pair."""
    return union_counter_views(count_documents(Inputs(spark, data_dir).reviews(REPORT)))


def category_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2x2 contingency table and chi-square score per observed (category, term) pair."""
    return chi2_scores(
        contingency_cells(count_documents(Inputs(spark, data_dir).reviews(REPORT)))
    )


def top_terms_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 75 most discriminative terms per category in the review archive."""
    inputs = Inputs(spark, data_dir)
    return discriminative_terms(
        inputs.texts(), "category", REVIEW_TEXT, inputs.stopwords
    )


def top_terms_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 75 most discriminative terms per language in the ``documents`` table."""
    inputs = Inputs(spark, data_dir)
    return discriminative_terms(
        inputs.texts("documents"), "lang", ["text"], inputs.stopwords
    )


def top_terms_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 75 most discriminative terms per product, handling high cardinality and skew."""
    inputs = Inputs(spark, data_dir)
    return discriminative_terms(
        inputs.texts(), "product_id", REVIEW_TEXT, inputs.stopwords, many_labels=True
    )


def merged_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the top terms into a numbered dictionary with each term's best category and rank."""
    merged = dictionary.merged_dictionary(top_terms_per_category(spark, data_dir))
    return dictionary.number_terms(merged)


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews matching each category's top terms, inside and outside that category."""
    docs = Inputs(spark, data_dir).reviews(REPORT)
    return dictionary.compute_dictionary_coverage(
        docs, "review_id", rank_terms(count_documents(docs))
    )


def rating_terms_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 75 over-represented terms per star rating (1 to 5) within each category."""
    docs = Inputs(spark, data_dir).reviews(REPORT).filter(col("rating").between(1, 5))
    doc_counts = count_documents(docs, ["category", "rating"])
    return rank_terms(
        doc_counts, "rating", ["category"], among=is_over_represented()
    ).drop(*CELLS)


def yearly_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms per year and category, and add each term's rank from the previous year."""
    docs = Inputs(spark, data_dir).reviews(REPORT).filter(col("written_at").isNotNull())
    with_year = docs.withColumn("review_year", utc_year("written_at"))
    ranked = rank_terms(
        count_documents(with_year, ["review_year", "category"]), within=["review_year"]
    )
    return comparisons.with_previous_rank(ranked.drop(*CELLS), "review_year")


def category_pair_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ordered category pair, return the top 75 terms over-represented in the first."""
    return comparisons.rank_category_pair_terms(
        count_documents(Inputs(spark, data_dir).reviews(REPORT))
    )


def feed_term_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 75 terms per category with the most drift between the archive and the feed."""
    inputs = Inputs(spark, data_dir)
    archive_docs = inputs.reviews(REPORT).select(
        "category", "tokens", lit(False).alias("is_new")
    )
    deliveries = inputs.deliveries(REPORT).withColumn(
        "tokens", array_distinct("tokens")
    )
    messages = deduplicate_messages(deliveries, "category", "tokens")
    feed_docs = messages.select("category", "tokens", lit(True).alias("is_new"))
    return comparisons.rank_drifted_terms(archive_docs.unionByName(feed_docs))


def sampled_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the term ranking by tokenizing only a deterministic 10% sample of the reviews."""
    docs = Inputs(spark, data_dir).reviews(REPORT)
    return rank_terms(
        count_documents(sample_by_key(docs, col("review_id"), PREVIEW_FRACTION))
    )
