"""Vocabulary, TF-IDF, chi-square selection and vector queries for the review archive and feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, when

from termlens.features import insights, selection
from termlens.features.model import FeatureModel, fit_terms, fit_terms_and_labels
from termlens.functions.dates import utc_week
from termlens.operators.counters import count_documents
from termlens.operators.dictionary import merged_dictionary
from termlens.operators.documents import select_documents
from termlens.operators.splits import TRAIN, assign_fold, in_split, split_dataset
from termlens.operators.term_scores import rank_terms
from termlens.operators.versions import deduplicate_messages
from termlens.plans.inputs import Inputs
from termlens.profiles import ML, REPORT
from termlens.storage import new_work_folder

N_FOLDS = 5


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each category a label index, ordered by frequency."""
    return selection.index_labels(
        select_documents(Inputs(spark, data_dir).table("reviews"), ML)
    )


def review_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled reviews 70/15/15 into train, validation and test, based only on their ID."""
    docs = select_documents(Inputs(spark, data_dir).table("reviews"), ML)
    return split_dataset(docs.select("review_id", "category"), col("review_id"))


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of at most 50,000 terms, with deterministic indices and IDF weights."""
    histogram = selection.count_occurrences(
        Inputs(spark, data_dir).reviews(ML), label_col=None
    )
    return selection.build_vocabulary(histogram).drop("run")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequency and TF-IDF weight of each review's vocabulary terms."""
    return insights.tfidf_entries(Inputs(spark, data_dir).reviews(ML), "review_id")


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's top five terms by TF-IDF."""
    return insights.extract_keywords(Inputs(spark, data_dir).reviews(ML), "review_id")


def feature_independence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square independence test of each vocabulary term against the category.

    Each distinct term frequency is treated as a categorical level.
    """
    histogram = selection.count_occurrences(Inputs(spark, data_dir).reviews(ML))
    test_results = selection.chi2_feature_test(histogram)
    return test_results.select("term", "term_idx", "statistic", "dof", "p_value")


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 2,000 vocabulary terms by chi-square test and assign feature indices."""
    histogram = selection.count_occurrences(Inputs(spark, data_dir).reviews(ML))
    return selection.selected_terms(histogram).select(
        "term", "term_idx", "feature_idx", "idf"
    )


def normalized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled review as an L2-normalized TF-IDF vector over the selected terms."""
    docs = Inputs(spark, data_dir).reviews(ML)
    model, labels = fit_terms_and_labels(docs)
    vectors = model.vectorize(docs).select("review_id", "category", "features")
    indexed = selection.with_label_idx(vectors, labels, "review_id")
    return model.unnest(indexed, "review_id", "label_idx")


def split_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split, vectorize all three splits and write them partitioned by split."""
    docs = Inputs(spark, data_dir).split_reviews()
    model, labels = fit_terms_and_labels(docs.filter(in_split(TRAIN)))
    key_cols = ("review_id", "split_name", "label_idx")
    indexed = selection.with_label_idx(model.vectorize(docs), labels, "review_id")
    vectors = indexed.select(*key_cols, "features")
    folder = new_work_folder(spark, "split_vectors")
    vectors.write.parquet(folder, partitionBy="split_name")
    return model.unnest(spark.read.schema(vectors.schema).parquet(folder), *key_cols)


def feed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a feature model on the archive, then reload it to vectorize the feed."""
    inputs = Inputs(spark, data_dir)
    folder = new_work_folder(spark, "feature_model")
    fitted_model, fitted_labels = fit_terms_and_labels(inputs.reviews(ML))
    fitted_model.save(spark, folder)
    fitted_labels.write.parquet(f"{folder}/label_index")

    model = FeatureModel.load(spark, folder)
    labels = spark.read.parquet(f"{folder}/label_index")
    vectors = model.vectorize(inputs.deliveries(ML, label_col=None))
    messages = deduplicate_messages(vectors, "category", "features")
    indexed = selection.with_label_idx(messages, labels, "message_id")
    return model.unnest(indexed, "message_id", "label_idx")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly coverage of the feed's tokens by the vocabulary and the selected terms."""
    inputs = Inputs(spark, data_dir)
    vocabulary = fit_terms(inputs.reviews(ML), k=ML.vocabulary.size)
    selected = vocabulary.strongest(selection.NUM_FEATURES)
    docs = inputs.deliveries(ML, label_col=None)
    docs = insights.count_known_tokens(docs, vocabulary.terms, "n_known")
    docs = insights.count_known_tokens(docs, selected.terms, "n_selected")
    # Deduplicate redelivered messages after counting, so the shuffle carries counts, not text.
    messages = docs.select(
        "message_id",
        "received_at",
        size("tokens").alias("n_tokens"),
        "n_known",
        "n_selected",
    ).distinct()
    return messages.groupBy(utc_week("received_at").alias("week_start")).agg(
        count("*").alias("n_messages"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(col("n_tokens") - col("n_known")).alias("n_unknown"),
        F.sum("n_selected").alias("n_selected"),
        count_if(col("n_selected") == 0).alias("n_zero_vectors"),
    )


def selection_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each term is in the term report's dictionary, the selected features or both."""
    inputs = Inputs(spark, data_dir)
    report_terms = merged_dictionary(
        rank_terms(count_documents(inputs.reviews(REPORT)))
    )
    histogram = selection.count_occurrences(inputs.reviews(ML))
    vocabulary = selection.selected_terms(histogram, k=histogram.rules.size)
    is_reported = col("best_rank").isNotNull()
    is_selected = col("strength_rank") <= selection.NUM_FEATURES
    found_in = (
        when(is_reported & is_selected, "both")
        .when(is_reported, "report_only")
        .otherwise("selection_only")
    )
    return (
        report_terms.join(vocabulary, "term", "full")
        .filter(is_reported | is_selected)
        .select("term", found_in.alias("found_in"), "best_rank", "term_idx")
    )


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each term is selected when each of five folds is held out in turn."""
    docs = Inputs(spark, data_dir).reviews(ML)
    fold_docs = docs.withColumn("fold", assign_fold(col("review_id"), N_FOLDS))
    return insights.selection_frequencies(
        fold_docs, [col("fold") != n for n in range(N_FOLDS)]
    )


def category_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity of category centroids to find easily confused pairs."""
    docs = Inputs(spark, data_dir).reviews(ML)
    return insights.centroid_similarity(docs, fit_terms(docs))


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each selected term, return the five other selected terms that co-occur with it most."""
    docs = Inputs(spark, data_dir).reviews(ML)
    return insights.correlated_features(docs, fit_terms(docs))
