"""Classifier evaluation queries over the prediction log. Retried predictions count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.operators import evaluation
from termlens.operators.comparisons import rank_misclassification_terms
from termlens.plans.inputs import Inputs

_PER_MODEL = ("model_name",)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weighted F1, accuracy, weighted precision and weighted recall."""
    return evaluation.weighted_metrics(_confusion(spark, data_dir), _PER_MODEL)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and category."""
    return evaluation.class_metrics(_confusion(spark, data_dir), _PER_MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, as counts and normalized by true category."""
    return evaluation.with_label_share(_confusion(spark, data_dir), _PER_MODEL)


def f1_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's weighted F1."""
    return evaluation.bootstrap_f1(_confusion(spark, data_dir), _PER_MODEL)


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the reviews both scored, using McNemar's statistic."""
    log = Inputs(spark, data_dir).table("prediction_log")
    return evaluation.compare_models(evaluation.filter_valid_predictions(log))


def misclassification_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 75 terms most associated with each model's misclassified reviews."""
    inputs = Inputs(spark, data_dir)
    predictions = evaluation.deduplicate_predictions(
        inputs.table("prediction_log"), "review_id"
    )
    return rank_misclassification_terms(predictions, inputs.texts(), inputs.stopwords)


def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = evaluation.deduplicate_predictions(
        Inputs(spark, data_dir).table("prediction_log")
    )
    return evaluation.confusion_counts(predictions, _PER_MODEL)
