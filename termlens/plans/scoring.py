"""Scoring, diagnostics and retraining for the stored one-vs-rest model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termlens import model_jobs
from termlens.functions.text import is_present
from termlens.learning import diagnostics
from termlens.learning.solver import SvmSettings
from termlens.learning.svm import fit_classifier, retrain
from termlens.operators.evaluation import majority_vote
from termlens.operators.versions import deduplicate_messages, exclude_archived_reviews
from termlens.plans.inputs import Inputs
from termlens.profiles import ML
from termlens.sources.local import create_local_dataframe
from termlens.storage import checkpoint, new_work_folder

RETRAINING = SvmSettings(
    reg_param=0.01, standardization=False, max_iter=math.inf, tol=1e-4
)


def stored_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's predicted category and margin for every review that has text."""
    inputs = Inputs(spark, data_dir)
    predictions = inputs.stored_model().predict(inputs.reviews(ML, label_col=None))
    return predictions.select("review_id", "n_features", "prediction", "margin")


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing terms for each of the stored model's predictions."""
    inputs = Inputs(spark, data_dir)
    return inputs.stored_model().explain(
        inputs.reviews(ML, label_col=None), "review_id"
    )


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's 100 highest-confidence misclassifications per category."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.worst_errors(
        inputs.reviews(ML), inputs.stored_model(), "review_id"
    )


def product_category_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category by majority vote of its reviews with at least one feature."""
    inputs = Inputs(spark, data_dir)
    predictions = inputs.stored_model().predict(
        inputs.reviews(ML, label_col="product_id")
    )
    return majority_vote(predictions.filter(col("n_features") > 0), ["product_id"])


def stored_model_class_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's per-class hinge loss and exact ROC AUC."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.evaluate_per_class(inputs.reviews(ML), inputs.stored_model())


def stored_model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the stored model with a warm start, save it, and report per-class objective values.

    The model is saved only if every class has converged.
    """
    inputs = Inputs(spark, data_dir)
    docs = inputs.reviews(ML)
    model = inputs.stored_model()
    fit = retrain(docs, model, RETRAINING)
    labels = model.features.labels
    solver_runs = fit.descents()
    if unconverged := [
        label for label, run in zip(labels, solver_runs) if not run.converged
    ]:
        raise ArithmeticError(
            f"retraining stalled before convergence for {unconverged}"
        )
    fit.classifier().save(spark, new_work_folder(spark, "retrained_model"))
    rows = []
    for category, n_positive, run in zip(labels, fit.class_sizes, solver_runs):
        history = run.history or [None]
        rows.append((category, n_positive, history[0], history[-1], len(history) - 1))
    return create_local_dataframe(
        spark,
        rows,
        "category string, n_positive bigint, objective_before double, objective_after double,"
        " n_iterations int",
    )


def model_evaluation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the stored model's four evaluation metrics per raw export file and overall."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.lines_by_file("review_lines")
    output = output or new_work_folder(spark, "model_metrics")
    return model_jobs.run_model_evaluation(
        lines, inputs.stopwords, inputs.stored_model(), output
    )


def model_promotion_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare a candidate with the stored model on unseen reviews and promote the better one.

    The candidate is trained on the full archive.
    """
    inputs = Inputs(spark, data_dir)
    messages = deduplicate_messages(
        inputs.deliveries(ML), "review_id", "category", "tokens"
    )
    holdout = exclude_archived_reviews(checkpoint(messages), inputs.table("reviews"))
    candidate = fit_classifier(inputs.reviews(ML))
    output = output or new_work_folder(spark, "live")
    return model_jobs.run_model_promotion(
        inputs.stored_model(), candidate, holdout, output
    )


def label_triage_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score unlabelled messages; accept at 90% precision and flag the rest for manual review."""
    inputs = Inputs(spark, data_dir)
    is_labelled = is_present(col("category"), ML.label)
    unlabelled = inputs.deliveries(ML, label_col=None).filter(~is_labelled)
    output = output or new_work_folder(spark, "triage")
    return model_jobs.run_label_triage(
        inputs.stored_model(), inputs.reviews(ML), unlabelled, output
    )
