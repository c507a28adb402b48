"""Tests for metrics, confidence intervals and AUC against row-level reference calculations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from termlens.operators.evaluation import (
    binary_quality,
    bootstrap_f1,
    classification_metrics,
    confusion_counts,
)
from termlens.plans import evaluation
from termlens.sources.local import create_local_dataframe
from tests.support import assert_same_rows, collect_sorted_rows, weighted_f1

PAIRS_SCHEMA = "label double, prediction double"


def generate_noisy_predictions(n_rows: int) -> list[tuple[int, int]]:
    rng = random.Random(5)
    labels = rng.choices(range(4), weights=(8, 4, 2, 1), k=n_rows)
    return [
        (label, label if rng.random() < 0.6 else rng.choice((0, 1, 7)))
        for label in labels
    ]


def test_metrics_match_hand_computed_values(spark):
    predictions_df = create_local_dataframe(
        spark, [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 0)], PAIRS_SCHEMA
    )
    assert_same_rows(
        classification_metrics(predictions_df), [(6, 19 / 42, 0.5, 5 / 12, 0.5)]
    )
    assert_same_rows(
        classification_metrics(predictions_df.limit(0)), [(0, 0.0, 0.0, 0.0, 0.0)]
    )


def test_metrics_match_spark_ml(spark):
    predictions_df = create_local_dataframe(
        spark, generate_noisy_predictions(500), PAIRS_SCHEMA
    )
    metric_names = ("f1", "accuracy", "weightedPrecision", "weightedRecall")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(predictions_df)
        for name in metric_names
    ]
    assert_same_rows(classification_metrics(predictions_df), [(500, *expected)])


def test_f1_confidence_interval_matches_row_level_bootstrap(spark):
    pairs = generate_noisy_predictions(60)
    rng = random.Random(9)
    bootstrap_scores = [weighted_f1(rng.choices(pairs, k=60)) for _ in range(10_000)]
    predictions_df = create_local_dataframe(
        spark, [("m", *pair) for pair in pairs], f"model string, {PAIRS_SCHEMA}"
    )
    intervals = [
        collect_sorted_rows(
            bootstrap_f1(
                confusion_counts(predictions_df.repartition(n), ["model"]), ["model"]
            )
        )
        for n in (1, 5)
    ]
    assert intervals[0] == intervals[1]
    [(_, n_scored, f1, low, high)] = intervals[0]
    assert (n_scored, f1) == (60, pytest.approx(weighted_f1(pairs)))
    assert (
        np.percentile(bootstrap_scores, 1)
        <= low
        <= np.percentile(bootstrap_scores, 4.5)
    )
    assert (
        np.percentile(bootstrap_scores, 95.5)
        <= high
        <= np.percentile(bootstrap_scores, 99)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_confidence_interval_contains_f1_for_every_logged_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    intervals = collect_sorted_rows(evaluation.f1_confidence_intervals(spark, data_dir))
    metrics_df = evaluation.classification_metrics(spark, data_dir)
    assert_same_rows(
        metrics_df.select("model_name", "n_scored", "f1"), [r[:3] for r in intervals]
    )
    assert all(0 <= low <= f1 <= high <= 1 for _, _, f1, low, high in intervals)


def test_auc_matches_pairwise_calculation(spark):
    rng = np.random.default_rng(2)
    is_positive = rng.random(900) < 0.3
    scales = rng.choice([0.0, 0.0004, 3.0], 900)
    margins = np.round(scales * (rng.normal(size=900) + is_positive), 5)
    positives = margins[is_positive][:, None]
    negatives = margins[~is_positive]
    auc = ((positives > negatives) + 0.5 * (positives == negatives)).mean()
    hinge_loss = np.maximum(0, 1 - np.where(is_positive, margins, -margins)).mean()
    rows = [*zip(["mixed"] * 900, margins, is_positive), ("one-sided", -3.0, False)]
    scored_df = create_local_dataframe(
        spark, rows, "name string, margin double, is_positive boolean"
    )
    assert_same_rows(
        binary_quality(scored_df, ["name"]),
        [
            ("mixed", len(positives), len(negatives), hinge_loss, auc),
            ("one-sided", 0, 1, 0.0, None),
        ],
    )
