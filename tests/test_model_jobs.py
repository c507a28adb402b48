"""Tests for model evaluation, promotion, labelling and feature jobs with high label cardinality."""

from __future__ import annotations

import json
from fractions import Fraction

import numpy as np
import pytest

from termlens import cli, limits, model_jobs
from termlens.features.model import FeatureModel
from termlens.learning.classifier import Classifier
from termlens.operators.evaluation import precision_thresholds
from termlens.plans import features, reports, scoring
from termlens.sources import sinks
from termlens.sources.local import create_local_dataframe
from tests.support import documents, collect_sorted_rows, utc, write_tables

FEATURES = FeatureModel(("A", "B"), ("aa", "bb"), (1.0, 1.0))
CORRECT_CLASSIFIER = Classifier(FEATURES, np.array([[1.0, 0, 0], [0, 1.0, 0]]))
INVERTED_CLASSIFIER = Classifier(FEATURES, CORRECT_CLASSIFIER.coefficients[::-1])


def test_promotion_requires_better_candidate_and_is_atomic(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, [("A", "aa"), ("B", "bb")])
    output_dir = str(tmp_path)

    def is_live(model):
        live_model = model_jobs.load_live_model(spark, output_dir)
        return np.array_equal(live_model.coefficients, model.coefficients)

    assert collect_sorted_rows(
        model_jobs.run_model_promotion(
            INVERTED_CLASSIFIER, CORRECT_CLASSIFIER, docs, output_dir
        )
    ) == [
        ("candidate", 2, 2, 2, 1.0, 1.0, True),
        ("stored", 2, 2, 2, 0.0, 0.0, False),
    ]
    assert is_live(CORRECT_CLASSIFIER)
    equivalent_model = Classifier(FEATURES, 2 * CORRECT_CLASSIFIER.coefficients)
    model_jobs.run_model_promotion(
        equivalent_model, CORRECT_CLASSIFIER, docs, output_dir
    )
    assert is_live(equivalent_model)
    monkeypatch.delattr(sinks, "write_text_file")
    with pytest.raises(AttributeError):
        model_jobs.run_model_promotion(
            INVERTED_CLASSIFIER, CORRECT_CLASSIFIER, docs, output_dir
        )
    assert is_live(equivalent_model)


def test_metrics_are_null_for_empty_input(spark, tmp_path, empty_dir):
    comparison_df = model_jobs.run_model_promotion(
        INVERTED_CLASSIFIER, CORRECT_CLASSIFIER, documents(spark, []), str(tmp_path)
    )
    assert [row[3:] for row in collect_sorted_rows(comparison_df)] == [
        (0, None, None, False),
        (0, None, None, True),
    ]
    assert collect_sorted_rows(scoring.model_evaluation_job(spark, empty_dir)) == [
        (None, 0, 0, *[None] * 4)
    ]


def test_evaluate_command_writes_all_four_metrics(spark, tmp_path):
    reviews = [("A", "aa"), ("A", "aa"), ("B", "bb"), ("C", "bb")]
    lines = (
        json.dumps({"category": label, "summary": text}) for label, text in reviews
    )
    (tmp_path / "reviews").write_text("\n".join(lines))
    (tmp_path / "stopwords").write_text("the")
    CORRECT_CLASSIFIER.save(spark, str(tmp_path / "model"))
    cli.main(
        [
            "evaluate",
            *(str(tmp_path / n) for n in ("reviews", "stopwords", "model", "out")),
        ]
    )
    overall, per_file = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / model_jobs.MODEL_METRICS))
    )
    assert (
        overall[1:] == per_file[1:] == pytest.approx((4, 1, 2 / 3, 0.75, 0.625, 0.75))
    )


def test_threshold_search_handles_non_monotonic_precision(spark):
    rows = [("a", 5.0, False)] + [("a", 1 + n / 7000, True) for n in range(9)]
    rows += [("a", -1.0, False), ("b", 2.0, True), ("b", 2.0, False)]
    scored_df = create_local_dataframe(
        spark, rows, "name string, margin double, is_right boolean"
    )
    assert collect_sorted_rows(
        precision_thresholds(scored_df, ["name"], Fraction(9, 10))
    ) == [("a", 1.0)]


def test_feature_jobs_support_high_cardinality_labels(spark, tmp_path, monkeypatch):
    n_labels, day = 10_001, utc("2024-01-01")
    reviews = [
        (n, 1, f"c{n:05d}", None, "ab"[n % 2] * 2, 5, day) for n in range(n_labels)
    ]
    data_dir = write_tables(
        tmp_path,
        reviews=reviews,
        review_feed=[(1, *reviews[7], day), (2, 2, 1, "new", None, "aa", 5, day, day)],
        csv_lines=[(r[0], "a.csv", r[0] + 1, f"{r[2]},{r[4]}") for r in reviews],
    )
    monkeypatch.setattr(limits, "MAX_CLASSES", 10)
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", 5000)
    vectors_df = features.normalized_vectors(spark, data_dir).select(
        "review_id", "label_idx"
    )
    assert collect_sorted_rows(vectors_df) == [(n, n) for n in range(n_labels)]
    assert [
        row[1] for row in collect_sorted_rows(features.feed_vectors(spark, data_dir))
    ] == [7, n_labels]
    assert features.split_vectors(spark, data_dir).count() == n_labels
    assert reports.csv_features_job(spark, data_dir).count() == n_labels
    assert collect_sorted_rows(features.vocabulary_coverage(spark, data_dir)) == [
        (day.date(), 2, 2, 0, 2, 0)
    ]
