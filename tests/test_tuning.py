"""Tests for grid search and experiments that train multiple models at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from termlens.learning import tuning
from termlens.learning.tuning import (
    DEFAULT_GRID,
    Hyperparameters,
    grid_search,
    train_text_classifier,
)
from termlens.operators.evaluation import classification_metrics
from termlens.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
    split_dataset,
)
from tests.support import (
    documents,
    collect_sorted_rows,
    generate_labelled_corpus,
    weighted_f1,
)

GRID = [
    Hyperparameters(n_features, 0.01, True, max_iter)
    for n_features in (30, 2)
    for max_iter in (2, 5)
]


@pytest.fixture(scope="module")
def docs(spark):
    return split_dataset(
        documents(spark, generate_labelled_corpus(400)), col("doc_id")
    ).coalesce(2)


@pytest.fixture(scope="module")
def journal(tmp_path_factory):
    return str(tmp_path_factory.mktemp("journal"))


@pytest.fixture(scope="module")
def search(docs, journal):
    return grid_search(docs, journal, GRID)


def compute_metrics(model, docs):
    predictions = model.predict(docs).withColumn("label", col("category"))
    return classification_metrics(predictions).first()


def test_default_grid_varies_last_hyperparameter_fastest():
    assert len(set(DEFAULT_GRID)) == 24
    assert DEFAULT_GRID[:2] == ((2000, 0.01, True, 50), (2000, 0.01, True, 100))
    assert DEFAULT_GRID[2] == (2000, 0.01, False, 50)
    assert DEFAULT_GRID[-1] == (500, 1.0, False, 100)


def test_grid_search_applies_each_feature_count_to_large_vocabulary(spark, tmp_path):
    """Each of the 2,400 terms determines its documents' label, so accuracy tracks the feature count."""
    corpus = [("AB"[n % 2], f"w{n:04d}") for n in range(2400)]
    split = when(col("doc_id") > 2 * len(corpus), VALIDATION).otherwise(TRAIN)
    large_vocab_docs = (
        documents(spark, 3 * corpus).withColumn("split_name", split).coalesce(2)
    )
    grid = [Hyperparameters(500, 0.01, True, 2), Hyperparameters(2000, 0.01, True, 2)]
    search = grid_search(large_vocab_docs, str(tmp_path), grid)
    assert search.best == grid[1] and len(search.classifier.features.terms) == 2000
    for params, score in search.scores.items():
        pairs = [
            (label, label if n < params[0] else "A")
            for n, (label, _) in enumerate(corpus)
        ]
        assert score == pytest.approx(weighted_f1(pairs))


def test_blockwise_search_matches_in_memory_search(docs, search, tmp_path, monkeypatch):
    monkeypatch.setattr("termlens.limits.MAX_WEIGHTS", 100)
    blockwise_search = grid_search(docs, str(tmp_path), GRID)
    assert blockwise_search.scores == pytest.approx(search.scores)
    best_coefficients = (
        blockwise_search.classifier.coefficients[:],
        search.classifier.coefficients,
    )
    np.testing.assert_allclose(*best_coefficients, atol=1e-9)


def test_resumed_search_fits_only_remaining_models(docs, search, tmp_path, monkeypatch):
    original_validate = tuning._validate
    validate_calls = []

    def fail_on_second_call(vectors, sizes, models):
        validate_calls.append(set(models))
        if len(validate_calls) == 2:
            raise InterruptedError
        return original_validate(vectors, sizes, models)

    monkeypatch.setattr(tuning, "_validate", fail_on_second_call)
    with pytest.raises(InterruptedError):
        grid_search(docs, str(tmp_path), GRID)
    resumed_search = grid_search(docs.repartition(3), str(tmp_path), GRID)
    low_iter_params = set(GRID[::2])
    high_iter_params = set(GRID[1::2])
    assert validate_calls == [low_iter_params, high_iter_params, high_iter_params]
    assert resumed_search.scores == pytest.approx(search.scores)


def test_best_model_is_not_refit_or_affected_by_test_split(
    docs, search, journal, monkeypatch
):
    monkeypatch.delattr(tuning, "_train")
    relabelled = when(in_split(TEST), "Unseen").otherwise(col("category"))
    model, summary = train_text_classifier(
        docs.withColumn("category", relabelled), journal, GRID
    )
    np.testing.assert_array_equal(model.coefficients, search.classifier.coefficients)
    row = summary.first()
    assert row.n_train + row.n_validation + row.n_test == row.n_docs == 400
    assert (row.validation_f1, row.test_f1) == (search.scores[search.best], 0.0)


def test_search_restarts_on_changed_input_and_breaks_ties_by_grid_order(
    docs, search, journal
):
    relabelled = when(in_split(VALIDATION), "Unseen").otherwise(col("category"))
    restarted_search = grid_search(
        docs.withColumn("category", relabelled), journal, GRID[::-1]
    )
    assert set(restarted_search.scores.values()) == {0.0} != set(search.scores.values())
    assert collect_sorted_rows(
        restarted_search.table(docs.sparkSession).filter("is_best")
    ) == [(0, *GRID[-1], 0.0, True)]
