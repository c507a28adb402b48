"""Test that bounded-memory sketches stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import pytest

from termlens.operators.estimates import find_frequent_terms, estimate_vocabulary_sizes
from termlens.plans import text
from termlens.plans.inputs import Inputs
from termlens.profiles import ML, REPORT
from tests.support import documents, collect_sorted_rows, session_settings


def assert_sizes_are_close(estimates, docs):
    groups = {None: []}
    for category, tokens in collect_sorted_rows(docs.select("category", "tokens")):
        groups.setdefault(category, []).append(tokens)
        groups[None].append(tokens)
    actual = {
        category: metrics for category, *metrics in collect_sorted_rows(estimates)
    }
    assert actual.keys() == groups.keys()
    for category, token_lists in groups.items():
        n_terms = pytest.approx(len(set().union(*token_lists)), rel=0.03)
        assert actual[category] == [
            len(token_lists),
            sum(map(len, token_lists)),
            n_terms,
        ]


def assert_frequent_terms_are_found(estimates, docs):
    rows = collect_sorted_rows(docs.select("category", "tokens"))
    category_sizes = Counter(category for category, _ in rows)
    exact_counts = Counter(
        (category, term) for category, tokens in rows for term in set(tokens)
    )
    actual = collect_sorted_rows(estimates)
    required = {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * category_sizes[key[0]]
    }
    assert required <= {row[:2] for row in actual}
    for category, term, n_docs, estimate in actual:
        assert n_docs == category_sizes[category]
        assert (
            0.008 * n_docs
            <= estimate
            <= exact_counts[category, term]
            <= estimate + 0.002 * n_docs
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_review_estimates_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    inputs = Inputs(spark, data_dir)
    assert_sizes_are_close(
        text.approx_vocabulary_sizes(spark, data_dir), inputs.reviews(ML)
    )
    frequent_terms = text.approx_frequent_terms(spark, data_dir)
    assert_frequent_terms_are_found(frequent_terms, inputs.reviews(REPORT))


def test_estimates_handle_long_tail_and_terms_near_threshold(spark):
    def make_text(n):
        periodic = [
            f"every{step}" for step in (2, 90, 100, 110, 126, 600) if n % step == 0
        ]
        bursty = ["burst"] if n < 180 or n % 700 == 0 else []
        return " ".join([f"once{n}", *periodic, *bursty])

    docs = documents(
        spark, [*(("Big", make_text(n)) for n in range(20_000)), ("Silent", "")]
    )
    assert_sizes_are_close(estimate_vocabulary_sizes(docs), docs)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
    ):
        assert_frequent_terms_are_found(find_frequent_terms(docs), docs)
