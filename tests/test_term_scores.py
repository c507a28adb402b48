"""Tests for counters, chi-square scores and rankings on small, manually verifiable corpora."""

from __future__ import annotations

import random
from dataclasses import replace
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from termlens import limits
from termlens.operators import term_scores
from termlens.operators.comparisons import rank_category_pair_terms
from termlens.operators.counters import (
    add_counters,
    count_documents,
    build_high_cardinality_counters,
)
from termlens.operators.dictionary import compute_dictionary_coverage
from termlens.operators.documents import REVIEW_TEXT, prepare_documents
from termlens.operators.term_scores import (
    chi2_scores,
    contingency_cells,
    discriminative_terms,
    rank_terms,
)
from termlens.plans.terms import top_terms_per_product
from termlens.profiles import BASIC, ML, REPORT, PresenceRule
from termlens.sources.local import create_local_dataframe
from termlens.sources.sinks import write_term_report
from termlens.sources.tables import SCHEMAS
from tests import awkward
from tests.support import (
    assert_same_rows,
    documents,
    collect_sorted_rows,
    session_settings,
    measure_shuffle_metric,
    generate_labelled_corpus,
    write_tables,
)

COUNTERS_SCHEMA = "category string, term string, n_docs bigint"
STOPWORDS = {"the", "was"}


@pytest.fixture(scope="module")
def six_reviews(spark):
    return create_local_dataframe(spark, awkward.REVIEWS[:6], SCHEMAS["reviews"])


def generate_product_reviews(n_products: int, n_words: int) -> list[tuple[int, str]]:
    """Generate four synthetic reviews per product, plus a hot key (product 0) with 20% of all rows."""
    rng = random.Random(5)
    words = ["".join(letters) for letters in permutations("abcdefghijkl", 3)]
    weights = [rank**-0.5 for rank in range(1, len(words) + 1)]
    products = [*range(1, n_products + 1)] * 4 + [0] * n_products
    return [
        (product, " ".join(rng.choices(words, weights, k=n_words)))
        for product in products
    ]


def test_rank_terms_matches_manually_computed_values(six_reviews):
    ranked = rank_terms(
        count_documents(prepare_documents(six_reviews, REPORT, STOPWORDS))
    )
    assert_same_rows(
        ranked,
        [
            ("Book", "plot", 2, 1, 0, 3, 3.0, 1),
            ("Book", "author", 1, 2, 0, 3, 1.2, 2),
            ("Book", "twist", 1, 2, 0, 3, 1.2, 3),
            ("Book", "great", 2, 1, 1, 2, 2 / 3, 4),
            ("Book", "slow", 1, 2, 1, 2, 0.0, 5),
            ("Tech", "battery", 2, 1, 0, 3, 3.0, 1),
            ("Tech", "cable", 1, 2, 0, 3, 1.2, 2),
            ("Tech", "usb", 1, 2, 0, 3, 1.2, 3),
            ("Tech", "great", 1, 2, 2, 1, 2 / 3, 4),
            ("Tech", "slow", 1, 2, 1, 2, 0.0, 5),
        ],
    )


def test_report_writes_one_line_per_category_then_dictionary(six_reviews, tmp_path):
    ranked = discriminative_terms(six_reviews, "category", REVIEW_TEXT, STOPWORDS, k=2)
    write_term_report(ranked, str(tmp_path / "report.txt"))
    assert (tmp_path / "report.txt").read_text() == (
        "Book plot:3.000000 author:1.200000\n"
        "Tech battery:3.000000 cable:1.200000\n"
        "author battery cable plot\n"
    )


@pytest.mark.parametrize("half", [10_000, 10**12])
def test_chi2_of_perfect_predictor_equals_corpus_size_without_overflow(spark, half):
    rows = [(label, term, half) for label in "AB" for term in (None, "everywhere")]
    scores = chi2_scores(
        contingency_cells(
            create_local_dataframe(spark, [*rows, ("A", "x", half)], COUNTERS_SCHEMA)
        )
    )
    assert_same_rows(
        scores.select("category", "term", "chi2"),
        [("A", "x", 2.0 * half), ("A", "everywhere", 0.0), ("B", "everywhere", 0.0)],
    )


def test_merged_partial_counters_match_full_counters(spark):
    docs = documents(spark, generate_labelled_corpus(200))
    partial_counters = [
        count_documents(docs.filter(f"doc_id % 2 = {parity}")) for parity in (0, 1)
    ]
    assert_same_rows(
        add_counters(partial_counters[0].union(partial_counters[1])),
        collect_sorted_rows(count_documents(docs)),
    )


@pytest.mark.parametrize("within", [(), ("shop",)])
def test_contingency_cells_unchanged_above_broadcast_limit(spark, monkeypatch, within):
    docs = documents(spark, generate_labelled_corpus(300)).selectExpr(
        "*", "doc_id % 3 AS shop"
    )
    counters = count_documents(docs, [*within, "category"])
    expected = collect_sorted_rows(contingency_cells(counters, within=within))
    assert {sum(row[-4:]) for row in expected} == {100 if within else 300}
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", 1)
    assert_same_rows(contingency_cells(counters, within=within), expected)


@pytest.mark.parametrize(
    ("profile", "max_common_terms"),
    [
        (REPORT, 10_000),
        (ML, 100),
        (BASIC, 0),
        (replace(REPORT, label=PresenceRule.OPTIONAL), 100),
    ],
)
def test_many_labels_mode_matches_default_on_edge_cases(
    spark, monkeypatch, profile, max_common_terms
):
    monkeypatch.setattr(term_scores, "MAX_COMMON_KEYS", max_common_terms)
    reviews = generate_product_reviews(150, 8)
    edge_cases = [
        (None, "abc unlabelled"),
        (0, None),
        (1, None),
        (2, ""),
        (900, None),
        (901, "the  was"),
    ]
    df = create_local_dataframe(
        spark,
        [*reviews, *reviews[:9], *edge_cases, *edge_cases],
        "product bigint, body string",
    )
    default_df, many_labels_df = (
        discriminative_terms(
            df, "product", ["body"], STOPWORDS, 5, profile, many_labels
        )
        for many_labels in (False, True)
    )
    assert many_labels_df.schema == default_df.schema
    assert collect_sorted_rows(many_labels_df) == collect_sorted_rows(default_df)


@pytest.mark.parametrize("rows", [[], [(None, "no label")], [(1, None)]])
def test_many_labels_mode_returns_no_rows_without_labelled_terms(spark, rows):
    rows = create_local_dataframe(spark, rows, "product bigint, body string")
    assert (
        collect_sorted_rows(
            discriminative_terms(rows, "product", ["body"], (), many_labels=True)
        )
        == []
    )


def test_only_hot_labels_span_multiple_partitions(spark):
    docs = documents(
        spark,
        [(str(product), text) for product, text in generate_product_reviews(200, 8)],
    )
    counters = build_high_cardinality_counters(docs, "category", lambda df: df)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        label_partitions = counters.select(
            "category", spark_partition_id().alias("task")
        )
        n_tasks = dict(
            collect_sorted_rows(
                label_partitions.groupBy("category").agg(count_distinct("task"))
            )
        )
    assert n_tasks.pop("0") == 8
    assert list(n_tasks.values()) == [1] * 200


def test_product_ranking_shuffles_fewer_rows_than_product_term_pairs(spark, tmp_path):
    reviews = generate_product_reviews(400, 100)
    rows = [
        (n, product, None, None, text, 5, None)
        for n, (product, text) in enumerate(reviews)
    ]
    data_dir = write_tables(tmp_path, reviews=rows)
    n_pairs = len(
        {(product, term) for product, text in reviews for term in text.split()}
    )
    n_shuffled_rows = measure_shuffle_metric(
        lambda: top_terms_per_product(spark, data_dir), "shuffleRecordsWritten"
    )
    assert 0 < n_shuffled_rows < n_pairs


def test_dictionary_coverage_unchanged_above_broadcast_limit(spark, monkeypatch):
    docs = documents(spark, generate_labelled_corpus(300))
    ranked = rank_terms(count_documents(docs), k=2)
    expected = collect_sorted_rows(compute_dictionary_coverage(docs, "doc_id", ranked))
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", 1)
    assert_same_rows(compute_dictionary_coverage(docs, "doc_id", ranked), expected)


@pytest.mark.parametrize(("k", "broadcast_limit"), [(1, 1000), (6, 1)])
def test_pruned_category_pair_ranking_matches_brute_force(
    spark, monkeypatch, k, broadcast_limit
):
    corpus = generate_labelled_corpus(400)
    docs_by_label = {}
    for label, text in corpus:
        docs_by_label.setdefault(label, []).append(set(text.split()))
    expected = []
    for (label, label_docs), (other_label, other_docs) in permutations(
        docs_by_label.items(), 2
    ):
        scores = []
        for term in set().union(*label_docs):
            a, c = (
                sum(term in doc for doc in docs) for docs in (label_docs, other_docs)
            )
            b, d = len(label_docs) - a, len(other_docs) - c
            if a * d > b * c:
                marginal_product = (a + b) * (c + d) * (a + c) * (b + d)
                scores.append(
                    (
                        -Fraction(
                            (a + b + c + d) * (a * d - b * c) ** 2, marginal_product
                        ),
                        term,
                    )
                )
        top_terms = enumerate(sorted(scores)[:k], 1)
        expected += [
            (label, other_label, term, float(-score), rank)
            for rank, (score, term) in top_terms
        ]
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", broadcast_limit)
    assert_same_rows(
        rank_category_pair_terms(count_documents(documents(spark, corpus)), k), expected
    )
