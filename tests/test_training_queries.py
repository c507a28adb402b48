"""Tests for training queries at full settings, evaluated on objective value and held-out metrics."""

from __future__ import annotations

import json
from datetime import timedelta

import numpy as np
import pytest

from termlens.plans import reports, scoring
from termlens.plans.features_sql import REVIEW_SPLIT, unit_vectors_sql, vocabulary
from termlens.plans.ingest_sql import LENIENT_JSON_REVIEWS
from termlens.plans.inputs_sql import MESSAGES, SPLIT_NAME, ml_documents
from termlens.plans.reports_sql import SELECTED_TERMS_JOB, TERM_REPORT_JOB
from termlens.plans.terms_sql import ranking
from tests import awkward
from tests.support import (
    collect_sorted_rows,
    run_sql,
    generate_labelled_corpus,
    utc,
    write_tables,
)

ALL_DOCS_SQL = ml_documents()
TRAINING_DOCS_SQL = f"FROM ({ALL_DOCS_SQL}) WHERE {SPLIT_NAME} = 'train'"
MIN_F1 = 0.5


@pytest.fixture(scope="module")
def review_dir(tmp_path_factory) -> str:
    """Write the edge-case tables, adding enough reviews to the archive, feed and export to train on."""
    arrival_time = utc("2024-01-01")
    reviews = [
        (
            1000 + n,
            n % 9,
            label,
            None,
            text,
            5 if label == "Book" else n % 6,
            arrival_time,
        )
        for n, (label, text) in enumerate(generate_labelled_corpus(800))
    ]
    messages = [
        (r[0], *r, arrival_time + timedelta(days=r[0] % 60)) for r in reviews[600:]
    ]
    lines = [
        (r[0], "more.jsonl", r[0], json.dumps({"category": r[2], "reviewText": r[4]}))
        for r in reviews
    ]
    extra_rows = {
        "reviews": reviews[:600],
        "review_feed": messages,
        "review_lines": lines,
    }
    tables = {
        name: rows + extra_rows.get(name, []) for name, rows in awkward.TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("reviews"), **tables)


def fetch_sorted_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return sorted(run_sql(statement, data_dir)[1])


def compute_vectors_with_sql(data_dir: str, docs_sql: str, features_sql: str):
    """Return the document categories, feature terms and document-term matrix of unit vectors."""
    ids, categories = zip(
        *fetch_sorted_sql_rows(
            f"SELECT review_id, category FROM ({docs_sql})", data_dir
        )
    )
    terms = [
        term
        for (term,) in fetch_sorted_sql_rows(
            f"SELECT term FROM ({features_sql})", data_dir
        )
    ]
    row_index, column_index = (
        {key: n for n, key in enumerate(keys)} for keys in (ids, terms)
    )
    entries_sql = f"SELECT review_id, term, weight FROM ({unit_vectors_sql(docs_sql, 'review_id', features_sql)})"
    matrix = np.zeros((len(ids), len(terms)))
    for review_id, term, weight in fetch_sorted_sql_rows(entries_sql, data_dir):
        matrix[row_index[review_id], column_index[term]] = weight
    return np.array(categories), terms, matrix


def test_promotes_archive_trained_model_over_worse_stored_model(spark, review_dir):
    candidate, stored = collect_sorted_rows(
        scoring.model_promotion_job(spark, review_dir)
    )
    new_doc_count_sql = f"SELECT count(*) FROM ({ml_documents(MESSAGES)}) ANTI JOIN reviews USING (review_id)"
    assert (
        [candidate[3:4]]
        == [stored[3:4]]
        == fetch_sorted_sql_rows(new_doc_count_sql, review_dir)
    )
    assert candidate[4] > max(stored[4], MIN_F1) and (candidate[-1], stored[-1]) == (
        True,
        False,
    )


def test_classifier_job_trains_on_raw_export(spark, review_dir):
    summary = reports.classifier_job(spark, review_dir).first()
    assert summary.n_docs == len(run_sql(LENIENT_JSON_REVIEWS, review_dir)[1])
    assert summary.test_f1 > 0.4
    assert summary.test_weighted_recall == summary.test_accuracy


def test_all_reports_job_writes_three_reports(spark, review_dir):
    lines_by_report = {}
    for report, line_no, line in collect_sorted_rows(
        reports.all_reports_job(spark, review_dir)
    ):
        lines_by_report.setdefault(report, []).append((line_no, line))
    terms = " ".join(
        term for term, _ in fetch_sorted_sql_rows(SELECTED_TERMS_JOB, review_dir)
    )
    assert lines_by_report["term_report"] == fetch_sorted_sql_rows(
        TERM_REPORT_JOB, review_dir
    )
    assert lines_by_report["selected_terms"] == [
        (1, terms.replace("\n", "\\n").replace("\r", "\\r"))
    ]
    field_names = [
        line.split(" : ")[0].strip()
        for _, line in lines_by_report["classifier_summary"]
    ]
    assert field_names == ["Best params", "Best validation F1", "Test F1"]
