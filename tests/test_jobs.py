"""Tests for the file-based jobs and their CLI."""

from __future__ import annotations

import json
import math
import random
import re
from collections import Counter

import pytest

from termlens import cli, jobs
from termlens.learning.classifier import Classifier
from termlens.learning.tuning import Hyperparameters
from termlens.plans import ingest, reports, text
from termlens.plans.catalog import named_queries
from termlens.plans.inputs import Inputs
from termlens.sources.tables import table_path
from tests import awkward
from tests.selection_by_hand import reference_select_terms
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
    generate_labelled_corpus,
    write_rows,
    write_tables,
)

GRID = [Hyperparameters(40, 0.01, True, 8), Hyperparameters(1, 1.0, False, 8)]


@pytest.fixture
def locations(tmp_path):
    """Return paths to reviews (one third duplicates), a stopword file and an output directory."""
    corpus = generate_labelled_corpus(400) + [("Book", "bookaa the")] * 200
    lines = [
        json.dumps({"category": label, "reviewText": review_text})
        for label, review_text in corpus
    ]
    # The two invalid lines are synthetic test data.
    (tmp_path / "reviews.jsonl").write_text("\n".join([*lines, "{bad", "[]"]))
    (tmp_path / "stopwords.txt").write_text("THE\n")
    return [str(tmp_path / name) for name in ("reviews.jsonl", "stopwords.txt", "out")]


def read_reports(tmp_path) -> dict[str, str]:
    return {path.name: path.read_text() for path in (tmp_path / "out").glob("*.txt")}


def test_completed_reports_survive_interruption_and_are_overwritten_on_rerun(
    spark, tmp_path, locations, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "run_classifier", raise_interrupted)
        jobs.run_all_reports(spark, *locations)
    completed_reports = read_reports(tmp_path)
    assert completed_reports.keys() == {jobs.TERM_REPORT, jobs.SELECTED_TERMS}
    terms = completed_reports[jobs.SELECTED_TERMS].removesuffix("\n").split(" ")
    assert terms == sorted(set(terms)) and "bookaa" in terms and "the" not in terms

    jobs.run_all_reports(spark, *locations, GRID)
    rerun_reports = read_reports(tmp_path)
    assert re.fullmatch(
        r"Best params        : {'numTopFeatures': 40, 'regParam': 0.01, 'standardization': True,"
        r" 'maxIter': 8}\nBest validation F1 : 0\.\d{4}\nTest F1            : 0\.\d{4}\n",
        rerun_reports.pop(jobs.CLASSIFIER_SUMMARY),
    )
    assert rerun_reports == completed_reports


def test_classifier_job_is_deterministic_and_distributes_duplicates_across_splits(
    spark, locations
):
    first, second = (
        jobs.run_classifier(spark, *locations, GRID).first() for _ in range(2)
    )
    assert first == second
    split_ratios = [
        size / first.n_docs
        for size in (first.n_train, first.n_validation, first.n_test)
    ]
    assert split_ratios == pytest.approx([0.7, 0.15, 0.15], abs=0.05)
    assert first.test_f1 > 0.75
    saved_model = Classifier.load(spark, f"{locations[-1]}/{jobs.CLASSIFIER_MODEL}")
    assert len(saved_model.features.terms) == 40
    saved_metrics = spark.read.json(
        f"{locations[-1]}/{jobs.CLASSIFIER_METRICS}"
    ).first()
    assert saved_metrics.asDict() == first.asDict()


def test_review_splits_are_independent_of_file_layout(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("termlens.sources.lines.LINES_PER_PART", 70)
    lines = [
        (
            n,
            f"export {n % 2}",
            n // 2 + 1,
            json.dumps({"category": f"c{n}", "summary": "same"}),
        )
        for n in range(400)
    ]

    def compute_splits(name, rows, n_files, split_bytes):
        for part in range(n_files):
            path = f"{table_path(str(tmp_path / name), 'review_lines')}/{part}.parquet"
            write_rows(path, "review_lines", rows[part::n_files])
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            files = Inputs(spark, str(tmp_path / name)).original_files("review_lines")
            return collect_sorted_rows(jobs.read_split_reviews(spark, files, ()))

    baseline = compute_splits("plain", lines, 1, "128m")
    assert len(baseline) == 400 and len({split for *_, split in baseline}) == 3
    assert (
        compute_splits("shuffled", random.Random(0).sample(lines, 400), 5, "1500")
        == baseline
    )


def test_csv_import_uses_per_file_headers(spark, tmp_path):
    files = {
        "a": [
            "",
            "id,text,label",
            '1,"x, \\"y\\"",A',
            "id,text,label",
            " ",
            "2,z",
            "3,,B,extra",
        ],
        "b": ["label,text,label", "A,x,A"],
        "c": ["label,text"],
    }
    lines = [
        (name, n, line)
        for name, file_lines in files.items()
        for n, line in enumerate(file_lines, 1)
    ]
    data_dir = write_tables(
        tmp_path, csv_lines=[(n, *line) for n, line in enumerate(lines[::-1])]
    )
    for _ in range(2):
        records = collect_sorted_rows(
            ingest.csv_import_job(spark, data_dir, str(tmp_path / "out"))
        )
    assert records == [
        ("a", 3, "A", 'x, "y"', "ok"),
        ("a", 6, None, "z", "no_label"),
        ("a", 7, "B", None, "no_text"),
        ("b", 2, None, None, "bad_header"),
    ]
    imported, quarantined = (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "out" / name)))
        for name in (jobs.LABELLED_TEXT, jobs.CSV_QUARANTINE)
    )
    assert imported == [records[0][:4]]
    assert quarantined == [
        (name, n, reason, files[name][n - 1]) for name, n, *_, reason in records[1:]
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_csv_features_match_reference_tfidf(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = [
        (label, Counter(tokens.split(" ") if n_tokens else []))
        for label, tokens, n_tokens in collect_sorted_rows(
            text.whitespace_tokens(spark, data_dir)
        )
    ]
    doc_freq = Counter(term for _, counts in docs for term in counts)
    term_index = {
        term: position
        for position, term in enumerate(reference_select_terms(docs, 2000))
    }

    expected = []
    for label, counts in docs:
        entries = [
            (
                label,
                term_index[term],
                term,
                tf * math.log((len(docs) + 1) / (doc_freq[term] + 1)),
            )
            for term, tf in counts.items()
            if term in term_index
        ]
        expected += entries or [(label, None, None, None)]
    assert_same_rows(reports.csv_features_job(spark, data_dir), expected)


def test_csv_command_writes_sparse_vectors_as_json_lines(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "text,label\nPlot plot cable,A\nplot,A\ncable,B\nthe,B\n,B\n"
    )
    for header_args in (["--header", "text,label"], []):
        cli.main(
            [
                "csv-features",
                str(tmp_path / "in.csv"),
                str(tmp_path),
                "-k",
                "1",
                *header_args,
            ]
        )
    output = "".join(
        path.read_text() for path in (tmp_path / jobs.FEATURES).glob("part-*")
    )
    idf = math.log(5 / 3)
    assert [json.loads(line) for line in sorted(output.splitlines())] == [
        {
            "label": label,
            "selectedFeatures": {
                "type": 0,
                "size": 1,
                "indices": [0] * len(values),
                "values": pytest.approx(values),
            },
        }
        for label, values in [("A", [idf]), ("A", [2 * idf]), ("B", []), ("B", [])]
    ]


def test_audit_command_quarantines_invalid_lines_with_line_numbers(
    spark, tmp_path, capsys
):
    (tmp_path / "export.jsonl").write_text("\n".join(awkward.EXPORT_LINES) + "\n")
    cli.main(["audit", str(tmp_path / "export.jsonl"), str(tmp_path)])
    assert "malformed" in capsys.readouterr().out
    quarantined = spark.read.parquet(str(tmp_path / jobs.QUARANTINE)).collect()
    outcomes = {row.outcome for row in quarantined}
    assert outcomes == {"blank", "malformed", "not_object", "no_category"}
    assert all(row.line == awkward.EXPORT_LINES[row.line_no - 1] for row in quarantined)


def test_queries_can_be_listed_and_saved(spark, tmp_path, awkward_dir, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
    cli.main(["query", "corpus_size", awkward_dir, "--save", str(tmp_path / "result")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [(15,)]


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "no_such_query", "data"],
        ["query", "corpus_size", "data", "--folder", "x"],
        ["term-report", "a", "b", "c", "-k", "0"],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
