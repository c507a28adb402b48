"""Tests for the language, toxicity and quality classifiers: math, held-out accuracy and edge cases.

All languages, toxic words and low-quality texts are synthetic.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from termlens.llm.language_id import fit_language_model, identify_languages
from termlens.llm.quality import fit_quality_model, risk_gradients, score_quality
from termlens.llm.sampling import labelled_texts, sample_texts
from termlens.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from termlens.sources.local import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

SYLLABLES = {"ka": "ka lo mi ne ru", "mi": "mi ne ru tä ße", "ру": "ру да не ко"}
TOXIC_WORDS = ("grumpox", "snarfwit", "blorgface", "dunkle")


def create_labelled_df(spark, rows, label_schema):
    return create_local_dataframe(spark, rows, f"text string, {label_schema}").coalesce(
        3
    )


def accuracy(scored, expected, column):
    return np.mean(
        [
            value == expected[doc_id]
            for doc_id, value in collect_sorted_rows(scored.select("doc_id", column))
        ]
    )


def assert_scores_edge_case_rows(spark, score_fn):
    """Assert that every row is scored without a shuffle and that null and empty texts score the same."""
    scored = score_fn(
        with_extra_columns(
            create_corpus_df(spark, make_edge_case_rows()), "score", "predicted"
        )
    )
    assert "Exchange" not in get_physical_plan(scored)
    rows = collect_sorted_rows(scored.select("doc_id", "text", "score"))
    assert_same_rows([row[:2] for row in rows], make_edge_case_rows())
    scores_by_text = {text: score for _, text, score in rows}
    assert (
        all(0 <= score <= 1 for score in scores_by_text.values())
        and scores_by_text[None] == scores_by_text[""]
    )
    assert collect_sorted_rows(score_fn(create_corpus_df(spark, []))) == []
    return scores_by_text


def test_sample_is_bounded_stratified_and_deterministic(spark):
    rows = (
        [(f"{n:036d}", "many") for n in range(3000)]
        + [("same", "few")] * 50
        + [("x", "few")]
    )
    sample = collect_sorted_rows(
        sample_texts(create_labelled_df(spark, rows, "label string"), 20_000)
    )
    assert Counter((label, n) for label, _, n in sample) == {
        ("many", 3000): 100,
        ("few", 51): 2,
    }
    assert (
        collect_sorted_rows(
            sample_texts(create_labelled_df(spark, rows[::-1], "label string"), 20_000)
        )
        == sample
    )


def test_large_label_table_is_downsampled_uniformly_without_shuffling_corpus(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = docs.selectExpr(
        "doc_id", "if(doc_id % 10 = 1, NULL, int(doc_id % 10 = 0)) AS toxic"
    )
    downsampled = labelled_texts(docs, labels, "toxic", rows_per_class=4000)
    assert "Exchange hash" not in get_physical_plan(downsampled)
    class_counts = dict(collect_sorted_rows(downsampled.groupBy("toxic").count()))
    assert class_counts == pytest.approx({0: 4000, 1: 500}, rel=0.15)


def reference_ppm_bits(training_texts, text, order):
    """Compute the code length in bits, symbol by symbol, using PPM method C with exclusions."""

    def get_context_symbol_pairs(words):
        data = bytes(order) + f" {words} ".encode()
        return [(data[n - order : n], data[n]) for n in range(order + 1, len(data))]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        pair for words in training_texts for pair in get_context_symbol_pairs(words)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1
    bits = 0.0
    for context, symbol in get_context_symbol_pairs(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                n for other, n in counts.items() if other not in excluded
            )
            bits -= math.log2(counts.get(symbol, len(counts)) / total)
            if symbol in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    training_texts = ["abracadabra cadabra", "a bad café", "barbara"]
    texts = ["abracadabra", "dab a cab", "zebra é 漢", "b"]
    docs = create_labelled_df(
        spark, [(text, "xx") for text in training_texts], "lang string"
    )
    scored = identify_languages(
        create_corpus_df(spark, enumerate(texts)), fit_language_model(docs, order)
    )
    expected = [
        (n, reference_ppm_bits(training_texts, text, order))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(scored.select("doc_id", "bits"), expected)


def test_identifies_languages_of_held_out_and_edge_case_texts(spark):
    rng = random.Random(0)
    languages = rng.choices(list(SYLLABLES), weights=(10, 3, 1), k=500)
    texts = [
        generate_text(rng, rng.randint(8, 40), SYLLABLES[language])
        for language in languages
    ]
    rows = [
        *zip(texts[200:], languages[200:]),
        (None, "zz"),
        ("123", "zz"),
        ("kalo", None),
    ]
    model = fit_language_model(create_labelled_df(spark, rows, "lang string"))
    assert list(model.trees) == sorted(SYLLABLES)
    held_out = identify_languages(
        create_corpus_df(spark, enumerate(texts[:200])), model
    )
    assert accuracy(held_out, languages, "lang_pred") > 0.98

    assert_scores_edge_case_rows(spark, lambda docs: identify_languages(docs, model))
    mixed_text = generate_text(rng, 2000, SYLLABLES["ka"]) + generate_text(
        rng, 6000, SYLLABLES["ру"]
    )
    edge_cases = identify_languages(
        create_corpus_df(spark, enumerate([*EDGE_CASE_TEXTS[:3], "12 !!", mixed_text])),
        model,
    )
    predictions = [
        row[1:]
        for row in collect_sorted_rows(
            edge_cases.select("doc_id", "lang_pred", "score")
        )
    ]
    assert predictions == [("und", 0.0)] * 4 + [("ру", 1.0)]


@pytest.fixture(scope="module")
def rude_corpus():
    rng, rows = random.Random(1), []
    for n in range(1200):
        words = generate_text(rng, rng.randint(10, 400)).split()
        for _ in range((3 + len(words) // 60) * (n % 8 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        rows.append((" ".join(words), int(n % 8 == 0)))
    return rows


@pytest.fixture(scope="module")
def toxicity(spark, rude_corpus):
    edge_case_rows = [
        (None, 1),
        ("", 0),
        ("grumpox", None),
        ("dunkle " * 50, 0),
    ] + rude_corpus[400:401] * 30
    return fit_toxicity_model(
        create_labelled_df(spark, rude_corpus[400:] + edge_case_rows, "toxic int")
    )


def test_scores_toxicity_of_held_out_and_edge_case_texts(spark, rude_corpus, toxicity):
    texts, labels = zip(*rude_corpus[:400])
    docs = with_extra_columns(create_corpus_df(spark, enumerate(texts)), "score")
    scored = score_toxicity(docs, toxicity)
    assert accuracy(scored, labels, "predicted") > 0.99
    non_toxic_docs = drop_toxic(docs, toxicity)
    assert non_toxic_docs.dtypes == docs.dtypes
    assert collect_sorted_rows(non_toxic_docs.select("doc_id")) == collect_sorted_rows(
        scored.filter("predicted = 0").select("doc_id")
    )
    scores = assert_scores_edge_case_rows(
        spark, lambda docs: score_toxicity(docs, toxicity)
    )
    assert max(scores.values()) < 0.7


def test_both_language_models_are_normalised_for_every_context(toxicity):
    model_pair = toxicity.pair
    context_ids, word_ids = np.divmod(
        model_pair.bigrams.to_numpy(), len(model_pair.log_unigram)
    )
    unigram = np.exp(model_pair.log_unigram)
    backoff = np.exp(model_pair.log_backoff)
    totals = backoff * unigram.sum(axis=0)
    np.add.at(
        totals,
        context_ids,
        np.exp(model_pair.log_bigram) - backoff[context_ids] * unigram[word_ids],
    )
    np.testing.assert_allclose(unigram.sum(axis=0), 1)
    np.testing.assert_allclose(totals, 1)
    toxic_scores, unknown_scores = toxicity.judge(
        pa.array(["Snarfwit!", "unheardof"])
    ).to_pylist()
    assert toxic_scores["toxic_loglik"] > toxic_scores["ordinary_loglik"] + 3
    assert unknown_scores["toxic_loglik"] == pytest.approx(
        unknown_scores["ordinary_loglik"], abs=0.1
    )


@pytest.mark.parametrize("good_share", [0.3, 0.8])
def test_quality_model_learns_without_negative_labels(spark, good_share):
    rng = random.Random(2)
    corruptions = (
        str.upper,
        lambda word: f"{word} |",
        lambda word: f"{word} {word} {word}",
    )

    def make_text(is_good):
        clean_text = generate_text(rng, rng.randint(20, 200))
        return (
            clean_text
            if is_good
            else " ".join(map(rng.choice(corruptions), clean_text.split()))
        )

    labels = [int(rng.random() < good_share) for _ in range(2000)]
    web_docs = create_corpus_df(
        spark, [(n, make_text(is_good)) for n, is_good in enumerate(labels)]
    )
    trusted_docs = create_corpus_df(
        spark, [(n, make_text(True)) for n in range(600)] + [(600, None)]
    )
    model = fit_quality_model(trusted_docs, web_docs.filter("doc_id >= 400"))
    assert model.prior == pytest.approx(good_share, abs=0.06)
    assert (
        accuracy(
            score_quality(web_docs.filter("doc_id < 400"), model), labels, "predicted"
        )
        > 0.97
    )
    assert_scores_edge_case_rows(spark, lambda docs: score_quality(docs, model))


@pytest.mark.parametrize("max_sample_bytes", [2**20, 2**26])
@pytest.mark.parametrize("copies_are_good", [False, True])
def test_quality_model_counts_duplicate_texts(spark, copies_are_good, max_sample_bytes):
    rng = random.Random(3)

    def make_text(is_good):
        # Uppercasing is a synthetic corruption used to simulate low-quality text.
        clean_text = generate_text(rng, rng.randint(20, 200))
        return clean_text if is_good else clean_text.upper()

    duplicate_text = make_text(copies_are_good)
    labels = [n % 5 > 0 for n in range(2000)]
    web_docs = create_corpus_df(
        spark, enumerate([*map(make_text, labels), *[duplicate_text] * 1000])
    )
    labels += [copies_are_good] * 1000
    trusted_texts = [make_text(True) for _ in range(800)] + [duplicate_text] * (
        500 * copies_are_good
    )
    model = fit_quality_model(
        create_corpus_df(spark, enumerate(trusted_texts)),
        web_docs,
        None,
        max_sample_bytes,
    )
    assert model.prior == pytest.approx(np.mean(labels), abs=0.03)
    assert accuracy(score_quality(web_docs, model), labels, "predicted") > 0.97


@pytest.mark.parametrize(("lift", "overfitted"), [(-1.0, False), (6.0, True)])
def test_non_negative_risk_gradients_match_finite_differences(lift, overfitted):
    is_trusted, prior = np.arange(20) < 8, 0.6
    margins = np.random.default_rng(0).normal(size=20) + lift * is_trusted

    def compute_objective(values):
        positive_loss = np.logaddexp(0, -values)
        negative_loss = np.logaddexp(0, values)
        negative_risk = (
            negative_loss[~is_trusted].mean() - prior * negative_loss[is_trusted].mean()
        )
        assert (negative_risk < 0) == overfitted
        return (
            -negative_risk
            if overfitted
            else prior * positive_loss[is_trusted].mean() + negative_risk
        )

    numeric_gradients = [
        (compute_objective(margins + 1e-7 * step) - compute_objective(margins)) / 1e-7
        for step in np.eye(20)
    ]
    np.testing.assert_allclose(
        risk_gradients(margins, is_trusted, prior), numeric_gradients, atol=1e-6
    )


def test_models_without_training_data_return_neutral_predictions(spark):
    docs = create_corpus_df(spark, [(1, "some words")])
    empty_df = create_labelled_df(spark, [], "lang string, toxic int")
    assert (
        identify_languages(docs, fit_language_model(empty_df)).first().lang_pred
        == "und"
    )
    assert score_toxicity(
        docs, fit_toxicity_model(empty_df)
    ).first().score == pytest.approx(0.5)
    assert score_quality(
        docs, fit_quality_model(empty_df, docs)
    ).first().score == pytest.approx(0.5)
