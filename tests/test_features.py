"""Tests for vocabulary, feature selection and vectorization against known values and Spark ML."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    CountVectorizerModel,
    Normalizer,
    StringIndexer,
    UnivariateFeatureSelector,
)
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import col, lit, when

from termlens import limits
from termlens.features import selection
from termlens.features.model import FeatureModel, fit_features, fit_features_per_run
from termlens.features.selection import (
    TermHistogram,
    build_vocabulary,
    chi2_feature_test,
    count_occurrences,
)
from termlens.operators.documents import prepare_documents
from termlens.operators.splits import assign_fold, split_dataset
from termlens.profiles import BASIC, ML, VocabularyRules
from termlens.sources.local import create_local_dataframe
from termlens.sources.tables import SCHEMAS
from tests import awkward
from tests.selection_by_hand import pearson_statistic
from tests.support import (
    assert_same_rows,
    collect_dense_matrix,
    documents,
    collect_sorted_rows,
    generate_labelled_corpus,
)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, generate_labelled_corpus(300))


@pytest.fixture(scope="module")
def model(docs):
    return fit_features(docs, k=25)


def test_chi2_statistics_match_hand_computed_values(spark):
    reviews_df = create_local_dataframe(spark, awkward.REVIEWS[:6], SCHEMAS["reviews"])
    chi2_df = chi2_feature_test(
        count_occurrences(prepare_documents(reviews_df, ML, {"the", "was"}))
    )
    rare_idf = math.log(6 / 3)
    common_idf = math.log(6 / 4)
    assert_same_rows(
        chi2_df.drop("run"),
        [
            ("plot", 0, 4, 2, rare_idf, 20 / 9, 2, math.exp(-10 / 9)),
            ("great", 1, 3, 3, common_idf, 5 / 36, 1, math.erfc(math.sqrt(5 / 72))),
            ("battery", 2, 2, 2, rare_idf, 5.0, 1, math.erfc(math.sqrt(2.5))),
            ("slow", 3, 2, 2, rare_idf, 5 / 36, 1, math.erfc(math.sqrt(5 / 72))),
        ],
    )


def test_every_stage_matches_spark_ml(docs, model):
    actual = chi2_feature_test(count_occurrences(docs)).orderBy("term_idx").toPandas()
    vectorizer_model = CountVectorizer(
        inputCol="tokens", outputCol="tf", minDF=2, maxDF=0.95
    ).fit(docs)
    assert sorted(actual["term"]) == sorted(vectorizer_model.vocabulary)

    selector = UnivariateFeatureSelector(featuresCol="tfidf", outputCol="selected")
    selector.setFeatureType("categorical").setLabelType(
        "categorical"
    ).setSelectionThreshold(25)
    stages = [
        StringIndexer(inputCol="category", outputCol="label"),
        CountVectorizerModel.from_vocabulary(list(actual["term"]), "tokens", "tf"),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        selector,
        Normalizer(inputCol="selected", outputCol="features"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(docs)
    vectors_df = pipeline_model.transform(docs)
    expected_chi2 = ChiSquareTest.test(vectors_df, "tfidf", "label").first()

    assert list(model.labels) == list(pipeline_model.stages[0].labelsArray[0])
    np.testing.assert_allclose(actual["idf"], pipeline_model.stages[2].idf.toArray())
    np.testing.assert_allclose(
        actual["statistic"], expected_chi2.statistics.toArray(), atol=1e-8
    )
    np.testing.assert_allclose(
        actual["p_value"], expected_chi2.pValues.toArray(), atol=1e-8
    )
    assert list(actual["dof"]) == expected_chi2.degreesOfFreedom
    assert list(model.terms) == list(
        actual["term"][sorted(pipeline_model.stages[3].selectedFeatures)]
    )
    np.testing.assert_allclose(
        collect_dense_matrix(model.vectorize(docs)), collect_dense_matrix(vectors_df)
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (VocabularyRules(), ["in19", "in2"]),
        (VocabularyRules(size=1), ["in19"]),
        (VocabularyRules(min_df=0.5, max_df=None), ["in20", "in19"]),
        (VocabularyRules(min_df=1, max_df=2), ["in2", "in1"]),
    ],
)
def test_document_frequency_bounds_are_inclusive(spark, rules, expected):
    rows = [
        ("A", " ".join(f"in{doc_freq}" for doc_freq in (1, 2, 19, 20) if n < doc_freq))
        for n in range(20)
    ]
    vocabulary_df = build_vocabulary(
        count_occurrences(documents(spark, rows), None, rules)
    )
    assert collect_sorted_rows(vocabulary_df.select("term_idx", "term")) == list(
        enumerate(expected)
    )


def test_zero_idf_terms_have_zero_chi2_statistic(spark):
    rows = [("A", "all all rare aa"), ("A", "all all aa"), ("B", "all"), ("B", "all")]
    rules = replace(BASIC.vocabulary, min_idf_df=2)
    chi2_df = chi2_feature_test(count_occurrences(documents(spark, rows), rules=rules))
    assert_same_rows(
        chi2_df.select("term", "statistic", "dof", "p_value"),
        [
            ("all", 0.0, 0, 1.0),
            ("rare", 0.0, 0, 1.0),
            ("aa", 4.0, 1, math.erfc(math.sqrt(2))),
        ],
    )


def create_histogram_df(spark, term_tables, label_counts):
    """Build a TermHistogram from each term's per-label document counts at tf = 1, 2, and so on."""
    rows = [
        (0, label, term, tf, n_docs)
        for term, counts_by_tf in term_tables.items()
        for tf, doc_counts in enumerate(counts_by_tf, 1)
        for label, n_docs in doc_counts.items()
    ]
    cells_df = create_local_dataframe(
        spark, rows, "run int, label string, term string, tf int, n_docs bigint"
    )
    labels_df = create_local_dataframe(
        spark, label_counts.items(), "label string, size bigint"
    ).selectExpr("*", "0 run")
    return TermHistogram(
        cells_df,
        len(rows),
        labels_df,
        [label_counts.total()],
        [len(label_counts)],
        VocabularyRules(),
    )


@pytest.mark.parametrize("n", [1000, 10**10])
def test_p_values_of_mirrored_near_uniform_tables_are_precise_and_equal(spark, n):
    label_counts = Counter(A=2 * n - 1, B=2 * n + 1)
    term_tables = {"term": [Counter(A=n, B=n + 1)], "mirrored": [Counter(A=n - 1, B=n)]}
    (first,), (second,) = collect_sorted_rows(
        chi2_feature_test(create_histogram_df(spark, term_tables, label_counts)).select(
            "p_value"
        )
    )
    expected_chi2 = pearson_statistic([*term_tables["term"], *term_tables["mirrored"]])
    assert (
        first
        == second
        == pytest.approx(math.erfc(math.sqrt(expected_chi2 / 2)), abs=1e-8)
    )


def test_chi2_is_numerically_stable_for_large_document_counts(spark):
    label_counts = Counter(A=2 * 10**11, B=5 * 10**10, C=3)
    term_tables = {
        "common": [Counter(A=10**11, B=10**9, C=1), Counter(A=10**9, B=10**10)],
        "nearly_even": [Counter(A=4 * 10**6, B=10**6 + 2000)],
        "rare": [Counter(A=1), Counter(C=2)],
    }
    chi2_df = chi2_feature_test(create_histogram_df(spark, term_tables, label_counts))
    _, statistics, p_values = zip(
        *collect_sorted_rows(chi2_df.select("term", "statistic", "p_value"))
    )
    expected_chi2 = [
        pearson_statistic([*t, label_counts - sum(t, Counter())])
        for t in term_tables.values()
    ]
    assert statistics == pytest.approx(expected_chi2, rel=1e-8)
    assert p_values == pytest.approx([0, math.exp(-expected_chi2[1] / 2), 0])


def test_near_zero_p_value_ties_are_broken_by_term_frequency(spark):
    rows = [("A", "perfect strong")] * 200 + [("B", "strong")] * 50 + [("B", "")] * 150
    assert fit_features(documents(spark, rows), k=1).terms == ("strong",)


def test_fit_is_independent_of_partitioning(docs, model):
    assert fit_features(docs.repartition(7), k=25) == model


def test_truncated_model_matches_fit_with_smaller_k(docs, model):
    assert model.strongest(10) == fit_features(docs, k=10)


def test_fit_features_per_run_matches_separate_fits(docs):
    runs = [col("doc_id") % 3 != 0, col("doc_id") < 100, col("doc_id") < 0]
    expected_models = [fit_features(docs.where(run), k=25) for run in runs]
    assert fit_features_per_run(docs, runs, k=25) == expected_models
    assert expected_models[2] == FeatureModel((), (), ())


def test_model_save_load_round_trip(spark, model, tmp_path):
    models = {"fitted": model, "given": FeatureModel(("é",), ("", "a\nb"), (0.0, 1.5))}
    for name, original in models.items():
        original.save(spark, str(tmp_path / name))
        assert FeatureModel.load(spark, str(tmp_path / name)) == original


def test_unseen_labels_get_next_index_or_raise(spark):
    model = FeatureModel(("B", "A"), (), ())
    labels_df = create_local_dataframe(
        spark, [("A",), ("B",), ("a",), (" ",), (None,)], "label string"
    )
    indexed_df = labels_df.withColumn("index", model.label_idx(col("label")))
    assert collect_sorted_rows(indexed_df) == [
        (None, None),
        (" ", None),
        ("A", 1),
        ("B", 0),
        ("a", 2),
    ]
    with pytest.raises(Exception, match="unseen label: a"):
        labels_df.select(model.label_idx(col("label"), allow_unseen=False)).collect()


def test_null_labels_are_rejected(spark):
    with pytest.raises(ValueError, match="category is null"):
        count_occurrences(documents(spark, [(None, "aa")]))


def test_chi2_results_are_unchanged_when_labels_exceed_broadcast_limit(
    docs, monkeypatch
):
    runs = [col("doc_id") % 3 != 0, col("doc_id") < 0, col("doc_id") < 100]
    expected = collect_sorted_rows(
        chi2_feature_test(count_occurrences(docs, runs=runs))
    )
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", 2)
    assert (
        collect_sorted_rows(chi2_feature_test(count_occurrences(docs, runs=runs)))
        == expected
    )


def test_splits_and_folds_have_expected_ratios_and_are_deterministic_per_row(spark):
    def assign_splits_and_folds(n_rows, n_partitions):
        df = spark.range(n_rows, numPartitions=n_partitions)
        return split_dataset(df, col("id")).withColumn(
            "fold", assign_fold(col("id"), 5)
        )

    assignments = assign_splits_and_folds(20_000, 3).toPandas()
    split_ratios = assignments["split_name"].value_counts(normalize=True).to_dict()
    assert split_ratios == pytest.approx(
        {"train": 0.7, "validation": 0.15, "test": 0.15}, abs=0.01
    )
    fold_ratios = assignments["fold"].value_counts(normalize=True).to_dict()
    assert fold_ratios == pytest.approx(dict.fromkeys(range(5), 0.2), abs=0.01)
    assert assign_splits_and_folds(500, 7).toPandas().equals(assignments[:500])


def test_chi2_parallelism_scales_with_histogram_size_without_changing_results(
    spark, docs, monkeypatch
):
    histogram = count_occurrences(
        docs, runs=[col("doc_id") % 3 != fold for fold in range(3)]
    )
    expected = collect_sorted_rows(chi2_feature_test(histogram))
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(selection, "_CELLS_PER_TASK", histogram.n_cells // n_tasks)
    assert selection._chi2_partial_sums(histogram).rdd.getNumPartitions() >= n_tasks
    assert collect_sorted_rows(chi2_feature_test(histogram)) == expected


def test_overlapping_runs_match_separately_computed_histograms(docs):
    runs = [col("doc_id") > 100, when(col("doc_id") % 2 == 0, True), lit(False)]
    cells_df = count_occurrences(docs, runs=runs).cells
    columns = ("label", "term", "tf", "n_docs")
    for run, run_filter in enumerate(runs):
        expected_df = count_occurrences(docs.where(run_filter)).cells.select(*columns)
        assert collect_sorted_rows(
            cells_df.where(col("run") == run).select(*columns)
        ) == collect_sorted_rows(expected_df)
