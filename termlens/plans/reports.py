"""End-to-end file-based jobs that run on the raw lines in a data directory.

Each job writes its results to ``output``, or to a new directory, and returns what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termlens import jobs
from termlens.operators.dictionary import number_terms
from termlens.plans.inputs import Inputs
from termlens.sources.labelled_csv import HEADER
from termlens.sources.sinks import read_features_json, read_text_file
from termlens.storage import new_work_folder


def term_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report of each category's 75 most distinctive terms and return its lines."""
    output = output or new_work_folder(spark, "reports")
    jobs.run_term_report(spark, *_review_and_stopword_files(spark, data_dir), output)
    return read_text_file(spark, f"{output}/{jobs.TERM_REPORT}")


def selected_terms_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 2,000 selected terms and return them numbered in file order."""
    output = output or new_work_folder(spark, "reports")
    input_paths = _review_and_stopword_files(spark, data_dir)
    return number_terms(jobs.run_term_selection(spark, *input_paths, output))


def classifier_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the best of 24 hyperparameter sets with its validation and test scores, as one row."""
    output = output or new_work_folder(spark, "reports")
    input_paths = _review_and_stopword_files(spark, data_dir, in_place=True)
    return jobs.run_classifier(spark, *input_paths, output)


def all_reports_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the term report, selected terms and classifier summary, and return their lines."""
    output = output or new_work_folder(spark, "reports")
    jobs.run_all_reports(
        spark, *_review_and_stopword_files(spark, data_dir, in_place=True), output
    )

    def read_report(file_name: str) -> DataFrame:
        report_name = lit(file_name.removesuffix(".txt")).alias("report")
        return read_text_file(spark, f"{output}/{file_name}").select(report_name, "*")

    report_files = (jobs.TERM_REPORT, jobs.SELECTED_TERMS, jobs.CLASSIFIER_SUMMARY)
    return reduce(DataFrame.unionByName, map(read_report, report_files))


def csv_features_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write labels and selected TF-IDF features as JSON and return one row per non-zero weight."""
    output = output or new_work_folder(spark, "csv_features")
    csv_path = Inputs(spark, data_dir).files("csv_lines")
    model = jobs.run_csv_features(spark, csv_path, output, header=HEADER)
    vectors = read_features_json(spark, f"{output}/{jobs.FEATURES}")
    weights = model.unnest(vectors, "label", vector_col="selectedFeatures")
    return weights.select("label", "feature_idx", "term", "weight")


def _review_and_stopword_files(
    spark: SparkSession, data_dir: str, in_place: bool = False
) -> tuple[str, str]:
    """Write the reviews and stopwords as files and return their paths.

    ``in_place`` preserves each review's line number, which split assignment depends on.
    """
    inputs = Inputs(spark, data_dir)
    write_files = inputs.original_files if in_place else inputs.files
    return write_files("review_lines"), inputs.files("stopword_lines")
