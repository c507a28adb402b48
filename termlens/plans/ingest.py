"""Ingestion and validation of raw review exports, labelled CSV files and the stopword list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.jobs import run_csv_import, run_export_audit
from termlens.operators.documents import filter_labelled, select_documents
from termlens.plans.inputs import Inputs
from termlens.profiles import ML, REPORT
from termlens.sources.json_reviews import (
    profile_field_types,
    read_json,
    read_json_strict,
)
from termlens.sources.labelled_csv import HEADER, read_labelled_csv
from termlens.sources.stopwords import read_stopwords
from termlens.storage import new_work_folder


def strict_json_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read exported reviews for the term report: string fields only, text optional."""
    reviews = read_json_strict(spark, Inputs(spark, data_dir).files("review_lines"))
    return filter_labelled(reviews, "category", REPORT)


def lenient_json_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read exported reviews for training: any field type, but label and text required."""
    reviews = read_json(spark, Inputs(spark, data_dir).files("review_lines"))
    return select_documents(reviews, ML).select(reviews.columns)


def labelled_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the label and text of every CSV record, including those with missing or extra fields."""
    return read_labelled_csv(spark, Inputs(spark, data_dir).files("csv_lines"), HEADER)


def csv_import_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each CSV record with its file's header and report if it was imported or rejected."""
    lines = Inputs(spark, data_dir).texts("csv_lines")
    return run_csv_import(lines, output or new_work_folder(spark, "csv_import"))


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stopwords, trimmed, lowercased and deduplicated."""
    return read_stopwords(spark, Inputs(spark, data_dir).files("stopword_lines"))


def json_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's lines by validation outcome and quarantine the rejected lines."""
    lines = Inputs(spark, data_dir).texts("review_lines")
    return run_export_audit(lines, new_work_folder(spark, "export_audit"))


def json_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's top-level fields by JSON type and frequency."""
    return profile_field_types(Inputs(spark, data_dir).texts("review_lines"))
