"""End-to-end jobs that read raw files and write results.

Inputs are paths or URIs of files, directories or glob patterns. Each job writes to fixed names in
an output directory, overwrites its own previous results, and leaves other files untouched.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from termlens.features.model import FeatureModel, fit_terms
from termlens.features.selection import NUM_FEATURES, count_occurrences, selected_terms
from termlens.functions.text import is_present
from termlens.learning.tuning import (
    DEFAULT_GRID,
    Hyperparameters,
    train_text_classifier,
)
from termlens.operators.documents import (
    REVIEW_TEXT,
    compose_text,
    prepare_documents,
    tokenize,
)
from termlens.operators.splits import split_dataset
from termlens.operators.term_scores import TOP_TERMS, discriminative_terms
from termlens.profiles import BASIC, ML, Profile
from termlens.sources import sinks
from termlens.sources.json_reviews import (
    is_accepted,
    parse_json_keep_invalid,
    read_json,
    read_json_strict,
    rejected_lines,
    validate_json_lines,
)
from termlens.sources.labelled_csv import read_labelled_csv, validate_csv_lines
from termlens.sources.lines import read_numbered_lines
from termlens.sources.stopwords import load_stopwords
from termlens.storage import checkpoint

TERM_REPORT = "term_report.txt"
SELECTED_TERMS = "selected_terms.txt"
CLASSIFIER_SUMMARY = "classifier_summary.txt"
CLASSIFIER_MODEL = "classifier_model"
CLASSIFIER_METRICS = "classifier_metrics"
SEARCH_JOURNAL = "search_journal"
FEATURES = "features"
LABELLED_TEXT = "labelled_text"
QUARANTINE = "quarantine"
CSV_QUARANTINE = "csv_quarantine"


def run_term_report(
    spark: SparkSession, reviews: str, stopwords: str, output: str, k: int = TOP_TERMS
) -> None:
    """Report the ``k`` most discriminative terms for each category of JSON Lines reviews."""
    loaded_stopwords = load_stopwords(spark, stopwords)
    reviews_df = read_json_strict(spark, reviews)
    ranked_df = discriminative_terms(
        reviews_df, "category", REVIEW_TEXT, loaded_stopwords, k
    )
    sinks.write_term_report(ranked_df, f"{output}/{TERM_REPORT}")


def run_term_selection(
    spark: SparkSession,
    reviews: str,
    stopwords: str,
    output: str,
    k: int = NUM_FEATURES,
) -> DataFrame:
    """Write the ``k`` terms most associated with the category on one line, and return them."""
    loaded_stopwords = load_stopwords(spark, stopwords)
    terms_df = checkpoint(
        select_corpus_terms(
            read_json(spark, reviews), "category", REVIEW_TEXT, loaded_stopwords, k
        )
    )
    sinks.write_term_list(terms_df, f"{output}/{SELECTED_TERMS}")
    return terms_df


def run_classifier(
    spark: SparkSession,
    reviews: str,
    stopwords: str,
    output: str,
    grid: Sequence[Hyperparameters] = DEFAULT_GRID,
) -> DataFrame:
    """Tune a category classifier, save the model and its summary, and return the one-row summary.

    The summary row contains all four test metrics and is also written as a table.
    """
    docs = read_split_reviews(spark, reviews, load_stopwords(spark, stopwords))
    model, summary_df = train_text_classifier(docs, f"{output}/{SEARCH_JOURNAL}", grid)
    model.save(spark, f"{output}/{CLASSIFIER_MODEL}")
    sinks.replace_dataset(
        summary_df.coalesce(1), f"{output}/{CLASSIFIER_METRICS}", "json"
    )
    sinks.write_model_summary(summary_df, f"{output}/{CLASSIFIER_SUMMARY}")
    return summary_df


def run_all_reports(
    spark: SparkSession,
    reviews: str,
    stopwords: str,
    output: str,
    grid: Sequence[Hyperparameters] = DEFAULT_GRID,
) -> None:
    """Run the three review jobs sequentially. Each writes its output before the next starts."""
    run_term_report(spark, reviews, stopwords, output)
    run_term_selection(spark, reviews, stopwords, output)
    run_classifier(spark, reviews, stopwords, output, grid)


def run_csv_features(
    spark: SparkSession,
    records: str,
    output: str,
    k: int = NUM_FEATURES,
    header: Sequence[str] | None = None,
) -> FeatureModel:
    """Convert CSV files with ``label`` and ``text`` to a JSON dataset of labels and vectors."""
    model, vectors_df = featurize_labelled_text(
        read_labelled_csv(spark, records, header), k=k
    )
    sinks.write_features_json(vectors_df, f"{output}/{FEATURES}")
    return model


def run_csv_import(lines_df: DataFrame, output: str) -> DataFrame:
    """Import numbered CSV lines as one table of labelled text, and quarantine invalid records.

    Columns are resolved from each file's header. Returns every record with its validation outcome.
    """
    is_valid = col("outcome") == "ok"
    records = checkpoint(
        validate_csv_lines(lines_df).withColumn("line", when(~is_valid, col("line")))
    )
    sinks.replace_dataset(
        records.filter(is_valid).drop("outcome", "line"), f"{output}/{LABELLED_TEXT}"
    )
    sinks.replace_dataset(
        records.filter(~is_valid).drop("label", "text"), f"{output}/{CSV_QUARANTINE}"
    )
    return records.drop("line")


def run_export_audit(lines_df: DataFrame, output: str) -> DataFrame:
    """Validate numbered JSON lines, quarantine rejects, and count lines by file and outcome.

    The quarantine dataset is an audit record, so an existing one is never overwritten.
    """
    rejected_text = when(~is_accepted(), col("line")).alias("line")
    validated_df = checkpoint(
        validate_json_lines(lines_df).select(
            "file_name", "line_no", "outcome", rejected_text
        )
    )
    rejected_lines(validated_df).write.parquet(f"{output}/{QUARANTINE}")
    return validated_df.groupBy("file_name", "outcome").agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def read_split_reviews(
    spark: SparkSession, path: str, stopwords: Collection[str]
) -> DataFrame:
    """Read exported reviews as ``category``, ``tokens`` and ``split_name``, materialized once.

    Exported reviews have no ID, so splits are assigned by hashing content and line number. This is
    deterministic on any cluster and still distributes duplicate reviews across splits.
    """

    def parse_and_tokenize(lines_df: DataFrame) -> DataFrame:
        df = compose_text(parse_json_keep_invalid(lines_df), REVIEW_TEXT, ML)
        is_valid = is_present(col("category"), ML.label) & is_present(
            col("text"), ML.text
        )
        df = df.withColumn("category", when(is_valid, col("category")))
        return tokenize(df, ML, stopwords).drop(
            "line", "is_object", "text", *REVIEW_TEXT
        )

    docs = read_numbered_lines(spark, path, parse_and_tokenize).filter(
        col("category").isNotNull()
    )
    docs = split_dataset(docs, xxhash64("line_no", "tokens"))
    return docs.select("category", "tokens", "split_name")


def select_corpus_terms(
    df: DataFrame,
    label_col: str,
    text_cols: Sequence[str],
    stopwords: Collection[str] | None,
    k: int = NUM_FEATURES,
    profile: Profile = ML,
) -> DataFrame:
    """Select the ``k`` terms in labelled text whose TF-IDF is most associated with the label."""
    docs = prepare_documents(df, profile, stopwords, label_col, text_cols)
    return selected_terms(
        count_occurrences(docs, label_col, profile.vocabulary), k
    ).select("term")


def featurize_labelled_text(
    df: DataFrame,
    label_col: str = "label",
    text_col: str = "text",
    k: int = NUM_FEATURES,
) -> tuple[FeatureModel, DataFrame]:
    """Fit ``k`` features on general English text and add unnormalized vectors to the same rows."""
    docs = prepare_documents(df, BASIC, None, label_col, [text_col])
    model = fit_terms(docs, label_col, k, BASIC.vocabulary)
    return model, model.vectorize(docs, normalize=False)
