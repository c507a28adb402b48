"""Incremental jobs that run until all available input has been processed.

Every function returns the table that its job maintains. Pass the same ``folder`` again to resume
after a stop or to process only the files added since the last run; without one, the job starts
from scratch in a new directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.plans.inputs import Inputs
from termlens.storage import new_work_folder
from termlens.streaming.counter_store import CounterStore
from termlens.streaming.ingest import JsonIngest, ReviewUpsert
from termlens.streaming.monitoring import DailyCategoryCounts, WeeklyModelMetrics
from termlens.streaming.rankings import LiveTopTerms, WeeklyTopTerms
from termlens.streaming.scoring import LivePredictions, OnlineClassifier


def stream_json_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest valid reviews from the stream of export lines and quarantine all other lines."""
    job = JsonIngest(spark, folder or new_work_folder(spark, "json_ingest"))
    job.catch_up(Inputs(spark, data_dir).text_stream("review_lines"))
    return job.reviews.read()


def stream_top_terms(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rank the top 75 terms per category over all export lines received so far."""
    inputs = Inputs(spark, data_dir)
    job = LiveTopTerms(
        spark, folder or new_work_folder(spark, "top_terms"), inputs.stopwords
    )
    job.catch_up(inputs.stream("review_lines"))
    return job.ranking()


def stream_review_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the feed into the archive, keeping the latest version of each review."""
    inputs = Inputs(spark, data_dir)
    job = ReviewUpsert(spark, folder or new_work_folder(spark, "review_upsert"))
    job.seed(inputs.table("reviews"))
    job.catch_up(inputs.stream("review_feed"))
    return job.reviews()


def stream_daily_category_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count total and late-arriving feed messages per event date and category."""
    job = DailyCategoryCounts(spark, folder or new_work_folder(spark, "daily_counts"))
    job.catch_up(Inputs(spark, data_dir).stream("review_feed"))
    return job.counts.read()


def stream_weekly_top_terms(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rank the feed's top 75 terms per category and week, updating for late-arriving reviews."""
    inputs = Inputs(spark, data_dir)
    job = WeeklyTopTerms(
        spark, folder or new_work_folder(spark, "weekly_terms"), inputs.stopwords
    )
    job.catch_up(inputs.stream("review_feed"))
    return job.ranking().drop("a")


def stream_predictions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each feed message exactly once with the stored model."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_work_folder(spark, "predictions")
    job = LivePredictions(spark, folder, inputs.stopwords, inputs.stored_model())
    job.catch_up(inputs.text_stream("review_feed"))
    return job.predictions.read()


def stream_online_classifier(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each feed message with a model trained online on the preceding messages."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_work_folder(spark, "online_classifier")
    job = OnlineClassifier(spark, folder, inputs.stopwords, inputs.stored_model())
    job.catch_up(inputs.stream("review_feed"))
    return job.predictions.read()


def stream_weekly_model_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute weighted F1 and accuracy per model and week from the prediction log."""
    job = WeeklyModelMetrics(spark, folder or new_work_folder(spark, "weekly_metrics"))
    job.catch_up(Inputs(spark, data_dir).stream("prediction_log"))
    return job.metrics.read()


def incremental_term_counters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the feed's reviews to the archive's document counters and return those that changed."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_work_folder(spark, "counters")
    store = CounterStore(inputs.table("reviews"), inputs.stopwords, folder)
    return store.apply(inputs.table("review_feed"))
