"""Running metrics per calendar period. Late rows update their own period and are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from termlens.functions.dates import SECONDS_PER_DAY, utc_date, utc_week
from termlens.operators.documents import filter_labelled
from termlens.operators.evaluation import (
    confusion_counts,
    filter_valid_predictions,
    weighted_metrics,
)
from termlens.profiles import REPORT
from termlens.sources.batch_table import BatchTable
from termlens.streaming.job import StreamJob
from termlens.streaming.redeliveries import drop_redeliveries
from termlens.streaming.weeks import build_week_filter, newest_batch_of_each_week

_LATE_THRESHOLD_MICROSECONDS = SECONDS_PER_DAY * 1_000_000


class DailyCategoryCounts(StreamJob):
    """Counts total and late (over 24 hours) feed messages per ``written_at`` date and category."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "written_on date, category string, n_messages bigint, n_late bigint"
        self.counts = BatchTable(spark, f"{folder}/counts", schema, self._add_up)

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = unix_micros("received_at") - unix_micros("written_at")
        timestamped = stream.filter(col("written_at").isNotNull())
        messages = filter_labelled(timestamped, "category", REPORT).select(
            "message_id",
            utc_date("written_at").alias("written_on"),
            "category",
            lit(1).alias("n_messages"),
            (delay > _LATE_THRESHOLD_MICROSECONDS).cast("int").alias("n_late"),
        )
        return drop_redeliveries(messages, "message_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(batch_id, self._add_up(batch))

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("written_on", "category").agg(
            F.sum("n_messages").alias("n_messages"), F.sum("n_late").alias("n_late")
        )


class WeeklyModelMetrics(StreamJob):
    """Tracks weighted F1 and accuracy per model and ``scored_at`` week from the prediction log."""

    _KEYS = ("model_name", "week_start")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        keys = "model_name string, week_start date"
        cell = "label string, prediction string, n_scored bigint"
        metrics = "n_scored bigint, f1 double, accuracy double"
        self.confusion = BatchTable(
            spark, f"{folder}/confusion", f"{keys}, {cell}", self._add_up
        )
        self.metrics = BatchTable(
            spark, f"{folder}/metrics", f"{keys}, {metrics}", newest_batch_of_each_week
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        predictions = (
            filter_valid_predictions(stream.filter(col("scored_at").isNotNull()))
            .withColumn("week_start", utc_week("scored_at"))
            .select("prediction_id", *self._KEYS, "label", "prediction")
        )
        return drop_redeliveries(predictions, "prediction_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.confusion.write(batch_id, confusion_counts(batch, self._KEYS))
        affected = self.confusion.read(batch_id).filter(build_week_filter(batch))
        self.metrics.write(batch_id, weighted_metrics(affected, self._KEYS))

    def _add_up(self, confusion: DataFrame) -> DataFrame:
        cells = confusion.groupBy(*self._KEYS, "label", "prediction")
        return cells.agg(F.sum("n_scored").alias("n_scored"))
