"""Classify feed messages as they arrive, using a static model or online learning."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from termlens.functions.dates import utc_week
from termlens.learning.classifier import Classifier
from termlens.learning.online import LEARNER_SCHEMA, OnlineLearner
from termlens.operators.documents import prepare_documents, select_documents, tokenize
from termlens.profiles import ML
from termlens.sources.batch_table import BatchTable
from termlens.streaming.job import StreamJob
from termlens.streaming.redeliveries import drop_redeliveries

_PREDICTION_SCHEMA = (
    "message_id bigint, review_id bigint, prediction string, margin double"
)


class LivePredictions(StreamJob):
    """Appends one row to ``predictions`` for each message that has text."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stopwords: Collection[str],
        model: Classifier,
    ) -> None:
        super().__init__(spark, folder)
        self._stopwords, self._model = stopwords, model
        self.predictions = BatchTable(
            spark, f"{folder}/predictions", _PREDICTION_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Score before deduplicating to shuffle four small columns instead of the message text.
        scored = self._model.predict(
            prepare_documents(stream, ML, self._stopwords, label_col=None)
        )
        predictions = scored.select("message_id", "review_id", "prediction", "margin")
        return drop_redeliveries(predictions, "message_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.predictions.write(batch_id, batch)


class OnlineClassifier(StreamJob):
    """Scores each message with the current model before training on its label.

    ``predictions`` is therefore a prequential (test-then-train) evaluation. The model is updated
    after each ``received_at`` week, regardless of batch boundaries. Its state is saved with each
    batch, and a replayed batch starts from the previous version, so the model never trains on a
    message twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stopwords: Collection[str],
        model: Classifier,
    ) -> None:
        super().__init__(spark, folder)
        self._stopwords = stopwords
        self._first_model = model
        self._versions = BatchTable(spark, f"{folder}/model", LEARNER_SCHEMA)
        self.predictions = BatchTable(
            spark,
            f"{folder}/predictions",
            f"{_PREDICTION_SCHEMA}, category string, week_start date",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        docs = select_documents(stream, ML, label_col=None)
        week_start = utc_week("received_at").alias("week_start")
        messages = docs.select(
            "message_id", "review_id", "category", week_start, "text"
        )
        return drop_redeliveries(messages, "message_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        learner = self._learner(through=batch_id - 1)
        docs = tokenize(batch, ML, self._stopwords)
        predictions = learner.predict_then_learn(docs, period=unix_date("week_start"))
        self.predictions.write(batch_id, predictions)
        self._versions.write(batch_id, learner.state(self.spark))
        self._versions.keep_last(2)

    def model(self) -> Classifier:
        """Return the classifier from the latest saved learner state."""
        return self._learner().classifier()

    def _learner(self, through: float = math.inf) -> OnlineLearner:
        learner = OnlineLearner(self._first_model)
        learner.restore(self._versions.read_last(through))
        return learner
