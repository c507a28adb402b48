"""Online training of a linear classifier, with one update per period."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, greatest, lit, when

from termlens import limits
from termlens.functions.expressions import constant
from termlens.functions.text import is_present
from termlens.learning.classifier import Classifier, predict
from termlens.learning.svm import in_waves
from termlens.learning.training_set import TrainingSet, Trial
from termlens.sources.local import create_local_dataframe
from termlens.storage import checkpoint

LEARNER_SCHEMA = (
    "label_idx int, category string, coefficients array<double>, travelled array<double>,"
    " pending array<double>, is_live boolean, open_period bigint"
)

_HINGE_SMOOTHING_WIDTH = 0.5


class OnlineLearner:
    """AdaGrad on the one-vs-rest hinge loss, warm-started from a trained classifier.

    Weights are frozen within a period while gradients accumulate, and one update is applied when
    a later period begins. Results therefore do not depend on how a period is split into batches.
    Late-arriving documents count towards the open period.

    The vocabulary and IDF weights are fixed. An unseen category becomes a class after the period
    in which it first appears as a label. Each update changes a weight by at most ``learning_rate``.
    The step shrinks as the weight's sum of squared gradients grows from ``initial_accumulator``.
    """

    def __init__(
        self,
        classifier: Classifier,
        learning_rate: float = 0.5,
        initial_accumulator: float = 1.0,
    ) -> None:
        self._learning_rate = learning_rate
        self._inertia = initial_accumulator
        self._features = classifier.features
        self._coefficients = classifier.coefficients[:]
        self._travelled, self._pending = np.zeros((2, *self._coefficients.shape))
        self._n_live = len(self._coefficients)
        self._open_period: int | None = None

    def classifier(self) -> Classifier:
        """Return the model with the open period's pending update applied."""
        scale = np.sqrt(self._inertia + self._travelled + self._pending**2)
        step = self._learning_rate * self._pending / scale
        return Classifier(self._features, self._coefficients - step)

    def predict_then_learn(self, docs: DataFrame, period: Column) -> DataFrame:
        """Process integer periods in order, predicting each one before training on its labels.

        Returns the predictions, each made by the model as of the start of the document's period.
        Long backlogs are processed in batches so that the model snapshots fit in memory.
        """
        label = when(is_present(col("category")), col("category"))
        period = greatest(period, lit(self._open_period))
        docs = self._features.vectorize(docs).withColumns(
            {"period": period, "label": label}
        )
        vectors = checkpoint(docs.drop("text", "tokens"))
        periods = sorted(
            row.period for row in vectors.select("period").distinct().collect()
        )
        first_seen = self._new_labels(vectors)
        features = replace(self._features, labels=(*self._features.labels, *first_seen))

        # Each period is a separate run with its own training vectors and model snapshot.
        position = array_position(constant(periods, "array<bigint>"), col("period"))
        vectors = vectors.withColumns(
            {
                "run": (position - 1).cast("int"),
                "label_idx": features.label_idx(col("label")),
            }
        )
        batch_size = max(
            1,
            limits.MAX_WEIGHTS
            // (1 + len(features.labels) * (len(features.terms) + 1)),
        )
        predictions = []
        with TrainingSet(vectors.filter("label IS NOT NULL"), [features]) as training:
            for start in range(0, len(periods), batch_size):
                snapshots = []
                for run, period_id in enumerate(
                    periods[start : start + batch_size], start
                ):
                    snapshots.append(self._enter(period_id))
                    self._add_classes(
                        [name for name in first_seen if first_seen[name] == period_id]
                    )
                    self._add_gradient(training, run)
                reindexed = vectors.withColumn("run", col("run") - start)
                scored = predict(
                    reindexed.filter(col("run").between(0, len(snapshots) - 1)),
                    snapshots,
                )
                scored = scored.drop("features", "margins")
                predictions.append(
                    checkpoint(scored) if len(periods) > batch_size else scored
                )
        return reduce(DataFrame.union, predictions)

    def state(self, spark: SparkSession) -> DataFrame:
        """Return the learner state as one row per class."""
        per_class = zip(
            self._features.labels, self._coefficients, self._travelled, self._pending
        )
        rows = [
            (i, *values, i < self._n_live, self._open_period)
            for i, values in enumerate(per_class)
        ]
        return create_local_dataframe(spark, rows, LEARNER_SCHEMA).coalesce(1)

    def restore(self, state: DataFrame) -> None:
        """Restore the learner from a saved ``state``. An empty state is a no-op."""
        rows = limits.collect_bounded(state, limits.MAX_CLASSES, "classes").sort_by(
            "label_idx"
        )
        if rows.num_rows:
            self._features = replace(
                self._features, labels=tuple(rows["category"].to_pylist())
            )
            self._coefficients, self._travelled, self._pending = (
                np.stack(rows[name].to_numpy())
                for name in ("coefficients", "travelled", "pending")
            )
            self._n_live = sum(rows["is_live"].to_pylist())
            self._open_period = rows["open_period"][0].as_py()

    def _enter(self, period: int) -> Classifier:
        """Return the model for ``period``, first applying the pending update if it is a new one."""
        if period != self._open_period:
            self._coefficients = self.classifier().coefficients
            self._travelled = self._travelled + self._pending**2
            self._pending = np.zeros_like(self._pending)
            self._n_live, self._open_period = len(self._coefficients), period
        active_features = replace(
            self._features, labels=self._features.labels[: self._n_live]
        )
        return Classifier(active_features, self._coefficients[: self._n_live])

    def _new_labels(self, docs: DataFrame) -> dict[str, int]:
        """Map each unseen label to its first period, ordered by period and then label."""
        first_seen = (
            docs.filter("label IS NOT NULL").groupBy("label").agg(F.min("period"))
        )
        labels, periods = limits.collect_bounded(
            first_seen, limits.MAX_CLASSES, "classes"
        ).columns
        known_labels = set(self._features.labels)
        sorted_pairs = sorted(zip(periods.to_pylist(), labels.to_pylist()))
        return {
            label: period for period, label in sorted_pairs if label not in known_labels
        }

    def _add_classes(self, labels: list[str]) -> None:
        """Initialize new classes like an SVM with no positive examples: zero weights, intercept -1.

        Negative examples seen earlier in the open period would have contributed zero gradient.
        """
        new_rows = np.zeros((len(labels), self._coefficients.shape[1]))
        self._travelled = np.vstack([self._travelled, new_rows])
        self._pending = np.vstack([self._pending, new_rows])
        new_rows[:, -1] = -1.0
        self._coefficients = np.vstack([self._coefficients, new_rows])
        self._features = replace(
            self._features, labels=(*self._features.labels, *labels)
        )

    def _add_gradient(self, training: TrainingSet, run: int) -> None:
        trials = [
            Trial(run, i, weights, _HINGE_SMOOTHING_WIDTH)
            for i, weights in enumerate(self._coefficients)
        ]
        for batch in in_waves(trials, lambda trial: trial.coefficients.size):
            for trial, sums in zip(batch, training.evaluate(batch)):
                self._pending[trial.positive] += sums.gradient
