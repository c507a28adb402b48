"""Resumable grid search over classifier hyperparameters, scored on a validation split."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when, xxhash64

from termlens.features.model import FeatureModel, fit_features, vectorize_per_run
from termlens.functions.expressions import constant
from termlens.learning.classifier import Classifier, predict
from termlens.learning.solver import SvmSettings
from termlens.learning.svm import OneVsRest, in_waves, train
from termlens.learning.training_set import TrainingSet, vector_entries
from termlens.learning.weights import (
    CLASS_ROW_SCHEMA,
    WeightTable,
    from_class_rows,
    matrix_rows,
)
from termlens.operators.evaluation import METRICS, classification_metrics
from termlens.operators.splits import TEST, TRAIN, VALIDATION, in_split
from termlens.profiles import VocabularyRules
from termlens.sources.batch_table import BatchTable
from termlens.sources.local import create_local_dataframe
from termlens.storage import checkpoint

_SCORE_SCHEMA = (
    "num_features int, reg_param double, standardization boolean, max_iter int,"
    " validation_f1 double"
)


class Hyperparameters(NamedTuple):
    """One hyperparameter combination in the search grid."""

    num_features: int
    reg_param: float
    standardization: bool
    max_iter: int


# Product of num_features, reg_param, standardization and max_iter; max_iter varies fastest.
DEFAULT_GRID = tuple(
    Hyperparameters(*values)
    for values in product((2000, 500), (0.01, 0.1, 1.0), (True, False), (50, 100))
)


class SearchResult(NamedTuple):
    """Validation F1 scores in grid order, the best hyperparameters and their trained model."""

    scores: dict[Hyperparameters, float]
    best: Hyperparameters
    classifier: Classifier

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the scores as a DataFrame with ``grid_idx`` and ``is_best`` columns."""
        rows = [
            (grid_idx, *params, score, params == self.best)
            for grid_idx, (params, score) in enumerate(self.scores.items())
        ]
        return create_local_dataframe(
            spark, rows, f"grid_idx int, {_SCORE_SCHEMA}, is_best boolean"
        )


def grid_search(
    docs: DataFrame,
    folder: str,
    grid: Sequence[Hyperparameters] = DEFAULT_GRID,
    rules: VocabularyRules = VocabularyRules(),
) -> SearchResult:
    """Fit each grid point on the training split and score it on the validation split.

    ``docs`` must have ``category``, ``tokens`` and ``split_name`` columns. The highest weighted F1
    is selected, with ties broken by grid order. Scores and models are checkpointed in ``folder``
    under a fingerprint of the vectors, so a restart fits only the remaining grid points and
    changed input starts a new search.
    """
    sizes = sorted({params.num_features for params in grid})
    full_features = fit_features(docs.filter(in_split(TRAIN)), k=sizes[-1], rules=rules)
    features = {size: full_features.strongest(size) for size in sizes}
    vectors = checkpoint(
        vectorize_per_run(
            docs.filter(in_split(TRAIN, VALIDATION)), [*features.values()]
        ).select(
            "split_name", col("category").alias("label"), "run", "label_idx", "features"
        )
    )
    fingerprint, n_entries = _fingerprint_input(vectors, full_features)
    search_checkpoint = _SearchCheckpoint(docs.sparkSession, f"{folder}/{fingerprint}")
    all_scores = search_checkpoint.scores()
    pending = [params for params in grid if params not in all_scores]
    if pending:
        training = TrainingSet(
            vectors.filter(in_split(TRAIN)), [*features.values()], n_entries
        )
        with training:
            for models in _train(training, features, pending):
                scores = _validate(vectors.filter(in_split(VALIDATION)), sizes, models)
                search_checkpoint.record(models, scores)
                all_scores.update(scores)
    best_params = max(grid, key=all_scores.__getitem__)
    best_model = search_checkpoint.classifier(
        best_params, features[best_params.num_features]
    )
    return SearchResult(
        {params: all_scores[params] for params in grid}, best_params, best_model
    )


def train_text_classifier(
    docs: DataFrame,
    folder: str,
    grid: Sequence[Hyperparameters] = DEFAULT_GRID,
    rules: VocabularyRules = VocabularyRules(),
) -> tuple[Classifier, DataFrame]:
    """Run a grid search and evaluate only the best model on the test split, without refitting.

    Returns the best model and a one-row summary of split sizes, hyperparameters and metrics.
    """
    search = grid_search(docs, folder, grid, rules)
    splits = (TRAIN, VALIDATION, TEST)
    sizes = docs.agg(count("*"), *(count_if(in_split(name)) for name in splits)).first()
    predictions = search.classifier.predict(docs.filter(in_split(TEST)))
    metrics = classification_metrics(
        predictions.withColumn("label", col("category"))
    ).first()
    row = (
        *sizes,
        *search.best,
        search.scores[search.best],
        *(metrics[name] for name in METRICS),
    )
    columns = [
        *(f"n_{name} bigint" for name in ("docs", *splits)),
        _SCORE_SCHEMA,
        *(f"test_{name} double" for name in METRICS),
    ]
    return search.classifier, create_local_dataframe(
        docs.sparkSession, [row], ", ".join(columns)
    )


class _SearchCheckpoint:
    """Stores each completed grid point as one score row plus one coefficient row per class."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._schema = f"{_SCORE_SCHEMA}, {CLASS_ROW_SCHEMA}"
        self._table = BatchTable(spark, folder, self._schema)

    def scores(self) -> dict[Hyperparameters, float]:
        rows = self._table.read().filter("label_idx IS NULL")
        score_rows = rows.select(*Hyperparameters._fields, "validation_f1").collect()
        return {Hyperparameters(*params): score for *params, score in score_rows}

    def record(
        self,
        models: Mapping[Hyperparameters, Classifier],
        scores: Mapping[Hyperparameters, float],
    ) -> None:
        rows = [(*params, scores[params], None, None, None) for params in models]
        tables = []
        for params, model in models.items():
            if isinstance(model.coefficients, WeightTable):
                param_cols = {
                    name: lit(value) for name, value in params._asdict().items()
                }
                tables.append(model.coefficients.rows.withColumns(param_cols))
            else:
                rows += [
                    (*params, None, *row) for row in matrix_rows(model.coefficients)
                ]
        batch_df = create_local_dataframe(self._spark, rows, self._schema).coalesce(1)
        for table in tables:
            batch_df = batch_df.unionByName(table, allowMissingColumns=True)
        self._table.append(batch_df)

    def classifier(self, params: Hyperparameters, features: FeatureModel) -> Classifier:
        rows = self._table.read().filter("label_idx IS NOT NULL")
        for name, value in params._asdict().items():
            rows = rows.filter(col(name) == value)
        shape = (len(features.labels), len(features.terms) + 1)
        return Classifier(features, from_class_rows(rows, shape))


def _train(
    training: TrainingSet,
    features: Mapping[int, FeatureModel],
    pending: Sequence[Hyperparameters],
) -> Iterator[dict[Hyperparameters, Classifier]]:
    """Train the pending grid points, yielding models in groups as they finish.

    Grid points that differ only in ``max_iter`` are snapshots of the same optimization.
    """
    sizes = list(features)
    moments = training.moments()
    param_groups: dict[Hyperparameters, list[Hyperparameters]] = defaultdict(list)
    for params in pending:
        param_groups[params._replace(max_iter=0)].append(params)

    def count_coefficients(base_params: Hyperparameters) -> int:
        model = features[base_params.num_features]
        return len(model.labels) * (len(model.terms) + 1)

    for batch in in_waves(list(param_groups), count_coefficients):
        trainers: dict[Hyperparameters, OneVsRest] = {}
        for base_params in batch:
            run = sizes.index(base_params.num_features)
            settings = SvmSettings(base_params.reg_param, base_params.standardization)
            trainer = OneVsRest(
                run, features[base_params.num_features], moments[run], settings
            )
            trainers.update(dict.fromkeys(param_groups[base_params], trainer))
        while trainers:
            stop_iter = min(params.max_iter for params in trainers)
            train(training, dict.fromkeys(trainers.values()), stop_iter)
            completed = [params for params in trainers if params.max_iter == stop_iter]
            yield {params: trainers.pop(params).classifier() for params in completed}


def _validate(
    vectors: DataFrame,
    sizes: Sequence[int],
    models: Mapping[Hyperparameters, Classifier],
) -> dict[Hyperparameters, float]:
    """Score all models in one pass. F1 is 0 if there are no validation documents."""
    models_by_run = [
        [i for i, params in enumerate(models) if params.num_features == size]
        for size in sizes
    ]
    model_idx = explode(constant(models_by_run, "array<array<int>>")[col("run")])
    predictions = predict(vectors.withColumn("run", model_idx), [*models.values()])
    scores = dict(
        classification_metrics(predictions, ["run"]).select("run", "f1").collect()
    )
    return {params: scores.get(i, 0.0) for i, params in enumerate(models)}


def _fingerprint_input(vectors: DataFrame, features: FeatureModel) -> tuple[str, int]:
    """Return an input hash that ignores row order, and the number of training vector entries."""
    content_hash, n_entries = vectors.agg(
        F.sum(xxhash64(*vectors.columns).cast("decimal(38, 0)")),
        F.sum(when(in_split(TRAIN), vector_entries())),
    ).first()
    payload = repr((content_hash, features.labels, features.terms, CLASS_ROW_SCHEMA))
    return hashlib.sha256(payload.encode()).hexdigest()[:16], n_entries or 0
