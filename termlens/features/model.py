"""Fit feature models and use them to convert tokenized documents to Spark ML vectors."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import compress, count

import pyarrow.compute as pc
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    concat,
    inline_outer,
    lit,
    raise_error,
    struct,
    when,
)

from termlens import limits
from termlens.features.selection import NUM_FEATURES, count_occurrences, selected_terms
from termlens.functions.expressions import constant
from termlens.functions.text import is_present
from termlens.functions.vectors import nonzero_entries
from termlens.operators.counters import term_frequencies
from termlens.profiles import VocabularyRules
from termlens.sources.local import create_local_dataframe

_LABELS_SCHEMA = "label_idx int, label string"
_TERMS_SCHEMA = "feature_idx int, term string, idf double, strength_rank int"


@dataclass(frozen=True)
class FeatureModel:
    """The fitted state needed to transform new documents exactly like the training documents.

    Attributes:
        labels: Class labels in ``label_idx`` order, if a classifier is to be trained.
        terms: Feature terms in ``feature_idx`` order.
        idf: The IDF weight of each feature.
        strength_ranks: The 1-based rank of each feature, if the model came from feature selection.
    """

    labels: tuple[str, ...]
    terms: tuple[str, ...]
    idf: tuple[float, ...]
    strength_ranks: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        limits.check_size(len(self.labels), limits.MAX_CLASSES, "labels")
        limits.check_size(len(self.terms), limits.MAX_FEATURES, "features")

    def strongest(self, k: int) -> FeatureModel:
        """Return a model with only the top ``k`` features, equivalent to refitting with ``k``."""
        if len(self.strength_ranks) != len(self.terms):
            raise ValueError("these features did not come from a selection")
        return self._keeping([rank <= k for rank in self.strength_ranks])

    def restricted_to(self, terms: Collection[str]) -> FeatureModel:
        """Return a model with only the features that are in ``terms``."""
        return self._keeping([term in terms for term in self.terms])

    def label_idx(self, label: Column, allow_unseen: bool = True) -> Column:
        """Map a label to its index, or to null if the label is missing.

        Unseen labels map to ``len(labels)`` if ``allow_unseen`` is set, and raise otherwise.
        """
        position = array_position(
            constant(self.labels, "array<string>"), label.cast("string")
        )
        unseen_error = raise_error(concat(lit("unseen label: "), label))
        fallback = lit(len(self.labels)) if allow_unseen else unseen_error
        return (
            when(position > 0, position - 1)
            .when(is_present(label), fallback)
            .cast("int")
        )

    def vectorize(
        self, docs: DataFrame, output_col: str = "features", normalize: bool = True
    ) -> DataFrame:
        """Add a sparse TF-IDF vector column, L2-normalized by default. Requires no shuffle."""
        with_tf = term_frequencies(docs, self.terms, "_tf")
        with_tfidf = tfidf(with_tf, self.idf, "_tf", "_tfidf")
        if normalize:
            return l2_normalize(with_tfidf, "_tfidf", output_col).drop("_tf", "_tfidf")
        return with_tfidf.withColumnRenamed("_tfidf", output_col).drop("_tf")

    def name_features(self, entries: DataFrame) -> DataFrame:
        """Add the ``term`` for each ``feature_idx``."""
        term_lookup = self._term_table(entries.sparkSession).select(
            "feature_idx", "term"
        )
        return entries.join(broadcast(term_lookup), "feature_idx", "left")

    def unnest(
        self, vectors: DataFrame, *keep_cols: str, vector_col: str = "features"
    ) -> DataFrame:
        """Explode vectors into one row per non-zero ``weight``, with its term.

        A zero vector produces a single row with null feature columns.
        """
        entries = vectors.select(*keep_cols, inline_outer(nonzero_entries(vector_col)))
        return self.name_features(entries).select(
            *keep_cols, "term", "feature_idx", "weight"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to the tables ``labels`` and ``terms``, which must not already exist."""
        labels = create_local_dataframe(spark, enumerate(self.labels), _LABELS_SCHEMA)
        labels.coalesce(1).write.parquet(f"{folder}/labels")
        self._term_table(spark).coalesce(1).write.parquet(f"{folder}/terms")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureModel:
        """Load a model written by ``save``."""
        labels = spark.read.schema(_LABELS_SCHEMA).parquet(f"{folder}/labels")
        terms = spark.read.schema(_TERMS_SCHEMA).parquet(f"{folder}/terms")
        sorted_labels = limits.collect_bounded(
            labels, limits.MAX_CLASSES, "labels"
        ).sort_by("label_idx")
        return _collect_models(
            terms.withColumn("run", lit(0)), [sorted_labels["label"].to_pylist()]
        )[0]

    def _keeping(self, mask: list[bool]) -> FeatureModel:
        term_fields = (self.terms, self.idf, self.strength_ranks)
        return FeatureModel(
            self.labels, *(tuple(compress(values, mask)) for values in term_fields)
        )

    def _term_table(self, spark: SparkSession) -> DataFrame:
        ranks = self.strength_ranks or [None] * len(self.terms)
        return create_local_dataframe(
            spark, zip(count(), self.terms, self.idf, ranks), _TERMS_SCHEMA
        )


def fit_terms(
    docs: DataFrame,
    label_col: str = "category",
    k: int = NUM_FEATURES,
    rules: VocabularyRules = VocabularyRules(),
) -> FeatureModel:
    """Like ``fit_features``, but without storing classes, so label cardinality is not limited."""
    return _collect_models(
        selected_terms(count_occurrences(docs, label_col, rules), k), [()]
    )[0]


def fit_terms_and_labels(
    docs: DataFrame, k: int = NUM_FEATURES
) -> tuple[FeatureModel, DataFrame]:
    """Build the ``fit_terms`` model and a category-to-``label_idx`` lookup table in one pass."""
    histogram = count_occurrences(docs)
    return (
        _collect_models(selected_terms(histogram, k), [()])[0],
        histogram.label_index(),
    )


def fit_features(
    docs: DataFrame,
    label_col: str = "category",
    k: int = NUM_FEATURES,
    rules: VocabularyRules = VocabularyRules(),
) -> FeatureModel:
    """Fit labels, vocabulary and IDF on tokenized documents, and select the top ``k`` terms."""
    return fit_features_per_run(docs, None, label_col, k, rules)[0]


def fit_features_per_run(
    docs: DataFrame,
    runs: Sequence[Column] | None,
    label_col: str = "category",
    k: int = NUM_FEATURES,
    rules: VocabularyRules = VocabularyRules(),
) -> list[FeatureModel]:
    """Fit an independent model for each filter condition in ``runs``, scanning the text once."""
    histogram = count_occurrences(docs, label_col, rules, runs)
    return _collect_models(selected_terms(histogram, k), histogram.classes())


def vectorize_per_run(
    docs: DataFrame,
    models: Sequence[FeatureModel],
    runs: Sequence[Column] | None = None,
    label_col: str = "category",
) -> DataFrame:
    """Return one row per document and ``run``, with ``label_idx`` and ``features`` from its model.

    ``runs`` holds one filter condition per model. By default, every run includes all documents.
    """
    input_cols = docs.columns
    run_structs = []
    for run, model in enumerate(models):
        docs = model.vectorize(docs, f"_features_{run}")
        run_struct = struct(
            lit(run).alias("run"),
            model.label_idx(col(label_col)).alias("label_idx"),
            col(f"_features_{run}").alias("features"),
        )
        run_structs.append(when(runs[run], run_struct) if runs else run_struct)
    # Within one projection, a vector is built only if its run's condition holds. An outer
    # generator keeps Catalyst from copying that projection into an inferred filter.
    with_runs = docs.select(*input_cols, array(*run_structs).alias("_variants"))
    return with_runs.select(*input_cols, inline_outer("_variants")).filter(
        "run IS NOT NULL"
    )


def tfidf(
    df: DataFrame,
    idf: Sequence[float],
    input_col: str = "tf",
    output_col: str = "tfidf",
) -> DataFrame:
    """Multiply term frequency vectors by fitted IDF weights."""
    if not idf:
        # Spark ML does not allow a vector size of 0 in column metadata.
        return df.select("*", col(input_col).alias(output_col, metadata={"size": 0}))
    scaler = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol=input_col)
    return scaler.setOutputCol(output_col).transform(df)


def l2_normalize(
    df: DataFrame,
    input_col: str = "tfidf",
    output_col: str = "features",
    p: float = 2.0,
) -> DataFrame:
    """Normalize vectors to unit ``p``-norm. Zero vectors are unchanged."""
    return Normalizer(p=p, inputCol=input_col, outputCol=output_col).transform(df)


def _collect_models(
    terms: DataFrame, labels_by_run: Sequence[Collection[str]]
) -> list[FeatureModel]:
    term_cols = ("term", "idf", "strength_rank")
    collected = limits.collect_bounded(
        terms.select("run", "feature_idx", *term_cols), limits.MAX_FEATURES, "features"
    )
    models = []
    for run, labels in enumerate(labels_by_run):
        run_terms = collected.filter(pc.field("run") == run).sort_by("feature_idx")
        columns = (
            tuple(run_terms[column].drop_null().to_pylist()) for column in term_cols
        )
        models.append(FeatureModel(tuple(labels), *columns))
    return models
