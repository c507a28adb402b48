"""Scoring, explanation and table-based persistence for a one-vs-rest linear classifier."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from termlens import limits
from termlens.features.model import FeatureModel
from termlens.functions.expressions import constant
from termlens.functions.vectors import top_k_entries, vector_indices, vector_values
from termlens.learning.kernels import entrywise_products, apply_linear_models
from termlens.learning.weights import (
    Weights,
    class_blocks,
    fits_in_memory,
    from_class_rows,
    to_class_rows,
)
from termlens.sources.local import create_local_dataframe
from termlens.sources.sinks import replace_dataset
from termlens.sources.tables import SCHEMAS, read_table, table_path
from termlens.storage import checkpoint


@dataclass(frozen=True, eq=False)
class Classifier:
    """A one-vs-rest linear classifier over L2-normalized TF-IDF vectors.

    Attributes:
        features: The class labels, in tie-breaking order, and the vocabulary.
        coefficients: One row per class: a weight per term, followed by the intercept.
    """

    features: FeatureModel
    coefficients: Weights

    def predict(self, docs: DataFrame) -> DataFrame:
        """Vectorize and score tokenized documents, as a batch or a stream. See ``predict``."""
        vectors_df = self.features.vectorize(docs).withColumn("run", lit(0))
        return predict(vectors_df, [self]).drop("run")

    def explain(self, docs: DataFrame, id_col: str, k: int = 3) -> DataFrame:
        """Rank the ``k`` terms that contribute most to each document's predicted margin.

        Only positive contributions are included. Ties are broken by ascending feature index.
        """
        indices = vector_indices("features")
        values = vector_values("features")
        scored_df = (
            self.predict(docs).filter(col("prediction").isNotNull()).drop("margins")
        )
        scored_df = scored_df.withColumn("parts", lit(None).cast("array<double>"))
        for block in class_blocks(self.coefficients.shape):
            row_idx = col("prediction_idx") - block.start
            clamped_idx = least(
                greatest(row_idx, lit(0)), lit(block.stop - block.start - 1)
            )
            contributions = entrywise_products(
                self.coefficients[block], clamped_idx, indices, values
            )
            scored_df = _finished(scored_df) if block.start else scored_df
            scored_df = scored_df.withColumn(
                "parts", when(row_idx >= 0, contributions).otherwise(col("parts"))
            )
        top_contributions = top_k_entries(indices, col("parts"), k)
        ranked_df = scored_df.select(id_col, "prediction", inline(top_contributions))
        return self.features.name_features(ranked_df).select(
            id_col,
            "prediction",
            "term",
            col("weight").alias("contribution"),
            "term_rank",
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write or overwrite the tables ``model_terms``, ``model_classes`` and ``model_weights``."""
        classes_df, terms_df = _build_lookup_tables(spark, self.features)
        coefficients_df = (
            to_class_rows(spark, self.coefficients)
            .join(broadcast(classes_df), "label_idx")
            .selectExpr(
                "category",
                "inline(arrays_zip(places, coefficients)) AS (place, weight)",
            )
        )
        idf = zip(self.features.terms, self.features.idf)
        intercepts_df = coefficients_df.filter(col("place") == len(self.features.terms))
        weights_df = coefficients_df.join(broadcast(terms_df), "place")
        tables = {
            "model_terms": create_local_dataframe(
                spark, idf, SCHEMAS["model_terms"]
            ).coalesce(1),
            "model_classes": intercepts_df.selectExpr(
                "category", "weight AS intercept"
            ),
            "model_weights": weights_df.select("category", "term", "weight"),
        }
        for name, df in tables.items():
            replace_dataset(df, table_path(model_dir, name))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Classifier:
        """Load a classifier from its three tables, sorting classes and terms by code point.

        Missing weights default to 0. Weights for unknown classes or terms are ignored.
        """

        def collect_table(name: str, limit: int) -> pa.Table:
            return limits.collect_bounded(
                read_table(spark, model_dir, name), limit, f"rows in {name}"
            )

        terms = collect_table("model_terms", limits.MAX_FEATURES).sort_by("term")
        classes = collect_table("model_classes", limits.MAX_CLASSES).sort_by("category")
        arrays = (classes["category"], terms["term"], terms["idf"])
        features = FeatureModel(*(tuple(array.to_pylist()) for array in arrays))
        shape = (len(classes), len(terms) + 1)
        weights_df = read_table(spark, model_dir, "model_weights")
        weights = (
            weights_df.limit(limits.MAX_WEIGHTS + 1).toArrow()
            if fits_in_memory(shape)
            else None
        )
        if weights is None or len(weights) > limits.MAX_WEIGHTS:
            return cls(
                features,
                from_class_rows(_read_class_rows(spark, model_dir, features), shape),
            )
        coo_table = pa.table(
            {
                "row": pc.index_in(weights["category"], classes["category"]),
                "column": pc.index_in(weights["term"], terms["term"]),
                "weight": weights["weight"],
            }
        )
        rows, columns, values = (
            column.to_numpy() for column in coo_table.drop_null().columns
        )
        coefficients = np.zeros(shape)
        coefficients[rows, columns] = values
        coefficients[:, -1] = classes["intercept"].to_numpy()
        return cls(features, coefficients)


def predict(vectors_df: DataFrame, classifiers: Sequence[Classifier]) -> DataFrame:
    """Score each row's ``features`` with the classifier indexed by ``run``, without a shuffle.

    Adds ``margins`` (one per class), ``prediction`` (the class with the largest margin), its
    ``prediction_idx`` and ``margin``, and ``n_features`` (the document's number of model terms).
    Weights too large for one process are applied in multiple passes over blocks of classes.
    """
    run = col("run")
    indices = vector_indices("features")
    values = vector_values("features")
    for pass_idx, matrices in enumerate(_iter_scoring_passes(classifiers)):
        margins = apply_linear_models(matrices, indices, values, run)
        if pass_idx:
            vectors_df = _finished(vectors_df)
            margins = concat("margins", margins)
        vectors_df = vectors_df.withColumn("margins", margins)
    labels = constant(
        [model.features.labels for model in classifiers], "array<array<string>>"
    )
    return vectors_df.select(
        "*",
        array_max("margins").alias("margin"),
        expr("int(array_position(margins, array_max(margins))) - 1 AS prediction_idx"),
        size(values).alias("n_features"),
    ).withColumn("prediction", labels[run][col("prediction_idx")])


def _iter_scoring_passes(
    classifiers: Sequence[Classifier],
) -> Iterator[list[np.ndarray]]:
    """Yield the coefficients for each scoring pass: one block per classifier, possibly empty."""
    empty_matrices = [np.zeros((0, 1))] * len(classifiers)
    matrices, n_weights = [*empty_matrices], 0
    for run, model in enumerate(classifiers):
        for block in class_blocks(model.coefficients.shape):
            block_size = (block.stop - block.start) * model.coefficients.shape[1]
            if n_weights and n_weights + block_size > limits.MAX_WEIGHTS:
                yield matrices
                matrices, n_weights = [*empty_matrices], 0
            matrices[run] = model.coefficients[block]
            n_weights += block_size
    yield matrices


def _finished(scored_df: DataFrame) -> DataFrame:
    """Checkpoint a scoring pass so its weights can be freed. Streams must chain passes instead."""
    return scored_df if scored_df.isStreaming else checkpoint(scored_df)


def _build_lookup_tables(
    spark: SparkSession, features: FeatureModel
) -> tuple[DataFrame, DataFrame]:
    classes_df = create_local_dataframe(
        spark, enumerate(features.labels), "label_idx int, category string"
    )
    return classes_df, create_local_dataframe(
        spark, enumerate(features.terms), "place int, term string"
    )


def _read_class_rows(
    spark: SparkSession, model_dir: str, features: FeatureModel
) -> DataFrame:
    classes_df, terms_df = _build_lookup_tables(spark, features)
    weights_df = read_table(spark, model_dir, "model_weights").join(
        broadcast(terms_df), "term"
    )
    intercepts_df = read_table(spark, model_dir, "model_classes").select(
        "category", lit(len(features.terms)), "intercept"
    )
    return (
        weights_df.select("category", "place", "weight")
        .union(intercepts_df)
        .join(broadcast(classes_df), "category")
        .groupBy("label_idx")
        .agg(collect_list(struct("place", "weight")).alias("own"))
        .selectExpr("label_idx", "own.place AS places", "own.weight AS coefficients")
    )
