"""Error analysis and per-class metrics for a classifier on labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from termlens.learning.classifier import Classifier
from termlens.operators.evaluation import binary_quality
from termlens.operators.ranking import top_k_per_group
from termlens.sources.local import create_local_dataframe

_GAP_DECIMALS = 9


def worst_errors(
    docs: DataFrame, model: Classifier, id_col: str, k: int = 100
) -> DataFrame:
    """Return the ``k`` misclassified documents with the largest ``gap`` for each true class.

    ``gap`` is the predicted class's margin minus the true class's margin.
    """
    true_idx = model.features.label_idx(col("category"))
    gap = F.round(col("margin") - col("margins")[true_idx], _GAP_DECIMALS)
    misclassified_df = (
        model.predict(docs.filter(true_idx < len(model.features.labels)))
        .filter(col("prediction") != col("category"))
        .select(id_col, "category", "prediction", gap.alias("gap"))
    )
    return top_k_per_group(
        misclassified_df, ["category"], "gap", id_col, k, "error_rank"
    )


def evaluate_per_class(docs: DataFrame, model: Classifier) -> DataFrame:
    """Compute the hinge loss and ROC AUC of each class's binary SVM."""
    scored_df = (
        model.predict(docs)
        .withColumn("own_idx", model.features.label_idx(col("category")))
        .select("own_idx", posexplode("margins").alias("label_idx", "margin"))
        .withColumn("is_positive", col("own_idx") == col("label_idx"))
    )
    classes_df = create_local_dataframe(
        docs.sparkSession,
        enumerate(model.features.labels),
        "label_idx int, category string",
    )
    metrics_df = classes_df.join(
        binary_quality(scored_df, ["label_idx"]), "label_idx", "left"
    )
    return metrics_df.drop("label_idx").fillna(0, ["n_positive", "n_negative"])
