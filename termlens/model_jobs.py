"""Jobs for a stored classifier: evaluation, model promotion and label triage."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, transform, when

from termlens.features.model import vectorize_per_run
from termlens.learning.classifier import Classifier, predict
from termlens.learning.experiments import backtest
from termlens.operators.documents import prepare_documents
from termlens.operators.evaluation import (
    MARGIN_DECIMALS,
    METRICS,
    classification_metrics,
    precision_thresholds,
)
from termlens.operators.partitioning import lookup_join
from termlens.operators.versions import deduplicate_messages
from termlens.profiles import ML
from termlens.sources import sinks
from termlens.sources.json_reviews import parse_json
from termlens.sources.lines import scan_lines
from termlens.sources.local import create_local_dataframe
from termlens.storage import checkpoint

MODEL_METRICS = "model_metrics"
MODEL_VERSIONS = "model_versions"
LIVE_MODEL = "live_model.txt"
THRESHOLDS = "thresholds"
ACCEPTED_LABELS = "accepted_labels"
MANUAL_REVIEW_QUEUE = "manual_queue"

_PROMOTION_RESULT_SCHEMA = (
    "model_name string, n_classes int, n_terms int, n_messages bigint, f1 double, accuracy double,"
    " is_live boolean"
)


def run_model_evaluation(
    lines: DataFrame, stopwords: Collection[str], model: Classifier, output: str
) -> DataFrame:
    """Evaluate a model on export lines, and write all four metrics per ``file_name`` and overall.

    The overall row has a null name and covers all documents; with none, its metrics are null.
    """
    predictions = model.predict(prepare_documents(parse_json(lines), ML, stopwords))
    # Wrap the name in a struct so that a null name still works as a join key.
    scopes = transform(array("file_name", lit(None)), lambda n: struct(n.alias("name")))
    scores = backtest(predictions.withColumn("scope", explode(scopes)), model, "scope")
    metrics_df = checkpoint(
        scores.selectExpr(
            "scope.name AS file_name", "n_scored AS n_docs", "n_unseen", *METRICS
        )
    )
    if metrics_df.isEmpty():
        schema = ", ".join(map(" ".join, metrics_df.dtypes))
        metrics_df = create_local_dataframe(
            lines.sparkSession, [(None, 0, 0, *[None] * len(METRICS))], schema
        )
    sinks.replace_dataset(metrics_df, f"{output}/{MODEL_METRICS}")
    return metrics_df


def run_model_promotion(
    stored: Classifier, candidate: Classifier, docs: DataFrame, output: str
) -> DataFrame:
    """Evaluate two models on the same tokenized documents, and promote the better one to live.

    The candidate needs a strictly higher weighted F1, and is evaluated after a save/load round
    trip. Each run writes its models and scores to a new directory. The one-line pointer file for
    the live model is replaced last, so an interrupted run leaves the previous live model intact.
    """
    spark = docs.sparkSession
    version = f"{MODEL_VERSIONS}/{uuid.uuid4().hex}"
    version_dir = f"{output}/{version}"
    candidate.save(spark, f"{version_dir}/candidate")
    models = {
        "stored": stored,
        "candidate": Classifier.load(spark, f"{version_dir}/candidate"),
    }
    vectors = vectorize_per_run(docs, [model.features for model in models.values()])
    predictions = predict(vectors, [*models.values()]).withColumn(
        "label", col("category")
    )
    scores = [(0, None, None)] * len(models)
    for row in classification_metrics(predictions, ["run"]).collect():
        scores[row.run] = row.n_scored, row.f1, row.accuracy

    (n_docs, stored_f1, _), (_, candidate_f1, _) = scores
    best_model_name = "candidate" if n_docs and candidate_f1 > stored_f1 else "stored"
    if best_model_name == "stored":
        stored.save(spark, f"{version_dir}/stored")
    rows = [
        (
            name,
            len(model.features.labels),
            len(model.features.terms),
            *score,
            name == best_model_name,
        )
        for (name, model), score in zip(models.items(), scores)
    ]
    comparison_df = create_local_dataframe(spark, rows, _PROMOTION_RESULT_SCHEMA)
    comparison_df.coalesce(1).write.parquet(f"{version_dir}/scores")
    pointer = create_local_dataframe(
        spark, [(f"{version}/{best_model_name}",)], "line string"
    )
    sinks.write_text_file(pointer, f"{output}/{LIVE_MODEL}")
    return comparison_df


def load_live_model(spark: SparkSession, output: str) -> Classifier:
    """Load the live model from the last completed promotion in ``output``."""
    (version,) = scan_lines(spark, f"{output}/{LIVE_MODEL}").first()
    return Classifier.load(spark, f"{output}/{version}")


def run_label_triage(
    model: Classifier,
    labelled: DataFrame,
    deliveries: DataFrame,
    output: str,
    precision: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Accept confident predictions for unlabelled messages, and queue the rest for manual review.

    A class's threshold is the lowest margin cutoff at which its predictions for the ``labelled``
    documents reach ``precision``. If a class has no such cutoff, all its predictions are queued.
    """

    def score_documents(docs: DataFrame) -> DataFrame:
        return model.predict(docs).withColumn(
            "margin", F.round("margin", MARGIN_DECIMALS)
        )

    evaluated = score_documents(labelled).withColumn(
        "is_right", col("prediction") == col("category")
    )
    classes = create_local_dataframe(
        labelled.sparkSession, zip(model.features.labels), "prediction string"
    )
    fitted_thresholds = precision_thresholds(evaluated, ["prediction"], precision)
    thresholds = checkpoint(classes.join(fitted_thresholds, "prediction", "left"))

    columns = ("review_id", "prediction", "margin")
    messages = checkpoint(deduplicate_messages(score_documents(deliveries), *columns))
    decision = when(col("margin") >= col("threshold"), "accept").otherwise("manual")
    triaged = lookup_join(
        messages, thresholds, ["prediction"], ["message_id"], "left"
    ).select("message_id", *columns, "threshold", decision.alias("decision"))
    for name, table in (
        (THRESHOLDS, thresholds.withColumnRenamed("prediction", "category")),
        (ACCEPTED_LABELS, triaged.filter("decision = 'accept'")),
        (MANUAL_REVIEW_QUEUE, triaged.filter("decision = 'manual'")),
    ):
        sinks.replace_dataset(table, f"{output}/{name}")
    return triaged
