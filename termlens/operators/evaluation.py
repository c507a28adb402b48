"""Evaluation metrics for predictions.

All metrics start from counts that are partially aggregated before the shuffle, so they tolerate
skew in models or classes. ``by`` lists the grouping columns; each group is evaluated separately.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    percentile,
    posexplode,
    rint,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from termlens.functions.statistics import ratio
from termlens.functions.text import is_present
from termlens.operators.partitioning import lookup_join, salt, get_shuffle_partitions
from termlens.storage import checkpoint

METRICS = ("f1", "accuracy", "weighted_precision", "weighted_recall")

_CLASS_COUNTS = ("n_labelled", "n_predicted", "n_correct")
_CELLS_PER_PART = 20_000
_RESAMPLES_PER_TASK = 100

MARGIN_DECIMALS = 9
_MARGIN_BINS_PER_UNIT = 1_000


def filter_valid_predictions(log: DataFrame) -> DataFrame:
    """Keep the rows of a prediction log that have both a label and a prediction."""
    return log.where(is_present(col("label")) & is_present(col("prediction")))


def deduplicate_predictions(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct valid predictions. Retries are duplicates with the same ``prediction_id``."""
    columns = ("prediction_id", "model_name", "label", "prediction", *extra_cols)
    return filter_valid_predictions(log).select(*columns).distinct()


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per ``label`` and ``prediction`` as ``n_scored``."""
    return predictions.groupBy(*by, "label", "prediction").agg(
        count("*").alias("n_scored")
    )


def with_label_share(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``label_share``, each cell's count as a fraction of its label's total."""
    confusion = checkpoint(confusion)
    totals = confusion.groupBy(*by, "label").agg(F.sum("n_scored").alias("n_labelled"))
    joined = lookup_join(
        confusion,
        totals,
        [*by, "label"],
        ["prediction"],
        max_lookup_rows=confusion.count(),
    )
    share = col("n_scored") / col("n_labelled")
    return joined.select(*confusion.columns, share.alias("label_share"))


def class_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for each ``category`` seen as a label or a prediction."""
    exploded = confusion.select(
        "*", posexplode(array("label", "prediction")).alias("side", "category")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_scored")).otherwise(0))

    is_label = col("side") == 0
    counts = exploded.groupBy(*by, "category").agg(
        count_where(is_label).alias("n_labelled"),
        count_where(~is_label).alias("n_predicted"),
        count_where(is_label & (col("label") == col("prediction"))).alias("n_correct"),
    )
    labelled, predicted, correct = map(col, _CLASS_COUNTS)
    return counts.withColumns(
        {
            "class_precision": ratio(correct, predicted),
            "class_recall": ratio(correct, labelled),
            "f1": ratio(2 * correct, labelled + predicted),
        }
    )


def weighted_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and the support-weighted averages of precision, recall and F1."""
    n_scored = coalesce(F.sum("n_labelled"), lit(0))

    def weighted_average(metric: str) -> Column:
        # Decimal sums are exact, so identical confusion matrices tie regardless of row order.
        total = F.sum((col(metric) * col("n_labelled")).cast("decimal(38, 18)"))
        return ratio(total.cast("double"), n_scored)

    accuracy = ratio(F.sum("n_correct"), n_scored)
    return (
        class_metrics(confusion, by)
        .groupBy(*by)
        .agg(
            n_scored.alias("n_scored"),
            weighted_average("f1").alias("f1"),
            accuracy.alias("accuracy"),
            weighted_average("class_precision").alias("weighted_precision"),
            accuracy.alias("weighted_recall"),
        )
    )


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``weighted_metrics`` in a single pass over ``label`` and ``prediction`` rows."""
    return weighted_metrics(confusion_counts(predictions, by), by)


def bootstrap_f1(
    confusion: DataFrame,
    by: Sequence[str],
    confidence_level: float = 0.95,
    n_resamples: int = 2_000,
    seed: int = 42,
) -> DataFrame:
    """Compute a percentile bootstrap interval, ``f1_low`` to ``f1_high``, for the weighted F1.

    Sampling rows with replacement is equivalent to one multinomial draw over the confusion matrix
    cells, so the cost of a resample is independent of the number of predictions.
    Large matrices are split into parts: all tasks draw the same per-part totals, then each samples
    the cells of its own part. Resamples are also distributed across tasks.
    """
    confusion = checkpoint(confusion)
    n_parts = confusion.count() // _CELLS_PER_PART + 1
    cells = confusion.withColumn("part", salt(["label", "prediction"], n_parts))
    parts = cells.groupBy(*by, "part").agg(
        F.sum("n_scored").alias("size"),
        sort_array(collect_list(struct("label", "prediction", "n_scored"))).alias(
            "cells"
        ),
    )
    sizes = cells.groupBy(*by, "part").agg(F.sum("n_scored").alias("size")).groupBy(*by)
    sizes = sizes.agg(sort_array(collect_list(struct("part", "size"))).alias("sizes"))
    offsets = explode(sequence(lit(0), lit(n_resamples - 1), lit(_RESAMPLES_PER_TASK)))
    tasks = parts.join(sizes, list(by)).withColumn("first", offsets)

    def draw_resamples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task in (row for batch in batches for row in batch.to_dict("records")):
            part_cells = pd.DataFrame(list(task["cells"]))
            all_parts = pd.DataFrame(list(task["sizes"]))
            codes, classes = pd.factorize(
                pd.concat([part_cells["label"], part_cells["prediction"]])
            )
            labels, predictions = np.split(codes, 2)
            total = all_parts["size"].sum()
            part_idx = all_parts["part"].searchsorted(task["part"])
            part_probs = all_parts["size"].to_numpy() / total
            cell_probs = part_cells["n_scored"].to_numpy() / task["size"]
            resample_ids = range(
                task["first"], min(task["first"] + _RESAMPLES_PER_TASK, n_resamples)
            )
            class_counts = []
            for i in resample_ids:
                size = np.random.default_rng([seed, i]).multinomial(total, part_probs)[
                    part_idx
                ]
                rng = np.random.default_rng([seed, i, task["part"] + 1])
                counts = rng.multinomial(size, cell_probs)
                correct_counts = counts * (labels == predictions)
                bincount_args = (
                    (labels, counts),
                    (predictions, counts),
                    (labels, correct_counts),
                )
                class_counts.append(
                    [np.bincount(*args, len(classes)) for args in bincount_args]
                )
            yield pd.DataFrame(
                {name: task[name] for name in by}
                | {"resample": np.repeat(resample_ids, len(classes))}
                | {"category": np.tile(classes, len(resample_ids))}
                | dict(zip(_CLASS_COUNTS, np.hstack(class_counts)))
            )

    schema = confusion.select(
        *by,
        lit(0).alias("resample"),
        col("label").alias("category"),
        *(lit(0.0).alias(name) for name in _CLASS_COUNTS),
    ).schema
    labelled, predicted, correct = map(col, _CLASS_COUNTS)
    f1 = F.sum(ratio(2 * correct, labelled + predicted) * labelled) / F.sum(labelled)
    quantiles = {
        "f1_low": (1 - confidence_level) / 2,
        "f1_high": (1 + confidence_level) / 2,
    }
    intervals = (
        tasks.repartition(get_shuffle_partitions(tasks), *by, "part", "first")
        .mapInPandas(draw_resamples, schema)
        .groupBy(*by, "resample", "category")
        .agg(*(F.sum(name).alias(name) for name in _CLASS_COUNTS))
        .groupBy(*by, "resample")
        .agg(f1.alias("f1"))
        .groupBy(*by)
        .agg(
            *(
                percentile("f1", quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )
    return (
        weighted_metrics(confusion, by)
        .select(*by, "n_scored", "f1")
        .join(intervals, list(by))
    )


def compare_models(predictions: DataFrame) -> DataFrame:
    """Run McNemar's test for each model pair, using their latest predictions on shared reviews.

    Reviews are first aggregated by their pattern of per-model outcomes, so model pairs are expanded
    once per pattern instead of once per review. The number of patterns depends only on the models.
    """
    is_correct = (col("label") == col("prediction")).alias("is_right")
    latest_outcome = F.max(struct("scored_at", "prediction_id", is_correct))["is_right"]
    patterns = (
        predictions.groupBy("review_id", "model_name")
        .agg(latest_outcome.alias("is_right"))
        .groupBy("review_id")
        .agg(
            sort_array(collect_list(struct("model_name", "is_right"))).alias("verdicts")
        )
        .groupBy("verdicts")
        .count()
    )
    remaining_models = F.slice("verdicts", col("at") + 2, F.size("verdicts"))
    model_pairs = patterns.select("*", posexplode("verdicts").alias("at", "a")).select(
        "count", "a", explode(remaining_models).alias("b")
    )
    a, b = col("a.is_right"), col("b.is_right")
    cases = {
        "n_both": a & b,
        "n_only_a": a & ~b,
        "n_only_b": ~a & b,
        "n_neither": ~a & ~b,
    }
    counts = model_pairs.groupBy(
        col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
    ).agg(
        *(
            F.sum(case.cast("int") * col("count")).alias(name)
            for name, case in cases.items()
        )
    )
    only_a = col("n_only_a")
    only_b = col("n_only_b")
    return counts.withColumn(
        "statistic", ratio(F.pow(only_a - only_b, 2), only_a + only_b)
    )


def binary_quality(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mean hinge loss and exact ROC AUC from ``margin`` and ``is_positive``.

    Margins are rounded to nine decimal places for comparison, and ties count as half. To avoid
    sorting a whole curve in one task, margins are split into narrow bins of at most a million
    distinct values. Concordant pairs are counted within each bin, then across bins from bin totals.
    """
    margin = col("margin")
    is_positive = col("is_positive")
    hinge = greatest(lit(0.0), 1 - when(is_positive, margin).otherwise(-margin))
    quantized_margin = rint(margin * 10**MARGIN_DECIMALS)
    margin_stats = scored.groupBy(*by, quantized_margin.alias("level")).agg(
        count_if(is_positive).alias("n_positive"),
        count_if(~is_positive).alias("n_negative"),
        F.sum(hinge).alias("loss"),
    )
    positives = col("n_positive").cast("double")
    negatives = col("n_negative")

    def merge_partials(
        partials: DataFrame, keys: Sequence[str], order_col: str
    ) -> DataFrame:
        n_below = (
            F.sum(negatives).over(Window.partitionBy(*keys).orderBy(order_col))
            - negatives
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("n_positive", "n_negative", "loss", "wins")
        )
        with_concordant = partials.withColumn("wins", col("wins") + positives * n_below)
        return with_concordant.groupBy(*keys).agg(*sums)

    margin_bin = floor(col("level") * _MARGIN_BINS_PER_UNIT / 10**MARGIN_DECIMALS)
    margin_stats = margin_stats.withColumns(
        {"band": margin_bin, "wins": positives * negatives / 2}
    )
    totals = merge_partials(
        merge_partials(margin_stats, [*by, "band"], "level"), by, "band"
    )
    return totals.select(
        *by,
        "n_positive",
        "n_negative",
        (col("loss") / (positives + negatives)).alias("hinge_loss"),
        try_divide("wins", positives * negatives).alias("auc"),
    )


def precision_thresholds(
    scored: DataFrame, by: Sequence[str], precision: Fraction
) -> DataFrame:
    """Find each group's lowest ``margin`` threshold that achieves ``precision``, if one exists.

    Precision is the fraction of rows at or above the threshold where ``is_right`` is true.
    As in ``binary_quality``, margins are split into narrow bins. Each bin computes its own running
    sum, offset by the total of all higher bins.
    """
    gain = col("is_right").cast("int") * precision.denominator - precision.numerator
    margin_stats = scored.groupBy(*by, "margin").agg(F.sum(gain).alias("surplus"))
    margin_bin = floor(col("margin") * _MARGIN_BINS_PER_UNIT)
    margin_stats = checkpoint(margin_stats.withColumn("band", margin_bin))
    bins = margin_stats.groupBy(*by, "band").agg(F.sum("surplus").alias("surplus"))

    def cumsum_desc(keys: Sequence[str], order_col: str) -> Column:
        return F.sum("surplus").over(Window.partitionBy(*keys).orderBy(desc(order_col)))

    offsets = bins.select(
        *by, "band", (cumsum_desc(by, "band") - col("surplus")).alias("above")
    )
    return (
        margin_stats.join(offsets, [*by, "band"])
        .withColumn("surplus", col("above") + cumsum_desc([*by, "band"], "margin"))
        .where("surplus >= 0")
        .groupBy(*by)
        .agg(F.min("margin").alias("threshold"))
    )


def majority_vote(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's most common ``prediction`` and vote share; ties go to the smallest."""
    votes = predictions.groupBy(*by, "prediction").count()
    top_prediction = F.min(struct((-col("count")).alias("negated"), "prediction"))[
        "prediction"
    ]
    return votes.groupBy(*by).agg(
        F.sum("count").alias("n_votes"),
        top_prediction.alias("prediction"),
        (F.max("count") / F.sum("count")).alias("vote_share"),
    )
