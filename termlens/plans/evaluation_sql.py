"""DuckDB SQL equivalents of the evaluation queries."""

from __future__ import annotations

from termlens.plans.inputs_sql import VALID_PREDICTIONS, report_documents
from termlens.plans.terms_sql import ranking


def _per_class_metrics_sql(predictions_sql: str, by: str) -> str:
    return f"""
        WITH scorings AS MATERIALIZED ({predictions_sql}),
        classes AS (SELECT DISTINCT {by}, unnest([label, prediction]) AS category FROM scorings)
        SELECT {by}, category,
            count(*) FILTER (label = category) AS n_labelled,
            count(*) FILTER (prediction = category) AS n_predicted,
            count(*) FILTER (label = category AND prediction = category) AS n_correct,
            coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
            coalesce(n_correct / nullif(n_labelled, 0), 0) AS class_recall,
            2 * n_correct / (n_labelled + n_predicted) AS f1
        FROM classes JOIN scorings USING ({by}) GROUP BY {by}, category
    """


def weighted_metrics_sql(predictions_sql: str, by: str) -> str:
    """Build SQL for accuracy and weighted F1, precision and recall, grouped by ``by``."""
    return f"""
        SELECT {by}, sum(n_labelled)::BIGINT AS n_scored,
            sum(c.f1 * n_labelled) / n_scored AS f1, sum(n_correct) / n_scored AS accuracy,
            sum(class_precision * n_labelled) / n_scored AS weighted_precision,
            sum(class_recall * n_labelled) / n_scored AS weighted_recall
        FROM ({_per_class_metrics_sql(predictions_sql, by)}) AS c GROUP BY {by}
    """


CLASSIFICATION_METRICS = weighted_metrics_sql(VALID_PREDICTIONS, "model_name")

PER_CLASS_METRICS = _per_class_metrics_sql(VALID_PREDICTIONS, "model_name")

CONFUSION_MATRIX = f"""
    SELECT model_name, label, prediction, count(*) AS n_scored,
        count(*) / sum(count(*)) OVER (PARTITION BY model_name, label) AS label_share
    FROM ({VALID_PREDICTIONS}) GROUP BY model_name, label, prediction
"""

MODEL_PAIR_COMPARISON = f"""
    WITH verdicts AS MATERIALIZED (
        SELECT model_name, review_id, label = prediction AS is_right FROM ({VALID_PREDICTIONS})
        QUALIFY row_number() OVER (
            PARTITION BY model_name, review_id
            ORDER BY scored_at DESC NULLS LAST, prediction_id DESC
        ) = 1
    )
    SELECT a.model_name AS model_a, b.model_name AS model_b,
        count(*) FILTER (a.is_right AND b.is_right) AS n_both,
        count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a,
        count(*) FILTER (NOT a.is_right AND b.is_right) AS n_only_b,
        count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS n_neither,
        coalesce(pow(n_only_a - n_only_b, 2) / nullif(n_only_a + n_only_b, 0), 0) AS statistic
    FROM verdicts AS a JOIN verdicts AS b
        ON a.review_id = b.review_id AND a.model_name < b.model_name
    GROUP BY model_a, model_b
"""

_SCORED_REVIEWS = f"""
    SELECT model_name, label <> prediction AS is_wrong, tokens
    FROM ({VALID_PREDICTIONS}) JOIN ({report_documents()}) USING (review_id)
"""

MISCLASSIFICATION_TERMS = f"""
    SELECT corpus AS model_name, term, chi2, term_rank
    FROM ({ranking(_SCORED_REVIEWS, "is_wrong", "model_name", "is_wrong AND a * d > b * c")})
"""
