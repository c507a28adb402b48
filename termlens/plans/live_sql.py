"""DuckDB reference SQL for the incremental jobs' final tables, computed in a single batch."""

from __future__ import annotations

from termlens.plans.evaluation_sql import weighted_metrics_sql
from termlens.plans.ingest_sql import STRICT_JSON_REVIEWS, STRICT_RECORDS
from termlens.plans.inputs_sql import (
    MESSAGES,
    VALID_PREDICTIONS,
    report_documents,
    utc_date,
    utc_week,
)
from termlens.plans.scoring_sql import with_scoring_ctes
from termlens.plans.terms_sql import counters, ranking

_TIMESTAMPED_MESSAGES = f"(FROM {MESSAGES} WHERE written_at IS NOT NULL)"

STREAM_JSON_INGEST = f"""
    SELECT file_name, line_no, category, summary, review_text
    FROM ({STRICT_RECORDS}) WHERE category <> ''
"""

STREAM_TOP_TERMS = f"""
    SELECT category, term, a, chi2, term_rank
    FROM ({ranking(report_documents(f"({STRICT_JSON_REVIEWS})"))})
"""

STREAM_REVIEW_UPSERT = """
    SELECT review_id, product_id, category, summary, review_text, rating, written_at, message_id
    FROM (FROM reviews UNION ALL BY NAME FROM review_feed)
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY message_id IS NULL, written_at DESC NULLS LAST, message_id DESC
    ) = 1
"""

STREAM_DAILY_CATEGORY_COUNTS = f"""
    SELECT {utc_date("written_at")} AS written_on, category, count(*) AS n_messages,
        count(*) FILTER (received_at > written_at + INTERVAL 24 HOURS) AS n_late
    FROM {_TIMESTAMPED_MESSAGES} WHERE category <> '' GROUP BY ALL
"""

STREAM_WEEKLY_TOP_TERMS = f"""
    SELECT corpus AS week_start, category, term, chi2, term_rank
    FROM ({ranking(report_documents(_TIMESTAMPED_MESSAGES), corpus=utc_week("written_at"))})
"""

STREAM_PREDICTIONS = with_scoring_ctes(
    MESSAGES,
    "message_id",
    "SELECT message_id, review_id, prediction, margin FROM predictions",
)

_WEEKLY_PREDICTIONS = f"""
    SELECT *, {utc_week("scored_at")} AS week_start FROM ({VALID_PREDICTIONS}) WHERE scored_at IS NOT NULL
"""

STREAM_WEEKLY_MODEL_METRICS = f"""
    SELECT model_name, week_start, n_scored, f1, accuracy
    FROM ({weighted_metrics_sql(_WEEKLY_PREDICTIONS, "model_name, week_start")})
"""

INCREMENTAL_TERM_COUNTERS = f"""
    SELECT kind, category, term, sum(old)::BIGINT AS n_before, sum(new)::BIGINT AS n_after
    FROM (
        SELECT *, n_docs AS old, 0 AS new FROM ({counters(report_documents())})
        UNION ALL
        SELECT *, 0, n_docs FROM ({counters(report_documents(f"({STREAM_REVIEW_UPSERT})"))})
    )
    GROUP BY ALL HAVING n_before <> n_after
"""
