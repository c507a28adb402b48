"""DuckDB reference SQL for the output of the report jobs."""

from __future__ import annotations

from termlens.plans.features_sql import selected_features_sql
from termlens.plans.ingest_sql import LENIENT_JSON_REVIEWS
from termlens.plans.inputs_sql import ml_documents
from termlens.plans.live_sql import STREAM_TOP_TERMS
from termlens.plans.terms_sql import report_lines

TERM_REPORT_JOB = rf"""
    WITH ranked AS MATERIALIZED ({STREAM_TOP_TERMS}),
    lines AS (
        {report_lines("FROM ranked")}
        UNION ALL
        SELECT NULL, coalesce(string_agg(DISTINCT term, ' ' ORDER BY term), '') FROM ranked
    )
    SELECT (row_number() OVER (ORDER BY category NULLS LAST))::INTEGER AS line_no,
        replace(replace(lines.line, chr(10), '\n'), chr(13), '\r') AS line
    FROM lines
"""

SELECTED_TERMS_JOB = f"""
    SELECT term, (row_number() OVER (ORDER BY term))::INTEGER AS term_no
    FROM ({selected_features_sql(ml_documents(f"({LENIENT_JSON_REVIEWS})"))})
"""
