"""DuckDB reference SQL for the term report's intermediate tables."""

from __future__ import annotations

from termlens.plans.inputs_sql import (
    ML_TEXT,
    given,
    lowercase_sql,
    report_documents,
    report_text,
    format_tokens_sql,
    decode_entities_sql,
)
from termlens.plans.terms_sql import TERM_COUNTERS, TOP_TERMS_PER_CATEGORY, report_lines

_LABELLED_REVIEWS = "(FROM reviews WHERE category <> '')"

FILTER_LABELLED = f"SELECT review_id, category FROM {_LABELLED_REVIEWS}"

COMPOSE_TEXT = f"SELECT review_id, {report_text()} AS text FROM {_LABELLED_REVIEWS}"

FILTER_NONBLANK = (
    f"SELECT review_id, {ML_TEXT} AS text FROM reviews WHERE {given('text')}"
)

LOWERCASE_TEXT = f"SELECT review_id, {lowercase_sql(decode_entities_sql(report_text()))} AS text FROM {_LABELLED_REVIEWS}"

TOKENIZE_DELIMITED = format_tokens_sql(report_documents(), "review_id", "pieces")

DROP_SHORT_TOKENS = format_tokens_sql(report_documents(), "review_id", "words")

DOCUMENT_TERMS = f"""
    SELECT DISTINCT review_id, category, unnest(tokens) AS term FROM ({report_documents()})
"""

CORPUS_SIZE = f"SELECT count(*) AS n_docs FROM {_LABELLED_REVIEWS}"

CATEGORY_SIZES = (
    f"SELECT category, count(*) AS n_docs FROM {_LABELLED_REVIEWS} GROUP BY category"
)

TERM_DOC_FREQ = f"SELECT term, n_docs FROM ({TERM_COUNTERS}) WHERE kind = 'term'"

CATEGORY_TERM_FREQ = (
    f"SELECT * EXCLUDE (kind) FROM ({TERM_COUNTERS}) WHERE kind = 'category_term'"
)

CATEGORY_LINES = report_lines(TOP_TERMS_PER_CATEGORY)
