"""DuckDB reference SQL for the text queries."""

from __future__ import annotations

from termlens.plans.inputs_sql import (
    STOPWORDS,
    ml_documents,
    report_documents,
    format_tokens_sql,
    decode_entities_sql,
)
from termlens.plans.terms_sql import chi2_scores_sql

DECODED_REVIEWS = f"""
    SELECT review_id, new_summary AS summary, new_text AS review_text,
        new_summary IS DISTINCT FROM old.summary OR new_text IS DISTINCT FROM old.review_text
            AS changed
    FROM (
        SELECT *, {decode_entities_sql("summary")} AS new_summary, {decode_entities_sql("review_text")} AS new_text
        FROM reviews
    ) AS old
"""

REPORT_TOKENS = format_tokens_sql(report_documents(), "review_id, category")

FEATURE_TOKENS = format_tokens_sql(ml_documents(), "review_id, category")

CATEGORY_TOKEN_FUNNEL = f"""
    SELECT category, count(*) AS n_docs, count(*) FILTER (len(tokens) = 0) AS n_empty_docs,
        sum(len(pieces))::BIGINT AS n_split,
        sum(len(pieces) - len(words))::BIGINT AS n_short,
        sum(len(words) - len(tokens))::BIGINT AS n_stopped,
        sum(len(tokens))::BIGINT AS n_kept,
        len(list_distinct(flatten(list(tokens)))) AS n_terms
    FROM ({report_documents()}) GROUP BY category
"""

_WITH_STOPWORDS = f"SELECT category, words AS tokens FROM ({report_documents()})"

STOPWORD_AUDIT = f"""
    SELECT word, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_docs, 0)::BIGINT AS n_docs,
        top_category, best AS chi2
    FROM ({STOPWORDS})
    LEFT JOIN (
        SELECT word, count(*) AS n_tokens
        FROM (SELECT unnest(tokens) AS word FROM ({_WITH_STOPWORDS})) GROUP BY word
    ) USING (word)
    LEFT JOIN (
        SELECT term AS word, sum(a) AS n_docs, max(chi2) AS best,
            first(category ORDER BY chi2 DESC, category) AS top_category
        FROM ({chi2_scores_sql(_WITH_STOPWORDS)}) GROUP BY term
    ) USING (word)
"""

TOKENIZER_DIFFERENCES = f"""
    WITH holdings AS (
        SELECT report.tokens AS reported, ml.tokens AS featured,
            unnest(list_distinct(report.tokens || ml.tokens)) AS term
        FROM ({report_documents()}) AS report JOIN ({ml_documents()}) AS ml USING (review_id)
    )
    SELECT term,
        count(*) FILTER (list_contains(reported, term) AND list_contains(featured, term)) AS n_both,
        count(*) FILTER (NOT list_contains(featured, term)) AS n_report_only,
        count(*) FILTER (NOT list_contains(reported, term)) AS n_feature_only
    FROM holdings GROUP BY term HAVING n_report_only + n_feature_only > 0
"""

APPROX_LENGTH_QUANTILES = f"""
    SELECT category, pct, n_docs, lengths[(pct * n_docs + 99) // 100]::INTEGER AS approx_length
    FROM (
        SELECT category, count(*) AS n_docs, list_sort(list(len(tokens))) AS lengths
        FROM ({ml_documents()}) GROUP BY category
    ), (SELECT unnest([5, 25, 50, 75, 95, 99]) AS pct)
"""
