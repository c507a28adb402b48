"""DuckDB reference SQL for the term queries."""

from __future__ import annotations

from termlens.plans.inputs_sql import (
    MESSAGES,
    REVIEW_HASH_FRACTION,
    report_documents,
    utc_date,
)

CHI2 = """coalesce(
    ((a + b + c + d)::HUGEINT * (a * d - b * c) * (a * d - b * c))::DOUBLE
    / nullif((a + b)::HUGEINT * (c + d) * (a + c) * (b + d), 0)::DOUBLE, 0)"""


def chi2_scores_sql(docs: str, label: str = "category", corpus: str = "0") -> str:
    """Build SQL for the contingency table and chi-square score per ``corpus``, label and term."""
    return f"""
        WITH docs AS MATERIALIZED (SELECT {corpus} AS corpus, {label}, tokens FROM ({docs})),
        holdings AS (SELECT corpus, {label}, unnest(list_distinct(tokens)) AS term FROM docs)
        SELECT corpus, {label}, term, a, in_label - a AS b, with_term - a AS c,
            in_all - a - b - c AS d, {CHI2} AS chi2
        FROM (SELECT corpus, {label}, term, count(*) AS a FROM holdings GROUP BY ALL)
        JOIN (SELECT corpus, term, count(*) AS with_term FROM holdings GROUP BY ALL)
            USING (corpus, term)
        JOIN (SELECT corpus, {label}, count(*) AS in_label FROM docs GROUP BY ALL)
            USING (corpus, {label})
        JOIN (SELECT corpus, count(*) AS in_all FROM docs GROUP BY ALL) USING (corpus)
    """


def top_75_sql(scores: str, partition_by: str, among: str = "true") -> str:
    """Build SQL for the 75 highest-scoring terms per group, with their ``term_rank``."""
    return f"""
        SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY chi2 DESC, term))::INTEGER
            AS term_rank
        FROM ({scores}) WHERE {among} QUALIFY term_rank <= 75
    """


def ranking(
    docs: str, label: str = "category", corpus: str = "0", among: str = "true"
) -> str:
    """Build SQL for the top 75 terms by chi-square score per corpus and label."""
    return top_75_sql(chi2_scores_sql(docs, label, corpus), f"corpus, {label}", among)


def report_lines(ranked_terms: str) -> str:
    """Build SQL that formats each category's terms and scores as a report ``line``."""
    return f"""
        SELECT category,
            category || string_agg(printf(' %s:%.6f', term, chi2), '' ORDER BY term_rank) AS line
        FROM ({ranked_terms}) GROUP BY category
    """


def counters(docs: str) -> str:
    """Build SQL that counts documents per (category, term), per term, per category and overall."""
    return f"""
        WITH docs AS MATERIALIZED ({docs}),
        holdings AS (SELECT category, unnest(list_distinct(tokens)) AS term FROM docs)
        SELECT 'category_term' AS kind, category, term, count(*) AS n_docs
        FROM holdings GROUP BY category, term
        UNION ALL SELECT 'term', NULL, term, count(*) FROM holdings GROUP BY term
        UNION ALL SELECT 'category', category, NULL, count(*) FROM docs GROUP BY category
        UNION ALL SELECT 'total', NULL, NULL, count(*) FROM docs
    """


_REVIEWS = report_documents()

TERM_COUNTERS = counters(_REVIEWS)

CATEGORY_TERM_SCORES = f"SELECT * EXCLUDE (corpus) FROM ({chi2_scores_sql(_REVIEWS)})"

TOP_TERMS_PER_CATEGORY = (
    f"SELECT category, term, chi2, term_rank FROM ({ranking(_REVIEWS)})"
)

TOP_TERMS_PER_LANGUAGE = f"""
    SELECT lang, term, chi2, term_rank
    FROM ({ranking(report_documents("documents", "lang", ("text",)), "lang")})
"""

TOP_TERMS_PER_PRODUCT = f"""
    SELECT product_id, term, chi2, term_rank
    FROM ({ranking(report_documents(label="product_id"), "product_id")})
"""

MERGED_DICTIONARY = f"""
    SELECT term, (row_number() OVER (ORDER BY term))::INTEGER AS term_no,
        count(*)::INTEGER AS n_categories,
        first(category ORDER BY term_rank, category) AS best_category, min(term_rank) AS best_rank
    FROM ({TOP_TERMS_PER_CATEGORY}) GROUP BY term
"""

DICTIONARY_COVERAGE = f"""
    WITH docs AS MATERIALIZED ({_REVIEWS}),
    lists AS (SELECT category, list(term) AS terms FROM ({TOP_TERMS_PER_CATEGORY}) GROUP BY ALL),
    hits AS MATERIALIZED (
        SELECT review_id, docs.category AS home, lists.category AS listed_by
        FROM docs JOIN lists ON list_has_any(tokens, terms)
    )
    SELECT category, count(*) AS n_docs,
        (SELECT count(*) FROM hits WHERE listed_by = category AND home = category) AS n_own,
        (SELECT count(DISTINCT review_id) FROM hits WHERE home = category) AS n_any,
        (SELECT count(*) FROM hits WHERE listed_by = category AND home <> category) AS n_foreign
    FROM docs GROUP BY category
"""

_RATED_REVIEWS = report_documents(
    "(SELECT * FROM reviews WHERE rating BETWEEN 1 AND 5)"
)

RATING_TERMS_PER_CATEGORY = f"""
    SELECT corpus AS category, rating, term, chi2, term_rank
    FROM ({ranking(_RATED_REVIEWS, "rating", corpus="category", among="a * d > b * c")})
"""

_TIMESTAMPED_REVIEWS = report_documents(
    "(SELECT * FROM reviews WHERE written_at IS NOT NULL)"
)
_YEAR = f"year({utc_date('written_at')})::INTEGER"

YEARLY_TOP_TERMS = f"""
    WITH ranks AS MATERIALIZED ({ranking(_TIMESTAMPED_REVIEWS, corpus=_YEAR)})
    SELECT now.corpus AS review_year, now.category, now.term, now.chi2, now.term_rank,
        past.term_rank AS previous_rank
    FROM ranks AS now LEFT JOIN ranks AS past
        ON past.corpus = now.corpus - 1 AND past.category = now.category AND past.term = now.term
"""

_PAIR_SCORES = f"""
    WITH own AS MATERIALIZED (SELECT category, term, a, b FROM ({chi2_scores_sql(_REVIEWS)})),
    sizes AS (SELECT category AS rival, count(*) AS n_rival FROM ({_REVIEWS}) GROUP BY ALL),
    cells AS (
        SELECT own.*, rival, coalesce(other.a, 0) AS c, n_rival - coalesce(other.a, 0) AS d
        FROM own JOIN sizes ON rival <> own.category
        LEFT JOIN own AS other ON other.category = rival AND other.term = own.term
    )
    SELECT *, {CHI2} AS chi2 FROM cells
"""

CATEGORY_PAIR_TERMS = f"""
    SELECT category, rival, term, chi2, term_rank
    FROM ({top_75_sql(_PAIR_SCORES, "category, rival", among="a * d > b * c")})
"""

_DRIFT_SCORES = f"""
    WITH docs AS MATERIALIZED (
        SELECT category, tokens, false AS is_new FROM ({_REVIEWS})
        UNION ALL SELECT category, tokens, true FROM ({report_documents(MESSAGES)})
    ),
    holdings AS (SELECT category, is_new, unnest(list_distinct(tokens)) AS term FROM docs)
    SELECT category, term, a, n_new - a AS b, c, n_old - c AS d, {CHI2} AS chi2
    FROM (
        SELECT category, term, count(*) FILTER (is_new) AS a, count(*) FILTER (NOT is_new) AS c
        FROM holdings GROUP BY ALL
    ) JOIN (
        SELECT category, count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_old
        FROM docs GROUP BY ALL
    ) USING (category)
    WHERE n_new > 0 AND n_old > 0
"""

FEED_TERM_DRIFT = f"""
    SELECT category, term, c / (c + d) AS old_share, a / (a + b) AS new_share, chi2, term_rank
    FROM ({top_75_sql(_DRIFT_SCORES, "category")})
"""

_SAMPLE = report_documents(
    f"(SELECT * FROM reviews WHERE {REVIEW_HASH_FRACTION} < 0.1)"
)

SAMPLED_TOP_TERMS = f"SELECT * EXCLUDE (corpus) FROM ({ranking(_SAMPLE)})"
